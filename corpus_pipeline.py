"""Turn the ``documents`` table into training sequences, stage by stage.

Each stage takes ``(spark, docs, tables)`` and works on everything that the one before it kept.
``run`` writes a stage's result as Parquet under ``spark.checkpoint.dir`` and reads it again for
the next, so a lost executor or a restart costs one stage at most.

Filtering stages return the rows they keep, with all their columns. Verdicts go by ``doc_id``: rows
that share one, or have none, stay or go together, except that exact copies of a row go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.decontamination import find_benchmark_words, is_contaminated
from aerolith.llm.exact_dedup import exact_dedup
from aerolith.llm.packing import default_tokenizer, pack_documents
from aerolith.llm.similarity_join import similar_groups
from aerolith.llm.toxicity import held_out, score_toxicity
from aerolith.session import by_shuffle, materialize, read_table


def _join(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.select(F.col("doc_id").alias("judged_id")).distinct()
    return docs.join(by_shuffle(ids), docs["doc_id"].cast("long").eqNullSafe(ids["judged_id"]), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Reject documents with a toxicity score of one half or more."""
    scores = score_toxicity(docs, read_table(spark, tables, "labels").where(~held_out()))
    return _join(docs, scores.where("score >= 0.5"), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents with the same text, ignoring case, keep the one with the largest id."""
    return _join(docs, exact_dedup(docs).where("kept"), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id."""
    groups = similar_groups(docs)
    return _join(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Reject documents of which a twentieth or more stands in benchmark passages."""
    found = find_benchmark_words(docs, read_table(spark, tables, "benchmark"))
    return _join(docs, found.where(is_contaminated()), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise what is left and cut it into sequences of power-of-two lengths."""
    return pack_documents(docs, default_tokenizer()).withColumn("ids_crc32", F.crc32("tokens"))


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("benchmark passages", drop_contaminated), ("packing", pack)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``tables``; returns the packed sequences."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), spark, f"corpus-{name.replace(' ', '-')}")
    return docs
