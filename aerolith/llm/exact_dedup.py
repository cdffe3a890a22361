"""Exact deduplication with counting quotient filters and a check of the bytes."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.common import (BLOCK_SCHEMA, counted_blocks, hash_filter, map_batches, maybe_in, merge_blocks,
                                 shared, slices, text_rows)
from aerolith.session import materialize, read_table

#: Reference result of ``documents_exact_dedup`` for tables whose doc_id is unique.
EXACT_DEDUP_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY body)
"""


def _fingerprints(batches):
    for batch in slices(batches):
        bodies = [t.lower() for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"],
             pa.array([xxhash.xxh3_64_intdigest(b) - 2**63 for b in bodies], pa.int64()),
             pa.array([hashlib.sha256(b).hexdigest() for b in bodies], pa.string())],
            ["row", "doc_id", "fp", "text_sha256"])


def _as_unsigned(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fp"].to_numpy().view(np.uint64)


def exact_dedup(docs: DataFrame, block_bits: int = 12, filter_bits: int = 26) -> DataFrame:
    """Find texts that are identical once A-Z are lower-cased; of each group the largest ``doc_id`` stays.

    1. Every text gets a 64-bit fingerprint. Each partition builds a counting quotient filter of
       its fingerprints, and the filters merge block by block (``2**block_bits`` blocks).
    2. Texts whose fingerprint was counted more than once are grouped by their bytes, so a
       fingerprint collision can't join different texts. Copies combine before the shuffle, so a
       group that holds a third of all rows sends one text per partition. A bitmap of
       ``2**filter_bits`` bits keeps all other texts at home.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``. Null texts count as empty. Of rows that repeat the same ``doc_id`` and text
    one is kept; a null ``doc_id`` stays only where the whole group has none. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    prints = materialize(map_batches(text_rows(docs), _fingerprints,
                                     "row long, doc_id long, fp long, text_sha256 string"), spark, "text-prints")
    blocks = map_batches(prints.select("fp"), counted_blocks(_as_unsigned, block_bits), BLOCK_SCHEMA)
    repeated = materialize(merge_blocks(blocks, 2, block_bits), spark, "repeated-prints")
    bitmap = shared(spark, hash_filter(repeated, "fp", filter_bits))

    def suspects(batches):
        for batch in slices(batches):
            ids, bodies = batch["doc_id"].to_pylist(), [t.lower() for t in batch["text"].to_pylist()]
            fps = [xxhash.xxh3_64_intdigest(b) - 2**63 for b in bodies]
            keep = [i for i, x in enumerate(maybe_in(bitmap.value, pa.array(fps, pa.int64()).to_numpy().view(np.uint64),
                                                     filter_bits)) if x]
            if keep:
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in keep], pa.int64()),
                                                  pa.array([bodies[i] for i in keep], pa.binary())], ["doc_id", "body"])

    groups = (map_batches(text_rows(docs), suspects, "doc_id long, body binary").groupBy("body")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    groups = materialize(groups, spark, "verified-copies")
    keepers = (prints.join(groups, "text_sha256").where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
               .groupBy("text_sha256").agg(F.max("row").alias("keep_row")))
    return (prints.join(groups.join(keepers, "text_sha256"), "text_sha256", "left")
            .select("doc_id", F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
                    .alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (F.col("row") == F.coalesce("keep_row", "row")).alias("kept"), "text_sha256"))


def documents_exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_dedup(read_table(spark, tables, "documents"))
