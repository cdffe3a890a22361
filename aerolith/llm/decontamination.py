"""Find benchmark passages in documents with winnowed fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.common import (ALPHANUMERIC, grams, hash_filter, map_batches, maybe_in, shared, slices, text_rows,
                                 word_hashes)
from aerolith.session import materialize, read_table

FILTER_BITS = 23


def _fingerprints(hashes: np.ndarray, length: int, k: int) -> np.ndarray:
    """For each window of ``length`` words, the least hash of its runs of ``k`` words."""
    runs = grams(hashes, min(k, length))
    windows = max(0, len(hashes) - length + 1)
    least = runs[:windows].copy()
    for step in range(1, length - min(k, length) + 1):
        np.minimum(least, runs[step:step + windows], out=least)
    return least


def _windows(batches, window: int, k: int):
    """The windows of benchmark items; an item shorter than a window is one."""
    for batch in slices(batches):
        texts = batch["text"].to_pylist()
        hashes, bounds = word_hashes(texts, ALPHANUMERIC)
        rows = []
        for i, (item, text) in enumerate(zip(batch["doc_id"].to_pylist(), texts)):
            words, own = text.translate(ALPHANUMERIC).split(), hashes[bounds[i]:bounds[i + 1]]
            if words:
                length = min(window, len(words))
                prints = _fingerprints(own, length, k).view(np.int64).tolist()
                rows += [(item, length, p, b" ".join(words[j:j + length])) for j, p in enumerate(prints)]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
            ["item_id", "length", "fp", "words"])


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 13, k: int = 5) -> DataFrame:
    """Which documents hold benchmark passages of ``window`` words or more, and how much of them.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. An item of fewer
    than ``window`` words counts as one passage. Documents and items are winnowed: of each window
    the least hash of its runs of ``k`` words is its fingerprint. Equal windows have equal
    fingerprints, so no shared passage is missed. Windows join on the fingerprint and on the words
    themselves, and overlapping hits extend to the passage. A bitmap of fixed size keeps document
    windows whose fingerprint no item has out of the join.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside a hit),
    ``item_ids`` (sorted as strings). Null and empty texts have no words; an empty benchmark hits
    nothing; repeated rows of either table change nothing for the others. An item without an id
    counts in ``n_hit`` only.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text")
    items = materialize(map_batches(text_rows(items), lambda batches: _windows(batches, window, k),
                                    "item_id long, length int, fp long, words binary").distinct(),
                        spark, "benchmark-windows")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    bitmap = shared(spark, hash_filter(items, "fp", FILTER_BITS))

    def suspects(batches):
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            hashes, bounds = word_hashes(texts, ALPHANUMERIC)
            found = [[] for _ in texts]
            for length in lengths:
                prints = _fingerprints(hashes, length, k)
                at = np.flatnonzero(maybe_in(bitmap.value, prints, FILTER_BITS))
                owner = np.searchsorted(bounds, at, side="right") - 1
                inside = at + length <= bounds[owner + 1]
                for i, j, p in zip(owner[inside].tolist(), at[inside].tolist(),
                                   prints[at[inside]].view(np.int64).tolist()):
                    found[i].append((j - int(bounds[i]), length, p))
            for i, own in enumerate(found):
                if own:
                    words = texts[i].translate(ALPHANUMERIC).split()
                    found[i] = [{"start": j, "length": n, "fp": p, "words": b" ".join(words[j:j + n])}
                                for j, n, p in own]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(np.diff(bounds), pa.int64()),
                 pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()),
                                                     ("fp", pa.int64()), ("words", pa.binary())])))],
                ["row", "doc_id", "n_words", "windows"])

    scanned = materialize(map_batches(text_rows(docs), suspects, "row long, doc_id long, n_words long, windows "
                                      "array<struct<start int, length int, fp long, words binary>>"),
                          spark, "winnowed-documents")
    hits = (scanned.select("row", F.inline("windows")).join(items, ["fp", "length", "words"])
            .groupBy("row", "start").agg(F.max("length").alias("length"), F.collect_set("item_id").alias("items")))
    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (hits.withColumn("done", F.coalesce(F.max(end).over(before), F.lit(0)))
               .groupBy("row").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "done"))).alias("n_hit"),
                                   F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    return (scanned.select("row", "doc_id", "n_words").join(covered, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.array_sort(F.col("items").cast("array<string>")), F.array().cast("array<string>"))
                    .alias("item_ids")))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the share of its words that stand in benchmark passages.

    A document counts as contaminated when that share is a twentieth or more.
    """
    found = find_benchmark_words(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def is_contaminated():
    """At least one word in twenty lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
