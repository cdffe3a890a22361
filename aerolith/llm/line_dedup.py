"""Remove lines and sentences that stand earlier in the corpus."""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.common import ALPHANUMERIC, map_batches, slices, text_rows
from aerolith.session import materialize, read_table

_UNIT_END = re.compile(rb"[.!?](?=\s)|\n")


def _units(raw: bytes, least_words: int) -> list[dict]:
    """Byte offsets and 128-bit digests of a text's units: lines, long ones cut at sentence ends."""
    found, start = [], 0
    for end in [*(match.end() for match in _UNIT_END.finditer(raw)), len(raw)]:
        begin, start = start, end
        words = raw[begin:end].translate(ALPHANUMERIC).split()
        if len(words) >= least_words:
            digest = xxhash.xxh3_128_intdigest(b" ".join(words))
            found.append({"start": begin, "end": end, "high": (digest >> 64) - 2**63,
                          "low": (digest & (2**64 - 1)) - 2**63})
    return found


def remove_repeated_units(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """Keep each line or sentence where it first occurs, and cut it from everywhere else.

    A text is cut into units at line ends and, within a line, at sentence ends, so that a passage
    pasted into the middle of a line is found too. Units are compared by their words (letters and
    digits, A-Z lower-cased). Digests are grouped over the whole corpus; copies combine before the
    shuffle, so a line that stands in a third of all texts adds one row per partition. The
    occurrence with the smallest ``doc_id``, then the earliest in the text, stays. Units of fewer
    than ``least_words`` words are never cut.

    Returns one row per input row: ``doc_id``, ``text`` (what is left), ``n_units``, ``n_removed``
    and ``removed``, an array of ``start`` and ``end`` (byte offsets in the original text) with
    ``first_doc_id``, which keeps the unit. Null texts count as empty. Rows without a ``doc_id``
    rank first.
    """
    spark = docs.sparkSession
    unit = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("high", pa.int64()), ("low", pa.int64())]))

    def scan(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["text"],
                 pa.array([_units(t, least_words) for t in batch["text"].to_pylist()], unit)],
                ["row", "doc_id", "text", "units"])

    scanned = materialize(map_batches(text_rows(docs), scan, "row long, doc_id long, text binary, "
                                      "units array<struct<start int, end int, high long, low long>>"), spark, "units")
    units = scanned.select("row", "doc_id", F.inline("units"))
    place = F.struct("doc_id", "row", "start")
    repeated = (units.groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("high", "low", "first"))
    removed = (units.join(repeated, ["high", "low"]).where(~place.eqNullSafe(F.col("first")))
               .groupBy("row").agg(F.array_sort(F.collect_list(
                   F.struct("start", "end", F.col("first.doc_id").alias("first_doc_id")))).alias("removed")))

    def cut(batches):
        for batch in batches:
            texts = []
            for raw, spans in zip(batch["text"].to_pylist(), batch["removed"].to_pylist()):
                at, left = 0, []
                for span in spans:
                    left.append(raw[at:span["start"]])
                    at = span["end"]
                texts.append(b"".join([*left, raw[at:]]).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), batch["n_units"],
                                              pa.array([len(s) for s in batch["removed"].to_pylist()], pa.int32()),
                                              batch["removed"]], ["doc_id", "text", "n_units", "n_removed", "removed"])

    span = "array<struct<start:int,end:int,first_doc_id:bigint>>"
    joined = scanned.select("row", "doc_id", "text", F.size("units").alias("n_units")).join(removed, "row", "left")
    return map_batches(joined.withColumn("removed", F.coalesce("removed", F.array().cast(span))).drop("row"), cut,
                       f"doc_id long, text string, n_units int, n_removed int, removed {span}")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """The documents without lines and sentences that an earlier document, or the same one, already has."""
    return remove_repeated_units(read_table(spark, tables, "documents"))
