"""Find lines that many documents share, and tell for each document which of its lines stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.session import materialize, read_table

#: ASCII white space: the space, and tab to carriage return.
WHITE_SPACE = " \t\n\v\f\r"
#: Lines are split off by how often they occur if they may hold more than about one in 10,000.
_FREQUENT_LINES = "approx_top_k(first_hash, 1000, 10000)"

#: Reference result of ``documents_without_shared_lines`` for tables whose doc_id is unique.
SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS pos FROM documents
), keys AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), shared AS (
  SELECT key, max(doc_id) AS holder FROM keys WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
  SELECT doc_id, pos, line, coalesce(holder <> doc_id, false) AS dropped FROM keys LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _text_hash(text: Column) -> Column:
    """Tells rows apart that share a ``doc_id``."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _key(line: Column) -> Column:
    """The line without outer ASCII white space, A-Z in lower case."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(key) == F.char_length(key)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, upper, upper.lower()))


def _later_occurrences(lines: DataFrame, least_documents: int) -> DataFrame:
    """Occurrences of a shared line outside the document with the largest id.

    Hashes are dealt to ranges, and each range is sorted by hash, document and position, so the
    occurrence that stays comes first in its run of equal hashes.
    """
    run = Window.partitionBy("first_hash", "second_hash")
    place = F.dense_rank().over(run.orderBy(F.col("doc_id").desc_nulls_last()))
    return (lines.repartitionByRange("first_hash", "second_hash").withColumn("place", place)
            .withColumn("documents", F.max("place").over(run))
            .where((F.col("documents") >= least_documents) & (F.col("place") > 1)))


def _later_occurrences_of_frequent(lines: DataFrame, least_documents: int) -> DataFrame:
    """The same for a bounded number of very frequent lines.

    Each may occur in a large share of all documents, so its occurrences are counted where they
    are and never brought together.
    """
    key = ["first_hash", "second_hash"]
    holders = (lines.groupBy(*key, "doc_id").agg(F.lit(1)).groupBy(*key)
               .agg(F.max("doc_id").alias("holder"), F.count("*").alias("documents"))
               .where(F.col("documents") >= least_documents))
    return lines.join(F.broadcast(holders), key).where(~F.col("doc_id").eqNullSafe(F.col("holder")))


def line_keep_bitmaps(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """Which lines of each document stay once every shared line is kept in one document only.

    A line's key is the line without outer white space, A-Z lower-cased. Keys of ``least_length``
    characters or more that ``least_documents`` documents have stay in the one with the largest
    ``doc_id``, at all their places there. Only hashes of lines move, never their text.

    Returns one row per document: ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep``,
    a bitmap in which bit ``i % 64`` of element ``i / 64`` is 1 if line ``i`` (from 0) stays. It is
    empty where all lines stay.

    Null and empty texts have one empty line. Rows that share a ``doc_id`` count as one document
    when occurrences are counted, but each different text has a row of its own; rows that are equal
    in both have one together. A null ``doc_id`` ranks below all others. Other columns take no part.
    """
    spark = docs.sparkSession
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    key = ["doc_id", "text_hash"]
    lines = (own.select("doc_id", _text_hash(F.col("text")).alias("text_hash"),
                        F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
             .select(*key, "pos", _key(F.col("line")).alias("line")).where(F.char_length("line") >= least_length)
             .select(*key, "pos", F.xxhash64("line").alias("first_hash"), F.xxhash64(F.lit(1), "line").alias("second_hash")))
    lines = materialize(lines, spark, "line-hashes")
    frequent = lines.select(F.inline(F.expr(_FREQUENT_LINES))).select(F.col("item").alias("first_hash"))
    frequent = materialize(frequent, spark, "frequent-lines")
    place = [*key, "pos"]
    rare = lines.join(F.broadcast(frequent), "first_hash", "left_anti")
    dropped = (_later_occurrences(rare, least_documents).select(*place)
               .union(_later_occurrences_of_frequent(lines.join(F.broadcast(frequent), "first_hash"), least_documents)
                      .select(*place)))
    blank = own.select("doc_id", _text_hash(F.col("text")).alias("text_hash"), F.size(_lines(F.col("text"))).alias("n_lines"))
    words = (blank.select(*key, "n_lines", F.explode(F.expr("sequence(0, (n_lines - 1) div 64)")).alias("word"),
                          F.lit(0).cast("long").alias("bits"))
             .union(dropped.select(*key, F.lit(0), F.expr("pos div 64"), F.expr("shiftleft(1L, pos % 64)"))))
    words = words.groupBy(*key, "word").agg(F.bit_or("bits").alias("bits"), F.max("n_lines").alias("n_lines"))
    in_order = F.array_sort(F.collect_list(F.struct("word", "bits")))
    found = words.groupBy(*key).agg(F.max("n_lines").cast("long").alias("n_lines"),
                                    F.sum(F.bit_count("bits")).alias("n_dropped"), in_order.alias("words"))
    keep = F.when(F.col("n_dropped") > 0, F.transform("words", lambda w: F.bitwise_not(w["bits"])))
    return found.select(*key, "n_lines", "n_dropped", F.coalesce(keep, F.array().cast("array<bigint>")).alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of each row of ``docs``."""
    bitmaps = bitmaps.withColumnRenamed("doc_id", "found_id").hint("shuffle_hash")
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    joined = own.join(bitmaps, F.col("doc_id").eqNullSafe(F.col("found_id"))
                      & (_text_hash(F.col("text")) == F.col("text_hash"))).withColumn("lines", _lines(F.col("text")))
    left = F.expr("array_join(filter(lines, (line, i) -> getbit(keep[cast(i div 64 AS int)], i % 64) = 1), '\\n')")
    return joined.select("doc_id", "n_lines", "n_dropped",
                         F.when(F.col("n_dropped") > 0, left).otherwise(F.col("text")).alias("text"))


def documents_without_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines of each document go because others share them, and a digest of the rest."""
    docs = read_table(spark, tables, "documents")
    found = apply_bitmaps(docs, line_keep_bitmaps(docs))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
