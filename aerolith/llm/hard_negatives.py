"""Mine hard negatives from labelled vectors, with bounds from summaries of vector segments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.common import map_batches
from aerolith.session import materialize, read_table, ship_package

#: Lengths of the segments that vectors are summarised by, coarse to fine.
SEGMENTS = (16, 4, 2)
_EXACT = float(1 << 53)


def whole_vectors(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: components times ``steps``, rounded down to whole numbers.

    Rows without an id, label or vector, or with a component that is null or not finite, are left out.
    Of rows that repeat a ``vec_id``, the one with the smallest label and vector counts.
    """
    def scaled(x):
        return F.floor(x.cast("double") * steps).cast("double")

    def unusable(x):
        x = x.cast("double")
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", unusable)
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
        F.col("label").cast("long").alias("label"), F.transform("embedding", scaled).alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = pc.list_value_length(lists).to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = pc.list_flatten(lists).to_numpy()
    return out


def _summaries(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean and deviation, scaled so that their products add up to bounds of the inner product."""
    parts = vectors.reshape(len(vectors), -1, length)
    means = parts.mean(axis=2)
    return means * length ** 0.5, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


class Block:
    """Vectors with the summaries of their segments."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, lists: pa.ChunkedArray, width: int):
        self.ids, self.labels, self.vectors = ids, labels, _matrix(lists, width)
        self.levels = [_summaries(self.vectors, length) for length in SEGMENTS]
        self.largest = np.abs(self.vectors).max(initial=0.0)

    def scores(self, rows: np.ndarray, other: "Block", k: int) -> np.ndarray:
        """Exact inner products of ``rows`` with vector ``k`` of ``other``."""
        if self.largest * other.largest * self.vectors.shape[1] < _EXACT:
            return (self.vectors[rows] @ other.vectors[k]).astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ other.vectors[k].astype(np.int64)

    def within(self, rows: np.ndarray, other: "Block", k: int, least: float, most: float = np.inf) -> np.ndarray:
        """Those of ``rows`` whose score with vector ``k`` of ``other`` may lie in ``least .. most``.

        A score is the sum, over segments, of the product of means plus or minus the product of deviations
        at most. Rows that coarse segments can't rule out are looked at in finer ones.
        """
        for (means, spreads), (own_means, own_spreads) in zip(self.levels, other.levels):
            if not len(rows):
                break
            middle, margin = means[rows] @ own_means[k], spreads[rows] @ own_spreads[k]
            margin += 1e-9 * (margin + np.abs(middle)) + 1e-6  # rounding of the summaries
            rows = rows[(middle + margin >= least) & (middle - margin <= most)]
        return rows

    def best(self, rows: np.ndarray, other: "Block", k: int, n: int, least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` of ``rows`` with the highest scores (ties: smallest id) and their scores."""
        if len(rows) > 8 * n:
            (means, spreads), (own_means, own_spreads) = self.levels[0], other.levels[0]
            bounds = means[rows] @ own_means[k] + spreads[rows] @ own_spreads[k]
            likely = rows[np.argpartition(-bounds, 4 * n)[:4 * n]]
            least = max(least, np.sort(self.scores(likely, other, k))[-n])
            rows = self.within(rows, other, k, least)
        scores = self.scores(rows, other, k)
        order = np.lexsort((self.ids[rows], -scores))[:n]
        return rows[order], scores[order]


def _pairs_of_blocks(rows: DataFrame, anchors: DataFrame, block_rows: int, anchor_rows: int) -> DataFrame:
    """Deal every row to each block of anchors: ``own`` names the block of rows and ``other`` that of anchors."""
    blocks = max(1, -(-rows.count() // block_rows))
    others = max(1, -(-anchors.count() // anchor_rows))
    own, other = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(others))
    return (rows.select("*", F.lit(False).alias("is_anchor"), own.alias("own"),
                        F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other"))
            .union(anchors.select("*", F.lit(True), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), other)))


def _compare(pairs: DataFrame, width: int, search, schema: str) -> DataFrame:
    """Call ``search(rows, anchors, k, limits)`` for each anchor ``k`` of each pair of blocks."""
    def run(table: pa.Table) -> pa.Table:
        parts = [table.filter(pc.equal(table["is_anchor"], flag)) for flag in (False, True)]
        limits = parts[1]["limits"].to_pylist()
        rows, anchors = (Block(t["vec_id"].to_numpy(), t["label"].to_numpy(), t["vector"], width) for t in parts)
        found = [r for k in range(len(anchors.ids)) for r in search(rows, anchors, k, limits[k])]
        columns = list(zip(*found)) or [[]] * len(schema.split(","))
        return pa.table({c.split()[0]: pa.array(v, pa.int64()) for c, v in zip(schema.split(", "), columns)})

    ship_package(pairs.sparkSession)
    return pairs.groupBy("own", "other").applyInArrow(run, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, share: int = 80,
                   block_rows: int = 16_384, anchor_rows: int = 4_096) -> DataFrame:
    """For each anchor and positive, the rows of other labels that score nearly as high as the positive.

    Both tables have ``vec_id``, ``label`` and ``vector`` of whole numbers. A score is the inner product with the
    anchor; higher ones come first, of equal ones the smaller ``vec_id``. Positives are the first
    ``positives`` other rows of the anchor's label. Negatives are the first ``negatives`` rows of other labels
    whose score is at most the positive's and at least ``share`` percent of it.

    Anchors are compared with all rows, block by block; a task holds ``block_rows`` rows and
    ``anchor_rows`` anchors, whatever the labels. Means and deviations of vector segments bound the
    scores, so most rows drop out before they are scored. Shorter vectors count as filled up
    with zeros; scores must fit 64 bits. ``vec_id`` is unique in both tables; other columns take no part.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    spark = vectors.sparkSession
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(SEGMENTS) * max(1, -(-longest // max(SEGMENTS)))

    def first(df: DataFrame, group: list[str], score: str, number: str, n: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.col(score).desc(), number))
        return df.withColumn("rank", place).where(F.col("rank") <= n)

    def same_label(rows: Block, others: Block, k: int, limits) -> list[tuple]:
        own = np.flatnonzero((rows.labels == others.labels[k]) & (rows.ids != others.ids[k]))
        found, scores = rows.best(own, others, k, positives)
        return [(others.ids[k], rows.ids[r], s) for r, s in zip(found, scores)]

    def other_labels(rows: Block, others: Block, k: int, limits) -> list[tuple]:
        wanted = [p for p in limits if p["score"] >= 0]  # no score is both below a negative one and above a part of it
        if not wanted:
            return []
        low, high = share * min(p["score"] for p in wanted) / 100, max(p["score"] for p in wanted)
        kept = rows.within(np.flatnonzero(rows.labels != others.labels[k]), others, k, low, high)
        scores, found = rows.scores(kept, others, k), []
        order = np.lexsort((rows.ids[kept], -scores))
        for p in wanted:
            fit = order[(100 * scores[order] >= share * p["score"]) & (scores[order] <= p["score"])][:negatives]
            found += [(others.ids[k], p["id"], p["score"], rows.ids[kept[r]], scores[r]) for r in fit]
        return found

    limits = "array<struct<id:bigint,score:bigint>>"
    rows = vectors.select("vec_id", "label", "vector", F.lit(None).cast(limits).alias("limits"))
    blank = anchors.select("vec_id", "label", "vector", F.lit(None).cast(limits))
    near = _compare(_pairs_of_blocks(rows, blank, block_rows, anchor_rows), width, same_label, "anchor_id long, id long, score long")
    near = (first(near, ["anchor_id"], "score", "id", positives).groupBy("anchor_id")
            .agg(F.collect_list(F.struct("id", "score")).alias("limits")))
    near = materialize(near, spark, "positives")
    judged = anchors.join(near, anchors["vec_id"] == near["anchor_id"]).select("vec_id", "label", "vector", "limits")
    found = _compare(_pairs_of_blocks(rows, judged, block_rows, anchor_rows), width, other_labels,
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def vector_hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh has its label shifted, as a wrong one would be."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = materialize(whole_vectors(read_table(spark, tables, "embeddings").withColumn("label", label)), spark, "whole-vectors")
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
