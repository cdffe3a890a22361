"""Gradient-boosted trees for any number of classes, trained jointly under one softmax loss.

Each round grows one tree per class. Cells that share all bins are summed beforehand, so a few
features seldom leave more of them than one task can hold. Then each task grows the whole tree of
one class, in one job per round. With more cells, Spark sums the loss's first and second derivatives
by class, tree node, feature and bin in one job per tree level, and the best splits are picked from
these sums. The driver sees only trees or sums, whose size depends on classes, depth and bins, never on rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.operators.binning import bin_cells, bin_edges, bins_of
from aerolith.session import materialize, ship_package

NODE_SCHEMA = "round int, class int, node int, feature string, cut double, gain double, cover double"
_ROUNDS_PER_CHECKPOINT = 10


class Trees(NamedTuple):
    """One round's trees, one per class: arrays of (classes x nodes), the children of node i being 2i+1 and 2i+2.

    ``feature`` is -1 at leaves; bins up to ``cut`` go left. ``value`` is what a row that ends here adds.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    cover: np.ndarray

    @classmethod
    def empty(cls, classes: int, depth: int) -> Trees:
        shape = classes, 2 ** (depth + 1) - 1
        return cls(np.full(shape, -1), np.zeros(shape, np.int64), *(np.zeros(shape) for _ in range(3)))

    def node_of(self, bins: np.ndarray, k: int, at: np.ndarray | None = None) -> np.ndarray:
        """The node of class ``k``'s tree at which each row of bins ends, going on from the nodes ``at`` if given."""
        at, rows = np.zeros(len(bins), np.int64) if at is None else at, np.arange(len(bins))
        while True:
            feature = self.feature[k, at]
            inner = feature >= 0
            if not inner.any():
                return at
            right = bins[rows, feature] > self.cut[k, at]
            at = np.where(inner, 2 * at + 1 + right, at)

    def scores(self, bins: np.ndarray) -> np.ndarray:
        return np.stack([self.value[k, self.node_of(bins, k)] for k in range(len(self.value))], axis=1)


class BoostedModel(NamedTuple):
    """``edges`` holds the upper ends of each feature's bins; a null lies beyond the last."""

    features: tuple[str, ...]
    edges: list[np.ndarray]
    rounds: list[Trees]

    def bins(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        return bins_of(self.edges, columns)

    def classes(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """The likeliest class of each row, ties to the lowest."""
        distinct, place = np.unique(self.bins(columns), axis=0, return_inverse=True)
        return sum(t.scores(distinct) for t in self.rounds).argmax(axis=1)[place.reshape(-1)]


_BLOCK_SCHEMA = "class int, bins binary, counts binary, scores binary"


def _blocks(features: int, classes: int, copies: int):
    """Turn a partition of binned cells into a block: distinct bins, their weight by class, the classes' scores so far.

    There are ``copies`` rows with the same block, numbered in ``class``.
    """
    def run(batches):
        cells = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if cells:
            *bins, labels, weights = (cells[i].to_numpy() for i in range(features + 2))
            bins, place = np.unique(np.stack(bins, axis=1), axis=0, return_inverse=True)
            counts = np.zeros((len(bins), classes))
            np.add.at(counts, (place.reshape(-1), labels), weights)
            for k in range(copies):
                yield _as_row(k, (bins, counts, np.zeros_like(counts)))
    return run


def _as_row(k: int, arrays: Sequence[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
                                      ["class", "bins", "counts", "scores"])


def _read_rows(batches, features: int, classes: int):
    for batch in batches:
        for row in batch.to_pylist():
            yield (row["class"], np.frombuffer(row["bins"], np.int32).reshape(-1, features),
                   *(np.frombuffer(row[c]).reshape(-1, classes) for c in ("counts", "scores")))


def _add_scores(trees: Trees, features: int):
    def run(batches):
        for k, bins, counts, scores in _read_rows(batches, features, len(trees.value)):
            yield _as_row(k, (bins, counts, scores + trees.scores(bins)))
    return run


def _derivatives(counts: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The loss's first and second derivatives by the score of each class (rows x classes)."""
    weights = counts.sum(axis=1, keepdims=True)
    p = np.exp(scores - scores.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    return weights * p - counts, weights * 2 * p * (1 - p)


def _node_sums(at: np.ndarray, bins: np.ndarray, derivatives: Sequence[np.ndarray], nodes: int, sizes: np.ndarray) -> np.ndarray:
    """Each derivative summed by slot: node of a level, then the bins of all features in a row.

    Rows whose node ``at`` is negative ended in a leaf further up and take no part.
    """
    here, width = at >= 0, int(sizes.sum())
    slots = ((at[here] * width)[:, None] + (np.cumsum(sizes) - sizes) + bins[here]).ravel()
    return np.stack([np.bincount(slots, np.repeat(d[here], len(sizes)), nodes * width) for d in derivatives])


def _level_sums(trees: Trees, level: int, sizes: np.ndarray):
    """The sums of a whole level, the slots of all classes in a row."""
    def run(batches):
        classes, nodes = len(trees.value), 2**level
        total = np.zeros((2, classes, nodes * int(sizes.sum())))
        for _, bins, counts, scores in _read_rows(batches, len(sizes), classes):
            g, h = _derivatives(counts, scores)
            for k in range(classes):
                total[:, k] += _node_sums(trees.node_of(bins, k) - nodes + 1, bins, (g[:, k], h[:, k]), nodes, sizes)
        slope, curve = total.reshape(2, -1)
        used = np.flatnonzero(curve)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(slope[used]), pa.array(curve[used])],
                                         ["slot", "slope", "curve"])
    return run


def _grow_trees(classes: int, depth: int, sizes: np.ndarray, split: Callable):
    """Grow the whole tree of the class that a row names, on the block in that row."""
    def run(batches):
        for k, bins, counts, scores in _read_rows(batches, len(sizes), classes):
            tree, at = Trees.empty(1, depth), np.zeros(len(bins), np.int64)
            own = [d[:, k] for d in _derivatives(counts, scores)]
            for level in range(depth):
                if not split(tree, level, sizes, _node_sums(at - 2**level + 1, bins, own, 2**level, sizes)):
                    break
                at = tree.node_of(bins, 0, at)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *(pa.array([x[0].tolist()]) for x in tree)],
                                             ["class", *Trees._fields])
    return run


_TREE_SCHEMA = ("class int, feature array<long>, cut array<long>, value array<double>, gain array<double>, "
                "cover array<double>")


def _round_by_class(held: DataFrame, classes: int, depth: int, sizes: np.ndarray, split: Callable) -> Trees:
    """One round's trees, each grown in a task of its own."""
    grown = held.mapInArrow(_grow_trees(classes, depth, sizes, split), _TREE_SCHEMA).toArrow().sort_by("class")
    if not grown.num_rows:
        return Trees.empty(classes, depth)
    return Trees(*(np.array(grown[name].to_pylist()) for name in Trees._fields))


def _round_by_level(held: DataFrame, classes: int, depth: int, sizes: np.ndarray, split: Callable) -> Trees:
    """One round's trees, grown together level by level from sums over all blocks."""
    trees = Trees.empty(classes, depth)
    for level in range(depth):
        sums = (held.mapInArrow(_level_sums(trees, level, sizes), "slot long, slope double, curve double")
                .groupBy("slot").agg(F.sum("slope").alias("slope"), F.sum("curve").alias("curve")).toArrow())
        total = np.zeros((2, classes * 2**level * int(sizes.sum())))
        total[:, sums["slot"].to_numpy()] = sums["slope"].to_numpy(), sums["curve"].to_numpy()
        if not split(trees, level, sizes, total):
            break
    return trees


def _split(trees: Trees, level: int, sizes: np.ndarray, total: np.ndarray, rate: float, ridge: float,
           least_cover: float) -> bool:
    """Split this level's nodes where that lowers the loss most; returns whether any was split."""
    classes, nodes = len(trees.value), 2**level
    total = total.reshape(2, classes * nodes, int(sizes.sum()))
    whole = total[:, :, :sizes[0]].sum(axis=2)  # every row has one bin of the first feature

    def worth(g, h):
        return g**2 / (h + ridge)

    best, choice = np.full(classes * nodes, 1e-9), np.full((classes * nodes, 2), -1)
    sides, every = np.zeros((2, 2, classes * nodes)), np.arange(classes * nodes)
    for f, (begin, size) in enumerate(zip(np.cumsum(sizes) - sizes, sizes)):
        left = np.cumsum(total[:, :, begin:begin + size], axis=2)[:, :, :-1]
        if not left.shape[2]:
            continue
        right = whole[:, :, None] - left
        gain = worth(*left) + worth(*right) - worth(*whole)[:, None]
        gain[(left[1] < least_cover) | (right[1] < least_cover)] = -np.inf
        cut = gain.argmax(axis=1)
        better = gain[every, cut] > best
        best[better] = gain[every, cut][better]
        choice[better] = np.stack((np.full(len(cut), f), cut), axis=1)[better]
        sides[0][:, better], sides[1][:, better] = left[:, every, cut][:, better], right[:, every, cut][:, better]
    k, node = np.divmod(every, nodes)
    node = node + nodes - 1
    if level == 0:
        trees.value[k, node] = -rate * whole[0] / (whole[1] + ridge)
    split = choice[:, 0] >= 0
    k, node = k[split], node[split]
    trees.feature[k, node], trees.cut[k, node] = choice[split].T
    trees.gain[k, node], trees.cover[k, node] = best[split], whole[1][split]
    for side, (g, h) in enumerate(sides[:, :, split]):
        trees.value[k, 2 * node + 1 + side] = -rate * g / (h + ridge)
    return bool(split.any())


def train_boosted(cells: DataFrame, features: Sequence[str], label: str, classes: int, rounds: int = 100, depth: int = 6,
                  rate: float = 0.1, weight: str = "weight", ridge: float = 1.0, least_cover: float = 1.0,
                  most_bins: int = 1024, cells_per_partition: int = 500_000) -> BoostedModel:
    """Boost trees on weighted cells whose ``label`` is a class from 0 to ``classes`` - 1.

    Features are split as ordered numbers; nulls go right at every split. A feature with more than
    ``most_bins`` distinct values is split at quantiles of them, and cells that share all bins are summed
    before the first round, so rounds take no longer with more values. ``ridge`` shrinks leaf values and
    ``least_cover`` is the least sum of second derivatives on either side of a split. Rows without
    a label or weight are left out; without any rows, class 0 is predicted. Scores are cached between
    rounds and written every few rounds, so a lost executor costs little and plans stay short.
    """
    spark = cells.sparkSession
    ship_package(spark)
    cells = cells.select(*features, label, F.col(weight).cast("double").alias(weight)).dropna(subset=[label, weight])
    cells = materialize(cells, spark, "boosting-cells")
    model = BoostedModel(tuple(features), bin_edges(cells, features, most_bins), [])
    cells = materialize(bin_cells(cells, features, model.edges, label, weight), spark, "boosting-bins")
    parts = max(1, -(-cells.select(*cells.columns[:-2]).distinct().count() // cells_per_partition))
    sizes = np.array([len(e) + 1 for e in model.edges])
    grow = _round_by_class if parts == 1 else _round_by_level
    split = partial(_split, rate=rate, ridge=ridge, least_cover=least_cover)

    def spread(blocks: DataFrame) -> DataFrame:
        """One block, or one class, in each task."""
        return blocks.repartitionByRange(classes, "class") if parts == 1 else blocks.repartition(parts)

    held = (cells.repartition(parts, *cells.columns[:-2]).sortWithinPartitions(*cells.columns)
            .mapInArrow(_blocks(len(features), classes, classes if parts == 1 else 1), _BLOCK_SCHEMA))
    held = (spread(held) if parts == 1 else held).persist(StorageLevel.MEMORY_AND_DISK)
    cached = [held]
    for done in range(1, rounds + 1):
        trees = grow(held, classes, depth, sizes, split)
        model.rounds.append(trees)
        held = held.mapInArrow(_add_scores(trees, len(sizes)), _BLOCK_SCHEMA)
        if done % _ROUNDS_PER_CHECKPOINT == 0 and done < rounds:
            held = spread(materialize(held, spark, "boosting-scores"))
            while cached:
                cached.pop().unpersist()
        cached.append(held.persist(StorageLevel.MEMORY_AND_DISK))
    while cached:
        cached.pop().unpersist()
    return model


def boosted_class(model: BoostedModel) -> Column:
    """The class that the model predicts from its feature columns."""
    @F.pandas_udf("int")
    def predict(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.classes([c.to_numpy(np.float64, na_value=np.nan) for c in columns]).astype(np.int32))

    return predict(*(F.col(f).cast("double") for f in model.features))


def split_nodes(spark, model: BoostedModel) -> DataFrame:
    """One row per split of the model: where it is, its feature and highest left value, gain and cover."""
    rows = []
    for number, trees in enumerate(model.rounds):
        for k, node in np.argwhere(trees.feature >= 0).tolist():
            f, cut = trees.feature[k, node], trees.cut[k, node]
            rows.append((number, k, node, model.features[f], float(model.edges[f][cut]), float(trees.gain[k, node]),
                         float(trees.cover[k, node])))
    return spark.createDataFrame(rows, NODE_SCHEMA)
