"""Random forests on binned features: Spark counts the rows of each cell, then grows the trees in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.operators.binning import bin_cells, bin_edges, bins_of
from aerolith.session import scratch_path, ship_package

NODE_SCHEMA = ("treeID int, nodeData struct<id: int, leftChild: int, rightChild: int, gain: double, "
               "impurityStats: array<double>, split: struct<featureIndex: int, cut: int>>")


class ForestModel(NamedTuple):
    """``path`` holds one row per tree node; ``edges`` the upper ends of each feature's bins."""

    features: tuple[str, ...]
    edges: list[np.ndarray]
    path: str


def best_cuts(node: np.ndarray, bins: np.ndarray, counts: np.ndarray, totals: np.ndarray, least: float) -> tuple:
    """The nodes that a cut of one feature improves, with the highest bin to its left and the gain.

    ``counts`` has the class counts of each row and ``totals`` those of each node. The gain is the
    decrease of the Gini impurity times the node's weight.
    """
    order = np.lexsort((bins, node))
    node, bins, counts = node[order], bins[order], counts[order]
    sums, starts = counts.cumsum(axis=0), np.flatnonzero(np.diff(node, prepend=-1))
    before = np.zeros_like(totals)
    before[node[starts]] = sums[starts] - counts[starts]
    at = np.flatnonzero((node[1:] == node[:-1]) & (bins[1:] != bins[:-1]))
    own = node[at]
    left, whole = sums[at] - before[own], totals[own]
    right = whole - left
    sizes = left.sum(axis=1), right.sum(axis=1)
    fits = (sizes[0] >= least) & (sizes[1] >= least)
    at, own, left, right, whole = at[fits], own[fits], left[fits], right[fits], whole[fits]
    gain = sum((x**2).sum(axis=1) / x.sum(axis=1) for x in (left, right)) - (whole**2).sum(axis=1) / whole.sum(axis=1)
    ranked = np.lexsort((at, -gain, own))
    first = ranked[np.flatnonzero(np.diff(own[ranked], prepend=-1))]
    first = first[gain[first] > 1e-9]
    return own[first], bins[at[first]], gain[first]


def grow_tree(bins: np.ndarray, counts: np.ndarray, least: float, depth: int, rng: np.random.Generator) -> dict:
    """Grow one tree level by level; each node draws one feature, and another where that can't part it."""
    features, totals = bins.shape[1], counts.sum(axis=0, keepdims=True)
    rows, at, levels, first = np.arange(len(bins)), np.zeros(len(bins), np.int64), [], 0
    for level in range(depth + 1):
        size = len(totals)
        feature, cut, gain = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size)
        growing = (totals.sum(axis=1) >= 2 * least) & ((totals > 0).sum(axis=1) > 1) & (level < depth)
        drawn = rng.permuted(np.tile(np.arange(features), (size, 1)), axis=1)
        for turn in range(features):
            for f in range(features):
                some = np.flatnonzero((growing & (feature < 0) & (drawn[:, turn] == f))[at])
                if len(some):
                    found, highest, gains = best_cuts(at[some], bins[rows[some], f], counts[rows[some]], totals, least)
                    feature[found], cut[found], gain[found] = f, highest, gains
        split = feature >= 0
        place = np.cumsum(split) - 1
        levels.append({"left": np.where(split, first + size + 2 * place, -1), "feature": feature, "cut": cut,
                       "gain": gain, "counts": totals})
        if not split.any():
            break
        stays = split[at]
        rows, at = rows[stays], at[stays]
        at = 2 * place[at] + (bins[rows, feature[at]] > cut[at])
        first, size = first + size, 2 * int(split.sum())
        totals = np.stack([np.bincount(at, counts[rows, k], size) for k in range(counts.shape[1])], axis=1)
    return {name: np.concatenate([x[name] for x in levels]) for name in levels[0]}


def _node_rows(number: int, tree: dict) -> pa.RecordBatch:
    size, inner = len(tree["left"]), tree["left"] >= 0
    weight = np.maximum(tree["counts"].sum(axis=1), 1e-300)
    split = pa.StructArray.from_arrays([pa.array(tree["feature"], pa.int32()), pa.array(tree["cut"], pa.int32())],
                                       ["featureIndex", "cut"])
    ends = np.arange(size + 1) * tree["counts"].shape[1]
    data = pa.StructArray.from_arrays(
        [pa.array(np.arange(size), pa.int32()), pa.array(tree["left"], pa.int32()),
         pa.array(np.where(inner, tree["left"] + 1, -1), pa.int32()), pa.array(tree["gain"] / weight),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tree["counts"].ravel())), split],
        ["id", "leftChild", "rightChild", "gain", "impurityStats", "split"])
    return pa.RecordBatch.from_arrays([pa.array(np.full(size, number), pa.int32()), data], ["treeID", "nodeData"])


def fit_forest(cells: DataFrame, features: Sequence[str], label: str, trees: int, seed: int, least_share: float,
               weight: str, most_bins: int, depth: int = 30) -> ForestModel:
    """Grow and save a forest on weighted cells whose ``label`` is a class from 0 on.

    Cells that share all bins are summed first, so what is sent to the tasks depends on the number of
    bins, not of rows. Each tree then draws its own bootstrap sample from these counts.
    """
    spark = cells.sparkSession
    ship_package(spark)
    edges = bin_edges(cells, features, most_bins)
    found = bin_cells(cells, features, edges, label, weight).toArrow()
    columns = np.stack([found[c].to_numpy() for c in found.column_names[:-1]], axis=1).astype(np.int64)
    rows, place = np.unique(columns[:, :-1], axis=0, return_inverse=True)
    counts = np.zeros((len(rows), int(columns[:, -1].max(initial=0)) + 1))
    counts[place.reshape(-1), columns[:, -1]] = found[weight].to_numpy()
    least, table = least_share * counts.sum(), spark.sparkContext.broadcast((rows.astype(np.int32), counts))

    def grow(batches):
        bins, seen = table.value
        for batch in batches:
            for number in batch["id"].to_pylist():
                rng = np.random.default_rng([seed, number])
                drawn = rng.poisson(seen).astype(np.float64)
                some = drawn.any(axis=1)
                yield _node_rows(number, grow_tree(bins[some], drawn[some], least, depth, rng))

    path = scratch_path(spark, "forest_model")
    parts = min(trees, 4 * spark.sparkContext.defaultParallelism)
    spark.range(0, trees, 1, parts).mapInArrow(grow, NODE_SCHEMA).write.mode("error").parquet(path)
    return ForestModel(tuple(features), edges, path)


def forest_class(model: ForestModel, df: DataFrame, out: str) -> DataFrame:
    """``df`` with the class that the trees' averaged probabilities make likeliest, ties to the lowest.

    Rows with the same bins are scored once.
    """
    spark, sizes = df.sparkSession, tuple(len(e) + 1 for e in model.edges)
    ship_package(spark)
    node = "nodeData."
    saved = (spark.read.parquet(model.path).orderBy("treeID", node + "id")
             .select("treeID", *(F.col(node + c).cast("int") for c in ("leftChild", "split.featureIndex", "split.cut")),
                     F.transform(node + "impurityStats", lambda x: x.cast("float")).alias("counts")).toArrow())
    tree, left, feature, cut = (saved[i].to_numpy() for i in range(4))
    counts = saved["counts"].combine_chunks().flatten().to_numpy().reshape(len(tree), -1)
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    roots = np.flatnonzero(np.diff(tree, prepend=-1))
    left = np.where(left >= 0, left + np.repeat(roots, np.diff(np.append(roots, len(tree)))), -1)
    forest = spark.sparkContext.broadcast((roots, left, feature, cut, shares))

    @F.pandas_udf("long")
    def cell(*columns: pd.Series) -> pd.Series:
        bins = bins_of(model.edges, [c.to_numpy(np.float64, na_value=np.nan) for c in columns])
        return pd.Series(np.ravel_multi_index(tuple(bins.T), sizes))

    @F.pandas_udf("int")
    def likeliest(cells: pd.Series) -> pd.Series:
        roots, left, feature, cut, shares = forest.value
        bins = np.stack(np.unravel_index(cells.to_numpy(), sizes), axis=1)
        total = np.zeros((len(bins), shares.shape[1]))
        for root in roots:
            at, moving = np.full(len(bins), root), np.arange(len(bins))
            while len(moving := moving[left[at[moving]] >= 0]):
                now = at[moving]
                at[moving] = left[now] + (bins[moving, feature[now]] > cut[now])
            total += shares[at]
        return pd.Series(total.argmax(axis=1).astype(np.int32))

    placed = df.withColumn("_cell", cell(*(F.col(f).cast("double") for f in model.features)))
    tasks = 4 * spark.sparkContext.defaultParallelism  # few bytes, but much work for each of them
    scored = placed.select("_cell").distinct().repartition(tasks, "_cell").withColumn(out, likeliest("_cell"))
    return placed.join(scored, "_cell").drop("_cell")
