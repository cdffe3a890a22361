"""Tree-ensemble classification on a few categorical features, trained on weighted cells.

With a handful of categorical features, rows that agree on all features and the label are
interchangeable for tree learning. Training rows are therefore first counted per
(features, label) cell with a Spark aggregation and the forest is trained on the cells with the count as instance weight. The training set is then bounded by the
number of distinct feature combinations, not by the number of readings. Scoring runs on the
held-out rows themselves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.operators.forest import ForestModel, fit_forest, forest_class


def weighted_cells(df: DataFrame, features: Sequence[str], label: str, weight: str = "weight") -> DataFrame:
    """Rows counted per (features, label) cell; the count becomes the instance weight."""
    return df.groupBy(*features, label).agg(F.count(F.lit(1)).cast("double").alias(weight))


def level_bins(cells: DataFrame, features: Sequence[str]) -> int:
    """A bin for every level of the feature with the most, so that a split can part any two levels."""
    counts = cells.agg(*(F.count_distinct(f).alias(f"n{i}") for i, f in enumerate(features))).first()
    return max(2, *counts) + 1


def train_forest(cells: DataFrame, features: Sequence[str], label: str, trees: int = 500, seed: int = 42,
                 least_share: float = 0.0005, weight: str = "weight") -> ForestModel:
    """A probability forest over numeric-coded features (codes are split on as ordered numbers).

    One feature is tried per split (the floor of the square root of three features), and
    each tree's class probabilities are averaged by the model. Trees grow until a leaf would
    hold less than ``least_share`` of all rows, or to depth 30. Every level of a feature has its own
    bin up to ``1 / least_share`` of them; finer ones would hold less than a leaf on average.
    """
    most = min(level_bins(cells, features), math.ceil(1 / least_share))
    return fit_forest(cells, features, label, trees, seed, least_share, weight, most)


def predict_class(model: ForestModel, df: DataFrame, out: str = "predicted") -> DataFrame:
    """Score rows; the predicted class index is the likeliest, ties to the lowest index."""
    return forest_class(model, df, out)


def split_importance(nodes: DataFrame, feature_names: Sequence[str], regression_trees: bool) -> DataFrame:
    """Per feature used in a split: total gain x weighted count, total weighted count and split count.

    The weighted count at a node is the first impurity statistic of a regression tree and the
    sum of the class counts of a classification tree.
    """
    stats = F.col("nodeData.impurityStats")
    wcount = F.element_at(stats, 1) if regression_trees else F.aggregate(stats, F.lit(0.0), lambda a, x: a + x)
    internal = nodes.where(F.col("nodeData.leftChild") != -1).select(
        F.col("nodeData.split.featureIndex").alias("fi"), F.col("nodeData.gain").alias("gain"),
        wcount.alias("wcount"))
    names = F.element_at(F.array(*[F.lit(n) for n in feature_names]), F.col("fi") + 1)
    return internal.groupBy(names.alias("feature")).agg(
        F.sum(F.col("gain") * F.col("wcount")).alias("gain_total"),
        F.sum("wcount").alias("cover_total"),
        F.count(F.lit(1)).alias("splits"))


def accuracy(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = (), digits: int = 4) -> DataFrame:
    """Share of rows whose prediction equals the actual label, per ``by`` group, rounded half to even."""
    hit = (F.col(actual) == F.col(predicted)).cast("double")
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_test"), F.bround(F.avg(hit), digits).alias("accuracy"))


def confusion_matrix(df: DataFrame, actual: str, predicted: str, labels: Sequence) -> DataFrame:
    """Counts for every (predicted, actual) pair of ``labels``, zero cells included."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(predicted).alias("predicted"), F.col(actual).alias("actual")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(p, a) for p in labels for a in labels],
                                 counts.select("predicted", "actual").schema)
    return grid.join(counts, ["predicted", "actual"], "left").select(
        "predicted", "actual", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
