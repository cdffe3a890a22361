"""Forests and boosting on features with very many levels; best cuts against a search over all."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.operators.binning import bin_cells, bin_edges
from aerolith.operators.classify import predict_class, split_importance, train_forest
from aerolith.operators.forest import best_cuts


def test_best_cut_matches_a_search_over_all_cuts():
    rng = np.random.default_rng(3)
    node, bins = rng.integers(0, 4, 200), rng.integers(0, 9, 200)
    counts = rng.integers(1, 5, (200, 3)).astype(float)
    totals = np.stack([counts[node == k].sum(axis=0) for k in range(4)])

    def impurity(x):
        return x.sum() - (x**2).sum() / x.sum()

    found, cuts, gains = best_cuts(node, bins, counts, totals, 20)
    assert found.tolist() == [0, 1, 2, 3]
    for k, cut, gain in zip(found, cuts, gains):
        sides = [[counts[(node == k) & ((bins <= c) == left)].sum(axis=0) for left in (True, False)] for c in range(8)]
        best = [impurity(totals[k]) - impurity(a) - impurity(b) if min(a.sum(), b.sum()) >= 20 else -1 for a, b in sides]
        assert cut == int(np.argmax(best)) and gain == pytest.approx(max(best))


def test_training_cells_do_not_grow_with_levels(spark):
    cells = spark.range(20000).selectExpr("id AS place", "id % 3 AS month", "int(id % 2) AS label", "2.0 AS weight")
    binned = bin_cells(cells, ["place", "month"], bin_edges(cells, ["place", "month"], 50), "label", "weight")
    assert binned.count() <= 50 * 3 * 2
    assert binned.agg(F.sum("weight")).first()[0] == 40000


def test_forest_with_thousands_of_levels(spark):
    """Places above 6000 are of class 1; the month says nothing."""
    cells = spark.range(9000).selectExpr("id AS place", "id % 7 AS month", "int(id > 6000) AS label", "3.0 AS weight")
    model = train_forest(cells, ["place", "month"], "label", trees=20)
    scored = predict_class(model, cells)
    assert scored.count() == 9000 and scored.where("predicted != label").count() < 90
    share = {r.feature: r.gain_total for r in
             split_importance(spark.read.parquet(model.path), ["place", "month"], regression_trees=False).collect()}
    assert share["place"] > 5 * share.get("month", 0.0)


def test_bin_edges_of_more_features_take_no_more_jobs(spark):
    cells = spark.range(900).selectExpr("id % 70 AS a", "CAST(NULL AS int) AS b", "IF(id % 2 = 0, id / 3, NULL) AS c")
    jobs, context = [], spark.sparkContext
    for features in (["a"], ["a", "b", "c"]):
        context.setJobGroup(f"edges-{len(features)}", "")
        edges = bin_edges(cells, features, 500)
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"edges-{len(features)}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert [len(e) for e in edges] == [70, 0, 450] and jobs[0] == jobs[1] > 0
