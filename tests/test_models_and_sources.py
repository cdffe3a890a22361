"""Classifiers on planted signals, forecasts on planted series, response parsing, CSV and streaming."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.operators.arima import auto_arima, forecast_series, grouped_forecast
from aerolith.operators.boosting import boosted_class, split_nodes, train_boosted
from aerolith.operators.classify import predict_class, train_forest, weighted_cells
from aerolith.plans.readings import clean_readings
from aerolith.sources.csv_io import read_csv, write_csv


def _planted(spark, n=3000, seed=0):
    rng = np.random.default_rng(seed)
    loc = rng.integers(1, 9, n)
    month = rng.integers(1, 13, n)
    year = rng.integers(2015, 2020, n)
    label = np.where(rng.random(n) < 0.8, (loc + (month > 6)) % 3, rng.integers(0, 3, n))
    return spark.createDataFrame([(int(a), int(b), int(c), int(d)) for a, b, c, d in zip(loc, month, year, label)],
                                 "loc long, month long, year long, label int")


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_classifiers_beat_the_majority_class(spark, kind):
    train, test = _planted(spark, seed=1), _planted(spark, 1000, seed=2)
    feats = ["loc", "month", "year"]
    cells = weighted_cells(train, feats, "label")
    if kind == "forest":
        scored = predict_class(train_forest(cells, feats, "label", trees=50), test)
    else:
        scored = test.withColumn("predicted", boosted_class(train_boosted(cells, feats, "label", 3, rounds=10, depth=4)))
    acc = scored.select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    majority = max(Counter(r.label for r in test.collect()).values()) / 1000
    assert acc > majority + 0.2


def test_one_boosting_round_matches_a_search_over_all_cuts(spark):
    """The first split of each class lowers the softmax loss most, and leaves hold one Newton step."""
    rows = [(1, 1, 0, 30.0), (2, 1, 0, 10.0), (2, 2, 1, 40.0), (3, 1, 1, 5.0), (3, 2, 2, 25.0), (4, 2, 2, 15.0),
            (None, 2, 1, 8.0), (4, 1, None, 99.0)]
    cells = spark.createDataFrame(rows, "x long, y long, label int, weight double")
    model = train_boosted(cells, ["x", "y"], "label", 3, rounds=1, depth=1)
    found = {r["class"]: r for r in split_nodes(spark, model).collect()}
    used = [r for r in rows if r[2] is not None]
    for k in range(3):
        def sums(part):
            return sum(w * (1 / 3 - (c == k)) for *_, c, w in part), sum(w * 4 / 9 for *_, w in part)

        def worth(part):
            g, h = sums(part)
            return g * g / (h + 1)

        best = max((worth(left) + worth(right) - worth(used), f, cut, left, right)
                   for i, f in enumerate("xy") for cut in (1, 2, 3, 4)
                   for left in [[r for r in used if r[i] is not None and r[i] <= cut]]
                   for right in [[r for r in used if r not in left]] if left and right)
        assert (found[k]["feature"], found[k]["cut"]) == best[1:3]
        assert found[k]["gain"] == pytest.approx(best[0]) and found[k]["cover"] == pytest.approx(sums(used)[1])
        for node, side in ((1, best[3]), (2, best[4])):
            g, h = sums(side)
            assert model.rounds[0].value[k, node] == pytest.approx(-0.1 * g / (h + 1))


def test_boosting_runs_one_job_per_round_and_agrees_with_sums_by_level(spark):
    """Trees grown whole in one task are those grown together from sums over many tasks."""
    cells, feats = weighted_cells(_planted(spark, seed=4), ["loc", "month", "year"], "label"), ["loc", "month", "year"]
    spark.sparkContext.setJobGroup("boosting", "boosting")
    whole = train_boosted(cells, feats, "label", 3, rounds=9, depth=6)
    spark.sparkContext.setJobGroup("other", "other")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")) < 9 * 6
    parts = train_boosted(cells, feats, "label", 3, rounds=2, depth=6, cells_per_partition=100)
    for a, b in zip(whole.rounds, parts.rounds):
        assert (a.feature == b.feature).all() and (a.cut == b.cut).all() and np.allclose(a.value, b.value)


def test_boosting_without_rows_or_signal(spark):
    cells = spark.createDataFrame([(1, 2, 5.0)], "x long, label int, weight double")
    for some, expected in ((cells, 2), (cells.where("false"), 0)):
        model = train_boosted(some, ["x"], "label", 3, rounds=2, depth=2)
        assert split_nodes(spark, model).count() == 0
        assert cells.select(boosted_class(model)).first()[0] == expected


def test_arima_constant_and_planted_ar1():
    _, mean, sd = forecast_series(np.full(40, 12.5), 24)
    assert np.allclose(mean, 12.5, atol=1e-6) and np.all(sd == 0)
    rng = np.random.default_rng(11)
    y = np.zeros(400)
    for t in range(1, 400):
        y[t] = 0.6 * y[t - 1] + rng.normal()
    model = auto_arima(y + 50, m=12)
    assert model["d"] == 0 and model["phi"].get(1, 0.0) == pytest.approx(0.6, abs=0.12)


def test_grouped_forecast_laws(spark):
    rng = np.random.default_rng(4)
    rows = []
    for key, series in [("flat", np.full(30, 7.0)), ("seasonal", 20 + 5 * np.sin(np.arange(60) / 12 * 2 * np.pi)
                                                                + rng.normal(0, 0.5, 60)),
                        ("short", np.arange(10.0))]:
        for i, v in enumerate(series):
            if key == "seasonal" and i in (20, 21):
                continue  # a gap that interpolation fills
            rows.append((key, np.datetime64("2018-01-01", "M").astype("datetime64[D]").astype(object)
                         .replace(year=2018 + (i // 12), month=1 + i % 12), float(v)))
    df = spark.createDataFrame(rows, "k string, month date, v double")
    out = grouped_forecast(df, ["k"], "month", "v", h=24).collect()
    keys = Counter(r.k for r in out)
    assert keys == {"flat": 24, "seasonal": 24}
    for r in out:
        assert r.Lo95 <= r.Lo80 <= r.Mean <= r.Hi80 <= r.Hi95
        assert all(np.isfinite([r.Mean, r.Lo95, r.Hi95]))
    assert all(abs(r.Mean - 7.0) < 1e-6 for r in out if r.k == "flat")


def test_csv_round_trip_rules(spark):
    # Made-up answers with padding, the NA token, an empty string, a quote and a comma.
    rows = [(" Male ", 1.5, "a,b"), ("NA", None, 'say "hi"'), ("", 2.0, None), ("Female", float("1e-7"), " NA ")]
    df = spark.createDataFrame(rows, "g string, x double, t string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    write_csv(df, path)
    back = sorted(read_csv(spark, path, df.schema).collect(), key=lambda r: (r.x is None, r.x or 0))
    assert [tuple(r) for r in back] == [("Female", 1e-7, None), ("Male", 1.5, "a,b"), (None, 2.0, None),
                                        (None, None, 'say "hi"')]


def test_keyed_merges_are_incremental_and_idempotent(spark):
    import datetime as dt

    from aerolith.plans.upserts import merge_latest, read_keyed
    schema = "sensor_id bigint, Pollutant string, datetime_clean timestamp, value double, fetched_at timestamp_ntz"
    t1, t2 = dt.datetime(2019, 5, 1, 3), dt.datetime(2021, 7, 1, 4)
    first = [(1, "PM25", t1, 10.0, dt.datetime(2019, 5, 2)), (1, "PM25", t2, 20.0, dt.datetime(2021, 7, 2)),
             (2, "NO2", t1, 1.0, dt.datetime(2019, 5, 2))]
    second = [(1, "PM25", t2, 25.0, dt.datetime(2021, 8, 1)), (1, "PM25", t2, 30.0, dt.datetime(2021, 8, 1)),
              (1, "PM25", t2, 5.0, dt.datetime(2021, 7, 3)), (3, "O3", t2, 2.0, dt.datetime(2021, 7, 5))]
    table = os.path.join(tempfile.mkdtemp(prefix="keyed-test-"), "t")
    merge_latest(spark, table, spark.createDataFrame(first, schema), "b1")
    merge_latest(spark, table, spark.createDataFrame(second, schema), "b2")
    again = merge_latest(spark, table, spark.createDataFrame(second, schema), "b2")
    got = {(r.sensor_id, r.Pollutant, r.datetime_clean): (r.value, r.versions) for r in again.collect()}
    assert got == {(1, "PM25", t1): (10.0, 1), (1, "PM25", t2): (30.0, 4), (2, "NO2", t1): (1.0, 1),
                   (3, "O3", t2): (2.0, 1)}
    assert read_keyed(spark, table).count() == 4
    # The second batch touched only 2021, so 2019 still lives in the first version.
    assert [d for d in os.listdir(os.path.join(table, "v=1")) if d.startswith("_part=")] == ["_part=2021"]
