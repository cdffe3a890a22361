"""Keyed merges that are cut short, prepared tables as written, repeats, positions and retries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolith.operators.prepare import PrepareSpec, prepare_table
from aerolith.operators.relational import repeat_rows
from aerolith.operators.windows import with_ordered_index
from aerolith.plans import upserts
from aerolith.session import scratch_path

READINGS = "sensor_id long, Pollutant string, datetime_clean timestamp, value double, fetched_at timestamp"


def _reading(sensor, year, value, fetched):
    return sensor, "PM25", dt.datetime(year, 5, 1), value, dt.datetime(2024, 1, fetched)


def test_merge_cut_short_leaves_no_trace(spark, monkeypatch):
    table = scratch_path(spark, "cut_short")
    upserts.merge_latest(spark, table, spark.createDataFrame([_reading(1, 2020, 1.0, 1)], READINGS), "day/1")
    second = spark.createDataFrame([_reading(1, 2020, 2.0, 2), _reading(2, 2021, 3.0, 2)], READINGS)

    def fail(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(upserts, "_commit", fail)
        with pytest.raises(RuntimeError):
            upserts.merge_latest(spark, table, second, "day/2")
    assert [(r.value, r.versions) for r in upserts.read_keyed(spark, table).collect()] == [(1.0, 1)]
    for _ in range(2):
        merged = upserts.merge_latest(spark, table, second, "day/2")
        assert sorted((r.sensor_id, r.value, r.versions) for r in merged.collect()) == [(1, 2.0, 2), (2, 3.0, 1)]


def test_merge_of_an_empty_batch_gives_an_empty_table(spark):
    empty = spark.createDataFrame([], READINGS)
    merged = upserts.merge_latest(spark, scratch_path(spark, "empty_merge"), empty, "none")
    assert merged.columns == [*upserts.UPSERT_KEY, "value", "fetched_at", "versions"] and merged.count() == 0


def test_prepared_table_is_written_whole(spark):
    rows = [("a", 1.0, 10.0), ("a", 1.0, 10.0), (None, 2.0, None), ("b", 3.0, 30.0), ("a", 4.0, 20.0), ("a", 100.0, 90.0)]
    df = spark.createDataFrame(rows, "kind string, sold double, score double")
    spec = PrepareSpec(median_cols=["score"], mode_cols=["kind"], flag_name="high", flag_source="sold", iqr_col="sold",
                       scale_col="score", scale_out="score_norm")
    written = spark.read.parquet(*prepare_table(df, spec, spark, "whole").inputFiles())
    # Medians: score 20, sold 2.5; the sale of 100 lies outside the fences; scores then run from 10 to 30.
    assert sorted(map(tuple, written.collect())) == [
        ("a", 1.0, 10.0, 0, 0.0), ("a", 2.0, 20.0, 0, 0.5), ("a", 4.0, 20.0, 1, 0.5), ("b", 3.0, 30.0, 1, 1.0)]


def test_repeats_come_in_runs(spark):
    df = spark.createDataFrame([("a", 7), ("b", 0), ("c", None), ("d", 3)], "k string, n long")
    got = sorted((r.k, r.copy) for r in repeat_rows(df, "n", chunk=3).collect())
    assert got == [("a", i) for i in range(1, 8)] + [("d", i) for i in range(1, 4)]


def test_positions_in_an_order_numbered_by_slices(spark):
    rows = [(s, t) for s in (2, 1, None) for t in (14, 3, 25, None, 8)]
    df = spark.createDataFrame(rows, "s long, t long").repartition(4)
    numbered = with_ordered_index(df, "k", "s", ["t"], slices=[F.floor(F.col("t") / 10)])
    expected = sorted(rows, key=lambda r: tuple((x is not None, x or 0) for x in r))
    assert [tuple(r) for r in numbered.orderBy("k").select("s", "t").collect()] == expected
