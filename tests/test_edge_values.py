"""Values at the edges: constant groups, clustered times, malformed bodies, units of measure."""

import math

import numpy as np
import pytest

from aerolith.operators.aggregates import missing_audit
from aerolith.operators.arima import auto_arima, grouped_fit, grouped_forecast
from aerolith.operators.classify import level_bins


def orders(model):
    return [model[k] for k in ("p", "d", "q", "P", "D", "Q")]


def test_arima_orders_do_not_depend_on_the_unit():
    noise = np.random.default_rng(3).normal(size=(12, 72))
    models = [auto_arima(y) for y in noise]
    assert [orders(m) for m in models] == [orders(auto_arima(1000 * y)) for y in noise]
    assert sum(m["P"] + m["Q"] > 0 for m in models) <= 6


def test_arima_needs_observed_months_and_its_fit_can_be_written(spark, tmp_path):
    rows = [("a", f"20{y}-01-01", 1.0 + y) for y in (15, 18)] + [
        ("b", f"20{15 + i // 12}-{i % 12 + 1:02d}-01", float(i % 5)) for i in range(30)]
    monthly = spark.createDataFrame(rows, "place string, month string, pm double").selectExpr(
        "place", "cast(month AS date) AS month", "pm")
    found = grouped_forecast(monthly, ["place"], "month", "pm").collect()
    assert {r.place for r in found} == {"b"} and len(found) == 24
    grouped_fit(monthly, ["place"], "month", "pm").write.parquet(str(tmp_path / "fit"))
    assert spark.read.parquet(str(tmp_path / "fit")).count() == 2


def test_white_space_of_any_kind_is_blank(spark):
    df = spark.createDataFrame([("\t",), (" ",), ("x",), (None,)], "name string")
    assert missing_audit(df).first().BlankString_Count == 3


def test_every_level_gets_a_bin(spark):
    assert level_bins(spark.range(150).selectExpr("double(id) AS a", "1.0 AS b"), ["a", "b"]) > 150
