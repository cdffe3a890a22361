"""Missing fetch windows, reading repair, odds and country findings against plain versions on rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.operators.arima import search_orders
from aerolith.operators.logistic import fit_logistic
from aerolith.plans import country_report, survey_model
from aerolith.plans.reading_repair import repair
from aerolith.sources import fetch_windows

SPAN = "id long, start long, end long"


def test_uncovered_time_against_single_seconds(spark, monkeypatch):
    monkeypatch.setattr(fetch_windows, "STRETCH", 16)
    rng = np.random.default_rng(3)

    def spans(n, most, length):
        return [(int(k), int(s), int(s + d)) for k, s, d in zip(rng.integers(0, most, n), rng.integers(-50, 300, n), rng.integers(1, length, n))]

    active, covered = spans(25, 9, 120) + [(20, 5, 9)], spans(120, 7, 12) + [(0, -60, 40), (30, 1, 5)]
    found = fetch_windows.uncovered(spark.createDataFrame(active + active[:3], SPAN), spark.createDataFrame(covered + covered[:9], SPAN), "id")
    expected = []
    for k in {a[0] for a in active}:
        on, off = ({t for i, s, e in rows if i == k for t in range(s, e)} for rows in (active, covered))
        left = sorted(on - off)
        starts, ends = ([t for t in left if t + d not in on - off] for d in (-1, 1))
        expected += [(k, s, e + 1) for s, e in zip(starts, ends)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 30
    filled = spark.createDataFrame(covered, SPAN).union(found)
    assert fetch_windows.uncovered(spark.createDataFrame(active, SPAN), filled, "id").count() == 0


def test_requests_for_missing_windows(spark, sf001):
    found = fetch_windows.missing_fetch_windows(spark, sf001)
    for r in found.limit(50).collect():
        times = [t.strftime("%Y-%m-%dT%H:%M:%SZ") for t in (r.datetime_from, r.datetime_to)]
        assert r.request_path == f"/v3/sensors/{r.sensor_id}/measurements?datetime_from={times[0]}&datetime_to={times[1]}&limit=100"
    assert found.where("datetime_from >= datetime_to").count() == 0


def test_readings_are_repaired_once(spark):
    catalog = spark.createDataFrame([(1, "\tpm25 µg/m³ ", " Here "), (2, "no2", "A"), (2, "no2 ppm", "B"), (3, " ", None)],
                                    "sensor_id long, sensor_name string, location_name string")
    at = [f"2020-01-01T0{h}:00:00Z" for h in range(6)]
    rows = [(1, None, " ", None, 1.0, "NaT", at[3]), (1, "X", "o3", "ppm", 1.0, at[0], at[1]), (1, "X", "o3", "ppm", 1.0, at[0], at[2]),
            (2, None, "", "", 1.0, None, at[3]), (3, None, None, None, None, at[1], at[0]), (9, "X", "o3", None, 1.0, "", "")]
    df = spark.createDataFrame(rows, "sensor_id long, location_name string, parameter_name string, parameter_units string, value double,"
                                     "period_datetimeFrom_utc string, period_datetimeTo_utc string")
    found = repair(df, catalog)
    assert sorted(map(repr, (tuple(r) for r in found.drop("problems", "value", "period_datetimeTo_utc").collect()))) == sorted(map(repr, [
        (1, "Here", "pm25", "µg/m³", at[2], 4, True), (1, "X", "o3", "ppm", at[0], 0, True), (1, "X", "o3", "ppm", at[0], 0, True),
        (2, None, "no2", "ppm", None, 2, False), (3, None, None, None, at[1], 0, False), (9, "X", "o3", None, "", 0, False)]))
    assert repair(found.select(*df.columns), catalog).where("n_repaired > 0").count() == 0


def test_odds_of_a_two_by_two_table(spark):
    """One yes-or-no term: the estimate is the log odds ratio of the table, its error the root of the summed inverse counts."""
    counts = {(0, 0): 40, (0, 1): 10, (1, 0): 15, (1, 1): 35}
    df = spark.createDataFrame([(float(x), 7.0, float(y)) for (x, y), n in counts.items() for _ in range(n)], "x double, same double, y double")
    found = fit_logistic(df.repartition(3), ["x", "same"], "y")
    assert set(found) == {"intercept", "x"}
    assert np.allclose(found["x"], (np.log(40 * 35 / (10 * 15)), np.sqrt(sum(1 / n for n in counts.values()))))
    assert np.allclose(found["intercept"], (np.log(10 / 40), np.sqrt(1 / 40 + 1 / 10)))


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0, 1.0), (2.0, 3.0, 1.0)], [(float(i), float(i % 3), float(i > 5)) for i in range(12)],
                                  [(float(i % 4), 2.0 * (i % 4), float(i % 3 == 0)) for i in range(24)],
                                  [(float(i % 2), float(i % 5), float(i % 2 or i % 3 == 0)) for i in range(60)]],
                         ids=["empty", "one answer", "separated", "dependent terms", "one certain answer"])
def test_no_odds_without_a_unique_maximum(spark, rows):
    assert fit_logistic(spark.createDataFrame(rows, "a double, b double, y double"), ["a", "b"], "y") is None


def test_depression_odds_ignore_order_and_repeats(spark, odd):
    answers = spark.read.parquet(f"{odd}/survey_responses.parquet")
    found, again = (survey_model.answer_odds(df).toPandas() for df in (answers, answers.union(answers).orderBy(F.desc("age"))))
    assert len(found) == 14 and found.term[0] == "intercept" and "gender=Female" in set(found.term)
    assert np.allclose(found.drop(columns="term").astype(float), again.drop(columns="term").astype(float), equal_nan=True)


def test_country_findings(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [("A", place, "PM25", float(20 + m % 5 + 9 * (place == "q")), start, 2020, month, "Moderate", 1)
            for place in "pq" for m, month in enumerate(["Jan", "Feb", "Mar"] * 8)]
    rows += [("A", "p", "", 1.0, start, 2020, "Jan", "Other", 1)] * 99 + [("B", "r", "PM25", 700.0, start, 2020, "Jan", "Hazardous", 2), ("B", "r", "NO2", 1.0, start, 2020, "Jan", "Other", 2)]
    clean = spark.createDataFrame(rows, "country string, location_name string, Pollutant string, value double, datetime_clean timestamp,"
                                        "Year int, Month string, AQI_Category string, sensor_id long")
    forecast = spark.createDataFrame([("A", 15.0000001), ("A", 15.1), ("A", 3.0)], "country string, Mean double")
    found = {r.country: r for r in country_report.findings(clean, forecast).collect()}
    a, b = found["A"], found["B"]
    assert (a.top_pollutant, a.worst_location, a.location_differs, a.month_differs, a.months_above) == ("PM25", "q", True, False, 1)
    assert tuple(b) == ("B", "NO2", 700.0, "Exceeds WHO Limit", None, None, None, None, None)


def test_a_site_with_one_year_changes_no_index(spark):
    rows = [("A", "p", y, float(v)) for y, v in zip([2015, 2016, 2017, 2019, 2020], [10, 12, 9, 8, 4])] + [("A", "q", 2016, 10.0), ("A", "q", 2017, 20.0)]
    df = spark.createDataFrame(rows, "country string, location_name string, Year int, mean double")
    found = {r.Year: r for r in country_report.same_site_index(df).collect()}
    assert {y: None if r.change is None else round(r.change, 9) for y, r in found.items()} == {2015: None, 2016: 0.2, 2017: round(29 / 22 - 1, 9), 2019: None, 2020: -0.5}
    assert np.allclose([found[y].pm25_index for y in (2015, 2016, 2017, 2019, 2020)], [100, 120, 120 * 29 / 22, 100, 50])
    more = country_report.same_site_index(df.union(spark.createDataFrame([("A", "z", 2017, 400.0)], df.schema)))
    assert {r.Year: (r.change, r.pm25_index) for r in more.collect()} == {y: (r.change, r.pm25_index) for y, r in found.items()}


def test_orders_beyond_two_are_found():
    """A series made to depend on the value four months back, and one on those one and two years back."""
    rng = np.random.default_rng(9)
    for lags, order in (({4: 0.8}, "p"), ({12: 0.3, 24: 0.6}, "P")):
        x = rng.normal(size=900)
        for t in range(24, len(x)):
            x[t] += sum(c * x[t - k] for k, c in lags.items())
        found = search_orders(x[100:], 12, True)
        assert found[order] >= max(lags) // (12 if order == "P" else 1)
        assert all(np.isclose(found["phi"][k], c, atol=0.12) for k, c in lags.items())
    assert search_orders(np.arange(4.0), 12, True) is None
