"""Response loads, positions, survey repair, the depression model and the backtest on small rows made up for the tests."""

import datetime as dt
import itertools
import json
import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from aerolith.operators.arima import backtest_series
from aerolith.operators.positions import rows_at_positions
from aerolith.plans import loads, survey_model
from aerolith.plans.daily_air import episodes, matched_correlation
from aerolith.plans.reconciliation import reconcile
from aerolith.plans.survey_quality import ALLOWED_ANSWERS, NUMBER_RANGES, repair_answers
from aerolith.plans.upserts import merge_latest, read_keyed

HOUR = dt.datetime(2024, 5, 1)


def test_positions_over_a_compound_key_with_a_very_common_value(spark):
    rows = [(1, "a", 2)] * 3000 + [(i % 7, "ba"[i % 2], i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "x int, y string, z int").repartition(5)
    ordered = sorted(rows)
    found = {r.pos: (r.x, r.y, r.z) for r in rows_at_positions(df, ["x", "y", "z"], [1, 3, 3499, 3500, 3501], every=250).collect()}
    assert found == {p: ordered[p - 1] for p in [1, 3, 3499, 3500, *range(250, 3501, 250)]}
    assert rows_at_positions(df, ["x", "y", "z"], [3501]).count() == 0
    assert rows_at_positions(df.limit(0), ["x", "y", "z"], [1], every=2).count() == 0


def body(*results):
    return json.dumps({"results": [{"value": v, "parameter": {"name": name}, "period": {"datetimeFrom": {"utc": start}}}
                                   for v, name, start in results]})


@pytest.fixture
def responses(spark):
    """Invented responses: repeats, a later value, two values at one time, results without a use, and failures."""
    at = [HOUR + dt.timedelta(hours=h) for h in range(4)]
    rows = [(1, 5, "/a", at[1], 200, body((3.0, "pm25", "2024-01-01T00:00:00Z"), (None, "pm25", "2024-01-01T01:00:00Z"))),
            (2, 5, "/a", at[1], 200, body((4.0, " PM25", "2024-01-01T00:00:00Z"), (1.0, "no2", "not available"))),
            (3, 5, "/b", at[0], 200, body((9.0, "pm25", "2024-01-01T00:00:00Z"), (8.0, "pm25", "2023-12-31T23:00:00Z"))),
            (4, 99, "/c", at[3], 200, body((7.0, "pm25", "2024-01-01T00:00:00Z"))), (5, 5, "/d", at[2], 500, None),
            (6, 5, "/e", at[2], 200, body((2.0, "pm25", "2022-01-01T00:00:00Z")))]
    return spark.createDataFrame(rows, "response_id long, sensor_id long, request_path string, requested_at timestamp_ntz, http_status int, body string")


@pytest.fixture
def places(spark):
    return (spark.createDataFrame([(1, "Site", 1, [(5, "pm25 µg/m³")], ("", ""), ("", ""))],
                                  "location_id long, name string, country_id int, sensors array<struct<id:long,name:string>>,"
                                  "datetime_first struct<utc:string,local:string>, datetime_last struct<utc:string,local:string>"),
            spark.createDataFrame([(1, "Land")], "country_id int, country_name string"))


def before_load(spark, table):
    old = spark.createDataFrame([(5, "PM25", "2023-12-31T23:00:00Z", 6.0, HOUR + dt.timedelta(days=1)), (5, "PM25", "2022-01-01T00:00:00Z", 5.0, HOUR),
                                 (8, "PM25", "2022-01-01T00:00:00Z", 5.0, HOUR)],
                                "sensor_id long, Pollutant string, at string, value double, fetched_at timestamp_ntz")
    merge_latest(spark, table, old.withColumn("datetime_clean", F.to_timestamp("at")).drop("at"), "first")


def test_load_records_what_it_did(spark, responses, places, tmp_path):
    table, report = str(tmp_path / "t"), str(tmp_path / "report")
    before_load(spark, table)
    found = loads.load_responses(spark, table, responses, *places, "one", report)
    rows = {str(r.datetime_clean)[:13]: (r.value, r.n_candidates, r.action) for r in found.collect()}
    assert rows == {"2024-01-01 00": (4.0, 3, "inserted"), "2023-12-31 23": (6.0, 1, "kept"), "2022-01-01 00": (2.0, 1, "replaced")}
    reasons = {r.reason for r in spark.read.parquet(f"{report}/rejected_results").collect()}
    assert reasons == {"no value", "unusable period start", "unknown place"}
    assert [r.response_id for r in spark.read.parquet(f"{report}/failed_responses").collect()] == [5]
    after = sorted(map(tuple, read_keyed(spark, table).collect()))
    again = loads.load_responses(spark, table, responses, *places, "one", str(tmp_path / "unused"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found.collect()))
    loads.load_responses(spark, table, responses, *places, "under another name", str(tmp_path / "other"))
    assert sorted(map(tuple, read_keyed(spark, table).collect())) == after


def test_order_and_portions_of_a_load_do_not_matter(spark, responses, places, tmp_path):
    states = []
    for k, portions in enumerate(([[1, 2, 3, 4, 5, 6]], [[6, 3], [2, 4, 5], [1]], [[1, 2], [2, 3, 6], [4]])):
        table = str(tmp_path / str(k))
        before_load(spark, table)
        for i, ids in enumerate(portions):
            loads.load_responses(spark, table, responses.where(F.col("response_id").isin(ids)), *places, f"{i}", f"{table}-report-{i}")
        states.append(sorted(map(tuple, read_keyed(spark, table).collect())))
    assert states[0] == states[1] == states[2] and len(states[0]) == 4


def test_survey_repair(spark, odd):
    """Against a repair in plain Python, with made-up misspellings added."""
    df = spark.read.parquet(f"{odd}/survey_responses.parquet")
    made_up = [(" FEMALEE ", 18.0, 0.5, float("nan"), "less than  5 hours", "helthy", "nO", 12.0, 5.5, "", "Yesss"), (*[None] * 11,)]
    df = df.union(spark.createDataFrame(made_up, df.schema))

    def plain(text):
        return re.sub(r"([^\W\d_])\1+", r"\1", text.strip().lower())

    expected = []
    for row in df.collect():
        new, repaired, rejected = [], 0, 0
        for column, x in row.asDict().items():
            if column in ALLOWED_ANSWERS:
                forms = {plain(a): a for a in ALLOWED_ANSWERS[column]} | ({"m": "Male", "f": "Female"} if column == "gender" else {})
                y = None if x is None else forms.get(plain(x))
                repaired += y is not None and y != x
            else:
                x = None if x is None or x != x else x
                low, high = NUMBER_RANGES[column]
                y = x if x is not None and low <= x <= high else None
            rejected += x is not None and y is None
            new.append(y)
        expected.append((*new, repaired, rejected))
    columns = [*df.columns, "n_repaired", "n_rejected"]
    found = repair_answers(df)
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in found.select(*columns).collect())
    assert sum(r[-1] for r in expected) == found.select(F.explode("rejected")).count() > 0
    again = repair_answers(found.select(*df.columns))
    assert again.where("n_repaired + n_rejected > 0").count() == 0


def test_depression_model_scores_answers_it_never_saw(spark, tmp_path):
    rows = [(i, int(i % 4 < 2), ["Yes", "No"][i % 4 < 2], ["Good", "Bad"][i % 4 < 2] if i % 9 else "Fair", float(i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "row_id long, Depression_Flag int, Depression string, Mood string, Age double")
    model = survey_model.answer_pipeline(df, "Depression_Flag", ("row_id", "Depression")).fit(df)
    model.write().save(str(tmp_path / "m"))
    new = df.union(spark.createDataFrame([(900, 1, "Yes", "Unheard of", None), (901, 0, "No", None, float("nan"))], df.schema))
    found = {r.row_id: r for r in survey_model.score_students(PipelineModel.load(str(tmp_path / "m")), new).collect()}
    assert found == {r.row_id: r for r in survey_model.score_students(model, new).collect()}
    assert all(0 <= r.probability <= 1 and r.predicted == int(r.probability > 0.5) for r in found.values()) and len(found) == 202
    assert np.mean([r.predicted == r.actual for r in found.values()]) > 0.9


def test_depression_classifier_beats_the_commonest_answer(spark, sf01):
    found = survey_model.depression_classifier(spark, sf01).toPandas()
    share = found.actual.value_counts(normalize=True).max()
    assert len(found) >= 200 and (found.predicted == found.actual).mean() >= share + 0.1


def test_hidden_months_do_not_reach_the_forecast():
    months, rng = np.delete(np.arange(100, 180), [5, 40, 41, 70]), np.random.default_rng(2)
    values = 20 + 8 * np.sin(months * np.pi / 6) + rng.normal(size=len(months))
    found = backtest_series(months, values, 24, 12, 24)
    assert found["n_train"] == 53 and found["n_test"] == 23 and found["mae"] < 3
    shifted = backtest_series(months, values + np.where(months > 155, 1000.0, 0.0), 24, 12, 24)
    assert np.isclose(shifted["naive_mae"], 1000, atol=10) and np.isclose(shifted["mae"], 1000, atol=10)
    past = dict(zip(range(100, 156), np.interp(range(100, 156), months, values)))
    naive = [abs(v - past[max(p for p in past if (m - p) % 12 == 0)]) for m, v in zip(months, values) if m > 155]
    assert np.isclose(found["naive_mae"], np.mean(naive))
    assert backtest_series(months[:45], values[:45], 24, 12, 24) is None


def test_episodes_never_touch(spark):
    rng = np.random.default_rng(4)
    rows = [(p, dt.date(2020, 1, 1) + dt.timedelta(days=d), float(v)) for p in "ab" for d, v in enumerate(rng.integers(10, 22, 900)) if v % 7]
    found = episodes(spark.createDataFrame(rows, "place string, day date, mean double"), "place", 15.0).collect()
    means = {(p, d): m for p, d, m in rows}
    for r in found:
        days = [r.start_date + dt.timedelta(days=k) for k in range(r.days)]
        own = [means[r.place, d] for d in days]
        assert days[-1] == r.end_date and min(own) > 15 and r.peak == max(own) and r.peak_date == days[own.index(max(own))]
        assert all(means.get((r.place, d), 0) <= 15 for d in (days[0] - dt.timedelta(days=1), days[-1] + dt.timedelta(days=1)))
    assert sum(r.days for r in found) == sum(m > 15 for m in means.values())


def test_correlation_of_matched_series(spark):
    rng = np.random.default_rng(6)
    rows = [("L", d, s, float(rng.normal() + d / 20 if s != "c" else 1)) for d in range(60) for s in "abc" if rng.random() < 0.8] + [("M", 1, "a", 1.0), ("M", 1, "b", 2.0)]
    found = {(r.land, r.x, r.y): (r.n_days, r.r) for r in
             matched_correlation(spark.createDataFrame(rows, "land string, day int, name string, mean double"), "land", ["day"], "name", "mean").collect()}
    value = {(d, s): v for land, d, s, v in rows if land == "L"}
    for x, y in itertools.combinations("abc", 2):
        both = [(value[d, x], value[d, y]) for d in range(60) if (d, x) in value and (d, y) in value]
        n, r = found["L", x, y]
        assert n == len(both) and (r is None if y == "c" else np.isclose(r, np.corrcoef(np.transpose(both))[0, 1]))
    assert found["M", "a", "b"] == (1, None)


def test_a_reading_must_disagree_with_every_entry(spark):
    catalog = spark.createDataFrame([(1, "pm25 µg/m³", "Here", "Land", "2020-01-01T00:00:00Z", "2021-01-01T00:00:00Z"),
                                     (1, " no2 ppm", "There", "Land", "2022-01-01T00:00:00Z", "x"), (2, None, None, None, "x", "x")],
                                    "sensor_id long, sensor_name string, location_name string, country string, date_from string, date_to string")
    readings = spark.createDataFrame([(1, "here ", "LAND", "no2", "2020-05-01T00:00:00Z"), (1, "Elsewhere", "Land", "pm10", "2021-05-01T00:00:00Z"),
                                      (1, None, "", " ", "not available"), (1, "There", "Sea", "PM25", "2030-01-01T00:00:00Z"), (3, "Here", "Land", "pm25", None)],
                                     "sensor_id long, location_name string, country string, parameter_name string, period_datetimeFrom_utc string")
    assert sorted(tuple(r) for r in reconcile(readings, catalog).collect()) == [
        (1, True, 4, 2, 1, 1), (2, True, 0, 0, 0, 0), (3, False, 1, None, None, None)]
