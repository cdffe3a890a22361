"""Air-quality jobs against their reference SQL, and cleaning rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolith.plans import air_quality as aq
from aerolith.plans import readings as rd
from tests.oracle import assert_same

CASES = [
    (rd.valid_pm25_readings, rd.VALID_PM25_READINGS_SQL),
    (rd.cleaning_stage_counts, rd.CLEANING_STAGE_COUNTS_SQL),
    (rd.missing_audit, rd.MISSING_AUDIT_SQL),
    (aq.country_pm25_ranking, aq.COUNTRY_PM25_RANKING_SQL),
    (aq.yearly_pm25_trend, aq.YEARLY_PM25_TREND_SQL),
    (aq.monthly_pm25_by_location, aq.MONTHLY_PM25_BY_LOCATION_SQL),
    (aq.top_pollutants, aq.TOP_POLLUTANTS_SQL),
    (aq.top_locations, aq.TOP_LOCATIONS_SQL),
    (aq.location_pollutant_crosstab, aq.LOCATION_POLLUTANT_CROSSTAB_SQL),
    (aq.aqi_share_by_month, aq.AQI_SHARE_BY_MONTH_SQL),
    (aq.keep_top_locations_readings, aq.KEEP_TOP_LOCATIONS_READINGS_SQL),
    (aq.sensor_reading_counts, aq.SENSOR_READING_COUNTS_SQL),
    (aq.month_series, aq.MONTH_SERIES_SQL),
    (aq.forecast_months, aq.FORECAST_MONTHS_SQL),
    (aq.pm25_exceedance_days, aq.PM25_EXCEEDANCE_DAYS_SQL),
    (aq.country_pm25_trend_slope, aq.COUNTRY_PM25_TREND_SLOPE_SQL),
    (aq.sensor_coverage, aq.SENSOR_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_month_series_can_be_written(spark, odd, tmp_path):
    """Two of its columns differ in case only."""
    months = aq.month_series(spark, odd)
    months.write.parquet(str(tmp_path / "months"))
    assert months.select("Month").columns == ["Month"] and months.select("month").first()["month"].day == 1
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_cleaning_tasks_stay_small():
    assert rd.cleaning_tasks(0) == 0 and rd.cleaning_tasks(1) == 1
    assert 10**9 / rd.cleaning_tasks(10**9) <= rd.READINGS_PER_TASK


def test_clean_rules_on_hand_rows(spark):
    rows = [
        # (sensor, location, country, name, units, value, from)
        (1, "A", "X", " pm25 ", "u", 12.0, "2020-01-01T00:00:00Z"),
        (1, "A", "X", "pm25", "u", 150.5, "2020-01-01T01:00:00Z"),
        (1, "A", "X", "pm25", "u", -5.0, "2020-01-01T02:00:00Z"),
        (1, "A", "X", "no2", "u", 3.0, "2020-01-01T03:00:00Z"),
        (1, "A", "X", "", "u", 3.0, "2020-01-01T04:00:00Z"),
        (1, "A", "X", "pm25", "u", None, "2020-01-01T05:00:00Z"),
        (1, None, "X", "pm25", "u", 1.0, "2020-01-01T06:00:00Z"),
        (1, "A", "X", "pm25", "u", 1.0, "2020-01-01 07:00:00"),
        (1, "A", "X", "pm25", "u", 1.0, "2020-01-01T08:00:00+06:00"),
        (1, "A", "X", "pm25", "u", 1.0, "2020-02-30T00:00:00Z"),
        (1, "A", "X", "pm25", "u", 35.4, "2020-03-01T00:00:00Z"),
        (1, "A", "X", "pm25", "u", 35.4, "2020-03-01T00:00:00Z"),
        (1, "A", "X", "PM25", "u", 35.4, "2020-03-01T00:00:00Z"),
        (1, "A", "X", "pm25\t", "u", 55.4, "2020-12-01T00:00:00Z"),
    ]
    raw = spark.createDataFrame(
        [(s, l, c, n, u, v, f, f, dt.datetime(2021, 1, 1)) for s, l, c, n, u, v, f in rows],
        "sensor_id bigint, location_name string, country string, parameter_name string, parameter_units string, "
        "value double, period_datetimeFrom_utc string, period_datetimeTo_utc string, fetched_at timestamp_ntz")
    clean = rd.clean_readings(raw)
    got = {(r.parameter_name, r.value, r.period_datetimeFrom_utc): (r.Pollutant, r.AQI_Category, r.Year, r.Month)
           for r in clean.collect()}
    assert clean.count() == 8
    assert got[(" pm25 ", 12.0, "2020-01-01T00:00:00Z")] == ("PM25", "Good", 2020, "Jan")
    assert got[("pm25", 150.5, "2020-01-01T01:00:00Z")][1] == "Hazardous"
    assert got[("pm25", -5.0, "2020-01-01T02:00:00Z")][1] == "Good"
    assert got[("no2", 3.0, "2020-01-01T03:00:00Z")][1] == "Other"
    assert got[("", 3.0, "2020-01-01T04:00:00Z")][:2] == ("", "Other")
    assert got[("pm25", 35.4, "2020-03-01T00:00:00Z")][1] == "Moderate"
    assert got[("PM25", 35.4, "2020-03-01T00:00:00Z")][1] == "Moderate"
    assert got[("pm25\t", 55.4, "2020-12-01T00:00:00Z")] == ("PM25", "Unhealthy for Sensitive Groups", 2020, "Dec")
    valid = rd.valid_pm25(clean)
    assert valid.where(F.col("value") < 0).count() == 0 and valid.where(F.col("value") > 500).count() == 0


def test_row_ids_are_gapless(spark, odd):
    df = rd.clean_air_readings(spark, odd)
    stats = df.agg(F.min("RowID"), F.max("RowID"), F.count_distinct("RowID"), F.count("*")).first()
    assert stats[0] == 1 and stats[1] == stats[3] and stats[2] == stats[3]
    assert df.columns[0] == "RowID"
