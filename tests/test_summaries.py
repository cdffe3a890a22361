"""Summaries of games and readings on tables small enough to work out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from aerolith.operators.classify import split_importance
from aerolith.plans import air_quality, readings
from aerolith.plans.classify import split_rows
from aerolith.session import scratch_path

GAMES = ("Name string, Platform string, Year double, Genre string, Publisher string, NA_Sales double, EU_Sales double, "
         "JP_Sales double, Other_Sales double, Global_Sales double, Critic_Score double, Critic_Count double, "
         "User_Score double, User_Count double, Developer string, Rating string")
READINGS = ("sensor_id long, location_name string, country string, parameter_name string, parameter_units string, "
            "value double, period_datetimeFrom_utc string, period_datetimeTo_utc string, fetched_at timestamp")


@pytest.fixture(scope="module")
def game_folder(spark):
    def game(genre, sold, critic, year, rating):
        return "g", "PC", year, genre, None, 0.0, 0.0, 0.0, 0.0, sold, critic, 1.0, 2.0, 3.0, "dev", rating

    rows = [game("Sports", 1.0, 80.0, 2000.0, "E"), game("Sports", 3.0, 90.0, 2002.0, "E"),
            game("Puzzle", 10.0, None, None, None), game(None, 2.0, 70.0, 2010.0, "T")]
    folder = scratch_path(spark, "few_games")
    spark.createDataFrame(rows, GAMES).write.parquet(f"{folder}/game_titles.parquet")
    return folder


@pytest.fixture(scope="module")
def reading_folder(spark):
    def reading(sensor, country, value, hour):
        at = dt.datetime(2020, 1, 1) + dt.timedelta(hours=hour)
        return sensor, "L", country, "pm25", "u", value, at.strftime("%Y-%m-%dT%H:%M:%SZ"), "e", dt.datetime(2021, 1, 1)

    rows = [reading(1, "X", 10.25, h) for h in range(1500)] + [reading(2, "Y", 30.0, h) for h in range(1000, 1500)]
    folder = scratch_path(spark, "few_readings")
    spark.createDataFrame(rows, READINGS).write.parquet(f"{folder}/aq_readings.parquet")
    return folder


def test_band_models_share_one_written_split(spark, reading_folder):
    (train, held_out), again = split_rows(spark, reading_folder), split_rows(spark, reading_folder)
    assert train.inputFiles() == again[0].inputFiles()
    assert (train.count(), held_out.count()) == (1600, 400)


def test_country_labels_and_latest_readings(spark, reading_folder):
    labels = {tuple(r) for r in air_quality.ranked_country_labels(spark, reading_folder).collect()}
    assert labels == {("Y", "#1", "500", "25%", "30.0"), ("X", "#2", "1,500", "75%", "10.2")}
    latest = air_quality.latest_readings_head(spark, reading_folder, n=3).orderBy("pos").collect()
    last = dt.datetime(2020, 1, 1) + dt.timedelta(hours=1499)
    assert [(r.pos, r.sensor_id, r.datetime_clean) for r in latest] == [
        (1, 1, last), (2, 2, last), (3, 1, last - dt.timedelta(hours=1))]


def test_new_files_are_cleaned_again(spark):
    folder = scratch_path(spark, "growing_readings")
    row = (1, "L", "X", "pm25", "u", 5.0, "2020-01-01T00:00:00Z", "e", dt.datetime(2021, 1, 1))
    for n in (1, 2):
        spark.createDataFrame([(n, *row[1:])], READINGS).write.mode("append").parquet(f"{folder}/aq_readings.parquet")
        assert readings.clean_table(spark, folder).count() == n


def test_importance_sums_gain_over_splits(spark):
    leaf = (-1, -1, 0.0, [1.0, 1.0])
    nodes = [(1, 0, 0.5, [6.0, 4.0]), (1, 1, 0.25, [2.0, 2.0]), (1, 0, 0.5, [3.0, 3.0]), leaf]
    df = spark.createDataFrame([((left, (feature,), gain, stats),) for left, feature, gain, stats in nodes],
                               "nodeData struct<leftChild: int, split: struct<featureIndex: int>, gain: double, "
                               "impurityStats: array<double>>")
    got = {tuple(r) for r in split_importance(df, ["place", "month"], regression_trees=False).collect()}
    assert got == {("place", 8.0, 16.0, 2), ("month", 1.0, 4.0, 1)}
