"""Analyses of daily means: pollution episodes and pollutants that rise and fall together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.plans.readings import CLEAN_READINGS_CTE, PLAUSIBLE_PM25, clean_table, valid_pm25

PM25_LIMIT = 15.0


def daily_means(readings: DataFrame, keys: list[str], digits: int) -> DataFrame:
    """Mean ``value`` per ``keys`` and UTC calendar ``day``, rounded so that the order of summing can't show."""
    day = F.to_date(F.to_utc_timestamp("datetime_clean", F.current_timezone()))
    return readings.groupBy(*keys, day.alias("day")).agg(F.round(F.avg("value"), digits).alias("mean"))


def episodes(days: DataFrame, key: str, limit: float) -> DataFrame:
    """Unbroken runs of days with a ``mean`` above ``limit``, for each ``key``.

    Within a run, the day minus its running number stays the same. One window sees the days of one
    key, a few hundred for each year of history.
    """
    above = days.where(F.col("mean") > limit)
    start = F.date_sub("day", F.row_number().over(Window.partitionBy(key).orderBy("day")))
    runs = above.withColumn("_run", start).groupBy(key, "_run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count("*").cast("int").alias("days"),
        F.avg("mean").alias("average"), F.min(F.struct((-F.col("mean")).alias("below"), "day")).alias("_peak"))
    return runs.select(key, "start_date", "end_date", "days", "average", (-F.col("_peak.below")).alias("peak"),
                       F.col("_peak.day").alias("peak_date"))


def pm25_pollution_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Each location's runs of days with mean PM2.5 above the limit, with length and peak."""
    days = daily_means(valid_pm25(clean_table(spark, tables)), ["location_name"], 6)
    return episodes(days, "location_name", PM25_LIMIT).withColumnsRenamed({"average": "avg_pm25", "peak": "peak_pm25"})


def matched_correlation(series: DataFrame, by: str, match: list[str], name: str, value: str) -> DataFrame:
    """Pearson correlation of each two ``name``s over the places and times where both have a ``value``.

    Values that share ``by`` and ``match`` are gathered into one list, and pairs are formed within it, so
    the rows that are made depend on how many series a place has, not on how many rows it has.
    """
    lists = series.groupBy(by, *match).agg(F.array_sort(F.collect_list(F.struct(F.col(name).alias("name"), F.col(value).alias("value")))).alias("own"))
    pairs = (lists.where(F.size("own") > 1).select(by, "own", F.posexplode("own").alias("i", "a"))
             .select(by, "a", F.explode(F.expr("slice(own, i + 2, size(own))")).alias("b"))
             .select(by, F.col("a.name").alias("x"), F.col("b.name").alias("y"), F.col("a.value").alias("u"), F.col("b.value").alias("v")))
    constant = (F.min("u") == F.max("u")) | (F.min("v") == F.max("v"))
    r = F.try_divide(F.covar_pop("u", "v"), F.stddev_pop("u") * F.stddev_pop("v"))  # corr fails on a constant side
    return pairs.groupBy(by, "x", "y").agg(F.count("*").alias("n_days"), F.when(~constant, r).alias("r"))


def pollutant_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Per country, which pollutants rise and fall together on days when a location measured both."""
    named = clean_table(spark, tables).where((F.col("Pollutant") != "") & F.col("value").between(*PLAUSIBLE_PM25))
    days = daily_means(named, ["country", "location_name", "Pollutant"], 9)
    return matched_correlation(days, "country", ["location_name", "day"], "Pollutant", "mean")


# ---- reference SQL (DuckDB dialect) ------------------------------------------------------------

PM25_POLLUTION_EPISODES_SQL = CLEAN_READINGS_CTE + """
, days AS (
  SELECT location_name, CAST(datetime_clean AS DATE) AS day, round(avg(value), 6) AS mean FROM valid GROUP BY ALL HAVING mean > 15
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY location_name ORDER BY day) AS INTEGER) AS run FROM days
)
SELECT location_name, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days, avg(mean) AS avg_pm25,
       max(mean) AS peak_pm25, arg_min(day, (-mean, day)) AS peak_date
FROM runs GROUP BY location_name, run
"""

POLLUTANT_CORRELATION_SQL = CLEAN_READINGS_CTE + """
, days AS (
  SELECT country, location_name, Pollutant, CAST(datetime_clean AS DATE) AS day, round(avg(value), 9) AS mean
  FROM clean WHERE Pollutant <> '' AND value BETWEEN 0 AND 500 GROUP BY ALL
)
SELECT a.country, a.Pollutant AS x, b.Pollutant AS y, count(*) AS n_days,
       CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) THEN corr(a.mean, b.mean) END AS r
FROM days a JOIN days b ON a.country = b.country AND a.location_name = b.location_name AND a.day = b.day AND a.Pollutant < b.Pollutant
GROUP BY ALL
"""
