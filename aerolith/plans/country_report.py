"""What the readings say about each country: key findings, and a PM2.5 index that station changes don't distort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.operators.arima import grouped_forecast
from aerolith.operators.stats import anova_p_within
from aerolith.plans.air_quality import WHO_PM25_LIMIT, monthly_means, pm25_country_means
from aerolith.plans.readings import CLEAN_READINGS_CTE, clean_table, valid_pm25
from aerolith.session import materialize

SIGNIFICANT = 0.05


def first_by(counted: DataFrame, key: str, name: str, size: Column) -> DataFrame:
    """Per ``key``, the ``name`` with the largest ``size``; of equal ones the first in binary order."""
    largest = counted.withColumn("_size", size).withColumn("_most", F.max("_size").over(Window.partitionBy(key)))
    return largest.where("_size = _most").groupBy(key).agg(F.min(name).alias(name))


def highest_mean(valid: DataFrame, group: str) -> DataFrame:
    """Per country, the ``group`` with the highest mean value to 6 decimals."""
    return first_by(valid.groupBy("country", group).agg(F.avg("value").alias("mean")), "country", group, F.round("mean", 6))


def findings(clean: DataFrame, forecast: DataFrame, limit: float = WHO_PM25_LIMIT) -> DataFrame:
    """One row per country with PM2.5 readings; ``forecast`` has its monthly forecasts (``country``, ``Mean``)."""
    valid = valid_pm25(clean)
    pollutants = clean.where("Pollutant != ''").groupBy("country", "Pollutant").agg(F.count("*").alias("n"))
    above = forecast.groupBy("country").agg(F.count_if(F.round("Mean", 6) > limit).cast("int").alias("months_above"))
    parts = [first_by(pollutants, "country", "Pollutant", F.col("n")).withColumnRenamed("Pollutant", "top_pollutant"), above]
    for group, name in (("Month", "month"), ("location_name", "location")):
        parts.append(highest_mean(valid, group).withColumnRenamed(group, f"worst_{name}"))
        tested = anova_p_within(valid, "value", group, "country")
        parts.append(tested.select("country", (F.col("p") < SIGNIFICANT).alias(f"{name}_differs")))
    found = pm25_country_means(clean, limit)
    for part in parts:
        found = found.join(part, "country", "left")
    return found.select("country", "top_pollutant", "avg_pm25", "status", "worst_month", "month_differs", "worst_location",
                        "location_differs", "months_above")


def country_findings(spark: SparkSession, tables: str, horizon: int = 24) -> DataFrame:
    """Key findings per country: main pollutant, PM2.5 against the limit, worst month and place, and the outlook.

    ``month_differs`` and ``location_differs`` say whether a one-way analysis of variance finds the means
    different. Each country's monthly forecast is written with its intervals; ``months_above`` counts
    its months above the limit.
    """
    clean = clean_table(spark, tables)
    monthly = monthly_means(valid_pm25(clean), "country")
    forecast = materialize(grouped_forecast(monthly, ["country"], "month", "avg_pm25", h=horizon, m=12, min_months=24),
                           spark, "country_forecast")
    return findings(clean, forecast)


def same_site_index(yearly: DataFrame) -> DataFrame:
    """Per country and year, the change at locations that also measured the year before, and its chained index.

    ``yearly`` has one mean per ``country``, ``location_name`` and ``Year``. Locations that come or go
    change neither figure. The index starts at 100, and anew after a year without a comparison.
    """
    site = Window.partitionBy("country", "location_name").orderBy("Year")
    before = F.when(F.lag("Year").over(site) == F.col("Year") - 1, F.lag("mean").over(site))
    linked = yearly.withColumn("before", before)
    totals = linked.groupBy("country", "Year").agg(
        F.count("*").alias("n_locations"), F.count("before").alias("n_linked"),
        (F.try_divide(F.sum(F.when(F.col("before").isNotNull(), F.col("mean"))), F.sum("before")) - 1).alias("change"))
    # From here on there is one row per country and year.
    years = Window.partitionBy("country").orderBy("Year")
    chained = totals.withColumn("chain", F.count_if(F.col("change").isNull()).over(years))
    chain = Window.partitionBy("country", "chain").orderBy("Year")
    index = 100 * F.product(F.coalesce(1 + F.col("change"), F.lit(1.0))).over(chain)
    return chained.select("country", "Year", "n_locations", "n_linked", "change", index.alias("pm25_index"))


def country_pm25_same_site_index(spark: SparkSession, tables: str, since: int = 2015) -> DataFrame:
    """Whether each country's air got better, judged only by locations that measured in both years."""
    valid = valid_pm25(clean_table(spark, tables)).where(F.col("Year") >= since)
    return same_site_index(valid.groupBy("country", "location_name", "Year").agg(F.avg("value").alias("mean")))


# ---- reference SQL (DuckDB dialect) ------------------------------------------------------------

COUNTRY_PM25_SAME_SITE_INDEX_SQL = CLEAN_READINGS_CTE.replace("WITH", "WITH RECURSIVE", 1) + r"""
, yearly AS (SELECT country, location_name, "Year" AS y, avg(value) AS m FROM valid WHERE "Year" >= 2015 GROUP BY ALL)
, totals AS (
  SELECT a.country, a.y, count(*) AS n_locations, count(b.m) AS n_linked,
         sum(a.m) FILTER (WHERE b.m IS NOT NULL) / nullif(sum(b.m), 0) - 1 AS change
  FROM yearly a LEFT JOIN yearly b ON b.country = a.country AND b.location_name = a.location_name AND b.y = a.y - 1 GROUP BY ALL
), chained AS (
  SELECT *, CAST(100 AS DOUBLE) AS pm25_index FROM totals WHERE change IS NULL
  UNION ALL
  SELECT t.*, c.pm25_index * (1 + t.change) FROM chained c JOIN totals t ON t.country = c.country AND t.y = c.y + 1 AND t.change IS NOT NULL
)
SELECT country, y AS "Year", n_locations, n_linked, change, pm25_index FROM chained
"""
