"""Descriptive air-quality analyses over the clean readings.

Country comparison (mean PM2.5, guideline status and rank), yearly and monthly trends,
busiest pollutants and locations, AQI band shares and presentation labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.dates import future_months, month_abbreviation, parse_utc
from aerolith.functions.numeric import threshold_status
from aerolith.functions.text import format_number_label, format_percent, format_thousands
from aerolith.operators.quantiles import wide_quantiles
from aerolith.operators.relational import head, keep_top_groups, top_k_by_count
from aerolith.operators.windows import rank_average, share_within
from aerolith.plans.readings import CLEAN_READINGS_CTE, clean_table, valid_pm25

WHO_PM25_LIMIT = 15.0


def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return clean_table(spark, tables)


def _valid(spark: SparkSession, tables: str) -> DataFrame:
    return valid_pm25(_clean(spark, tables))


def pm25_country_means(clean: DataFrame, limit: float = WHO_PM25_LIMIT) -> DataFrame:
    """Mean PM2.5 per country over all clean PM25 rows (no range filter), status and averaged rank."""
    means = clean.where(F.col("Pollutant") == "PM25").groupBy("country").agg(
        F.avg("value").alias("avg_pm25"), F.count(F.lit(1)).alias("n_readings"))
    ranked = rank_average(means.withColumn("status", threshold_status("avg_pm25", limit)), "avg_pm25")
    return ranked.select("country", "avg_pm25", "n_readings", "status", "rank")


def country_pm25_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Countries by mean PM2.5, marked against the limit of 15 and ranked (1 = worst)."""
    return pm25_country_means(_clean(spark, tables))


def ranked_country_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Display labels of the country ranking: '#rank', thousands-separated counts, shares, rounded means."""
    ranking = pm25_country_means(_clean(spark, tables))
    total = F.sum("n_readings").over(Window.partitionBy())
    return ranking.select(
        "country",
        F.concat(F.lit("#"), format_number_label("rank")).alias("rank_label"),
        format_thousands("n_readings").alias("n_label"),
        format_percent(F.col("n_readings") / total).alias("share_label"),
        F.format_string("%.1f", F.bround("avg_pm25", 1)).alias("avg_label"),
    )


def yearly_pm25_trend(spark: SparkSession, tables: str, since: int = 2015) -> DataFrame:
    """Mean in-range PM2.5 per country and year from ``since`` on."""
    valid = _valid(spark, tables).where(F.col("Year") >= since)
    return valid.groupBy("country", "Year").agg(F.avg("value").alias("avg_pm25"),
                                                F.count(F.lit(1)).alias("n_readings"))


def monthly_means(valid: DataFrame, by: str = "location_name") -> DataFrame:
    """Monthly mean per location, or another column: one row for each UTC month that has readings."""
    month = F.make_date("Year", F.month(F.to_utc_timestamp("datetime_clean", F.current_timezone())), F.lit(1))
    return valid.groupBy(by, month.alias("month")).agg(
        F.avg("value").alias("avg_pm25"), F.count(F.lit(1)).alias("n_readings"))


def monthly_pm25_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly mean in-range PM2.5 per location, the series forecasts are fitted to."""
    return monthly_means(_valid(spark, tables))


def top_pollutants(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` pollutants with the most clean readings."""
    return top_k_by_count(_clean(spark, tables), "Pollutant", k)


def top_locations(spark: SparkSession, tables: str, k: int = 15) -> DataFrame:
    """The ``k`` locations with the most clean readings."""
    return top_k_by_count(_clean(spark, tables), "location_name", k)


def location_pollutant_crosstab(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Counts for the top ``k`` locations by the top ``k`` pollutants; empty cells are absent."""
    clean = _clean(spark, tables).select("location_name", "Pollutant")
    top_loc = top_k_by_count(clean, "location_name", k)
    top_pol = top_k_by_count(clean, "Pollutant", k)
    kept = keep_top_groups(keep_top_groups(clean, top_loc, "location_name"), top_pol, "Pollutant")
    return kept.groupBy("location_name", "Pollutant").agg(F.count(F.lit(1)).alias("n"))


def aqi_share_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each AQI band among in-range PM2.5 readings per calendar month name."""
    counts = _valid(spark, tables).groupBy("Month", "AQI_Category").agg(F.count(F.lit(1)).alias("n"))
    return share_within(counts, ["Month"], "n", "pct")


def keep_top_locations_readings(spark: SparkSession, tables: str, k: int = 6) -> DataFrame:
    """In-range PM2.5 readings of the ``k`` busiest locations, with their rank."""
    valid = _valid(spark, tables)
    top = top_k_by_count(valid, "location_name", k).select("location_name", F.col("place").alias("loc_rank"))
    return valid.join(F.broadcast(top), "location_name").select(
        "location_name", "loc_rank", "sensor_id", "value", "datetime_clean", "Month")


def latest_readings_head(spark: SparkSession, tables: str, n: int = 6) -> DataFrame:
    """The ``n`` most recent clean readings, then by sensor, pollutant and value, nulls last."""
    order = [F.col("datetime_clean").desc_nulls_last(), F.col("sensor_id").asc_nulls_last(),
             F.col("Pollutant").asc_nulls_last(), F.col("value").asc_nulls_last()]
    top = head(_clean(spark, tables), n, order, "pos")
    return top.select("pos", "sensor_id", "Pollutant", "value", "datetime_clean")


def sensor_reading_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clean readings per sensor and year with the number of distinct pollutants."""
    return _clean(spark, tables).groupBy("sensor_id", "Year").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("Pollutant").alias("n_pollutants"))


def month_series(spark: SparkSession, tables: str) -> DataFrame:
    """Every calendar month from the first to the last clean reading, both ends included.

    The names ``month`` and ``Month`` differ in case only. The result therefore belongs to a session of
    its own that tells them apart, so it can be selected from and written; the caller's stays as it is.
    """
    clean = _clean(spark, tables)
    bounds = clean.agg(F.min("period_datetimeFrom_utc"), F.max("period_datetimeFrom_utc")).first()
    first, last = (F.to_date(F.substring(F.lit(x).cast("string"), 1, 7), "yyyy-MM") for x in bounds)
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    months = exact.range(1).select(F.posexplode(F.sequence(first, last, F.expr("interval 1 month"))).alias("i", "month"))
    return months.select((F.col("i") + 1).cast("int").alias("n"), "month",
                         F.year("month").alias("Year"), month_abbreviation(F.month("month")).alias("Month"))


def forecast_months(spark: SparkSession, tables: str, horizon: int = 24) -> DataFrame:
    """The ``horizon`` months after each location's last observed month."""
    last = monthly_pm25_by_location(spark, tables).groupBy("location_name").agg(F.max("month").alias("last"))
    return last.select("location_name", F.inline(future_months("last", horizon))).select(
        "location_name", F.col("h").cast("int"), "Date")


# ---- reference SQL (DuckDB dialect) ------------------------------------------------------------

_RANKING_CTE = CLEAN_READINGS_CTE + r"""
, means AS (
  SELECT country, avg(value) AS avg_pm25, count(*) AS n_readings FROM clean WHERE Pollutant = 'PM25' GROUP BY country
), ranking AS (
  SELECT country, avg_pm25, CAST(n_readings AS BIGINT) AS n_readings,
         CASE WHEN avg_pm25 > 15 THEN 'Exceeds WHO Limit' ELSE 'Within WHO Limit' END AS status,
         CAST(rank() OVER (ORDER BY avg_pm25 DESC) + (count(*) OVER (PARTITION BY avg_pm25) - 1) / 2.0 AS DOUBLE) AS "rank"
  FROM means
)
"""

COUNTRY_PM25_RANKING_SQL = _RANKING_CTE + "SELECT * FROM ranking"

YEARLY_PM25_TREND_SQL = CLEAN_READINGS_CTE + r"""
SELECT country, "Year", avg(value) AS avg_pm25, CAST(count(*) AS BIGINT) AS n_readings
FROM valid WHERE "Year" >= 2015 GROUP BY country, "Year"
"""

MONTHLY_PM25_BY_LOCATION_SQL = CLEAN_READINGS_CTE + r"""
SELECT location_name, CAST(date_trunc('month', datetime_clean) AS DATE) AS month,
       avg(value) AS avg_pm25, CAST(count(*) AS BIGINT) AS n_readings
FROM valid GROUP BY ALL
"""

TOP_POLLUTANTS_SQL = CLEAN_READINGS_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, Pollutant COLLATE "C") AS INTEGER) AS place, Pollutant, n
FROM (SELECT Pollutant, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY Pollutant)
ORDER BY place LIMIT 10
"""

TOP_LOCATIONS_SQL = CLEAN_READINGS_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, location_name COLLATE "C") AS INTEGER) AS place, location_name, n
FROM (SELECT location_name, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY location_name)
ORDER BY place LIMIT 15
"""

LOCATION_POLLUTANT_CROSSTAB_SQL = CLEAN_READINGS_CTE + r"""
, tl AS (SELECT location_name FROM clean GROUP BY 1 ORDER BY count(*) DESC, location_name COLLATE "C" LIMIT 10)
, tp AS (SELECT Pollutant FROM clean GROUP BY 1 ORDER BY count(*) DESC, Pollutant COLLATE "C" LIMIT 10)
SELECT location_name, Pollutant, CAST(count(*) AS BIGINT) AS n FROM clean
WHERE location_name IN (SELECT * FROM tl) AND Pollutant IN (SELECT * FROM tp)
GROUP BY ALL
"""

AQI_SHARE_BY_MONTH_SQL = CLEAN_READINGS_CTE + r"""
SELECT "Month", AQI_Category, n, n / sum(n) OVER (PARTITION BY "Month") AS pct
FROM (SELECT "Month", AQI_Category, CAST(count(*) AS BIGINT) AS n FROM valid GROUP BY 1, 2)
"""

KEEP_TOP_LOCATIONS_READINGS_SQL = CLEAN_READINGS_CTE + r"""
, top AS (SELECT location_name, CAST(row_number() OVER (ORDER BY count(*) DESC, location_name COLLATE "C") AS INTEGER) AS loc_rank
          FROM valid GROUP BY 1 ORDER BY loc_rank LIMIT 6)
SELECT v.location_name, loc_rank, sensor_id, value, datetime_clean, "Month"
FROM valid v JOIN top USING (location_name)
"""

SENSOR_READING_COUNTS_SQL = CLEAN_READINGS_CTE + r"""
SELECT sensor_id, "Year", CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT Pollutant) AS BIGINT) AS n_pollutants
FROM clean GROUP BY ALL
"""

MONTH_SERIES_SQL = CLEAN_READINGS_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY m) AS INTEGER) AS n, CAST(m AS DATE) AS month,
       CAST(year(m) AS INTEGER) AS "Year", strftime(m, '%b') AS "Month"
FROM (SELECT unnest(generate_series(date_trunc('month', min(datetime_clean)), date_trunc('month', max(datetime_clean)),
                                    INTERVAL 1 MONTH)) AS m FROM clean)
"""

FORECAST_MONTHS_SQL = CLEAN_READINGS_CTE + r"""
SELECT location_name, CAST(h AS INTEGER) AS h, CAST(last + to_months(h) AS DATE) AS "Date"
FROM (SELECT location_name, max(date_trunc('month', datetime_clean)) AS last FROM valid GROUP BY 1),
     range(1, 25) t(h)
"""


# ---- further analyses --------------------------------------------------------------------------

def pm25_exceedance_days(spark: SparkSession, tables: str, limit: float = WHO_PM25_LIMIT) -> DataFrame:
    """Per location and year: days with in-range PM2.5 readings, days whose daily mean exceeds ``limit``, and the share."""
    utc_day = F.to_date(F.to_utc_timestamp("datetime_clean", F.current_timezone()))
    valid = _valid(spark, tables).withColumn("day", utc_day)
    daily = valid.groupBy("location_name", "Year", "day").agg(F.avg("value").alias("daily_mean"))
    return daily.groupBy("location_name", "Year").agg(
        F.count(F.lit(1)).alias("days_with_readings"),
        F.count_if(F.col("daily_mean") > limit).alias("exceedance_days")).withColumn(
        "exceedance_share", F.col("exceedance_days") / F.col("days_with_readings"))


def country_pm25_trend_slope(spark: SparkSession, tables: str, since: int = 2015) -> DataFrame:
    """Per country: least-squares slope and intercept of yearly mean in-range PM2.5 on year, with R squared."""
    yearly = yearly_pm25_trend(spark, tables, since)
    return yearly.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_years"), F.regr_slope("avg_pm25", "Year").alias("slope"),
        F.regr_intercept("avg_pm25", "Year").alias("intercept"), F.regr_r2("avg_pm25", "Year").alias("r2"))


def sensor_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor and UTC month: clean readings observed against those expected from the sensor's interval.

    A sensor's interval is the exact median of (period end - period start) over its clean
    readings with a parsable, positive period; expected = seconds in the month / interval.
    Gaps in collection show as coverage well below 1.
    """
    clean = clean_table(spark, tables)
    seconds = (F.unix_timestamp(parse_utc("period_datetimeTo_utc")) - F.unix_timestamp("datetime_clean")).cast("double")
    interval = wide_quantiles(clean.select("sensor_id", seconds.alias("secs")).where(F.col("secs") > 0),
                              "secs", {"interval_seconds": 0.5}, by=["sensor_id"])
    month = F.make_date("Year", F.substring("period_datetimeFrom_utc", 6, 2).cast("int"), F.lit(1))
    observed = clean.groupBy("sensor_id", month.alias("month")).agg(F.count(F.lit(1)).alias("observed"))
    month_secs = F.dayofmonth(F.last_day("month")) * 86400.0
    out = observed.join(interval, "sensor_id", "left").withColumn(
        "expected", month_secs / F.col("interval_seconds"))
    return out.select("sensor_id", "month", "interval_seconds", "observed", "expected",
                      (F.col("observed") / F.col("expected")).alias("coverage"))


SENSOR_COVERAGE_SQL = CLEAN_READINGS_CTE + r"""
, iv AS (SELECT sensor_id, quantile_cont(secs, 0.5) AS interval_seconds FROM (
           SELECT sensor_id, epoch(try_strptime(period_datetimeTo_utc, '%Y-%m-%dT%H:%M:%SZ')) - epoch(datetime_clean) AS secs
           FROM clean
           WHERE regexp_full_match(period_datetimeTo_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z'))
         WHERE secs > 0 GROUP BY 1)
, ob AS (SELECT sensor_id, CAST(date_trunc('month', datetime_clean) AS DATE) AS month, CAST(count(*) AS BIGINT) AS observed
         FROM clean GROUP BY 1, 2)
SELECT ob.sensor_id, month, interval_seconds, observed,
       day(last_day(month)) * 86400.0 / interval_seconds AS expected,
       observed / (day(last_day(month)) * 86400.0 / interval_seconds) AS coverage
FROM ob LEFT JOIN iv USING (sensor_id)
"""


PM25_EXCEEDANCE_DAYS_SQL = CLEAN_READINGS_CTE + r"""
, daily AS (SELECT location_name, "Year", CAST(datetime_clean AS DATE) AS day, avg(value) AS daily_mean
            FROM valid GROUP BY 1, 2, 3)
SELECT location_name, "Year", CAST(count(*) AS BIGINT) AS days_with_readings,
       CAST(count(*) FILTER (WHERE daily_mean > 15) AS BIGINT) AS exceedance_days,
       count(*) FILTER (WHERE daily_mean > 15) / count(*) AS exceedance_share
FROM daily GROUP BY 1, 2
"""

COUNTRY_PM25_TREND_SLOPE_SQL = CLEAN_READINGS_CTE + r"""
, y AS (SELECT country, "Year", avg(value) AS avg_pm25 FROM valid WHERE "Year" >= 2015 GROUP BY 1, 2)
SELECT country, CAST(count(*) AS BIGINT) AS n_years, regr_slope(avg_pm25, "Year") AS slope,
       regr_intercept(avg_pm25, "Year") AS intercept, regr_r2(avg_pm25, "Year") AS r2
FROM y GROUP BY 1
"""
