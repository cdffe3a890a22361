"""Check of landed readings against the sensor catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.dates import parse_utc
from aerolith.functions.text import trim_unicode
from aerolith.operators.relational import look_up
from aerolith.plans.readings import raw_readings
from aerolith.session import read_table
from aerolith.sources.locations import sensor_catalog_rows


def _comparable(text: Column) -> Column:
    """Trimmed and in lower case; null if nothing is left."""
    return F.nullif(F.lower(trim_unicode(text)), F.lit(""))


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """All that the catalog says about each sensor, as the list ``entries``."""
    entry = F.struct(_comparable(F.col("location_name")).alias("place"), _comparable(F.col("country")).alias("country"),
                     _comparable(F.substring_index(trim_unicode("sensor_name"), " ", 1)).alias("pollutant"),
                     parse_utc("date_from").alias("first"), parse_utc("date_to").alias("last"))
    return catalog.groupBy("sensor_id").agg(F.collect_set(entry).alias("entries"))


def reconcile(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per sensor, how many readings disagree with the catalog in place, pollutant or time.

    A reading disagrees only if it does with every entry of its sensor; missing values never
    disagree. Sensors that only one side knows are listed too: ``in_catalog`` is false, or
    ``n_readings`` is 0.
    """
    entries = catalog_entries(catalog)
    own = readings.select("sensor_id", _comparable(F.col("location_name")).alias("place"), _comparable(F.col("country")).alias("country"),
                          _comparable(F.col("parameter_name")).alias("pollutant"), parse_utc("period_datetimeFrom_utc").alias("start"))
    # A missing id matches a missing id, so ids are compared as lists of one.
    keyed = entries.select(F.array("sensor_id").alias("_id"), "entries")
    judged = look_up(own.withColumn("_id", F.array("sensor_id")), keyed, "_id")

    def always(differs) -> Column:
        return F.count_if(F.forall("entries", lambda e: F.coalesce(differs(e), F.lit(False))))

    counts = judged.groupBy("sensor_id").agg(
        F.count("*").alias("n_readings"),
        always(lambda e: F.coalesce(e["place"] != F.col("place"), F.lit(False)) | F.coalesce(e["country"] != F.col("country"), F.lit(False))).alias("n_other_place"),
        always(lambda e: e["pollutant"] != F.col("pollutant")).alias("n_other_pollutant"),
        always(lambda e: F.coalesce(F.col("start") < e["first"], F.lit(False)) | F.coalesce(F.col("start") > e["last"], F.lit(False))).alias("n_outside_dates"))
    listed = entries.select(F.col("sensor_id").alias("listed_id"), F.lit(True).alias("listed"))
    both = counts.join(listed, F.col("sensor_id").eqNullSafe(F.col("listed_id")), "full_outer")
    in_catalog = F.coalesce("listed", F.lit(False))
    found = [F.when(in_catalog, F.coalesce(c, F.lit(0))).alias(c) for c in ("n_other_place", "n_other_pollutant", "n_outside_dates")]
    return both.select(F.coalesce("sensor_id", "listed_id").alias("sensor_id"), in_catalog.alias("in_catalog"),
                       F.coalesce("n_readings", F.lit(0)).alias("n_readings"), *found)


def sensor_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Unknown sensors, silent sensors, and readings whose place, pollutant or time the catalog contradicts."""
    catalog = sensor_catalog_rows(read_table(spark, tables, "aq_locations"), read_table(spark, tables, "aq_countries"))
    return reconcile(raw_readings(spark, tables), catalog)


# ---- reference SQL (DuckDB dialect) ------------------------------------------------------------

SENSOR_RECONCILIATION_SQL = r"""
WITH catalog AS (
  SELECT s.id AS sensor_id, nullif(lower(regexp_replace(l.name, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g')), '') AS place, nullif(lower(regexp_replace(c.country_name, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g')), '') AS country,
         nullif(lower(regexp_replace(split_part(regexp_replace(s.name, '^[\s\v\p{Z}\x{85}]+', ''), ' ', 1), '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g')), '') AS pollutant,
         CASE WHEN regexp_full_match(CASE WHEN coalesce(l.datetime_first.utc, '') = '' THEN '2015-01-01T00:00:00Z' ELSE l.datetime_first.utc END, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(CASE WHEN coalesce(l.datetime_first.utc, '') = '' THEN '2015-01-01T00:00:00Z' ELSE l.datetime_first.utc END, '%Y-%m-%dT%H:%M:%SZ') END AS first,
         CASE WHEN regexp_full_match(CASE WHEN coalesce(l.datetime_last.utc, '') = '' THEN '2026-01-01T00:00:00Z' ELSE l.datetime_last.utc END, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(CASE WHEN coalesce(l.datetime_last.utc, '') = '' THEN '2026-01-01T00:00:00Z' ELSE l.datetime_last.utc END, '%Y-%m-%dT%H:%M:%SZ') END AS last
  FROM (SELECT *, unnest(sensors) AS s FROM aq_locations) l LEFT JOIN aq_countries c USING (country_id)
), readings AS (
  SELECT row_number() OVER () AS k, sensor_id, nullif(lower(regexp_replace(location_name, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g')), '') AS place, nullif(lower(regexp_replace(country, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g')), '') AS country, nullif(lower(regexp_replace(parameter_name, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g')), '') AS pollutant,
         CASE WHEN regexp_full_match(period_datetimeFrom_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(period_datetimeFrom_utc, '%Y-%m-%dT%H:%M:%SZ') END AS start
  FROM aq_readings
), judged AS (
  SELECT r.k, r.sensor_id, bool_and(coalesce(r.place <> c.place, false) OR coalesce(r.country <> c.country, false)) AS other_place,
         bool_and(coalesce(r.pollutant <> c.pollutant, false)) AS other_pollutant,
         bool_and(coalesce(r.start < c.first, false) OR coalesce(r.start > c.last, false)) AS outside, count(c.sensor_id) > 0 AS listed
  FROM readings r LEFT JOIN catalog c USING (sensor_id) GROUP BY r.k, r.sensor_id
)
SELECT sensor_id, bool_or(listed) AS in_catalog, count(*) AS n_readings,
       CASE WHEN bool_or(listed) THEN count(*) FILTER (WHERE other_place) END AS n_other_place,
       CASE WHEN bool_or(listed) THEN count(*) FILTER (WHERE other_pollutant) END AS n_other_pollutant,
       CASE WHEN bool_or(listed) THEN count(*) FILTER (WHERE outside) END AS n_outside_dates
FROM judged GROUP BY sensor_id
UNION ALL
SELECT DISTINCT sensor_id, true, 0, 0, 0, 0 FROM catalog WHERE sensor_id NOT IN (SELECT sensor_id FROM aq_readings)
"""
