"""Repair of incomplete raw readings from the sensor catalog and each sensor's own rhythm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.dates import parse_utc, utc_text
from aerolith.functions.text import trim_unicode
from aerolith.operators.relational import look_up
from aerolith.plans.readings import REQUIRED, raw_readings
from aerolith.session import read_table, scratch_path
from aerolith.sources.locations import sensor_catalog_rows

START, END = "period_datetimeFrom_utc", "period_datetimeTo_utc"


def _seconds(text: str) -> Column:
    return F.unix_seconds(parse_utc(text))


def _filled(text: Column) -> Column:
    """Trimmed text, null if nothing is left."""
    return F.nullif(trim_unicode(text), F.lit(""))


def catalog_values(catalog: DataFrame) -> DataFrame:
    """Place, pollutant and unit of each sensor; null where the catalog has none or several different ones.

    A sensor is named by its pollutant and unit with a space between.
    """
    name = trim_unicode("sensor_name")
    space = F.instr(name, " ")
    said = {"location_name": F.col("location_name"), "parameter_name": F.substring_index(name, " ", 1),
            "parameter_units": F.when(space > 0, F.substr(name, space + 1))}
    clean = catalog.select("sensor_id", *[_filled(v).alias(c) for c, v in said.items()])
    return clean.groupBy("sensor_id").agg(*[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_{c}") for c in said])


def period_lengths(readings: DataFrame) -> DataFrame:
    """The commonest period length of each sensor in seconds, of equally common ones the shortest."""
    lengths = readings.select("sensor_id", (_seconds(END) - _seconds(START)).alias("length")).where("length > 0")
    counts = lengths.groupBy("sensor_id", "length").agg(F.count("*").alias("n"))
    return counts.groupBy("sensor_id").agg(F.max_by("length", F.struct("n", -F.col("length"))).alias("_length"))


def repair(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each reading with what could be filled in, ``n_repaired`` cells, ``usable`` and the ``problems`` left.

    Missing places, pollutants and units come from the catalog. An unusable period start becomes
    the period's end less the sensor's usual period length. All else stays as it is, so repairing
    the result again changes nothing.
    """
    hints = catalog_values(catalog).join(period_lengths(readings), "sensor_id", "full_outer")
    known = look_up(readings, hints, "sensor_id")
    new = {c: F.when(_filled(F.col(c)).isNull(), F.col(f"_{c}")) for c in ("location_name", "parameter_name", "parameter_units")}
    new[START] = F.when(_seconds(START).isNull(), utc_text(_seconds(END) - F.col("_length")))
    cells = [F.coalesce(new[c], F.col(c)).alias(c) if c in new else F.col(c) for c in readings.columns]
    repaired = known.select(*cells, sum(v.isNotNull().cast("int") for v in new.values()).alias("n_repaired"))
    problems = [F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in REQUIRED]
    problems.append(F.when(parse_utc(START).isNull(), F.lit("unusable period start")))
    return repaired.withColumn("problems", F.array_compact(F.array(*problems))).withColumn("usable", F.size("problems") == 0)


def repair_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The raw readings repaired, so that fewer are lost in the cleaning.

    They are written to a table, and those that stay unusable beside it with their problems.
    """
    readings = raw_readings(spark, tables)
    catalog = sensor_catalog_rows(read_table(spark, tables, "aq_locations"), read_table(spark, tables, "aq_countries"))
    folder = scratch_path(spark, "repaired_readings")
    repair(readings, catalog).write.mode("error").parquet(f"{folder}/repaired")
    repaired = spark.read.parquet(f"{folder}/repaired")
    repaired.where("NOT usable").drop("usable").write.mode("error").parquet(f"{folder}/unusable")
    return repaired.select(*readings.columns, "n_repaired", "usable")


# ---- reference SQL (DuckDB dialect) ------------------------------------------------------------

REPAIR_READINGS_SQL = r"""
WITH listed AS (
  SELECT s.id AS sensor_id, regexp_replace(l.name, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS place,
         regexp_replace(s.name, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS name
  FROM (SELECT *, unnest(sensors) AS s FROM aq_locations) l
), parts AS (
  SELECT sensor_id, nullif(place, '') AS place, nullif(split_part(name, ' ', 1), '') AS pollutant,
         CASE WHEN contains(name, ' ') THEN regexp_replace(substr(name, instr(name, ' ') + 1), '^[\s\v\p{Z}\x{85}]+', '') END AS unit FROM listed
), catalog AS (
  SELECT sensor_id, CASE WHEN count(DISTINCT place) = 1 THEN min(place) END AS place,
         CASE WHEN count(DISTINCT pollutant) = 1 THEN min(pollutant) END AS pollutant,
         CASE WHEN count(DISTINCT unit) = 1 THEN min(unit) END AS unit FROM parts GROUP BY sensor_id
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(period_datetimeFrom_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(period_datetimeFrom_utc, '%Y-%m-%dT%H:%M:%SZ') END AS t0,
         CASE WHEN regexp_full_match(period_datetimeTo_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(period_datetimeTo_utc, '%Y-%m-%dT%H:%M:%SZ') END AS t1
  FROM aq_readings
), lengths AS (
  SELECT sensor_id, epoch(t1) - epoch(t0) AS length FROM timed WHERE t1 > t0 GROUP BY sensor_id, epoch(t1) - epoch(t0)
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY count(*) DESC, length) = 1
), filled AS (
  SELECT r.*, CASE WHEN regexp_full_match(coalesce(location_name, ''), '[\s\v\p{Z}\x{85}]*') THEN place END AS new_place,
         CASE WHEN regexp_full_match(coalesce(parameter_name, ''), '[\s\v\p{Z}\x{85}]*') THEN pollutant END AS new_pollutant,
         CASE WHEN regexp_full_match(coalesce(parameter_units, ''), '[\s\v\p{Z}\x{85}]*') THEN unit END AS new_unit,
         CASE WHEN t0 IS NULL THEN strftime(t1 - to_seconds(length), '%Y-%m-%dT%H:%M:%SZ') END AS new_start
  FROM timed r LEFT JOIN catalog USING (sensor_id) LEFT JOIN lengths USING (sensor_id)
)
SELECT sensor_id, coalesce(new_place, location_name) AS location_name, country, coalesce(new_pollutant, parameter_name) AS parameter_name,
       coalesce(new_unit, parameter_units) AS parameter_units, value, coalesce(new_start, period_datetimeFrom_utc) AS period_datetimeFrom_utc,
       period_datetimeTo_utc, fetched_at,
       CAST(new_place IS NOT NULL AS INTEGER) + CAST(new_pollutant IS NOT NULL AS INTEGER) + CAST(new_unit IS NOT NULL AS INTEGER)
         + CAST(new_start IS NOT NULL AS INTEGER) AS n_repaired,
       value IS NOT NULL AND coalesce(new_place, location_name) IS NOT NULL AND coalesce(new_pollutant, parameter_name) IS NOT NULL
         AND (t0 IS NOT NULL OR new_start IS NOT NULL) AS usable
FROM filled
"""
