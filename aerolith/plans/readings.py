"""Cleaning of raw air-quality readings and the tables every later analysis starts from.

Raw readings arrive with missing values, unparsable period starts, dirty pollutant names and
re-fetched copies. ``clean_readings`` drops incomplete and unparsable rows, normalises the
pollutant, bands PM2.5 into AQI categories and collapses copies; ``valid_pm25`` keeps the
PM2.5 rows inside the plausible range that distributions, tests, trends and forecasts use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.aqi import aqi_category
from aerolith.functions.dates import month_abbreviation, parse_utc, utc_month_number, utc_year
from aerolith.functions.text import normalize_label
from aerolith.operators.aggregates import missing_audit as audit_columns
from aerolith.operators.positions import rows_at_positions
from aerolith.operators.windows import with_row_id
from aerolith.session import read_table, scratch_path

# Columns a raw reading carries once the arrival time is set aside; copies are equal in all of them.
READING_COLUMNS = ["sensor_id", "location_name", "country", "parameter_name", "parameter_units", "value",
                   "period_datetimeFrom_utc", "period_datetimeTo_utc"]
CLEAN_COLUMNS = READING_COLUMNS + ["datetime_clean", "Year", "Month", "Pollutant", "AQI_Category"]
REQUIRED = ["value", "location_name", "parameter_name"]

PLAUSIBLE_PM25 = (0.0, 500.0)


def raw_readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "aq_readings")


def complete_rows(raw: DataFrame) -> DataFrame:
    """Rows whose value, location and pollutant are present (empty names stay)."""
    return raw.where(F.col("value").isNotNull() & F.col("location_name").isNotNull()
                     & F.col("parameter_name").isNotNull())


def with_parsed_period(df: DataFrame) -> DataFrame:
    """Add ``datetime_clean`` and drop rows whose period start does not parse."""
    return df.withColumn("datetime_clean", parse_utc("period_datetimeFrom_utc")).where(
        F.col("datetime_clean").isNotNull())


def add_reading_labels(df: DataFrame) -> DataFrame:
    """Year, Month, Pollutant and AQI_Category of parsed readings."""
    return df.withColumns({
        "Year": utc_year("period_datetimeFrom_utc"),
        "Month": month_abbreviation(utc_month_number("period_datetimeFrom_utc")),
        "Pollutant": normalize_label("parameter_name"),
    }).withColumn("AQI_Category", aqi_category("Pollutant", "value"))


# Readings cleaned by one task. Their files are so well packed that tasks sized by bytes get millions.
READINGS_PER_TASK = 250_000


def cleaning_tasks(readings: int) -> int:
    """How many tasks clean so many readings; the work of one stays the same however many there are."""
    return -(-readings // READINGS_PER_TASK)


def clean_readings(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Complete, parsed, labelled and de-duplicated readings (no row id).

    Copies are collapsed on the raw columns before labelling: the labels are functions of
    them, so this equals collapsing on all columns and labels fewer rows. With ``tasks``, the
    readings are dealt to so many tasks first, copies to the same one.
    """
    parsed = with_parsed_period(complete_rows(raw.select(*READING_COLUMNS)))
    if tasks:
        parsed = parsed.repartition(tasks, "sensor_id", "parameter_name", "period_datetimeFrom_utc")
    unique = parsed.dropDuplicates(READING_COLUMNS)
    return add_reading_labels(unique).select(*CLEAN_COLUMNS)


def valid_pm25(clean: DataFrame, low: float = PLAUSIBLE_PM25[0], high: float = PLAUSIBLE_PM25[1]) -> DataFrame:
    """PM2.5 readings within [low, high], bounds included."""
    return clean.where((F.col("Pollutant") == "PM25") & F.col("value").between(low, high)).select(
        "sensor_id", "location_name", "country", "value", "datetime_clean", "Year", "Month", "AQI_Category")


# Written clean tables of this application, by (application id, raw table path, raw files' fingerprint).
_CLEAN_TABLES: dict[tuple[str, str, str], str] = {}


def _fingerprint(spark: SparkSession, path: str) -> str:
    """One value for the names, sizes and modification times of all files under ``path``.

    Spark lists the files; their content isn't read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    found = files.agg(F.count("*").alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("size"),
                      F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("hash")).first()
    return f"{found.n}:{found.size}:{found.hash}"


def input_version(spark: SparkSession, tables: str) -> tuple[str, str, str]:
    """What results derived from the raw readings are remembered by: application, path and state of the files."""
    path = os.path.join(tables, "aq_readings.parquet")
    return spark.sparkContext.applicationId, os.path.abspath(path), _fingerprint(spark, path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def clean_table(spark: SparkSession, tables: str) -> DataFrame:
    """The clean readings, written once per application and input version and read by every analysis.

    Rows are sorted by pollutant within each file, so filters on ``Pollutant`` skip row groups
    through Parquet statistics. A changed raw table (other files, sizes or times) is cleaned again.
    """
    key = input_version(spark, tables)
    if key not in _CLEAN_TABLES or not _exists(spark, os.path.join(_CLEAN_TABLES[key], "_SUCCESS")):
        path = scratch_path(spark, "clean_readings")
        raw = raw_readings(spark, tables)
        clean_readings(raw, cleaning_tasks(raw.count())).sortWithinPartitions("Pollutant").write.mode("error").parquet(path)
        _CLEAN_TABLES[key] = path
    return spark.read.parquet(_CLEAN_TABLES[key])


def clean_with_row_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The clean readings numbered 1..n with ``RowID`` first."""
    return with_row_id(clean_table(spark, tables), "RowID", order_by=READING_COLUMNS)


# ---- jobs over the named tables -------------------------------------------------------------

def clean_air_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Clean readings with a gapless ``RowID``; the table is written before numbering."""
    return clean_with_row_ids(spark, tables)


def valid_pm25_readings(spark: SparkSession, tables: str) -> DataFrame:
    """In-range PM2.5 rows of the clean readings."""
    return valid_pm25(clean_table(spark, tables))


def cleaning_stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows after each cleaning step and rows each step removed.

    The first three stages are counted in one pass over the raw rows; the de-duplicated and
    in-range stages are counted on the written clean table.
    """
    raw = raw_readings(spark, tables)
    complete = (F.col("value").isNotNull() & F.col("location_name").isNotNull()
                & F.col("parameter_name").isNotNull())
    parsed = complete & parse_utc("period_datetimeFrom_utc").isNotNull()
    first = raw.agg(F.count(F.lit(1)).alias("raw"), F.count_if(complete).alias("complete"),
                    F.count_if(parsed).alias("parsed"))
    later = clean_table(spark, tables).agg(
        F.count(F.lit(1)).alias("distinct"),
        F.count_if((F.col("Pollutant") == "PM25") & F.col("value").between(*PLAUSIBLE_PM25)).alias("pm25_in_range"))
    names = ["raw", "complete", "parsed", "distinct", "pm25_in_range"]
    counts = first.select(F.inline(F.array(*[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(n).alias("stage"),
                                                       F.col(n).alias("rows_after")) for i, n in enumerate(names[:3])])))
    counts = counts.unionByName(later.select(F.inline(F.array(*[
        F.struct(F.lit(i + 4).alias("stage_no"), F.lit(n).alias("stage"), F.col(n).alias("rows_after"))
        for i, n in enumerate(names[3:])]))))
    prev = F.lag("rows_after").over(Window.orderBy("stage_no"))
    # Five rows: the window that takes differences between stages is bounded.
    return counts.select(F.col("stage_no").cast("int"), "stage", F.col("rows_after").cast("bigint"),
                         F.coalesce(prev - F.col("rows_after"), F.lit(0)).cast("bigint").alias("removed"))


def readings_at_positions(spark: SparkSession, tables: str, positions: tuple[int, ...] = (3,),
                          every: int | None = 1000) -> DataFrame:
    """The clean readings at chosen positions in order of time, sensor, pollutant and value."""
    return rows_at_positions(clean_table(spark, tables), ["datetime_clean", "sensor_id", "Pollutant", "value"], positions, every)


def missing_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Nulls and blank strings per column of the raw readings, as the project's audit counts them."""
    return audit_columns(raw_readings(spark, tables))


# ---- reference SQL (DuckDB dialect, tables as views by name) ----------------------------------

# The clean readings as a CTE named ``clean``; other reference queries build on it.
CLEAN_READINGS_CTE = r"""
WITH parsed AS (
  SELECT DISTINCT sensor_id, location_name, country, parameter_name, parameter_units, value,
         period_datetimeFrom_utc, period_datetimeTo_utc
  FROM aq_readings
  WHERE value IS NOT NULL AND location_name IS NOT NULL AND parameter_name IS NOT NULL
    AND regexp_full_match(period_datetimeFrom_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
    AND try_strptime(period_datetimeFrom_utc, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
), labelled AS (
  SELECT *, try_strptime(period_datetimeFrom_utc, '%Y-%m-%dT%H:%M:%SZ') AS datetime_clean,
         CAST(substr(period_datetimeFrom_utc, 1, 4) AS INTEGER) AS "Year",
         strftime(try_strptime(period_datetimeFrom_utc, '%Y-%m-%dT%H:%M:%SZ'), '%b') AS "Month",
         upper(regexp_replace(parameter_name, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS Pollutant
  FROM parsed
), clean AS (
  SELECT *, CASE WHEN Pollutant <> 'PM25' THEN 'Other'
                 WHEN value <= 12.0 THEN 'Good' WHEN value <= 35.4 THEN 'Moderate'
                 WHEN value <= 55.4 THEN 'Unhealthy for Sensitive Groups'
                 WHEN value <= 150.4 THEN 'Unhealthy' ELSE 'Hazardous' END AS AQI_Category
  FROM labelled
), valid AS (
  SELECT sensor_id, location_name, country, value, datetime_clean, "Year", "Month", AQI_Category
  FROM clean WHERE Pollutant = 'PM25' AND value BETWEEN 0 AND 500
)
"""

READINGS_AT_POSITIONS_SQL = CLEAN_READINGS_CTE + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY datetime_clean, sensor_id, Pollutant, value) AS pos,
                      datetime_clean, sensor_id, Pollutant, value FROM clean)
WHERE pos = 3 OR pos % 1000 = 0
"""

VALID_PM25_READINGS_SQL = CLEAN_READINGS_CTE + "SELECT * FROM valid"

CLEANING_STAGE_COUNTS_SQL = CLEAN_READINGS_CTE + r"""
, complete AS (SELECT * FROM aq_readings
               WHERE value IS NOT NULL AND location_name IS NOT NULL AND parameter_name IS NOT NULL)
, stages AS (
  SELECT 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM aq_readings) AS rows_after
  UNION ALL SELECT 2, 'complete', (SELECT count(*) FROM complete)
  UNION ALL SELECT 3, 'parsed', (SELECT count(*) FROM complete
      WHERE regexp_full_match(period_datetimeFrom_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
        AND try_strptime(period_datetimeFrom_utc, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)
  UNION ALL SELECT 4, 'distinct', (SELECT count(*) FROM clean)
  UNION ALL SELECT 5, 'pm25_in_range', (SELECT count(*) FROM valid)
)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(coalesce(lag(rows_after) OVER (ORDER BY stage_no) - rows_after, 0) AS BIGINT) AS removed
FROM stages
"""

MISSING_AUDIT_SQL = """
SELECT "Column", NA_Count, BlankString_Count, NA_Count + BlankString_Count AS TotalMissing, missing_rows FROM (
  SELECT 'sensor_id' AS "Column", CAST(count(*) FILTER (WHERE "sensor_id" IS NULL) AS BIGINT) AS NA_Count,
         CAST(count(*) FILTER (WHERE regexp_full_match(coalesce(CASE WHEN NOT "sensor_id" IS NULL THEN CAST("sensor_id" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*')) AS BIGINT) AS BlankString_Count,
         CAST(count(*) FILTER (WHERE ("sensor_id" IS NULL) OR (regexp_full_match(coalesce(CASE WHEN NOT "sensor_id" IS NULL THEN CAST("sensor_id" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*'))) AS BIGINT) AS missing_rows FROM aq_readings
  UNION ALL
  SELECT 'location_name' AS "Column", CAST(count(*) FILTER (WHERE "location_name" IS NULL) AS BIGINT) AS NA_Count,
         CAST(count(*) FILTER (WHERE regexp_full_match(coalesce(CASE WHEN NOT "location_name" IS NULL THEN CAST("location_name" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*')) AS BIGINT) AS BlankString_Count,
         CAST(count(*) FILTER (WHERE ("location_name" IS NULL) OR (regexp_full_match(coalesce(CASE WHEN NOT "location_name" IS NULL THEN CAST("location_name" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*'))) AS BIGINT) AS missing_rows FROM aq_readings
  UNION ALL
  SELECT 'country' AS "Column", CAST(count(*) FILTER (WHERE "country" IS NULL) AS BIGINT) AS NA_Count,
         CAST(count(*) FILTER (WHERE regexp_full_match(coalesce(CASE WHEN NOT "country" IS NULL THEN CAST("country" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*')) AS BIGINT) AS BlankString_Count,
         CAST(count(*) FILTER (WHERE ("country" IS NULL) OR (regexp_full_match(coalesce(CASE WHEN NOT "country" IS NULL THEN CAST("country" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*'))) AS BIGINT) AS missing_rows FROM aq_readings
  UNION ALL
  SELECT 'parameter_name' AS "Column", CAST(count(*) FILTER (WHERE "parameter_name" IS NULL) AS BIGINT) AS NA_Count,
         CAST(count(*) FILTER (WHERE regexp_full_match(coalesce(CASE WHEN NOT "parameter_name" IS NULL THEN CAST("parameter_name" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*')) AS BIGINT) AS BlankString_Count,
         CAST(count(*) FILTER (WHERE ("parameter_name" IS NULL) OR (regexp_full_match(coalesce(CASE WHEN NOT "parameter_name" IS NULL THEN CAST("parameter_name" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*'))) AS BIGINT) AS missing_rows FROM aq_readings
  UNION ALL
  SELECT 'parameter_units' AS "Column", CAST(count(*) FILTER (WHERE "parameter_units" IS NULL) AS BIGINT) AS NA_Count,
         CAST(count(*) FILTER (WHERE regexp_full_match(coalesce(CASE WHEN NOT "parameter_units" IS NULL THEN CAST("parameter_units" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*')) AS BIGINT) AS BlankString_Count,
         CAST(count(*) FILTER (WHERE ("parameter_units" IS NULL) OR (regexp_full_match(coalesce(CASE WHEN NOT "parameter_units" IS NULL THEN CAST("parameter_units" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*'))) AS BIGINT) AS missing_rows FROM aq_readings
  UNION ALL
  SELECT 'value' AS "Column", CAST(count(*) FILTER (WHERE ("value" IS NULL OR isnan("value"))) AS BIGINT) AS NA_Count,
         CAST(count(*) FILTER (WHERE regexp_full_match(coalesce(CASE WHEN NOT ("value" IS NULL OR isnan("value")) THEN CAST("value" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*')) AS BIGINT) AS BlankString_Count,
         CAST(count(*) FILTER (WHERE (("value" IS NULL OR isnan("value"))) OR (regexp_full_match(coalesce(CASE WHEN NOT ("value" IS NULL OR isnan("value")) THEN CAST("value" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*'))) AS BIGINT) AS missing_rows FROM aq_readings
  UNION ALL
  SELECT 'period_datetimeFrom_utc' AS "Column", CAST(count(*) FILTER (WHERE "period_datetimeFrom_utc" IS NULL) AS BIGINT) AS NA_Count,
         CAST(count(*) FILTER (WHERE regexp_full_match(coalesce(CASE WHEN NOT "period_datetimeFrom_utc" IS NULL THEN CAST("period_datetimeFrom_utc" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*')) AS BIGINT) AS BlankString_Count,
         CAST(count(*) FILTER (WHERE ("period_datetimeFrom_utc" IS NULL) OR (regexp_full_match(coalesce(CASE WHEN NOT "period_datetimeFrom_utc" IS NULL THEN CAST("period_datetimeFrom_utc" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*'))) AS BIGINT) AS missing_rows FROM aq_readings
  UNION ALL
  SELECT 'period_datetimeTo_utc' AS "Column", CAST(count(*) FILTER (WHERE "period_datetimeTo_utc" IS NULL) AS BIGINT) AS NA_Count,
         CAST(count(*) FILTER (WHERE regexp_full_match(coalesce(CASE WHEN NOT "period_datetimeTo_utc" IS NULL THEN CAST("period_datetimeTo_utc" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*')) AS BIGINT) AS BlankString_Count,
         CAST(count(*) FILTER (WHERE ("period_datetimeTo_utc" IS NULL) OR (regexp_full_match(coalesce(CASE WHEN NOT "period_datetimeTo_utc" IS NULL THEN CAST("period_datetimeTo_utc" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*'))) AS BIGINT) AS missing_rows FROM aq_readings
  UNION ALL
  SELECT 'fetched_at' AS "Column", CAST(count(*) FILTER (WHERE "fetched_at" IS NULL) AS BIGINT) AS NA_Count,
         CAST(count(*) FILTER (WHERE regexp_full_match(coalesce(CASE WHEN NOT "fetched_at" IS NULL THEN CAST("fetched_at" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*')) AS BIGINT) AS BlankString_Count,
         CAST(count(*) FILTER (WHERE ("fetched_at" IS NULL) OR (regexp_full_match(coalesce(CASE WHEN NOT "fetched_at" IS NULL THEN CAST("fetched_at" AS VARCHAR) END, ''), '[\\s\\v\\p{Z}\\x{85}]*'))) AS BIGINT) AS missing_rows FROM aq_readings
)
"""
