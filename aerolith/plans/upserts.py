"""Keyed tables kept current by merging batches: the latest reading per sensor, pollutant and period.

A later fetch of the same period replaces the earlier value. Spark has no MERGE without a
table format, so the keyed table is kept in version folders partitioned by period year: a
merge reduces the batch to one row per key (partial aggregation, so re-fetched copies never
cross the shuffle), combines it with the current rows of the years it touches only, and writes
those years as a new version. The step that makes the version current also records the batch id,
so applying a batch again leaves the table unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.text import normalize_label
from aerolith.plans.readings import READING_COLUMNS, complete_rows, raw_readings, with_parsed_period
from aerolith.session import scratch_path

UPSERT_KEY = ["sensor_id", "Pollutant", "datetime_clean"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []


def _commits(spark: SparkSession, table: str) -> dict[int, str]:
    """The batch id that each committed version applied, by version number."""
    found = (name.split("=", 1) for name in _names(spark, f"{table}/_commits"))
    return {int(version): unquote(batch) for version, batch in found}


def _commit(spark: SparkSession, table: str, version: int, batch_id: str) -> None:
    """Make a written version current and record its batch, both by creating one empty file."""
    fs, p = _fs(spark, f"{table}/_commits/{version}={quote(batch_id, safe='')}")
    fs.create(p, False).close()


def _current_parts(spark: SparkSession, table: str) -> dict[int, str]:
    """For each partition value, the folder of its newest committed version: {part: ".../v=N/_part=P"}."""
    return {int(name.removeprefix("_part=")): f"{table}/v={version}/{name}"
            for version in sorted(_commits(spark, table)) for name in _names(spark, f"{table}/v={version}")
            if name.startswith("_part=")}


def _next_version(spark: SparkSession, table: str) -> int:
    """A number above every version folder, those of unfinished merges included."""
    return max((int(name[2:]) for name in _names(spark, table) if name.startswith("v=")), default=-1) + 1


def _read_parts(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    return spark.read.option("basePath", table).parquet(*paths).drop("v")


def was_merged(spark: SparkSession, table: str, batch_id: str) -> bool:
    return batch_id in _commits(spark, table).values()


def period_year(partition: str) -> Column:
    """The UTC calendar year by which the keyed table is partitioned."""
    return F.year(F.to_utc_timestamp(F.col(partition), F.current_timezone()))


def read_keyed(spark: SparkSession, table: str, years: Iterable[int] | None = None) -> DataFrame | None:
    """The current keyed table (newest version of every partition), of all or of some period years.

    None if nothing was merged yet, or nothing in these years.
    """
    parts = _current_parts(spark, table)
    if years is not None:
        parts = {year: parts[year] for year in years if year in parts}
    return _read_parts(spark, table, sorted(parts.values())).drop("_part") if parts else None


def reduce_latest(batch: DataFrame, key: Sequence[str], ts: str, value: str) -> DataFrame:
    """One row per key: the value and time of the latest row (ties to the largest value) and a row count."""
    return batch.groupBy(*key).agg(
        F.max(F.struct(F.col(ts).alias("ts"), F.col(value).alias("v"))).alias("_latest"),
        F.count(F.lit(1)).alias("versions"))


def merge_latest(spark: SparkSession, table: str, batch: DataFrame, batch_id: str, key: Sequence[str] = UPSERT_KEY,
                 ts: str = "fetched_at", value: str = "value", partition: str = "datetime_clean",
                 counted: bool = True) -> DataFrame:
    """Merge ``batch`` into the keyed table at ``table`` and return the current table.

    A new key is inserted; an existing key takes the batch's row when it is later. The table is
    partitioned by the year of ``partition`` (a key column), and a merge reads and rewrites only
    the years present in the batch: they go into a new version folder, while untouched years
    stay in older ones. A batch id that was already applied is skipped. Data and batch id take
    effect together, so a merge that was cut short leaves no trace and can be run again. One
    merge at a time may write to a table. ``versions`` counts the rows seen for a key; a batch that isn't
    ``counted`` adds none, so merging it again under another id changes nothing.
    """
    if was_merged(spark, table, batch_id) and (merged := read_keyed(spark, table)) is not None:
        return merged
    batch = batch.withColumn("_part", period_year(partition))
    reduced = reduce_latest(batch, [*key, "_part"], ts, value)
    if not counted:
        reduced = reduced.withColumn("versions", F.lit(0).cast("bigint"))
    current = _current_parts(spark, table)
    prior_paths = []
    if current:
        # Only the years already in the table need reading; the batch's years (a handful of
        # values, combined map-side) say which.
        touched = [r["_part"] for r in batch.select("_part").distinct().collect()]
        prior_paths = [current[p] for p in touched if p in current]
    if prior_paths:
        prior = _read_parts(spark, table, prior_paths).select(
            *key, "_part", F.struct(F.col(ts).alias("ts"), F.col(value).alias("v")).alias("_latest"), "versions")
        reduced = prior.unionByName(reduced).groupBy(*key, "_part").agg(
            F.max("_latest").alias("_latest"), F.sum("versions").alias("versions"))
    out = reduced.select(*key, F.col("_latest.v").alias(value), F.col("_latest.ts").alias(ts),
                         F.col("versions").cast("bigint"), "_part")
    nxt = _next_version(spark, table)
    out.write.mode("error").partitionBy("_part").parquet(os.path.join(table, f"v={nxt}"))
    _commit(spark, table, nxt, batch_id)
    merged = read_keyed(spark, table)
    return out.drop("_part") if merged is None else merged  # no parts: nothing but empty batches so far


def keyed_readings(raw: DataFrame) -> DataFrame:
    """Complete, parsed readings with their Pollutant and arrival time (no de-duplication)."""
    parsed = with_parsed_period(complete_rows(raw.select(*READING_COLUMNS, "fetched_at")))
    return parsed.withColumn("Pollutant", normalize_label("parameter_name"))


def merge_raw_readings(spark: SparkSession, table: str, tables: str) -> DataFrame:
    """Merge the landed reading table into the keyed table at ``table``."""
    return merge_latest(spark, table, keyed_readings(raw_readings(spark, tables)), "aq_readings")


def latest_reading_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """One current value per sensor, pollutant and period; a later fetch replaces an earlier one."""
    merged = merge_raw_readings(spark, scratch_path(spark, "latest_readings"), tables)
    return merged.select(*UPSERT_KEY, "value", "fetched_at", "versions")


LATEST_READING_UPSERT_SQL = r"""
WITH k AS (
  SELECT sensor_id, upper(regexp_replace(parameter_name, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS Pollutant,
         try_strptime(period_datetimeFrom_utc, '%Y-%m-%dT%H:%M:%SZ') AS datetime_clean, value, fetched_at
  FROM aq_readings
  WHERE value IS NOT NULL AND location_name IS NOT NULL AND parameter_name IS NOT NULL
    AND regexp_full_match(period_datetimeFrom_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
    AND try_strptime(period_datetimeFrom_utc, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
)
SELECT sensor_id, Pollutant, datetime_clean, max_by(value, (fetched_at, value)) AS value,
       max(fetched_at) AS fetched_at, CAST(count(*) AS BIGINT) AS versions
FROM k GROUP BY 1, 2, 3
"""
