"""Which stretches of each sensor's active time still have to be requested."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.dates import parse_utc, utc_text
from aerolith.session import read_table
from aerolith.sources.locations import sensor_catalog_rows
from aerolith.sources.responses import result_rows, with_status

#: Intervals are first put in order within stretches of this many seconds (30 days), so that no task holds a sensor's history.
STRETCH = 30 * 86_400
#: A second after all others.
END_OF_TIME = 1 << 40


def intervals(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``key``, ``start`` and ``end`` in seconds, of rows that have a key, two parsable times and some length."""
    timed = df.select(F.col(key), F.unix_seconds(parse_utc(start)).alias("start"), F.unix_seconds(parse_utc(end)).alias("end"))
    return timed.where(F.col(key).isNotNull() & (F.col("start") < F.col("end")))


def gaps(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stretches before, between and after the ``spans`` of each key: ``gap_start`` (null: from the beginning), ``gap_end``.

    A gap lies before a span that starts later than all earlier ones end. The latest end is found in
    two steps, within stretches of time and then over the stretches, so long histories spread over many tasks.
    """
    keys = list(keys)
    spans = spans.groupBy(*keys, "start").agg(F.max("end").alias("end")).withColumn("stretch", F.floor(F.col("start") / STRETCH))
    earlier = (Window.unboundedPreceding, -1)
    over_stretches = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(*earlier)
    before = spans.groupBy(*keys, "stretch").agg(F.max("end").alias("_end")).select(
        *keys, "stretch", F.max("_end").over(over_stretches).alias("_before"))
    within = Window.partitionBy(*keys, "stretch").orderBy("start").rowsBetween(*earlier)
    reached = spans.join(before, [*keys, "stretch"]).withColumn("gap_start", F.greatest("_before", F.max("end").over(within)))
    return reached.where(F.col("gap_start").isNull() | (F.col("gap_start") < F.col("start"))).select(
        *keys, "gap_start", F.col("start").alias("gap_end"))


def united(spans: DataFrame, key: str) -> DataFrame:
    """Overlapping and touching ``spans`` of each key as one: from the end of one gap to the start of the next."""
    closed = spans.unionByName(spans.select(key).distinct().select(key, F.lit(END_OF_TIME).alias("start"), F.lit(END_OF_TIME).alias("end")))
    found = gaps(closed, [key])
    start = F.lag("gap_end").over(Window.partitionBy(key).orderBy("gap_end"))
    return found.select(key, start.alias("start"), F.col("gap_start").alias("end")).where(F.col("start").isNotNull())


def uncovered(active: DataFrame, covered: DataFrame, key: str) -> DataFrame:
    """The longest stretches of ``active`` time that no ``covered`` span touches: key, ``start``, ``end``.

    Both inputs have the key, ``start`` and ``end``; spans may overlap, touch and repeat.
    """
    active = united(active, key)
    last = active.select(key).distinct().select(key, F.lit(END_OF_TIME).alias("start"), F.lit(END_OF_TIME).alias("end"))
    open_time = gaps(covered.unionByName(last), [key])
    both = active.join(open_time, key)
    return both.select(key, F.greatest("start", "gap_start").alias("start"), F.least("end", "gap_end").alias("end")).where("start < end")


def missing_fetch_windows(spark: SparkSession, tables: str) -> DataFrame:
    """The requests to make next: per sensor, the active time for which no landed response has results.

    One request returns at most 100 readings, so a sensor's history has holes until its windows
    have been asked for one by one. Sensors without any response are missing all of their active time.
    """
    catalog = sensor_catalog_rows(read_table(spark, tables, "aq_locations"), read_table(spark, tables, "aq_countries"))
    results = result_rows(with_status(read_table(spark, tables, "aq_responses")), ["sensor_id"])
    missing = uncovered(intervals(catalog, "sensor_id", "date_from", "date_to"),
                        intervals(results, "sensor_id", "period_datetimeFrom_utc", "period_datetimeTo_utc"), "sensor_id")
    path = F.concat(F.lit("/v3/sensors/"), F.col("sensor_id").cast("string"), F.lit("/measurements?datetime_from="), utc_text("start"),
                    F.lit("&datetime_to="), utc_text("end"), F.lit("&limit=100"))
    return missing.select("sensor_id", F.timestamp_seconds("start").alias("datetime_from"),
                          F.timestamp_seconds("end").alias("datetime_to"), path.alias("request_path"))
