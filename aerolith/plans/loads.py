"""Loading of landed service responses into the current reading table.

A load ends in one of two states: nothing happened, or the whole load is in the table. What it
did to each key is recorded before the table changes, results that can't be used are set aside
with the reason, and failed responses are listed, so a load never stops at a bad response.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.dates import parse_utc
from aerolith.functions.text import normalize_label
from aerolith.plans.upserts import UPSERT_KEY, merge_latest, merge_raw_readings, period_year, read_keyed, was_merged
from aerolith.session import materialize, read_table, scratch_path
from aerolith.sources.locations import attach_metadata
from aerolith.sources.responses import STATUS_ERROR, result_rows, with_status

INSERTED, REPLACED, KEPT = "inserted", "replaced", "kept"


def candidate_readings(responses: DataFrame, locations: DataFrame, countries: DataFrame) -> DataFrame:
    """The results of parsed responses as readings, with ``reason`` where one can't be used.

    ``responses`` come from ``with_status`` and keep ``requested_at``, which becomes ``fetched_at``.
    """
    rows = attach_metadata(result_rows(responses, ["response_id", "sensor_id", "requested_at"]), locations, countries)
    rows = rows.withColumnRenamed("requested_at", "fetched_at").withColumns({
        "datetime_clean": parse_utc("period_datetimeFrom_utc"), "Pollutant": normalize_label("parameter_name")})
    return rows.withColumn("reason", F.when(F.col("value").isNull(), "no value")
                           .when(F.col("location_name").isNull(), "unknown place")
                           .when(F.col("parameter_name").isNull(), "no pollutant")
                           .when(F.col("datetime_clean").isNull(), "unusable period start"))


def compare_with_current(current: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """What merging ``accepted`` readings does to each of their keys: the new value and an ``action``.

    The latest reading counts, of several at one time the largest value. Old and new rows
    are reduced by key before they meet, so a key that is fetched over and over is no burden.
    """
    latest = F.struct("fetched_at", "value")
    rows = accepted.select(*UPSERT_KEY, latest.alias("new"), F.lit(None).cast(accepted.select(latest.alias("x")).schema["x"].dataType).alias("old"))
    if current is not None:
        rows = rows.unionByName(current.select(*UPSERT_KEY, latest.alias("old")), allowMissingColumns=True)
    keys = rows.groupBy(*UPSERT_KEY).agg(F.max("new").alias("new"), F.max("old").alias("old"), F.count("new").alias("n_candidates"))
    after = F.greatest("old", "new")
    action = F.when(F.col("old").isNull(), INSERTED).when(F.col("after") != F.col("old"), REPLACED).otherwise(KEPT)
    return (keys.where("n_candidates > 0").withColumn("after", after)
            .select(*UPSERT_KEY, "after.value", "after.fetched_at", "n_candidates", action.alias("action")))


def load_responses(spark: SparkSession, table: str, responses: DataFrame, locations: DataFrame, countries: DataFrame,
                   load_id: str, report: str) -> DataFrame:
    """Merge the results of ``responses`` into the keyed reading table at ``table``.

    Returns one row per key with a usable result: ``value`` and ``fetched_at`` after the load,
    ``n_candidates`` and whether the key was inserted, replaced or kept. Unusable results go to
    ``<report>/rejected_results`` with the reason, failed responses to ``<report>/failed_responses``.

    Neither the order of responses nor how they are split into loads changes the table. A load whose
    ``load_id`` is in the table already only returns what it recorded then.
    """
    record = f"{table}/changes/{quote(load_id, safe='')}"
    if was_merged(spark, table, load_id):
        return spark.read.option("recursiveFileLookup", True).parquet(record).dropDuplicates(UPSERT_KEY)
    columns = ["response_id", "sensor_id", "request_path", "requested_at", "http_status", "status", "n_results", "results"]
    parsed = materialize(with_status(responses).select(*columns), spark, "parsed_responses")
    parsed.where(F.col("status") == STATUS_ERROR).drop("results").write.mode("error").parquet(f"{report}/failed_responses")
    candidates = materialize(candidate_readings(parsed, locations, countries), spark, "candidate_readings")
    candidates.where("reason IS NOT NULL").write.mode("error").parquet(f"{report}/rejected_results")
    accepted = candidates.where("reason IS NULL").select(*UPSERT_KEY, "value", "fetched_at")
    years = [r[0] for r in accepted.select(period_year("datetime_clean")).distinct().collect()]
    changes = compare_with_current(read_keyed(spark, table, years), accepted)
    path = f"{record}/{uuid.uuid4().hex}"  # an attempt that was cut short may have left the same record
    changes.write.mode("error").parquet(path)
    merge_latest(spark, table, accepted, load_id, counted=False)
    return spark.read.parquet(path)


def load_landed_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Load the landed responses on top of the landed readings and tell what became of each reading."""
    table = scratch_path(spark, "current_readings")
    merge_raw_readings(spark, table, tables)
    responses, locations, countries = (read_table(spark, tables, name) for name in ("aq_responses", "aq_locations", "aq_countries"))
    return load_responses(spark, table, responses, locations, countries, "aq_responses", scratch_path(spark, "response_load"))
