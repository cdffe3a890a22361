"""Physical-plan checks: row-level work stays in the JVM and never funnels into one task.

A single-partition exchange is allowed only above aggregated or top-k rows (one row per
group, level or bucket; through a join, its first input is checked); Python UDFs are allowed only in the jobs that evaluate test
statistics or per-series models on aggregated rows.
"""

from __future__ import annotations

import re

import pytest

_PASS_THROUGH = ("Project", "Filter", "Sort", "AQEShuffleRead", "ShuffleQueryStage", "InputAdapter", "BroadcastHashJoin",
                 "SortMergeJoin", "ShuffledHashJoin",
                 "WholeStageCodegen", "ColumnarToRow")
_BOUNDED = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject", "LocalTableScan",
            "Range", "Expand")


def _op(line: str) -> str:
    m = re.search(r"([A-Z][A-Za-z]+)", line)
    return m.group(1) if m else ""


def single_partition_inputs(plan: str) -> list[str]:
    """The first real operator below each single-partition exchange."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            for below in lines[i + 1:]:
                op = _op(below.strip(" +-:*()0123456789"))
                if op and not op.startswith(_PASS_THROUGH):
                    found.append(op)
                    break
    return found


def test_model_fits_run_over_a_fixed_partition_count(spark, odd):
    """Per-location fits sit directly above one fixed-count repartition on the location key."""
    from aerolith.plans import forecasting
    plan = forecasting.pm25_forecast(spark, odd)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "FlatMapGroupsInPandas" in line)
    below = [line for line in lines[at + 1:] if "Exchange" in line]
    assert below and "REPARTITION_BY_NUM" in below[0] and "location_name" in below[0], plan


def test_cleaning_deals_readings_to_a_given_number_of_tasks_once(spark, tmp_path):
    from aerolith.plans.readings import clean_readings
    # Made-up readings, each of which comes twice.
    raw = spark.range(400).selectExpr(
        "id % 5 AS sensor_id", "'A' AS location_name", "'X' AS country", "'pm25' AS parameter_name", "'u' AS parameter_units",
        "double(id % 200) AS value", "concat('2020-01-01T00:', lpad(id % 50, 2, '0'), ':00Z') AS period_datetimeFrom_utc",
        "'e' AS period_datetimeTo_utc")
    raw.write.parquet(str(tmp_path / "raw"))
    raw = spark.read.parquet(str(tmp_path / "raw"))
    dealt = clean_readings(raw, tasks=7)
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert dealt.rdd.getNumPartitions() == 7 and dealt.count() == 200
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, clean_readings(raw).collect()))
