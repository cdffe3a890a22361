"""Rows of an ordered table by their position, without sorting the table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.session import materialize


def _asked(low: Column, high: Column, positions: Sequence[int], every: int | None) -> Column:
    """The requested positions above ``low`` and up to ``high``."""
    listed = F.array(*[F.lit(int(p)) for p in sorted(set(positions))]).cast("array<bigint>")
    found = F.filter(listed, lambda p: (p > low) & (p <= high))
    if every:
        first, last = F.floor(low / every) + 1, F.floor(high / every)
        steps = F.when(first <= last, F.transform(F.sequence(first, last), lambda k: k * every))
        found = F.array_union(found, F.coalesce(steps, F.array().cast("array<bigint>")))
    return found


def rows_at_positions(df: DataFrame, order_by: Sequence[str], positions: Sequence[int] = (), every: int | None = None,
                      name: str = "pos") -> DataFrame:
    """Rows at the 1-based ``positions``, and at each multiple of ``every``, in ``order_by`` order.

    Returns ``name`` and the ``order_by`` columns. Positions past the last row give no row. Rows equal in
    all ``order_by`` columns take neighbouring positions, which doesn't show in what is returned.

    Equal rows are counted first, so a value that very many rows share is one row from then on. The
    counted rows are dealt to ranges by splitters that Spark samples. The sizes of the ranges tell which
    of them hold a requested position, and only those are ranked, each by itself.
    """
    spark, keys = df.sparkSession, list(order_by)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(ranges, *keys)
    stored = materialize(counted.withColumn("_range", F.spark_partition_id()), spark, "ordered-ranges")
    # One row per range: this window is bounded by the number of shuffle partitions.
    upto = F.sum("_n").over(Window.orderBy("_range"))
    sizes = stored.groupBy("_range").agg(F.sum("_n").alias("_n")).withColumn("_upto", upto)
    below = F.col("_upto") - F.col("_n")
    holds = F.exists(F.array(*[F.lit(int(p)) for p in positions]).cast("array<bigint>"), lambda p: (p > below) & (p <= F.col("_upto")))
    if every:
        holds = holds | (F.floor(below / every) < F.floor(F.col("_upto") / every))
    wanted = sizes.where(holds).select("_range", below.alias("_below"))
    place = F.sum("_n").over(Window.partitionBy("_range").orderBy(*keys)) + F.col("_below")
    ranked = stored.join(F.broadcast(wanted), "_range").withColumn("_place", place)
    at = F.explode(_asked(F.col("_place") - F.col("_n"), F.col("_place"), positions, every))
    return ranked.select(at.alias(name), *keys)
