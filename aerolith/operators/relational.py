"""Relational operators: filters by a mean or top groups, keyed patches, repeats and top-k tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give the columns new names by position."""
    return df.toDF(*names)


def filter_above_mean(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is strictly above the column mean (a scalar subquery, planned once)."""
    return df.where(F.col(col) > df.select(F.avg(col)).scalar())


def repeat_rows(df: DataFrame, times: str, copy: str = "copy", chunk: int = 1 << 16) -> DataFrame:
    """Repeat each row ``times`` times (a column), numbering copies 1..times; none for null or below 1.

    A row is first cut into runs of ``chunk`` copies, which are dealt over all tasks, so one very
    large count neither fills an array nor keeps a single task busy.
    """
    n = F.col(times).cast("bigint")
    runs = df.where(n >= 1).withColumn("_run", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk))))
    runs = runs.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    copies = F.sequence(F.col("_run") * chunk + 1, F.least(n, (F.col("_run") + 1) * chunk))
    return runs.withColumn(copy, F.explode(copies)).drop("_run")


def look_up(rows: DataFrame, table: DataFrame, key: str, spread: int = 16) -> DataFrame:
    """Left-join ``table``, which has one row per ``key`` at most, to any number of ``rows``.

    The rows of a key are dealt to ``spread`` tasks, each with a copy of the key's entry, so a key that
    many rows share burdens none of them. Only the entries are held in memory; rows are never sorted.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)))
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))))
    return parted.join(copies.hint("shuffle_hash"), [key, "_part"], "left").drop("_part")


def keep_top_groups(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in ``top`` (a bounded top-k table, so it is broadcast)."""
    return df.join(F.broadcast(top.select(key)), on=df[key].eqNullSafe(top[key]), how="left_semi")


def upsert_values(base: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace rows of ``base`` whose key appears in ``updates`` and append new keys."""
    kept = base.join(updates.select(*key), on=list(key), how="left_anti")
    return kept.unionByName(updates.select(*base.columns))


def head(df: DataFrame, n: int, order_by: Sequence[Column], pos: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 1..n (Spark plans a top-k, no full sort)."""
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(pos, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_k_by_count(df: DataFrame, key: str, k: int, name: str = "n", place: str = "place") -> DataFrame:
    """The ``k`` keys with the most rows, ties by key ascending, numbered 1..k."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    order = [F.col(name).desc(), F.col(key).asc_nulls_last()]
    return head(counts, k, order, place).select(place, key, name)


def top_k_by_mean(df: DataFrame, key: str, col: str, k: int, name: str = "mean",
                  place: str = "place") -> DataFrame:
    """The ``k`` keys with the highest mean of ``col``, ties by key, numbered 1..k."""
    means = df.groupBy(key).agg(F.avg(col).alias(name), F.count(F.lit(1)).alias("n"))
    order = [F.col(name).desc_nulls_last(), F.col(key).asc_nulls_last()]
    return head(means, k, order, place).select(place, key, name, "n")


def order_levels(summary: DataFrame, key: str, by: Sequence[str], name: str = "level") -> DataFrame:
    """Number category levels 1..k by the summary columns ``by`` then ``key``, nulls last.

    ``summary`` has one row per level (a mean or median per category, say), so the ordering
    window runs over the levels only.
    """
    order = [F.col(c).asc_nulls_last() for c in [*by, key]]
    return summary.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
