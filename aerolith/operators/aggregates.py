"""Aggregations: counts, means, column statistics, modes, profiles and missing-value audits.

Each multi-column summary is one pass: columns are unpivoted into (column, value) rows and
aggregated by column, so the work is spread over tasks and partial aggregation runs before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.text import trim_unicode
from aerolith.operators.quantiles import exact_quantiles, long_values


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key combination; a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, keys: Sequence[str], col: str, name: str = "mean") -> DataFrame:
    """Mean of non-null ``col`` per group, with the group's row count and used count."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name), F.count(F.lit(1)).alias("n"),
                                 F.count(col).alias("n_used"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType | T.FloatType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Length, nulls, sum, mean, sample variance and sd, median, min and max per column."""
    long = long_values(df, cols)
    stats = long.groupBy("column").agg(
        F.count("value").alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.sum("value").alias("sum"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("var"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    med = exact_quantiles(long, "value", [0.5], by=["column"]).select("column", F.col("quantile").alias("median"))
    return stats.join(med, "column", "left").select(
        "column", "n", "n_null", "sum", "mean",
        F.when(F.col("n") >= 2, F.col("var")).alias("var"),
        F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
        "median", "min", "max")


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """Rows per (column, value as text) for several columns in one pass; null is its own value."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), name, value)
    return long.groupBy(name, value).agg(F.count(F.lit(1)).alias("n"))


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Commonest non-null value per column: (column, mode, mode_n); ties to the smallest value."""
    counts = value_counts(df, cols).where(F.col("value").isNotNull())
    return counts.groupBy("column").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode"),
        F.max("n").alias("mode_n"))


def mode_first_seen(df: DataFrame, col: str, order_by: str) -> DataFrame:
    """Commonest non-null value of ``col``, ties to the value seen first in ``order_by`` order."""
    per = df.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias("n"), F.min(order_by).alias("first"))
    return per.agg(F.min_by(col, F.struct(-F.col("n"), F.col("first"))).alias("mode"))


def null_counts(df: DataFrame, total_name: str = "__total__", only_missing: bool = False) -> DataFrame:
    """Null cells per column (NaN counts as null) plus a grand total row; optionally only columns with nulls."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull() | F.isnan(c) if isinstance(f.dataType, T.DoubleType | T.FloatType) else c.isNull()
        exprs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*exprs)
    long = wide.unpivot([], df.columns, "column", "nulls")
    total = long.agg(F.lit(total_name).alias("column"), F.sum("nulls").alias("nulls"))
    out = long.unionByName(total)
    if only_missing:
        out = out.where(F.col("nulls") > 0)
    return out.select("column", F.col("nulls").cast("bigint").alias("nulls"), (F.col("nulls") > 0).alias("has_missing"))


def missing_audit(df: DataFrame) -> DataFrame:
    """Nulls and blank strings per column in one pass.

    ``BlankString_Count`` turns nulls into the empty string first, so a null counts as blank
    too and ``TotalMissing`` counts it twice; ``missing_rows`` counts each missing cell once.
    """
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_null = c.isNull() | F.isnan(c) if isinstance(f.dataType, T.DoubleType | T.FloatType) else c.isNull()
        as_text = F.coalesce(F.when(~is_null, c.cast("string")), F.lit(""))
        blank = trim_unicode(as_text) == ""
        exprs += [F.count_if(is_null).alias(f"{f.name}\u0001na"),
                  F.count_if(blank).alias(f"{f.name}\u0001blank"),
                  F.count_if(is_null | blank).alias(f"{f.name}\u0001rows")]
    wide = df.agg(*exprs)
    rows = [F.struct(F.lit(f.name).alias("Column"),
                     F.col(f"`{f.name}\u0001na`").alias("NA_Count"),
                     F.col(f"`{f.name}\u0001blank`").alias("BlankString_Count"),
                     F.col(f"`{f.name}\u0001rows`").alias("missing_rows")) for f in df.schema.fields]
    long = wide.select(F.inline(F.array(*rows)))
    return long.select("Column", "NA_Count", "BlankString_Count",
                       (F.col("NA_Count") + F.col("BlankString_Count")).alias("TotalMissing"), "missing_rows")


def nulls_per_row(df: DataFrame) -> DataFrame:
    """Histogram of null cells per row: (k, rows). NaN counts as null."""
    terms = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull() | F.isnan(c) if isinstance(f.dataType, T.DoubleType | T.FloatType) else c.isNull()
        terms.append(F.when(miss, 1).otherwise(0))
    k = terms[0]
    for t in terms[1:]:
        k = k + t
    return df.select(k.cast("int").alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("rows"))


def profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type, rows, nulls, distinct count (text) and exact five-number summary (numbers)."""
    nums = numeric_columns(df)
    strs = string_columns(df)
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.typeName()) for f in df.schema.fields], "column string, data_type string")
    basic = [F.count(F.lit(1)).alias("\u0001rows")]
    for f in df.schema.fields:
        basic.append(F.count_if(F.col(f.name).isNull()).alias(f"{f.name}\u0001null"))
    for c in nums:
        basic += [F.min(c).alias(f"{c}\u0001min"), F.max(c).alias(f"{c}\u0001max"), F.avg(c).alias(f"{c}\u0001mean")]
    wide = df.agg(*basic)

    def g(name):
        return F.col(f"`{name}`")

    rows = []
    for f in df.schema.fields:
        c = f.name
        rows.append(F.struct(
            F.lit(c).alias("column"), g("\u0001rows").alias("n_rows"), g(f"{c}\u0001null").alias("n_null"),
            (g(f"{c}\u0001min") if c in nums else F.lit(None).cast("double")).cast("double").alias("min"),
            (g(f"{c}\u0001mean") if c in nums else F.lit(None).cast("double")).cast("double").alias("mean"),
            (g(f"{c}\u0001max") if c in nums else F.lit(None).cast("double")).cast("double").alias("max")))
    long = wide.select(F.inline(F.array(*rows)))
    if nums:
        q = exact_quantiles(long_values(df, nums), "value", [0.25, 0.5, 0.75], by=["column"])
        qw = q.groupBy("column").agg(*[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(a)
                                       for a, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
        long = long.join(qw, "column", "left")
    else:
        long = long.withColumns({a: F.lit(None).cast("double") for a in ("q1", "median", "q3")})
    if strs:
        # Distinct text values per column from one (column, value) count, without per-column distinct aggregates.
        distinct = value_counts(df, strs).where(F.col("value").isNotNull()).groupBy("column").agg(
            F.count(F.lit(1)).alias("n_distinct"))
        long = long.join(distinct, "column", "left").withColumn(
            "n_distinct", F.when(F.col("column").isin(*strs), F.coalesce("n_distinct", F.lit(0))))
    else:
        long = long.withColumn("n_distinct", F.lit(None).cast("bigint"))
    out = long.join(F.broadcast(types), "column")
    return out.select("column", "data_type", "n_rows", "n_null", F.col("n_distinct").cast("bigint"), "min", "q1",
                      "median", "mean", "q3", "max")
