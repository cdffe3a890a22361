"""Exact quantiles by linear interpolation between order statistics.

For sorted non-null values x(0..n-1) and probability p, h = (n - 1) p and the quantile is
x(floor h) + (h - floor h) (x(floor h + 1) - x(floor h)). Values are first counted per
distinct value (a partial aggregation, so repeats never cross the shuffle), then a running
count per group locates the two order statistics. Nothing is approximated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def long_values(df: DataFrame, cols: Sequence[str], name: str = "column", value: str = "value",
                ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric ``cols`` into (``name``, ``value``) rows as doubles, NaN read as null."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    long = cast.unpivot(list(ids), list(cols), name, value)
    return long.withColumn(value, F.when(~F.isnan(value), F.col(value)))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    buckets: int = 64, count: str | None = None) -> DataFrame:
    """One row per group and probability: ``by..., prob, quantile, n`` over non-null values.

    Where ``df`` has been counted already, ``count`` names the column that says how often each
    value occurs.

    Distinct values are split into ``buckets`` value ranges per group (boundaries from an
    approximate percentile of the distinct values, which only balances the work); bucket
    sizes give each bucket's starting rank, and values are ranked exactly inside each bucket,
    so no single task sorts a whole group. Groups without values are absent.
    """
    out_keys = list(by)
    by = out_keys or ["_all"]
    v = df.select(*[F.col(c) for c in out_keys] or [F.lit(0).alias("_all")],
                  F.col(value).cast("double").alias("_v"),
                  (F.col(count) if count else F.lit(1)).cast("long").alias("_times")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = v.groupBy(*by, "_v").agg(F.sum("_times").alias("_c"))
    fracs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    bounds = counts.groupBy(*by).agg(F.percentile_approx("_v", fracs, 10000).alias("_bounds"))
    # Without groups the boundary table is a single row, so it is broadcast.
    keyed = counts.join(bounds if out_keys else F.broadcast(bounds), by)
    bucketed = keyed.withColumn("_b", F.size(F.filter("_bounds", lambda x: x < F.col("_v")))).drop("_bounds")
    sizes = bucketed.groupBy(*by, "_b").agg(F.sum("_c").alias("_bn"))
    # At most ``buckets`` rows per group: the prefix sums over bucket sizes are small windows.
    starts = (sizes.withColumn("_start", F.coalesce(F.sum("_bn").over(
        Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_n", F.sum("_bn").over(Window.partitionBy(*by))).drop("_bn"))
    within = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (bucketed.join(starts, [*by, "_b"])
           .withColumn("_hi", F.col("_start") + F.sum("_c").over(within))
           .withColumn("_lo", F.col("_hi") - F.col("_c")))
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    exploded = cum.withColumn("prob", F.explode(prob_arr))
    h = (F.col("_n") - 1) * F.col("prob")
    r0 = F.floor(h)
    r1 = F.least(r0 + 1, F.col("_n") - 1)
    picked = exploded.withColumn("_h", h).withColumn("_r0", r0).withColumn("_r1", r1).where(
        ((F.col("_lo") <= F.col("_r0")) & (F.col("_r0") < F.col("_hi")))
        | ((F.col("_lo") <= F.col("_r1")) & (F.col("_r1") < F.col("_hi"))))
    agg = picked.groupBy(*by, "prob").agg(
        F.max(F.when((F.col("_lo") <= F.col("_r0")) & (F.col("_r0") < F.col("_hi")), F.col("_v"))).alias("_x0"),
        F.max(F.when((F.col("_lo") <= F.col("_r1")) & (F.col("_r1") < F.col("_hi")), F.col("_v"))).alias("_x1"),
        F.first("_h").alias("_h"),
        F.first("_n").alias("n"),
    )
    q = F.col("_x0") + (F.col("_h") - F.floor("_h")) * (F.col("_x1") - F.col("_x0"))
    return agg.select(*out_keys, "prob", q.alias("quantile"), "n")


def quantile_columns(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of several columns in one job: (column, prob, quantile, n)."""
    return exact_quantiles(long_values(df, cols), "value", probs, by=["column"])


def wide_quantiles(df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = (),
                   count: str | None = None) -> DataFrame:
    """Exact quantiles as named columns, one row per group: e.g. {"q1": .25, "median": .5}."""
    long = exact_quantiles(df, value, list(probs.values()), by, count=count)
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("quantile"))).alias(name)
            for name, p in probs.items()]
    return long.groupBy(*by).agg(*aggs)
