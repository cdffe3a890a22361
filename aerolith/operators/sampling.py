"""Exact, seeded, repeatable sampling without replacement.

Rows are ordered by a seeded 64-bit hash of their key. Taking the first ``n`` rows of that
order is a uniform sample of exactly ``n`` rows that a rerun repeats. To find the cut
without a global sort, rows are counted per hash bucket (the top bits of the hash, which are
monotone in it); whole buckets below the cut are taken outright and only the one bucket
that straddles the cut is ranked. ``sampleBy`` and ``randomSplit`` are not exact, so they
are not used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_SHIFT = 52  # 2 ** 12 buckets of the signed 64-bit hash


def seeded_hash(seed: int, cols: Sequence[str]) -> Column:
    """A seeded 64-bit hash of ``cols`` used as a random sort key."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def take_first_by_hash(df: DataFrame, quota: int | Column, seed: int, key: Sequence[str] | None = None,
                       by: Sequence[str] = (), flag: str | None = None) -> DataFrame:
    """The ``quota`` rows with the smallest seeded hash of ``key`` per ``by`` group.

    ``quota`` is an int or a column evaluated on the per-group counts table (``_n`` is the
    group's size there). With ``flag`` set, every row is returned with a boolean column that
    marks the taken rows; otherwise only taken rows are returned.
    """
    key = list(key or df.columns)
    h = df.withColumn("_sh", seeded_hash(seed, key)).withColumn("_sb", F.shiftright("_sh", _BUCKET_SHIFT))
    sizes = h.groupBy(*by, "_sb").agg(F.count(F.lit(1)).alias("_bn"))
    wcum = Window.partitionBy(*by).orderBy("_sb").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    q = quota if isinstance(quota, Column) else F.lit(int(quota))
    plan = (sizes.withColumn("_hi", F.sum("_bn").over(wcum))
            .withColumn("_n", F.sum("_bn").over(Window.partitionBy(*by)))
            .withColumn("_q", q.cast("bigint"))
            .withColumn("_lo", F.col("_hi") - F.col("_bn"))
            .withColumn("_need", F.when(F.col("_hi") <= F.col("_q"), F.lit(-1))
                        .when(F.col("_lo") < F.col("_q"), F.col("_q") - F.col("_lo"))
                        .otherwise(F.lit(0)))
            .select(*by, "_sb", "_need"))
    joined = h.join(F.broadcast(plan) if not by else plan, on=[*by, "_sb"])
    in_cut = F.row_number().over(Window.partitionBy(*by, "_sb").orderBy("_sh", *key))
    # Rank only inside buckets that straddle the cut; whole buckets are decided by their flag.
    ranked = joined.withColumn(
        "_take",
        F.when(F.col("_need") == -1, F.lit(True)).when(F.col("_need") == 0, F.lit(False))
        .otherwise(F.lit(None).cast("boolean")))
    decided = ranked.where(F.col("_take").isNotNull())
    partial = ranked.where(F.col("_take").isNull()).withColumn("_take", in_cut <= F.col("_need"))
    out = decided.unionByName(partial)
    cols = df.columns
    if flag:
        return out.select(*cols, F.col("_take").alias(flag))
    return out.where("_take").select(*cols)


def sample_n(df: DataFrame, n: int, seed: int, key: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows, seeded and repeatable."""
    return take_first_by_hash(df, n, seed, key)


def balance_classes(df: DataFrame, label: str, seed: int, key: Sequence[str] | None = None) -> DataFrame:
    """Cut every class of ``label`` to the size of the smallest class by seeded sampling."""
    smallest = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c")).agg(F.min("_c").alias("_m"))
    m = smallest.first()["_m"] or 0
    return take_first_by_hash(df, int(m), seed, key, by=[label])


def split_size(n: int, frac: float, rounding: str) -> int:
    """Training size for ``n`` rows: ``floor`` or ``round`` (half away from zero) of frac * n."""
    x = frac * n
    if rounding == "floor":
        return int(x // 1)
    return int(x + 0.5) if x >= 0 else -int(-x + 0.5)


def train_test_split(df: DataFrame, frac: float, seed: int, key: Sequence[str], rounding: str = "floor",
                     set_col: str = "set") -> DataFrame:
    """Label each row 'train' or 'test'; exactly ``split_size(n)`` rows are 'train'."""
    n = df.count()
    taken = take_first_by_hash(df, split_size(n, frac, rounding), seed, key, flag="_train")
    return taken.withColumn(set_col, F.when(F.col("_train"), F.lit("train")).otherwise(F.lit("test"))).drop("_train")
