"""Window operators: gapless row ids, averaged ranks, shares within groups, first n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_count(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(64, 4 * parts)


def with_row_id(df: DataFrame, name: str = "RowID", order_by: Sequence[str] | None = None,
                buckets: int | None = None) -> DataFrame:
    """Number rows 1..n without gaps, the id column first.

    A global ``row_number`` would pull every row into one task. Instead rows are spread over
    hash buckets of ``order_by`` (all columns by default), numbered inside each bucket, and
    shifted by the cumulative size of the earlier buckets. The bucket-size table has at most
    ``buckets`` rows, so its prefix sum and broadcast are bounded. The input is read twice,
    so pass a materialised table.
    """
    keys = list(order_by or df.columns)
    nb = buckets or _bucket_count(df)
    bucketed = df.withColumn("_rid_b", F.pmod(F.xxhash64(*keys), F.lit(nb)))
    sizes = bucketed.groupBy("_rid_b").agg(F.count(F.lit(1)).alias("_rid_n"))
    offsets = sizes.withColumn(
        "_rid_off",
        F.sum("_rid_n").over(Window.orderBy("_rid_b").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_rid_b", F.coalesce("_rid_off", F.lit(0)).alias("_rid_off"))
    numbered = bucketed.withColumn("_rid_rn", F.row_number().over(Window.partitionBy("_rid_b").orderBy(*keys)))
    out = numbered.join(F.broadcast(offsets), "_rid_b")
    return out.select((F.col("_rid_off") + F.col("_rid_rn")).cast("bigint").alias(name), *df.columns)


def rank_average(df: DataFrame, col: str, name: str = "rank", desc: bool = True,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Rank rows by ``col``; tied rows share the mean of their positions (1 is the largest by default).

    Meant for aggregated rows (one per group), where an unpartitioned window is bounded.
    """
    order = F.col(col).desc_nulls_last() if desc else F.col(col).asc_nulls_last()
    w = Window.partitionBy(*partition_by).orderBy(order)
    ties = Window.partitionBy(*partition_by, col)
    return df.withColumn(name, (F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0).cast("double"))


def share_within(df: DataFrame, group: Sequence[str], count_col: str = "n", name: str = "pct") -> DataFrame:
    """Each row's ``count_col`` divided by its group's total."""
    return df.withColumn(name, F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group)))


def first_n_per_group(df: DataFrame, keys: Sequence[str], n: int, order_by: Sequence[Column | str],
                      rank_name: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_by`` order (Spark plans a group limit)."""
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    col = rank_name or "_first_n_rn"
    out = df.withColumn(col, rn).where(F.col(col) <= n)
    return out if rank_name else out.drop(col)


def with_ordered_index(df: DataFrame, name: str, first_key: str, rest_keys: Sequence[str] = (),
                       slices: Sequence[Column] = ()) -> DataFrame:
    """Number rows 1..n in (first_key, rest_keys...) order without a single-partition window.

    Rows are numbered inside slices of each ``first_key`` group and shifted by the sizes of the
    slices and groups before them. ``slices`` are expressions that never fall while ``rest_keys``
    rise, such as a month for a time; one task numbers one slice, so a large group needs them.
    """
    part = F.struct(F.lit(0), *slices)
    sizes = df.groupBy(F.col(first_key).alias("_oi_key"), part.alias("_oi_slice")).agg(F.count(F.lit(1)).alias("_oi_n"))
    groups = sizes.groupBy(F.col("_oi_key").alias("_oi_group")).agg(F.sum("_oi_n").alias("_oi_n"))

    def before(window):
        return F.coalesce(F.sum("_oi_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    groups = groups.select("_oi_group", before(Window.orderBy("_oi_group")).alias("_oi_above"))
    sizes = sizes.select("_oi_key", "_oi_slice", before(Window.partitionBy("_oi_key").orderBy("_oi_slice")).alias("_oi_off"))
    offsets = sizes.join(groups, F.col("_oi_key").eqNullSafe(F.col("_oi_group")))
    numbered = df.withColumn("_oi_part", part)
    numbered = numbered.withColumn("_oi_rn", F.row_number().over(
        Window.partitionBy(first_key, "_oi_part").orderBy(*rest_keys)))
    joined = numbered.join(offsets, numbered[first_key].eqNullSafe(offsets["_oi_key"])
                           & F.col("_oi_part").eqNullSafe(F.col("_oi_slice")))
    number = F.col("_oi_above") + F.col("_oi_off") + F.col("_oi_rn")
    return joined.select(*df.columns, number.cast("bigint").alias(name))
