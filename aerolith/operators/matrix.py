"""Matrices and arrays as 1-based coordinate tables ``(key..., i, j[, k], value)``.

Absent cells are zero. Every operator works on many matrices at once, keyed by ``keys``,
so the work is spread by key and coordinate rather than gathered per matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.numeric import arithmetic
from aerolith.session import ship_package


def transpose(m: DataFrame, i: str = "i", j: str = "j") -> DataFrame:
    """Swap the row and column index."""
    return m.select(*[F.col(j).alias(i) if c == i else F.col(i).alias(j) if c == j else F.col(c) for c in m.columns])


def aligned(a: DataFrame, b: DataFrame, on: Sequence[str], left: str = "a", right: str = "b") -> DataFrame:
    """The values of both sides for cells present in either; an absent cell is 0, a present null stays null."""
    here = a.select(*on, F.col("value").alias("_a"), F.lit(True).alias("_ha"))
    there = b.select(*on, F.col("value").alias("_b"), F.lit(True).alias("_hb"))
    return here.join(there, on=list(on), how="full_outer").select(
        *on, F.when(F.col("_ha"), F.col("_a")).otherwise(F.lit(0.0)).alias(left),
        F.when(F.col("_hb"), F.col("_b")).otherwise(F.lit(0.0)).alias(right))


def elementwise(a: DataFrame, b: DataFrame, keys: Sequence[str], op: str,
                name: str = "value", cells: Sequence[str] = ("i", "j")) -> DataFrame:
    """A op B for cells present in either; for several operations on the same sides, start from ``aligned``."""
    on = [*keys, *cells]
    return aligned(a, b, on, "_a", "_b").select(*on, arithmetic("_a", op, "_b").alias(name))


def _dense(rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int], values: pa.ChunkedArray) -> tuple:
    """A block's values (absent cells 0, repeated ones added), which cells are present, and which hold a null."""
    out, present, null = np.zeros(shape), np.zeros(shape, np.float32), np.zeros(shape, np.float32)
    missing = values.is_null().to_numpy()
    np.add.at(out, (rows, columns), values.cast(pa.float64()).fill_null(0.0).to_numpy())
    present[rows, columns] = 1
    null[rows[missing], columns[missing]] = 1
    return out, present, null


def _block_product(keys: Sequence[str]):
    """Multiply one block of a left matrix by one of a right; only cells with a term are returned."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        i, k = (t[c].combine_chunks().dictionary_encode(null_encoding="encode") for t, c in ((left, "i"), (right, "k")))
        inner, place = np.unique(np.concatenate([left["_m"].to_numpy(), right["_m"].to_numpy()]), return_inverse=True)
        a, has_a, null_a = _dense(i.indices.to_numpy(), place[:left.num_rows], (len(i.dictionary), len(inner)), left["_a"])
        b, has_b, null_b = _dense(place[left.num_rows:], k.indices.to_numpy(), (len(inner), len(k.dictionary)), right["_b"])
        if np.isfinite(a).all() and np.isfinite(b).all():
            total = a @ b
        else:  # an absent cell takes no part, while 0 times infinity would
            total = np.zeros((len(a), b.shape[1]))
            for m in range(len(inner)):
                at = np.ix_(np.flatnonzero(has_a[:, m]), np.flatnonzero(has_b[m]))
                total[at] += np.outer(a[at[0].ravel(), m], b[m, at[1].ravel()])
        rows, columns = np.nonzero(has_a @ has_b)
        null = (null_a @ has_b + has_a @ null_b)[rows, columns] > 0
        first = pa.array(np.zeros(len(rows), np.int64))
        return pa.table({**{key: left[key].take(first) for key in keys}, "i": i.dictionary.take(pa.array(rows)),
                         "k": k.dictionary.take(pa.array(columns)), "_p": pa.array(total[rows, columns], mask=null)})
    return run


def matmul(a: DataFrame, b: DataFrame, keys: Sequence[str], size: int = 512) -> DataFrame:
    """C(i, k) = sum_j A(i, j) B(j, k); null if any present term holds a null.

    Only (i, k) with at least one term whose two factors are both present appear.

    There are far more terms than cells, so terms are never shuffled: both matrices are cut into
    blocks of about ``size`` rows and columns, each pair of blocks that meet is multiplied within
    a task, and only the blocks' sums are added up.
    """
    spark = a.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    inner = F.col("_m").isNotNull()
    named = [F.col(key).alias(key) for key in keys]  # new columns, as both sides may come from one table
    left = a.select(*named, "i", F.col("j").cast("bigint").alias("_m"), F.col("value").alias("_a")).where(inner)
    right = b.select(*keys, F.col("i").cast("bigint").alias("_m"), F.col("j").alias("k"), F.col("value").alias("_b")).where(inner)

    def blocks(column: str):
        return F.ceil(F.approx_count_distinct(column) / size).cast("int")

    def block(column: str, count: str):
        return F.pmod(F.xxhash64(column), F.greatest(count, F.lit(1))).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1))

    shapes = (left.groupBy(*keys).agg(blocks("i").alias("_ni"), blocks("_m").alias("_nm"))
              .join(right.groupBy(*keys).agg(blocks("k").alias("_nk")), list(keys)))
    left = left.join(shapes, list(keys)).select(*keys, "i", "_m", "_a", block("i", "_ni").alias("_bi"),
                                                block("_m", "_nm").alias("_bm"), every("_nk").alias("_bk"))
    right = right.join(shapes, list(keys)).select(*keys, "_m", "k", "_b", every("_ni").alias("_bi"),
                                                  block("_m", "_nm").alias("_bm"), block("k", "_nk").alias("_bk"))
    by = [*keys, "_bi", "_bm", "_bk"]
    schema = T.StructType([*left.select(*keys, "i").schema, right.schema["k"], T.StructField("_p", T.DoubleType())])
    # The number of tasks is set, as the work of a task is far greater than its bytes suggest.
    sums = (left.repartition(parts, *by).groupBy(*by).cogroup(right.repartition(parts, *by).groupBy(*by))
            .applyInArrow(_block_product(keys), schema))
    return sums.groupBy(*keys, "i", "k").agg(
        F.when(F.count_if(F.col("_p").isNull()) > 0, F.lit(None).cast("double")).otherwise(F.sum("_p")).alias("value"))


def slice_cells(arr: DataFrame, keys: Sequence[str], fixed: dict[str, int], free: str, pos: str = "pos") -> DataFrame:
    """Cells with the ``fixed`` indexes, renumbered along the one ``free`` axis (already 1-based)."""
    cond = F.lit(True)
    for c, v in fixed.items():
        cond = cond & (F.col(c) == v)
    return arr.where(cond).select(*keys, F.col(free).alias(pos), "value")


def reduce_margins(arr: DataFrame, keys: Sequence[str], axes: Sequence[str] = ("i", "j", "k")) -> DataFrame:
    """Sum and mean over every margin: (keys..., margin, index, total, mean).

    ``mean`` divides by the number of cells of the slice in the full box 1..max on each axis,
    absent cells counting as zero.
    """
    dims = arr.groupBy(*keys).agg(*[F.max(a).alias(f"_d_{a}") for a in axes])
    long = arr.select(*keys, "value", F.inline(F.array(*[
        F.struct(F.lit(a).alias("margin"), F.col(a).alias("index")) for a in axes])))
    totals = long.groupBy(*keys, "margin", "index").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"))
    out = totals.join(dims, on=list(keys))
    size = None
    for a in axes:
        other = 1
        for b in axes:
            if b != a:
                other = F.col(f"_d_{b}") * other
        size = F.when(F.col("margin") == a, other) if size is None else size.when(F.col("margin") == a, other)
    return out.select(*keys, "margin", "index", "total", (F.col("total") / size).alias("mean"))


def number_cells(m: DataFrame, keys: Sequence[str], order: Sequence[str], pos: str = "pos") -> DataFrame:
    """Number each matrix's cells 1..n in ``order``.

    Cells are numbered within the slices that the first column of ``order`` cuts, each in its own
    task, and moved on by the sizes of the slices before; a matrix is never in one task whole.
    """
    first, *rest = order
    part = [*keys, first]
    sizes = m.groupBy(*(F.col(c).alias(f"_{c}") for c in part)).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*(f"_{k}" for k in keys)).orderBy(f"_{first}").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    inside = m.withColumn("_inside", F.row_number().over(Window.partitionBy(*part).orderBy(*(rest or [first]))))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in part))
    return inside.join(sizes, same).select(*(c for c in m.columns if c != pos),
                                           (F.col("_before") + F.col("_inside")).cast("bigint").alias(pos))


def reshape(vec: DataFrame, keys: Sequence[str], nrow: int, byrow: bool = False, pos: str = "pos") -> DataFrame:
    """Lay a 1-based vector out as an ``nrow``-row matrix, by column (default) or by row."""
    p = F.col(pos) - 1
    if byrow:
        longest = vec.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.ceil(F.max(pos) / nrow).alias("_ncol"))
        vec = vec.join(longest, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys)))
        i, j = F.floor(p / F.col("_ncol")) + 1, F.pmod(p, F.col("_ncol")) + 1
    else:
        i, j = F.pmod(p, F.lit(nrow)) + 1, F.floor(p / F.lit(nrow)) + 1
    return vec.select(*keys, i.cast("bigint").alias("i"), j.cast("bigint").alias("j"), "value")
