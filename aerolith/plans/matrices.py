"""Arithmetic over the stored matrices and 3-d arrays.

``matrix_cells`` holds, per problem (``pair_id``), a left and a right square matrix or one
3-d array, as sparse 1-based coordinates. Each job works on all problems at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.numeric import arithmetic
from aerolith.operators.matrix import aligned, matmul, number_cells, reduce_margins, reshape, slice_cells, transpose
from aerolith.session import read_table

KEY = ["pair_id"]


def cells(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "matrix_cells")


def _pair_sides(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Left and right matrices of the pairs that have both."""
    df = cells(spark, tables)
    both = (df.where(F.col("role").isin("left", "right")).groupBy("pair_id")
            .agg(F.count_distinct("role").alias("_roles")).where(F.col("_roles") == 2).select("pair_id"))
    a = df.where(F.col("role") == "left").join(both, "pair_id", "left_semi")
    b = df.where(F.col("role") == "right").join(both, "pair_id", "left_semi")
    return a, b


def matrix_transpose(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored matrix with row and column swapped."""
    m = cells(spark, tables).where(F.col("role").isin("left", "right")).select("pair_id", "role", "i", "j", "value")
    return transpose(m).select("pair_id", "role", "i", "j", "value")


def matrix_elementwise(spark: SparkSession, tables: str) -> DataFrame:
    """Element-wise sum and product of the two matrices of each pair."""
    a, b = _pair_sides(spark, tables)
    return aligned(a, b, ["pair_id", "i", "j"]).select(
        "pair_id", "i", "j", arithmetic("a", "+", "b").alias("sum"), arithmetic("a", "*", "b").alias("product"))


def matrix_multiply(spark: SparkSession, tables: str) -> DataFrame:
    """Matrix product of each pair's left and right matrices (the inner join keeps only pairs with both)."""
    df = cells(spark, tables)
    a = df.where(F.col("role") == "left")
    b = df.where(F.col("role") == "right")
    return matmul(a, b, KEY).select("pair_id", "i", "k", "value")


def array_slice(spark: SparkSession, tables: str, i0: int = 2, k0: int = 2) -> DataFrame:
    """The slice [i0, , k0] of every 3-d array, numbered along j."""
    arr = cells(spark, tables).where(F.col("role") == "array")
    return slice_cells(arr, KEY, {"i": i0, "k": k0}, "j", "pos")


def array_margin_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Sum and mean of each 3-d array over each index of each margin."""
    arr = cells(spark, tables).where(F.col("role") == "array")
    return reduce_margins(arr, KEY)


def reshape_vector(spark: SparkSession, tables: str, nrow: int = 3, byrow: bool = False) -> DataFrame:
    """Each left matrix read as a vector in (i, j) order and laid out with ``nrow`` rows."""
    left = cells(spark, tables).where(F.col("role") == "left").select("pair_id", "i", "j", "value")
    vec = number_cells(left, KEY, ["i", "j"]).select("pair_id", "pos", "value")
    return reshape(vec, KEY, nrow, byrow)


def vector_arithmetic(spark: SparkSession, tables: str) -> DataFrame:
    """Element-wise arithmetic of the diagonals of each pair's matrices, aligned by position."""
    df = cells(spark, tables).where(F.col("i") == F.col("j"))
    a = df.where(F.col("role") == "left").select("pair_id", F.col("i").alias("pos"), F.col("value").alias("a"))
    b = df.where(F.col("role") == "right").select("pair_id", F.col("i").alias("pos"), F.col("value").alias("b"))
    z = a.join(b, ["pair_id", "pos"])
    return z.select("pair_id", "pos", *[arithmetic("a", op, "b").alias(name) for name, op in
                                        (("add", "+"), ("sub", "-"), ("mul", "*"), ("div", "/"), ("mod", "%%"),
                                         ("pow", "^"))])


# ---- reference SQL (DuckDB dialect) ------------------------------------------------------------

MATRIX_TRANSPOSE_SQL = """
SELECT pair_id, role, j AS i, i AS j, value FROM matrix_cells WHERE role IN ('left', 'right')
"""

_PAIRS = """
WITH both_sides AS (SELECT pair_id FROM matrix_cells WHERE role IN ('left', 'right')
                    GROUP BY 1 HAVING count(DISTINCT role) = 2),
a AS (SELECT * FROM matrix_cells WHERE role = 'left' AND pair_id IN (SELECT pair_id FROM both_sides)),
b AS (SELECT * FROM matrix_cells WHERE role = 'right' AND pair_id IN (SELECT pair_id FROM both_sides))
"""

MATRIX_ELEMENTWISE_SQL = _PAIRS + """
SELECT coalesce(a.pair_id, b.pair_id) AS pair_id, coalesce(a.i, b.i) AS i, coalesce(a.j, b.j) AS j,
       (CASE WHEN a.pair_id IS NULL THEN 0 ELSE a.value END) + (CASE WHEN b.pair_id IS NULL THEN 0 ELSE b.value END) AS sum,
       (CASE WHEN a.pair_id IS NULL THEN 0 ELSE a.value END) * (CASE WHEN b.pair_id IS NULL THEN 0 ELSE b.value END) AS product
FROM a FULL OUTER JOIN b ON a.pair_id = b.pair_id AND a.i = b.i AND a.j = b.j
"""

MATRIX_MULTIPLY_SQL = _PAIRS + """
SELECT a.pair_id, a.i, b.j AS k,
       CASE WHEN count(*) FILTER (WHERE a.value IS NULL OR b.value IS NULL) > 0 THEN NULL
            ELSE sum(a.value * b.value) END AS value
FROM a JOIN b ON a.pair_id = b.pair_id AND a.j = b.i
GROUP BY 1, 2, 3
"""

ARRAY_SLICE_SQL = """
SELECT pair_id, j AS pos, value FROM matrix_cells WHERE role = 'array' AND i = 2 AND k = 2
"""

ARRAY_MARGIN_SUMS_SQL = """
WITH arr AS (SELECT * FROM matrix_cells WHERE role = 'array'),
dims AS (SELECT pair_id, max(i) AS di, max(j) AS dj, max(k) AS dk FROM arr GROUP BY 1),
long AS (SELECT pair_id, 'i' AS margin, i AS "index", value FROM arr
         UNION ALL SELECT pair_id, 'j', j, value FROM arr UNION ALL SELECT pair_id, 'k', k, value FROM arr)
SELECT l.pair_id, margin, "index", coalesce(sum(value), 0) AS total,
       coalesce(sum(value), 0) / CASE margin WHEN 'i' THEN any_value(dj * dk) WHEN 'j' THEN any_value(di * dk)
                                              ELSE any_value(di * dj) END AS mean
FROM long l JOIN dims d ON l.pair_id = d.pair_id
GROUP BY 1, 2, 3
"""

RESHAPE_VECTOR_SQL = """
WITH v AS (SELECT pair_id, row_number() OVER (PARTITION BY pair_id ORDER BY i, j) AS pos, value
           FROM matrix_cells WHERE role = 'left')
SELECT pair_id, CAST((pos - 1) % 3 + 1 AS BIGINT) AS i, CAST((pos - 1) // 3 + 1 AS BIGINT) AS j, value FROM v
"""

VECTOR_ARITHMETIC_SQL = """
WITH a AS (SELECT pair_id, i AS pos, value AS a FROM matrix_cells WHERE role = 'left' AND i = j),
b AS (SELECT pair_id, i AS pos, value AS b FROM matrix_cells WHERE role = 'right' AND i = j),
z AS (SELECT * FROM a JOIN b USING (pair_id, pos))
SELECT pair_id, pos, a + b AS add, a - b AS sub, a * b AS mul,
       CASE WHEN b <> 0 THEN a / b END AS div,
       CASE WHEN b <> 0 THEN a - b * floor(a / b) END AS mod,
       CASE WHEN isfinite(pow(a, b)) THEN pow(a, b) END AS pow
FROM z
"""
