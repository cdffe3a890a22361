"""Fitted preparation steps: imputation, outlier trimming, scaling and level codes.

Each step is fitted with one aggregation over all rows and applied as column expressions.
Fitted parameters are a handful of scalars per column, so they are read back to the driver
and applied as literals, the way ``Imputer`` or ``MinMaxScaler`` models hold theirs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.operators.aggregates import modes, value_counts
from aerolith.operators.quantiles import quantile_columns
from aerolith.session import materialize


def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median (linear interpolation) of each column over non-null values."""
    if not cols:
        return {}
    rows = quantile_columns(df, cols, [0.5]).collect()
    got = {r["column"]: r["quantile"] for r in rows}
    return {c: got.get(c) for c in cols}


def fit_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Commonest non-null value of each column (ties to the smallest value)."""
    if not cols:
        return {}
    got = {r["column"]: r["mode"] for r in modes(df, cols).collect()}
    return {c: got.get(c) for c in cols}


def impute(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Replace nulls (and NaN for numbers) of each column with its fill value."""
    exprs = {}
    types = dict(df.dtypes)
    for c, v in fills.items():
        if v is None:
            continue
        col = F.col(c)
        if types[c] in ("double", "float"):
            col = F.when(~F.isnan(col), col)
        exprs[c] = F.coalesce(col, F.lit(v).cast(types[c]))
    return df.withColumns(exprs) if exprs else df


def fit_iqr_bounds(df: DataFrame, col: str, k: float = 1.5) -> tuple[float | None, float | None]:
    """(Q1 - k IQR, Q3 + k IQR) with exact quartiles."""
    rows = {r["prob"]: r["quantile"] for r in quantile_columns(df, [col], [0.25, 0.75]).collect()}
    return iqr_bounds(rows.get(0.25), rows.get(0.75), k)


def iqr_bounds(q1: float | None, q3: float | None, k: float) -> tuple[float | None, float | None]:
    """The fences k IQR outside two quartiles; none for a column without values."""
    if q1 is None or q3 is None:
        return None, None
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def iqr_filter(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Keep rows whose ``col`` lies within k IQR of the quartiles, bounds included; applied once."""
    lo, hi = fit_iqr_bounds(df, col, k)
    if lo is None:
        return df.where(F.lit(False))
    return df.where(F.col(col).between(lo, hi))


def fit_min_max(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return r["lo"], r["hi"]


def min_max_scale(df: DataFrame, col: str, out: str, bounds: tuple | None = None) -> DataFrame:
    """(x - min) / (max - min) over non-null values; null for a constant column."""
    lo, hi = bounds or fit_min_max(df, col)
    if lo is None or hi is None or hi == lo:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, (F.col(col) - F.lit(lo)) / F.lit(hi - lo))


def flag_above_median(df: DataFrame, col: str, out: str) -> DataFrame:
    """1 where ``col`` is strictly above its exact median, else 0."""
    med = fit_medians(df, [col])[col]
    return df.withColumn(out, F.when(F.col(col) > F.lit(med), 1).otherwise(0).cast("int"))


def level_codes(df: DataFrame, cols: Sequence[str], base: int = 1) -> DataFrame:
    """Codes of the distinct non-null values of each column in binary order: (column, value, code, n)."""
    counts = value_counts(df, cols).where(F.col("value").isNotNull())
    code = F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1 + base
    return counts.select("column", "value", code.cast("int").alias("code"), "n")


@dataclass
class PrepareSpec:
    """What ``prepare_table`` does, in order: fill, flag, trim, deduplicate, scale."""

    median_cols: Sequence[str] = ()
    mode_cols: Sequence[str] = ()
    flag_name: str | None = None
    flag_source: str | None = None
    flag_rule: str = "above_median"  # or "equals"
    flag_value: str | None = None
    iqr_col: str | None = None
    iqr_k: float = 1.5
    scale_col: str | None = None
    scale_out: str | None = None
    fitted: dict = field(default_factory=dict)


def prepare_table(df: DataFrame, spec: PrepareSpec, spark: SparkSession | None = None,
                  name: str = "prepared") -> DataFrame:
    """Fill gaps, flag the target, trim outliers, collapse equal rows and scale, in that order.

    The flag threshold and the outlier fences are fitted on the filled rows before trimming;
    the scale is fitted on the rows that remain (repeats don't change a minimum or maximum). The
    written table is the finished one.
    """
    spark = spark or df.sparkSession
    fills: dict[str, object] = {}
    fills.update(fit_medians(df, spec.median_cols))
    fills.update(fit_modes(df, spec.mode_cols))
    filled = impute(df, fills)
    spec.fitted["fills"] = fills
    cut_cols = {spec.iqr_col, spec.flag_source if spec.flag_rule == "above_median" else None} - {None}
    cuts = {(r["column"], r["prob"]): r["quantile"]
            for r in (quantile_columns(filled, sorted(cut_cols), [0.25, 0.5, 0.75]).collect() if cut_cols else ())}
    if spec.flag_name:
        if spec.flag_rule == "equals":
            flag = F.when(F.col(spec.flag_source) == F.lit(spec.flag_value), 1).otherwise(0)
        else:
            med = cuts.get((spec.flag_source, 0.5))
            spec.fitted["flag_median"] = med
            flag = F.when(F.col(spec.flag_source) > F.lit(med), 1).otherwise(0)
        filled = filled.withColumn(spec.flag_name, flag.cast("int"))
    if spec.iqr_col:
        lo, hi = iqr_bounds(cuts.get((spec.iqr_col, 0.25)), cuts.get((spec.iqr_col, 0.75)), spec.iqr_k)
        spec.fitted["iqr_bounds"] = (lo, hi)
        filled = filled.where(F.col(spec.iqr_col).between(lo, hi)) if lo is not None else filled.where(F.lit(False))
    unique = filled.distinct()
    if spec.scale_col:
        bounds = fit_min_max(filled, spec.scale_col)
        spec.fitted["scale_bounds"] = bounds
        unique = min_max_scale(unique, spec.scale_col, spec.scale_out or spec.scale_col + "_Norm", bounds)
    return materialize(unique, spark, name)
