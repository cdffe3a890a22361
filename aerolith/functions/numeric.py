"""Numeric column functions: safe arithmetic, rounding, casts and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b, null when b is 0 or either side is null."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def floored_mod(a: Column | str, b: Column | str) -> Column:
    """a - b * floor(a / b): the result takes the divisor's sign; null when b is 0."""
    a_, b_ = _c(a).cast("double"), _c(b).cast("double")
    return F.when(b_ != 0, a_ - b_ * F.floor(a_ / b_))


def finite_pow(a: Column | str, b: Column | str) -> Column:
    """a ^ b, null when the result is not a finite number."""
    p = F.pow(_c(a).cast("double"), _c(b).cast("double"))
    return F.when(~F.isnan(p) & (F.abs(p) != F.lit(float("inf"))), p)


def arithmetic(a: Column | str, op: str, b: Column | str) -> Column:
    """Element-wise ``+ - * / %% ^`` with null-safe division and floored modulo."""
    a_, b_ = _c(a).cast("double"), _c(b).cast("double")
    ops = {
        "+": lambda: a_ + b_,
        "-": lambda: a_ - b_,
        "*": lambda: a_ * b_,
        "/": lambda: safe_divide(a_, b_),
        "%%": lambda: floored_mod(a_, b_),
        "^": lambda: finite_pow(a_, b_),
    }
    return ops[op]()


def flag_equals(col: Column | str, value: str) -> Column:
    """1 when the text equals ``value`` exactly, 0 for other text, null for null."""
    return (_c(col) == F.lit(value)).cast("int")


def threshold_status(col: Column | str, limit: float = 15.0,
                     above: str = "Exceeds WHO Limit", within: str = "Within WHO Limit") -> Column:
    """Label a value against a limit: strictly above is ``above``; null stays null."""
    c = _c(col)
    return F.when(c > limit, F.lit(above)).when(c <= limit, F.lit(within))
