"""Text column functions: label normalisation, concatenation and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of any Unicode white space (tabs, no-break spaces, ...).
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def trim_unicode(col: Column | str) -> Column:
    """Strip all Unicode white space from both ends; Spark's ``trim`` only strips spaces."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def normalize_label(col: Column | str) -> Column:
    """Trim Unicode white space and upper-case, so ``" pm25\\t"`` becomes ``"PM25"``."""
    return F.upper(trim_unicode(col))


def format_thousands(col: Column | str) -> Column:
    """Whole number with comma thousands separators, e.g. 1234567 -> '1,234,567'."""
    return F.format_number(F.col(col) if isinstance(col, str) else col, 0)


def format_percent(share: Column | str, digits: int = 0) -> Column:
    """A share in [0, 1] as a percentage rounded half to even, e.g. 0.125 -> '12%'."""
    c = F.col(share) if isinstance(share, str) else share
    pct = F.bround(c * 100, digits)
    text = pct.cast("bigint").cast("string") if digits == 0 else F.format_string(f"%.{digits}f", pct)
    return F.concat(text, F.lit("%"))


def format_number_label(col: Column | str) -> Column:
    """Integer text for a whole number, else the number with one decimal: 3.0 -> '3', 2.5 -> '2.5'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(F.format_string("%.1f", c))


def default_if_blank(col: Column | str, default: str) -> Column:
    """``default`` when the text is null or empty, else the text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)
