"""Date and time column functions.

Parsing and calendar parts are computed from the ISO text itself, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_utc(col: Column | str) -> Column:
    """Parse text of exactly the form ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC instant, else null.

    Offsets other than ``Z``, a space instead of ``T``, impossible dates and free text all
    give null rather than an error.
    """
    c = _c(col)
    return F.when(c.rlike(_ISO_UTC), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def utc_text(seconds: Column | str) -> Column:
    """Seconds since 1970 as text of the form that ``parse_utc`` reads."""
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _c(seconds).cast("decimal(18,6)"))
    at = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since
    return F.concat(F.translate(at.cast("string"), " ", "T"), F.lit("Z"))


def utc_year(iso_text: Column | str) -> Column:
    """Calendar year of an ISO UTC text, as int."""
    return F.substring(_c(iso_text), 1, 4).cast("int")


def utc_month_number(iso_text: Column | str) -> Column:
    """Calendar month 1..12 of an ISO UTC text, as int."""
    return F.substring(_c(iso_text), 6, 2).cast("int")


def month_abbreviation(month_number: Column | str) -> Column:
    """English three-letter abbreviation of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), _c(month_number))


def future_months(last_month: Column | str, horizon: int) -> Column:
    """Array of (h, first day of the month h months after ``last_month``) for h = 1..horizon."""
    start = _c(last_month)
    return F.transform(
        F.sequence(F.lit(1), F.lit(horizon)),
        lambda h: F.struct(h.alias("h"), F.add_months(F.trunc(start, "month"), h).alias("Date")),
    )
