"""Air Quality Index banding for PM2.5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PM2.5 upper bounds (inclusive, µg/m³) of the AQI bands, lowest band first; above the last is Hazardous.
PM25_BREAKPOINTS = [
    (12.0, "Good"),
    (35.4, "Moderate"),
    (55.4, "Unhealthy for Sensitive Groups"),
    (150.4, "Unhealthy"),
]
PM25_TOP_BAND = "Hazardous"
OTHER_BAND = "Other"

# All band labels in binary (code) order.
AQI_BANDS = sorted([label for _, label in PM25_BREAKPOINTS] + [PM25_TOP_BAND])


def aqi_category(pollutant: Column | str, value: Column | str, pollutant_code: str = "PM25",
                 breakpoints=PM25_BREAKPOINTS, top: str = PM25_TOP_BAND, other: str = OTHER_BAND) -> Column:
    """First matching band for ``pollutant_code`` readings; any other pollutant is ``other``.

    Negative readings fall in the lowest band; the plausible-range filter is a separate step.
    """
    p = F.col(pollutant) if isinstance(pollutant, str) else pollutant
    v = F.col(value) if isinstance(value, str) else value
    band = None
    for bound, label in breakpoints:
        cond = v <= F.lit(bound)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    band = band.otherwise(F.lit(top))
    return F.when(p == F.lit(pollutant_code), band).otherwise(F.lit(other))
