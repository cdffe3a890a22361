"""aerolith: Spark-native preparation and analysis of sensor readings and survey-style tables.

The package is a set of DataFrame-in, DataFrame-out operators (``operators``), column
functions (``functions``), readers and writers (``sources``), ready-made jobs over named
tables (``plans``) and streaming jobs (``streaming``). Every job declares its work with the
DataFrame API so Catalyst can prune, push down and plan the shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
