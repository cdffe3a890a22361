"""Generated tables: evenly spaced number series as a table source."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_series(spark: SparkSession, start: float, stop: float, step: float = 1.0, name: str = "value",
                    pos: str = "pos") -> DataFrame:
    """start, start + step, ... up to stop (included when reached), numbered from 1 in ``pos``.

    Built on ``spark.range``, so the rows are generated in parallel across partitions.
    """
    if step == 0:
        raise ValueError("step must not be 0")
    count = max(int(math.floor((stop - start) / step + 1e-10)) + 1, 0)
    return spark.range(count).select((F.col("id") + 1).alias(pos),
                                     (F.lit(float(start)) + F.col("id") * F.lit(float(step))).alias(name))
