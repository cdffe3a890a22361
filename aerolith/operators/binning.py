"""Features cut into bins, and weighted cells summed by them, for learners that split on ordered values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bin_edges(cells: DataFrame, features: Sequence[str], most_bins: int) -> list[np.ndarray]:
    """Quantiles of each feature's distinct values: every value has its own bin while there are enough.

    The cells are read once for all features.
    """
    shares = [i / most_bins for i in range(1, most_bins + 1)]
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.col(f).cast("double").alias("v"))
                                 for i, f in enumerate(features))))
    found = (cells.select(values.alias("x")).select("x.*").where("v IS NOT NULL AND NOT isnan(v)").distinct()
             .groupBy("i").agg(F.percentile_approx("v", shares, 100 * most_bins).alias("edges")).collect())
    known = {row["i"]: row["edges"] for row in found}
    return [np.unique(np.array(known.get(i, []), np.float64)) for i in range(len(features))]


def bins_of(edges: Sequence[np.ndarray], columns: Sequence[np.ndarray]) -> np.ndarray:
    """The bins (rows x features) of feature values; a missing value lies beyond the last bin."""
    return np.stack([np.searchsorted(e, np.asarray(c, np.float64)) for e, c in zip(edges, columns)], axis=1)


def bin_cells(cells: DataFrame, features: Sequence[str], edges: Sequence[np.ndarray], label: str, weight: str) -> DataFrame:
    """Cells that share all bins and the label as one row: ``bin0``, ``bin1``..., ``label`` and the summed weight.

    The number of rows depends on that of bins, not on how many distinct values the features have.
    """
    names = [f"bin{i}" for i in range(len(features))]

    def run(batches):
        for batch in batches:
            bins = bins_of(edges, [batch[f].to_numpy(zero_copy_only=False) for f in features]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(pa.array(b) for b in bins.T), batch[label], batch[weight]],
                                             [*names, label, weight])

    known = cells.select(*(F.col(f).cast("double").alias(f) for f in features), F.col(label).cast("int").alias(label),
                         F.col(weight).cast("double").alias(weight)).dropna(subset=[label, weight])
    binned = known.mapInArrow(run, ", ".join(f"{n} int" for n in names) + f", `{label}` int, `{weight}` double")
    return binned.groupBy(*names, label).agg(F.sum(weight).alias(weight))
