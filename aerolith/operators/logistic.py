"""Logistic regression by unpenalized maximum likelihood, with standard errors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.session import ship_package

#: Newton's method is done when no term moves a standardised row's log odds by more than this.
SMALLEST_STEP = 1e-9
#: Where no finite maximum exists, each step adds about 1 to the log odds for ever; real maxima take some 10 steps.
MOST_STEPS = 40
#: The least share of the largest eigenvalue that tells a direction from rounding errors.
LEAST_EIGENVALUE = 1e-11


def _sums(df: DataFrame, terms: Sequence[str], label: str, centre: np.ndarray, scale: np.ndarray, beta: np.ndarray):
    """Log likelihood, gradient and information matrix at ``beta`` over standardised terms; Spark adds up one row a partition."""
    terms, size = list(terms), len(terms) + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), (batch[terms].to_numpy(float) - centre) / scale])
            sign = np.where(batch[label].to_numpy(float) > 0, 1.0, -1.0)
            away = -sign * (x @ beta)  # log odds of the other answer
            miss = np.exp(-np.logaddexp(0.0, -away))
            weight = miss * np.exp(-np.logaddexp(0.0, away))
            total += np.concatenate([[-np.logaddexp(0.0, away).sum()], x.T @ (sign * miss),
                                     ((x * weight[:, None]).T @ x).ravel()])
        yield pd.DataFrame({"at": np.arange(len(total)), "amount": total})

    parts = df.select(*terms, label).mapInPandas(partial, "at int, amount double")
    rows = parts.groupBy("at").agg(F.sum("amount").alias("amount")).orderBy("at").collect()  # a fixed number of rows
    total = np.array([r.amount for r in rows]) if rows else np.zeros(1 + size + size * size)
    return total[0], total[1:size + 1], total[size + 1:].reshape(size, size)


def _regular(matrix: np.ndarray) -> bool:
    """Whether every direction has some weight."""
    found = np.linalg.eigvalsh(matrix)
    return bool(np.isfinite(found).all() and found[0] > LEAST_EIGENVALUE * found[-1])


def fit_logistic(df: DataFrame, terms: Sequence[str], label: str) -> dict[str, tuple[float, float]] | None:
    """Coefficient and standard error of ``intercept`` and each of the ``terms`` for a 0/1 ``label``.

    A term that is constant over the rows is left out of the model and the result. None if there is no
    unique finite maximum: no rows, terms that determine each other, or answers that tell the label
    for certain. Each step of Newton's method is one pass over the rows; only sums reach the driver.
    """
    ship_package(df.sparkSession)
    stats = df.agg(*[f(t).alias(f"{name}_{t}") for t in terms for name, f in
                     (("low", F.min), ("high", F.max), ("mean", F.avg), ("sd", F.stddev_pop))]).first()
    terms = [t for t in terms if stats[f"low_{t}"] is not None and stats[f"low_{t}"] < stats[f"high_{t}"]]
    centre, scale = (np.array([stats[f"{name}_{t}"] for t in terms], dtype=float) for name in ("mean", "sd"))
    beta = np.zeros(len(terms) + 1)
    value, gradient, information = _sums(df, terms, label, centre, scale, beta)
    for _ in range(MOST_STEPS):
        if not _regular(information):
            return None
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < SMALLEST_STEP:
            break
        found = _sums(df, terms, label, centre, scale, beta + step)
        while found[0] < value - 1e-9 * abs(value):  # gone too far
            step /= 2
            found = _sums(df, terms, label, centre, scale, beta + step)
        beta, (value, gradient, information) = beta + step, found
    else:
        return None
    # Back from standardised terms: the intercept also takes what centring moved.
    back = np.diag(np.concatenate([[1.0], 1 / scale]))
    back[0, 1:] = -centre / scale
    errors = np.sqrt(np.diag(back @ np.linalg.inv(information) @ back.T))
    return dict(zip(["intercept", *terms], zip((back @ beta).tolist(), errors.tolist())))
