"""Least squares from sums that can be added and subtracted.

A linear fit needs only the sums of all products of two of its columns: the features,
the label and a constant. These *moments* are one small row whatever the table's size,
so a model can be brought up to date by the moments of the rows that came and went, and
models of many periods cost a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.models import FEATURES, LABEL, LinearFit

# Standardised columns whose smallest eigenvalue lies below this are linearly dependent.
DEPENDENT = 1e-9
# A column whose variance is a smaller part of its mean square is constant.
CONSTANT = 1e-13


def _moment_columns(features: Sequence[str]) -> list[Column]:
    terms = [F.lit(1.0), *(F.col(c).cast("double") for c in features), F.col(LABEL).cast("double")]
    return [F.coalesce(F.sum(a * b), F.lit(0.0)).alias(f"m{i}_{j}") for i, a in enumerate(terms) for j, b in enumerate(terms) if i <= j]


def _matrix(row, size: int) -> np.ndarray:
    m = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            m[i, j] = m[j, i] = row[f"m{i}_{j}"]
    return m


def moments(rows: DataFrame, features: Sequence[str] = FEATURES) -> np.ndarray:
    """Sums of products of (1, features, label) over training rows; the first entry counts them."""
    return _matrix(rows.agg(*_moment_columns(features)).first(), len(features) + 2)


def moments_by(rows: DataFrame, key: str, features: Sequence[str] = FEATURES) -> dict:
    """``moments`` for each value of ``key``, which has few, such as years."""
    found = rows.groupBy(key).agg(*_moment_columns(features)).collect()
    return {r[key]: _matrix(r, len(features) + 2) for r in found}


def _standardised(m: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, deviations and correlations of the features and the label."""
    mean = m[0, 1:] / m[0, 0]
    cov = m[1:, 1:] / m[0, 0] - np.outer(mean, mean)
    square = np.diag(m)[1:] / m[0, 0]
    deviation = np.sqrt(np.where(np.diag(cov) > CONSTANT * square, np.diag(cov), 0))
    scale = np.where(deviation > 0, deviation, 1)
    return mean, deviation, cov / np.outer(scale, scale) * np.outer(deviation > 0, deviation > 0)


def is_determined(m: np.ndarray) -> bool:
    """Whether the rows fix all coefficients: features and intercept aren't linearly dependent."""
    if m[0, 0] < len(m) - 1:
        return False
    _, _, r = _standardised(m)
    return bool(np.linalg.eigvalsh(r[:-1, :-1])[0] > DEPENDENT)


def solve(m: np.ndarray, features: Sequence[str] = FEATURES) -> LinearFit:
    """The least-squares fit with intercept; of several equally good ones, one with small coefficients."""
    if not m[0, 0]:
        return LinearFit(0.0, (0.0,) * len(features), tuple(features))
    mean, deviation, r = _standardised(m)
    weights = np.linalg.lstsq(r[:-1, :-1], r[:-1, -1], rcond=DEPENDENT)[0]
    coefficients = weights * deviation[-1] / np.where(deviation[:-1] > 0, deviation[:-1], 1)
    return LinearFit(float(mean[-1] - coefficients @ mean[:-1]), tuple(coefficients.tolist()), tuple(features))


def yearly_backtest(rows: DataFrame) -> DataFrame:
    """Each year's rows predicted by a fit on all earlier years: one row per year but the first.

    ``rows`` are training rows with their ``year``. One scan gives every year's moments,
    whose running sums give every fit; a second one measures the errors. The figures
    are null where the earlier rows don't fix all coefficients.
    """
    from ledgerline.operators.models import error_metrics

    spark, by_year = rows.sparkSession, moments_by(rows, "year")
    fits, earlier = [], None
    for year in sorted(y for y in by_year if y is not None):  # a row per calendar year
        if earlier is not None:
            fit = solve(earlier) if is_determined(earlier) else None
            weights = [fit.intercept, *fit.coefficients] if fit else None
            fits.append((year, int(round(earlier[0, 0])), weights))
        earlier = by_year[year] if earlier is None else earlier + by_year[year]
    known = spark.createDataFrame(fits, "year INT, train_records BIGINT, weights ARRAY<DOUBLE>")
    scored = rows.join(F.broadcast(known), "year")
    prediction = F.col("weights")[0]
    for i, c in enumerate(FEATURES, 1):
        prediction = prediction + F.col("weights")[i] * F.col(c).cast("double")
    scored = scored.withColumn("prediction", prediction)
    return scored.groupBy("year", "train_records").agg(
        F.count(F.lit(1)).alias("test_records"), *error_metrics(), F.avg(F.col(LABEL) - F.col("prediction")).alias("bias")
    )
