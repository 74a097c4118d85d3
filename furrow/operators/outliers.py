"""How unusual a record's sensor values are taken together."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Least eigenvalue of the correlation matrix below which sensors count as dependent.
SINGULAR = 1e-10


def _whitening(moments, columns: list[str]) -> np.ndarray | None:
    """W with W'W = inverse covariance, from one row of sample moments; None if there is none."""
    k = len(columns)
    if moments["n"] <= k:
        return None
    covariance = np.zeros((k, k))
    for i in range(k):
        for j in range(i + 1):
            covariance[i, j] = covariance[j, i] = moments[f"c_{i}_{j}"]
    spread = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and (spread > 0).all()):
        return None
    # Sensors have different units, so dependence is judged on correlations.
    correlation = covariance / np.outer(spread, spread)
    if np.linalg.eigvalsh(correlation)[0] < SINGULAR:
        return None
    return np.linalg.inv(np.linalg.cholesky(correlation)) / spread


def with_distance(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of ``columns`` from their means.

    Means and sample covariance are taken over the rows whose columns are all finite; other
    rows get a null distance and don't count. All distances are null if the matrix has no
    inverse, as with a constant column or too few rows. Spark merges the covariances; only
    that matrix, of a size fixed by the columns, reaches the driver. ``records`` is read
    twice, so pass a stored table.
    """
    finite = reduce(lambda a, b: a & b, (
        F.coalesce(F.abs(F.col(c)) < float("inf"), F.lit(False)) for c in columns))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    moments = records.where(finite).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.covar_samp(columns[i], columns[j]).alias(f"c_{i}_{j}") for i, j in pairs]).first()
    whitening = _whitening(moments, columns)
    if whitening is None:
        return records.withColumn("distance", F.lit(None).cast("double"))

    def square(i: int) -> Column:
        # The matrix is triangular: row i only weighs the columns up to i.
        z = reduce(lambda a, b: a + b, (
            (F.col(columns[j]) - moments[f"m_{j}"]) * float(whitening[i, j]) for j in range(i + 1)))
        return z * z

    return records.withColumn("distance", F.when(
        finite, reduce(lambda a, b: a + b, (square(i) for i in range(len(columns))))))
