"""Linear regression in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], target: Column
) -> list[float]:
    """Return the OLS coefficients of ``target`` on ``features``; add a constant for an intercept.

    Collinear features share their coefficient. All coefficients are 0 for empty input.
    """
    products = [
        F.sum(left * right) for left in features for right in (*features, target)
    ]
    sums = np.array([total or 0.0 for total in df.agg(*products).first()])
    sums = sums.reshape(len(features), -1)
    # Scale to a unit diagonal so the collinearity tolerance is independent of the features' units.
    scale = np.sqrt(sums.diagonal())
    scale[scale == 0] = 1
    inverse = np.linalg.pinv(
        sums[:, :-1] / np.outer(scale, scale), rcond=1e-12, hermitian=True
    )
    return (inverse @ (sums[:, -1] / scale) / scale).tolist()


def weighted_sum(features: Sequence[Column], coefficients: Sequence[float]) -> Column:
    return sum(
        feature * coefficient for feature, coefficient in zip(features, coefficients)
    )
