"""Ordinary least squares in one pass over the data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, lit

_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model with one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def predict(self) -> Column:
        """Return a column expression for the model's prediction."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def rounded(self, decimals: int) -> "LinearFit":
        """Return a copy with rounded coefficients, removing floating-point noise caused by summation order."""
        weights = {
            name: round(weight, decimals) for name, weight in self.weights.items()
        }
        return LinearFit(round(self.intercept, decimals), weights)


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearFit | None:
    """Fit a linear regression on rows without missing values. Return None if there is no unique solution.

    Spark aggregates means and covariances, and only that small system is solved on the driver. This
    detects a singular system, whereas ``pyspark.ml`` falls back to one of the possible solutions.
    """
    columns = [*feature_cols, target_col]
    means, covariances = (
        df.dropna(subset=columns)
        .select(
            array(*map(avg, columns)),
            array(
                *(
                    array(*(covar_pop(feature, column) for column in columns))
                    for feature in feature_cols
                )
            ),
        )
        .first()
    )
    means = np.array(means, dtype=float)
    covariances = np.array(covariances, dtype=float)
    feature_cov = covariances[:, :-1]
    target_cov = covariances[:, -1]

    stddevs = np.sqrt(np.diag(feature_cov))
    if not (np.isfinite(covariances).all() and stddevs.all()):
        return None
    if (
        np.linalg.eigvalsh(feature_cov / np.outer(stddevs, stddevs))[0]
        < _COLLINEARITY_TOLERANCE
    ):
        return None
    weights = np.linalg.solve(feature_cov, target_cov)
    return LinearFit(
        float(means[-1] - weights @ means[:-1]),
        dict(zip(feature_cols, weights.tolist())),
    )
