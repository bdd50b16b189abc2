"""Least squares regression solved from precomputed moments."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.models.moments import Moments
from gridseer.targets import INPUT_COLUMNS

# A feature whose standard deviation is below this fraction of its mean is constant up to rounding error.
_CONSTANT_TOLERANCE = 1e-10

# A linear combination of standardized features with variance below this is zero up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per input column (``f1``, ``f2``, etc.)."""

    intercept: float
    weights: tuple[float, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, as an MLlib model would."""
        terms = (
            F.col(name) * weight
            for name, weight in zip(INPUT_COLUMNS, self.weights, strict=False)
        )
        return df.withColumn("prediction", sum(terms, F.lit(self.intercept)))

    def squared_error(self, moments: Moments) -> float:
        """Return the model's sum of squared errors on the rows summarized by ``moments``."""
        if not moments.n:
            return 0.0
        residual_coefs = np.array([1.0, *(-weight for weight in self.weights)])
        bias = residual_coefs @ moments.mean - self.intercept
        return float(
            max(residual_coefs @ moments.scatter @ residual_coefs, 0.0)
            + moments.n * bias**2
        )


def fit_least_squares(
    moments: Moments, penalty: float = 0.0, excluded_indices: Collection[int] = ()
) -> LinearModel:
    """Minimize the mean squared error plus ``penalty`` times the sum of squared weights (ridge regression).

    The intercept is not penalized. If the solution is not unique, as with constant or collinear features,
    return the minimum-norm one. Features in ``excluded_indices`` get zero weight.
    """
    stddevs = np.sqrt(np.diag(moments.scatter)[1:] / moments.n)
    has_variance = stddevs > _CONSTANT_TOLERANCE * np.abs(moments.mean[1:])
    active = np.array(
        [idx for idx in np.flatnonzero(has_variance) if idx not in excluded_indices],
        dtype=int,
    )
    weights = np.zeros(len(stddevs))
    if active.size:
        covariance = moments.scatter[
            np.ix_(active + 1, active + 1)
        ] / moments.n + penalty * np.eye(active.size)
        weights[active] = _solve_min_norm(
            covariance, moments.scatter[0, active + 1] / moments.n
        )
    return LinearModel(
        float(moments.mean[0] - weights @ moments.mean[1:]), tuple(weights.tolist())
    )


def _solve_min_norm(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution in original units. Rank uses standardized features to be scale-invariant."""
    scale = np.sqrt(np.diag(matrix))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix / np.outer(scale, scale))
    eigenvectors = eigenvectors / scale[:, None]
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    solution = eigenvectors[:, is_nonzero] @ (
        vector @ eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]
    )
    null_space, _ = np.linalg.qr(eigenvectors[:, ~is_nonzero])
    return solution - null_space @ (solution @ null_space)
