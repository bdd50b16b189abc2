"""Counts, means and covariances of model rows: the sufficient statistics for least squares and R-squared.

Spark aggregates the rows to a few dozen values per group in one pass. Groups can be merged exactly, so statistics
for each fold's training and test sets, and for any feature subset, can be derived without rescanning the data.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.operators.copies import split_weights_into_powers_of_two
from gridseer.schema import SEGMENT_KEY
from gridseer.targets import INPUT_COLUMNS, TARGET_BY_NAME, Segment

_VARIABLES = ("label", *INPUT_COLUMNS)


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a set of rows. Variable 0 is the label, followed by the features."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    """Scatter matrix: sums of products of deviations from the mean."""
    label_min: float
    label_max: float

    @classmethod
    def combine(cls, parts: Iterable["Moments"]) -> "Moments":
        """Merge partial moments into the moments of the combined rows (Chan, Golub and LeVeque, 1979)."""
        parts = [part for part in parts if part.n]
        if not parts:
            return cls(0, np.zeros(0), np.zeros((0, 0)), math.inf, -math.inf)
        n = sum(part.n for part in parts)
        shift = parts[0].mean
        mean = shift + sum((part.mean - shift) * (part.n / n) for part in parts)
        scatter = sum(
            part.scatter + float(part.n) * np.outer(part.mean - mean, part.mean - mean)
            for part in parts
        )
        return cls(
            n,
            mean,
            scatter,
            min(part.label_min for part in parts),
            max(part.label_max for part in parts),
        )

    def rmse(self, squared_error: float) -> float | None:
        """Return the RMSE for the given sum of squared errors, or None if there are no rows."""
        return math.sqrt(squared_error / self.n) if self.n else None

    def r2(self, squared_error: float) -> float | None:
        """Return R-squared, or None for fewer than two rows. A constant label scores 1 for an exact fit, else 0."""
        if self.n < 2:
            return None
        if self.label_min == self.label_max or not self.scatter[0, 0]:
            return float(squared_error == 0)
        return float(1 - squared_error / self.scatter[0, 0])

    def correlation(self, i: int, j: int, min_stddev: float = 1e-9) -> float | None:
        """Return the Pearson correlation of variables ``i`` and ``j``, or None if either is nearly constant."""
        stddevs = np.sqrt(np.diag(self.scatter)[[i, j]] / self.n)
        if stddevs.min() < min_stddev:
            return None
        return float(np.clip(self.scatter[i, j] / self.n / stddevs.prod(), -1, 1))


def collect_moments(
    df: DataFrame, group_expr: str = "0"
) -> dict[Segment, dict[Hashable, Moments]]:
    """Compute moments of weighted rows by segment and ``group_expr``, which must be a low-cardinality SQL expression."""
    variable_exprs = [f"coalesce({name}, 0) AS {name}" for name in _VARIABLES]
    covariance_exprs = [
        f"var_pop({a})" if a == b else f"covar_pop({a}, {b})"
        for a, b in combinations_with_replacement(_VARIABLES, 2)
    ]
    stats_df = (
        split_weights_into_powers_of_two(
            df.selectExpr(
                *SEGMENT_KEY, f"{group_expr} AS part", *variable_exprs, "copies"
            )
        )
        .groupBy(*SEGMENT_KEY, "part", "copies")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"array({', '.join(f'avg({name})' for name in _VARIABLES)}) AS means"
            ),
            F.expr(f"array({', '.join(covariance_exprs)}) AS covariances"),
            F.expr("min(label) AS label_min"),
            F.expr("max(label) AS label_max"),
        )
    )
    partial_moments: dict[Segment, dict[Hashable, list[Moments]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for region, target_name, key, copies, n, *stats in sorted(stats_df.collect()):
        target = TARGET_BY_NAME[target_name]
        partial_moments[Segment(region, target)][key].append(
            _build_moments(n * copies, 1 + len(target.inputs), *stats)
        )
    return {
        segment: {key: Moments.combine(parts) for key, parts in groups.items()}
        for segment, groups in partial_moments.items()
    }


def _build_moments(
    n: int,
    n_variables: int,
    means: Sequence[float],
    covariances: Sequence[float],
    label_min: float,
    label_max: float,
) -> Moments:
    upper = np.zeros((len(_VARIABLES), len(_VARIABLES)))
    upper[np.triu_indices_from(upper)] = covariances
    scatter = float(n) * (upper + np.triu(upper, 1).T)
    # Clamp the label mean, since rounding error in the sum can shift it even when the label is constant.
    mean = np.array([min(max(means[0], label_min), label_max), *means[1:n_variables]])
    return Moments(n, mean, scatter[:n_variables, :n_variables], label_min, label_max)
