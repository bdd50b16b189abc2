"""Bin a fold's inputs using an order-independent summary of all its training rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

_MAX_RANGES = 16_384

# A double represents 53-bit integers exactly. The spare bits are headroom for rows repeated by bootstrap sampling.
_SUM_BITS = 49


class Ranges(NamedTuple):
    """Sorted value ranges of a column, with their row weights. Values in a range differ only in their low-order bits."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    free_bits: int = 0

    @classmethod
    def merge(cls, *parts: "Ranges") -> "Ranges":
        """Merge summaries at the finest resolution that gives at most ``_MAX_RANGES`` ranges."""
        low, high, weights = (
            np.concatenate(column)
            for column in zip(*(part[:3] for part in parts), strict=True)
        )
        if not len(low):
            return cls(low, high, weights)
        order = np.argsort(low, kind="stable")
        free_bits = max(part.free_bits for part in parts)
        bits = (low[order] + 0.0).view(np.uint64)
        bit_diffs = bits[1:] ^ bits[:-1]
        if len(bit_diffs) >= _MAX_RANGES:
            free_bits = max(
                free_bits,
                int(np.partition(bit_diffs, -_MAX_RANGES)[-_MAX_RANGES]).bit_length(),
            )
        starts = np.flatnonzero(np.append(True, bit_diffs >> free_bits > 0))
        high = np.maximum.reduceat(high[order], starts)
        weights = np.add.reduceat(weights[order], starts)
        return cls(low[order[starts]], high, weights, free_bits)

    def cuts(self, n_bins: int) -> np.ndarray:
        """Return the midpoints between adjacent ranges or, if there are too many, those giving near equal-frequency bins."""
        midpoints = (self.high[:-1] + self.low[1:]) / 2
        if len(midpoints) < n_bins:
            return midpoints
        bins = (self.weights.cumsum() - self.weights / 2) * n_bins // self.weights.sum()
        return midpoints[np.diff(bins) > 0]


@dataclass
class SharedColumn:
    """A column that several folds summarise and bin independently. It is sorted once and the result is cached."""

    values: np.ndarray

    @cached_property
    def _distinct(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self.values, return_inverse=True)

    def ranges(self, weights: np.ndarray) -> Ranges:
        """Return the ranges of the values with positive weight."""
        distinct, inverse = self._distinct
        totals = np.bincount(inverse, weights)
        nonzero = np.flatnonzero(totals > 0)
        return Ranges.merge(
            Ranges(distinct[nonzero], distinct[nonzero], totals[nonzero])
        )

    def bins(self, cuts: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, matching this column's row of ``Grid.bins``."""
        distinct, inverse = self._distinct
        return cuts.searchsorted(distinct).astype(np.uint8).take(inverse)


class Grid(NamedTuple):
    """The cut points of a fold's inputs and the quantisation step (``unit``) of its labels.

    The unit is a power of two large enough that sums of its multiples are exact, regardless of aggregation order.
    """

    cuts: Sequence[np.ndarray]
    unit: float
    label_range: tuple[float, float]

    @classmethod
    def of(cls, labels: Ranges, inputs: Sequence[Ranges], n_bins: int) -> "Grid":
        """Build a grid. The labels' sum of squares bounds all later residual sums, since boosting only reduces it."""
        magnitudes = np.maximum(-labels.low, labels.high)
        exponent = math.frexp(magnitudes.max())[1]
        sum_of_squares = math.fsum(
            labels.weights * np.ldexp(magnitudes, -exponent) ** 2
        )
        exponent += math.frexp(math.sqrt(labels.weights.sum() * sum_of_squares))[1]
        unit = max(math.ldexp(1, exponent - _SUM_BITS), math.ulp(0))
        return cls(
            [ranges.cuts(n_bins) for ranges in inputs],
            unit,
            (labels.low[0], labels.high[-1]),
        )

    def bins(self, inputs: Sequence[np.ndarray]) -> np.ndarray:
        """Return bin indices, one array row per input. A value is in bin b or below if it is at most cut point b."""
        return np.array(
            [
                cuts.searchsorted(values)
                for cuts, values in zip(self.cuts, inputs, strict=True)
            ],
            np.uint8,
        )

    def rounded(self, values: np.ndarray | float) -> np.ndarray:
        return np.rint(values / self.unit) * self.unit
