"""A regression tree over binned features: row routing, node histograms and split selection.

Histograms use complex numbers to accumulate the row count (real part) and label sum (imaginary part) in one pass.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Bin indices fit in one byte. No bin exceeds the last index, so using it as a threshold sends every row left.
BIN_SLOTS = 256
NO_SPLIT = BIN_SLOTS - 1

# Above this many splits per level, looking up each row's split is faster than scanning once per node.
_NARROW_LEVEL = 8

Rows = np.ndarray | slice


class TreeLevel(NamedTuple):
    """The splits at one depth. Node k routes a row to 2k + 1 if its feature bin exceeds the threshold, else to 2k."""

    inputs: bytes
    cuts: bytes


class HistogramRequest(NamedTuple):
    """A request for the histograms a tree needs next: those of ``nodes``, directly below ``levels``."""

    levels: Sequence[TreeLevel]
    nodes: Sequence[int]

    def select(
        self, bins: np.ndarray, sample_mask: np.ndarray | None = None
    ) -> tuple[Rows, np.ndarray]:
        """Return the rows routed to ``nodes`` and each row's position in ``nodes``, applying any ``sample_mask``."""
        if not self.levels and sample_mask is None:
            return slice(bins.shape[1]), np.zeros(bins.shape[1], np.uint8)
        node_ids = route_rows(self.levels, bins)
        position_by_node = np.zeros(2 ** len(self.levels), node_ids.dtype)
        position_by_node[list(self.nodes)] = np.arange(1, len(self.nodes) + 1)
        positions = _lookup_by_node(position_by_node, node_ids)
        row_indices = np.flatnonzero(
            positions > 0 if sample_mask is None else sample_mask & (positions > 0)
        )
        return row_indices, take_unchecked(positions, row_indices) - 1


class PredictionRule(NamedTuple):
    """The splits and leaf values needed to make predictions with a tree."""

    levels: Sequence[TreeLevel]
    values: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return take_unchecked(self.values, route_rows(self.levels, bins))


class Tree:
    """A squared-error regression tree, grown one level at a time from the histograms requested by ``probe``."""

    def __init__(self, max_depth: int, min_leaf_rows: int = 1) -> None:
        self.max_depth = max_depth
        self.min_leaf_rows = max(min_leaf_rows, 1)
        self.levels: list[TreeLevel] = []
        self.totals: list[np.ndarray] = []
        self.probe: HistogramRequest | None = HistogramRequest((), (0,))
        self._parents = None

    @property
    def has_rows(self) -> bool:
        return self.totals[0][0].real > 0

    def rule(self, depth: int | None = None) -> PredictionRule:
        """Return a rule that predicts each leaf's mean label, optionally truncating the tree at ``depth``."""
        levels = self.levels[:depth]
        return PredictionRule(levels, node_means(self.totals[len(levels)]))

    def deepen(self, histograms: np.ndarray) -> None:
        """Split every node with positive gain. Only smaller children need histograms; siblings use subtraction."""
        nodes = np.array(self.probe.nodes)
        cum_sums = (
            histograms.reshape(len(histograms), -1, BIN_SLOTS)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        if self.levels:
            nodes = np.concatenate([nodes, nodes ^ 1])
            cum_sums = np.concatenate([cum_sums, self._parents - cum_sums])
        else:
            self.totals.append(cum_sums[:, 0, -1].copy())
        gains = self._gains(cum_sums).reshape(len(nodes), -1)
        best_splits = gains.argmax(axis=1)
        split_positions = np.flatnonzero(gains[np.arange(len(nodes)), best_splits] > 0)
        self.probe = self._parents = None
        if not len(split_positions):
            return
        nodes, (features, thresholds) = nodes[split_positions], np.divmod(
            best_splits[split_positions], BIN_SLOTS
        )
        level = np.full((2, len(self.totals[-1])), NO_SPLIT, np.uint8)
        level[:, nodes] = features, thresholds
        left_totals = self.totals[-1].copy()
        left_totals[nodes] = cum_sums[split_positions, features, thresholds]
        right_totals = self.totals[-1] - left_totals
        self.levels.append(TreeLevel(*(field.tobytes() for field in level)))
        self.totals.append(np.column_stack([left_totals, right_totals]).ravel())
        if len(self.levels) < self.max_depth:
            smaller_children = 2 * nodes + (right_totals.real < left_totals.real)[nodes]
            self.probe, self._parents = (
                HistogramRequest(tuple(self.levels), smaller_children.tolist()),
                cum_sums[split_positions],
            )

    def _gains(self, cum_sums: np.ndarray) -> np.ndarray:
        """Return each candidate split's gain, proportional within a node to its reduction in squared error."""
        node_totals = cum_sums[:, :1, -1:]
        n_left = cum_sums.real.copy()
        n_right = node_totals.real - n_left
        with np.errstate(all="ignore"):
            gains = (
                np.square(cum_sums.imag / n_left - node_means(node_totals))
                * n_left
                / n_right
            )
        gains[np.minimum(n_left, n_right) < self.min_leaf_rows] = 0
        return gains


def take_unchecked(values: np.ndarray, indices: Rows) -> np.ndarray:
    """Return the values at ``indices``, which must be valid. Bounds checks would cost more than the lookup itself."""
    return (
        values[indices]
        if isinstance(indices, slice)
        else values.take(indices, mode="wrap")
    )


def accumulate_histograms(
    histograms: np.ndarray,
    bins: Sequence,
    positions: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Add the rows selected by a ``HistogramRequest`` to ``histograms`` in place. Its first axis is the feature."""
    values = np.empty(len(positions), complex)
    offsets = positions.astype(np.intp) * BIN_SLOTS
    values.real, values.imag = weights, labels
    for feature_histograms, feature_bins in zip(histograms, bins, strict=True):
        np.add.at(feature_histograms, offsets + feature_bins, values)


def node_means(totals: np.ndarray) -> np.ndarray:
    """Return the mean label of each node, or 0 for empty nodes."""
    return totals.imag / np.maximum(totals.real, 1)


def route_rows(levels: Sequence[TreeLevel], bins: np.ndarray) -> np.ndarray:
    """Return the node each row reaches. Rows are scanned once per split in narrow levels, otherwise once per feature."""
    node_ids = np.zeros(bins.shape[1], np.min_scalar_type(2 ** len(levels) - 1))
    for level in levels:
        goes_right = np.zeros(len(node_ids), bool)
        splits = {
            node: (feature, threshold)
            for node, (feature, threshold) in enumerate(zip(*level, strict=True))
            if threshold != NO_SPLIT
        }
        if len(splits) <= _NARROW_LEVEL:
            for node, (feature, threshold) in splits.items():
                goes_right |= (node_ids == node) & (bins[feature] > threshold)
        else:
            features, thresholds = (
                _lookup_by_node(np.frombuffer(field, np.uint8), node_ids)
                for field in level
            )
            for feature in {feature for feature, _ in splits.values()}:
                goes_right |= (features == feature) & (bins[feature] > thresholds)
        node_ids += node_ids + goes_right.view(np.uint8)
    return node_ids


def _lookup_by_node(lookup_table: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Look up the value for each row's node. For single-byte IDs, ``bytearray.translate`` is faster than indexing."""
    if node_ids.itemsize > 1:
        return take_unchecked(lookup_table, node_ids)
    return np.frombuffer(
        bytearray(node_ids).translate(lookup_table.tobytes().ljust(256)), np.uint8
    )
