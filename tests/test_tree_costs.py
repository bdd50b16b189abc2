"""Tests that tree training avoids redundant computation and runs independent work concurrently."""

import threading
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from gridseer.models import (
    binned_rows,
    binning,
    boosting,
    families,
    fits,
    forests,
    histograms,
)
from gridseer.models.binned_rows import BinnedRows
from tests.test_trees import (
    NOISY_LABEL_EXPR,
    STEP_LABEL_EXPR,
    fit_all,
    make_synthetic_fold,
)


class ConcurrentCallsDetected(Exception):
    """Raised when two calls run concurrently."""


def make_barrier_stub():
    """Return a stub that blocks until a second call arrives, then raises ``ConcurrentCallsDetected`` in both."""
    barrier = threading.Barrier(2, timeout=20)

    def wait_and_raise(*args):
        barrier.wait()
        raise ConcurrentCallsDetected

    return wait_and_raise


def test_rows_with_identical_bins_are_merged_into_one_weighted_row(spark):
    data = make_synthetic_fold(spark, NOISY_LABEL_EXPR, n=30_000)
    (fold,) = data.folds
    blocks = BinnedRows.of(data.rows.coalesce(1), [fold], 256).blocks.collect()
    assert sum(block.n_train for block in blocks) == 7 * 11 * 13
    assert sum(block.weights[: block.n_train].sum() for block in blocks) == fold.train.n
    assert sum(block.weights[block.n_train :].sum() for block in blocks) == fold.test.n


def test_evicted_residuals_are_restored_and_checkpoints_cleaned_up(spark, monkeypatch):
    data = make_synthetic_fold(spark, STEP_LABEL_EXPR)
    original_grow = boosting.grow
    checkpoint_dirs = []

    def grow_and_unpersist(blocks, *args):
        original_grow(blocks, *args)
        checkpoint_dirs.append(blocks.getCheckpointFile())
        blocks.unpersist(blocking=True)

    monkeypatch.setattr(boosting, "grow", grow_and_unpersist)
    monkeypatch.setattr(boosting, "_STEPS_PER_CHECKPOINT", 2)
    curve = boosting.Boosting(max_trees=6, max_depth=2).curve(data.rows, data.folds[0])
    assert [train for train, _ in curve] == pytest.approx(
        [curve[0][0] * 0.7**step for step in range(7)]
    )
    assert [step for step, uri in enumerate(checkpoint_dirs) if uri] == [2, 4]
    assert not any(Path(urlparse(uri).path).exists() for uri in checkpoint_dirs if uri)


def test_forests_and_boosted_trees_train_concurrently(spark, monkeypatch):
    monkeypatch.setattr(BinnedRows, "of", make_barrier_stub())
    with pytest.raises(ConcurrentCallsDetected):
        fit_all(
            make_synthetic_fold(spark, NOISY_LABEL_EXPR), *families.standard_families()
        )


def test_column_is_sorted_once_for_all_per_fold_cuts_and_bins(monkeypatch):
    values = np.random.default_rng(0).normal(size=60_000).round(4)
    original_unique = np.unique
    calls = []
    monkeypatch.setattr(
        np,
        "unique",
        lambda *args, **kwargs: calls.append(1) or original_unique(*args, **kwargs),
    )
    column = binning.SharedColumn(values)
    for fold in range(5):
        weights = (np.arange(len(values)) + fold) % 5.0
        train_values = values[weights > 0]
        cuts = binning.Ranges.merge(
            binning.Ranges(train_values, train_values, weights[weights > 0])
        ).cuts(256)
        assert np.array_equal(column.ranges(weights).cuts(256), cuts)
        assert np.array_equal(column.bins(cuts), cuts.searchsorted(values))
    assert len(calls) == 1


def test_root_node_selects_rows_without_copying():
    bins = np.arange(20, dtype=np.uint8).reshape(2, 10)
    rows, node_idx = histograms.Tree(6).probe.select(bins[:, :8])
    assert np.shares_memory(bins[0][rows], bins)
    assert (
        list(histograms.take_unchecked(bins[0], rows)) == list(range(8))
        and list(node_idx) == [0] * 8
    )


@pytest.mark.parametrize("depth", [6, 8, 10])
def test_routing_passes_scale_with_depth_not_node_count(depth):
    rng, accesses = np.random.default_rng(0), []

    class AccessTrackingArray(np.ndarray):
        def __getitem__(self, index):
            accesses.append(index)
            return np.asarray(self)[index]

    bins = rng.integers(256, size=(4, 3000), dtype=np.uint8)
    expected = np.zeros(3000, int)
    levels = []
    for level in range(depth):
        split_features, cuts = (
            rng.integers(limit, size=2**level, dtype=np.uint8) for limit in (4, 256)
        )
        levels.append(histograms.TreeLevel(split_features.tobytes(), cuts.tobytes()))
        expected = 2 * expected + (
            bins[split_features[expected], np.arange(3000)] > cuts[expected]
        )
    assert np.array_equal(
        histograms.route_rows(levels, bins.view(AccessTrackingArray)), expected
    )
    assert len(accesses) <= 4 * depth

    nodes = list(range(2**depth - 1, 0, -2))
    rows, node_idx = histograms.HistogramRequest(levels, nodes).select(bins)
    assert np.array_equal(rows, np.flatnonzero(expected % 2)) and np.array_equal(
        np.take(nodes, node_idx), expected[rows]
    )


def test_forest_tree_counts_only_in_bag_rows(spark, monkeypatch):
    data = make_synthetic_fold(spark, NOISY_LABEL_EXPR)
    grow = binned_rows.grow
    binned = BinnedRows.of(
        forests.explode_weighted_rows(data.rows, data.folds),
        data.folds,
        256,
        forests.BOOTSTRAP_KEY,
    )

    def weight_equally(block, tree, row_idx):
        return np.ones(len(block.weights[row_idx])), block.labels[0][row_idx]

    monkeypatch.setattr(
        forests,
        "grow",
        lambda blocks, trees, _, *args: grow(blocks, trees, weight_equally, *args),
    )
    (trees,) = forests.grow_forests(binned, 3, 1)
    keys = np.concatenate(
        [block.weights[: block.n_train] for block in binned.blocks.collect()]
    )
    in_bag_counts = [
        np.count_nonzero(forests.bootstrap_counts(keys, tree_idx))
        for tree_idx in range(3)
    ]
    assert [tree.totals[0][0].real for tree in trees] == in_bag_counts
