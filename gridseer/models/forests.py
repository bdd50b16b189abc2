"""Train random forests for all folds at once. Bootstrap samples are derived from a hash of the row and tree index."""

import hashlib
import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, batched

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.functions.hashing import SEED
from gridseer.models.binned_rows import (
    CACHE_STORAGE_LEVEL,
    COLLECTED_TASKS,
    BinnedRows,
    Block,
    sum_errors_by_model,
    grow,
    broadcast_pickled,
)
from gridseer.models.binning import Grid
from gridseer.models.fits import Fold
from gridseer.models.histograms import Rows, PredictionRule, Tree, take_unchecked
from gridseer.models.trees import cast_inputs_to_float
from gridseer.operators.copies import explode_copies
from gridseer.operators.folds import is_test_row_sql
from gridseer.schema import SEGMENT_KEY
from gridseer.session import repartition_by_row_count
from gridseer.settings import BLOCK_ROWS
from gridseer.targets import INPUT_COLUMNS

# SQL expression for the bits of a row's ``identity`` that seed its bootstrap sampling.
BOOTSTRAP_KEY = "shiftrightunsigned(identity, 11)"

# The Poisson(1) CDF scaled to 32 bits. A hash's sample count is the number of thresholds it meets or exceeds.
_POISSON_THRESHOLDS = [
    int(cdf * 2**32)
    for cdf in accumulate(1 / math.e / math.factorial(n) for n in range(12))
]

# Trees are batched so that each job returns roughly this many node histograms, each at most 20 kB.
_NODES_PER_JOB = 4096


def explode_weighted_rows(rows: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode weighted rows into one row per copy, with an ``identity`` hash that also distinguishes duplicates.

    Each fold trains on the lowest-numbered duplicates, so its training identities do not depend on its test rows.
    """
    fold_numbers = sorted({fold.number for fold in folds})
    group_cols = [*SEGMENT_KEY, "label", *INPUT_COLUMNS]
    train_counts = (
        F.expr(f"sum(IF({is_test_row_sql(fold_no)}, 0, copies)) AS n_train_{fold_no}")
        for fold_no in fold_numbers
    )
    partitioned_df = repartition_by_row_count(
        cast_inputs_to_float(rows, INPUT_COLUMNS), rows.count(), *group_cols
    )
    counts_df = partitioned_df.groupBy(*group_cols).agg(
        F.sum("copies").alias("copies"), *train_counts
    )
    is_hot_key = F.col("copies") > BLOCK_ROWS.get(rows.sparkSession)
    test_folds_sql = " | ".join(
        f"IF(copy_no < n_train_{fold_no}, 0, {1 << fold_no})"
        for fold_no in fold_numbers
    )
    identity_sql = f"xxhash64({SEED}L, {', '.join(group_cols)}, copy_no) AS identity"
    exploded_df = explode_copies(counts_df.filter(~is_hot_key)).union(
        explode_copies(counts_df.filter(is_hot_key), scatter=True)
    )
    return exploded_df.selectExpr(
        *group_cols, "1L AS copies", f"{test_folds_sql} AS test_folds", identity_sql
    )


def grow_forests(rows: BinnedRows, n_trees: int, max_depth: int) -> list[list[Tree]]:
    """Train one forest per fold. Rows must be exploded and store their ``BOOTSTRAP_KEY`` in place of a weight."""
    n_folds = len(rows.grids)
    n_partials = n_folds + min(rows.blocks.getNumPartitions(), COLLECTED_TASKS)
    forests = [[Tree(max_depth) for _ in range(n_trees)] for _ in range(n_folds)]
    rows.blocks.persist(CACHE_STORAGE_LEVEL)
    try:
        for batch in batched(
            range(n_trees), max(4 * _NODES_PER_JOB // (n_partials << max_depth), 1)
        ):
            trees = {
                (fold_idx, i): forests[fold_idx][i]
                for fold_idx in range(n_folds)
                for i in batch
            }
            grow(rows.blocks, trees, _apply_bootstrap_weights, _in_bag_mask)
    finally:
        rows.blocks.unpersist()
    return forests


def build_prediction_rules(
    trees: Sequence[Tree], grid: Grid, depth: int | None = None
) -> dict[int, PredictionRule]:
    """Return the rules of non-empty trees by index. Values are clipped, as rounded labels can exceed the label range."""
    rules = {idx: tree.rule(depth) for idx, tree in enumerate(trees) if tree.has_rows}
    return {
        idx: PredictionRule(levels, values.clip(*grid.label_range))
        for idx, (levels, values) in rules.items()
    }


def forest_errors(
    rows: BinnedRows, forests: dict[tuple[int, int], list[PredictionRule]]
) -> dict[tuple[int, int], tuple]:
    """Return each forest's training and test sums of squared errors, keyed by (fold index, model index)."""
    fold_indices = range(len(rows.grids))
    broadcasts = [
        broadcast_pickled(
            rows.blocks, {key: rules for key, rules in forests.items() if key[0] == i}
        )
        for i in fold_indices
    ]

    def compute_block_errors(block: Block) -> dict[tuple[int, int], np.ndarray]:
        errors = {}
        for key, rules in cloudpickle.loads(broadcasts[block.place].value).items():
            predictions = sum(rule.predict(block.bins) for rule in rules) / max(
                len(rules), 1
            )
            errors[key] = block.squared_errors(block.labels[0] - predictions)
        return errors

    try:
        return sum_errors_by_model(rows.blocks, compute_block_errors)
    finally:
        for broadcast in broadcasts:
            broadcast.destroy()


def bootstrap_counts(bootstrap_keys: np.ndarray, tree: int) -> np.ndarray:
    """Return the number of times each row appears in a tree's bootstrap sample."""
    hashes = _bootstrap_hashes(bootstrap_keys, tree)
    counts = np.zeros(len(hashes), np.uint8)
    for threshold in _POISSON_THRESHOLDS[
        : bisect_right(_POISSON_THRESHOLDS, hashes.max(initial=0))
    ]:
        counts += (hashes >= threshold).view(np.uint8)
    return counts


def _bootstrap_hashes(bootstrap_keys: np.ndarray, tree: int) -> np.ndarray:
    multiplier = np.uint64(
        int.from_bytes(hashlib.sha256(str(tree).encode()).digest()[:8]) | 1
    )
    return (bootstrap_keys.astype(np.uint64, copy=False) * multiplier >> 32).astype(
        np.uint32
    )


def _in_bag_mask(block: Block, tree: int) -> np.ndarray:
    return (
        _bootstrap_hashes(block.weights[: block.n_train], tree)
        >= _POISSON_THRESHOLDS[0]
    )


def _apply_bootstrap_weights(
    block: Block, tree: int, rows: Rows
) -> tuple[np.ndarray, np.ndarray]:
    counts = bootstrap_counts(take_unchecked(block.weights, rows), tree)
    return counts, counts * take_unchecked(block.labels[0], rows)
