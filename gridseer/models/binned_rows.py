"""Store the rows of multiple folds as binned blocks, so that one Spark job grows all their trees by a level.

Rows stay distributed across the executors, which process them block by block. The driver collects only histograms,
whose size depends on the trees rather than on the row count.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from gridseer.functions.regions import in_regions
from gridseer.models.binning import Grid, Ranges, SharedColumn
from gridseer.models.fits import Fold
from gridseer.models.histograms import (
    BIN_SLOTS,
    HistogramRequest,
    Rows,
    Tree,
    accumulate_histograms,
    take_unchecked,
)
from gridseer.models.trees import cast_inputs_to_float
from gridseer.operators.joins import join_local_values
from gridseer.schema import SEGMENT_KEY, SEGMENT_DDL
from gridseer.targets import INPUT_COLUMNS

# Blocks are already serialised. Any other storage level would compress them and decompress them for every tree level.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Above this many tasks, histograms are aggregated in a shuffle before they are collected.
COLLECTED_TASKS = 48

_BLOCK_ROWS = 65_536
_TASK_ROWS = 8_000_000

Columns = Sequence[np.ndarray | SharedColumn]


class Block(NamedTuple):
    """A batch of rows from the fold at index ``place``, training rows first. ``labels`` has one array row per model.

    When rows with identical bins are merged, ``labels`` holds their label sums and ``scatter`` holds the within-group
    squared train and test error, which no tree can reduce.
    """

    place: int
    n_train: int
    bins: np.ndarray
    weights: np.ndarray
    labels: np.ndarray
    scatter: np.ndarray

    def squared_errors(
        self, residuals: np.ndarray, weights: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return the weighted sums of squared residuals for the training rows and the test rows."""
        squares = weights * np.square(residuals)
        return np.array([squares[: self.n_train].sum(), squares[self.n_train :].sum()])


# Maps (block, tree index, rows) to each row's weight and label sum for that tree.
WeightFn = Callable[[Block, int, Rows], tuple[np.ndarray, np.ndarray]]

# Maps (block, tree index) to the training rows sampled for that tree.
SampleFn = Callable[[Block, int], np.ndarray]


@dataclass(frozen=True)
class BinnedRows:
    """Blocks in evenly sized partitions, with the binning grids in fold order."""

    spark: SparkSession
    blocks: RDD
    grids: Sequence[Grid]

    @classmethod
    def of(
        cls, df: DataFrame, folds: Sequence[Fold], n_bins: int, key: str | None = None
    ) -> "BinnedRows":
        """Bin each fold based on its training rows. Nearby rows with identical bins are merged and their copies summed.

        If ``key`` names a column of integers below 2 ** 53, rows are not merged and store the key instead of a weight.
        """
        if not 2 <= n_bins <= BIN_SLOTS:
            raise ValueError(f"n_bins must be from 2 to {BIN_SLOTS}, not {n_bins}")
        chunks = _split_by_fold(df, folds, key or "copies")
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        summaries = chunks.mapValues(_summarise).reduceByKey(
            _merge_summaries, min(len(folds), n_cores), int
        )
        fold_stats = summaries.mapValues(
            lambda summary: (summary[0], *Grid.of(summary[1], summary[2:], n_bins))
        ).collectAsMap()
        sizes, grids = zip(
            *((fold_stats[i][0], Grid(*fold_stats[i][1:])) for i in range(len(folds))),
            strict=True,
        )

        # Assign each fold a contiguous range of partitions, so that each task returns histograms for only a few folds.
        n_partitions = min(
            n_cores * math.ceil(sum(sizes) / n_cores / _TASK_ROWS),
            math.ceil(sum(sizes) / _BLOCK_ROWS),
        )
        bounds = np.cumsum([0, *sizes]) / sum(sizes) * n_partitions
        partitioned = (
            chunks.flatMap(partial(_bin_and_partition, grids, bounds, key is None))
            .partitionBy(n_partitions, int)
            .values()
        )
        return cls(
            df.sparkSession,
            partitioned.mapPartitions(_coalesce_chunks).map(_as_block),
            grids,
        )


def grow(
    blocks: RDD,
    trees: Mapping[tuple[int, int], Tree],
    weigh: WeightFn,
    sample: SampleFn | None = None,
) -> None:
    """Grow trees, keyed by (fold index, tree index), with one Spark job per level."""
    while requests := {key: tree.probe for key, tree in trees.items() if tree.probe}:
        histograms = blocks.mapPartitions(
            partial(_compute_histograms, requests, weigh, sample)
        )
        if blocks.getNumPartitions() > COLLECTED_TASKS:
            n_partitions = min(len(requests), blocks.context.defaultParallelism)
            histograms = histograms.reduceByKey(
                lambda one, other: _to_sparse_histogram(
                    _sum_sparse_histograms([one, other])
                ),
                n_partitions,
            )
        by_tree = defaultdict(list)
        for key, histogram in histograms.collect():
            by_tree[key].append(histogram)
        for key, tree_histograms in by_tree.items():
            trees[key].deepen(_sum_sparse_histograms(tree_histograms))


def sum_errors_by_model(
    blocks: RDD, error_fn: Callable[[Block], Mapping[Hashable, np.ndarray]]
) -> dict[Hashable, tuple]:
    """Sum, per model, the ``squared_errors`` that ``error_fn`` returns for each block."""

    def merge_errors(acc: dict, partial_errors: Mapping[Hashable, np.ndarray]) -> dict:
        return acc | {
            key: acc.get(key, 0) + errors for key, errors in partial_errors.items()
        }

    return {
        key: tuple(errors.tolist())
        for key, errors in blocks.map(error_fn).fold({}, merge_errors).items()
    }


def broadcast_pickled(blocks: RDD, value: Any) -> Broadcast:
    """Broadcast a value together with its class definitions. Tasks deserialise it with ``cloudpickle.loads``."""
    return blocks.context.broadcast(cloudpickle.dumps(value))


def _split_by_fold(df: DataFrame, folds: Sequence[Fold], weight_col: str) -> RDD:
    """Return chunks of rows keyed by fold index, with columns for the test mask, copies, weight, label and inputs."""
    folds_by_segment = defaultdict(list)
    for fold_idx, fold in enumerate(folds):
        folds_by_segment[fold.segment].append(
            (
                fold_idx,
                fold.number,
                len(INPUT_COLUMNS) - len(fold.segment.target.inputs),
            )
        )
    segment_lookup = [
        (*segment.key, segment_no)
        for segment_no, segment in enumerate(folds_by_segment)
    ]
    segment_df = df.filter(in_regions({segment.region for segment in folds_by_segment}))
    segment_df = cast_inputs_to_float(
        join_local_values(
            segment_df, segment_lookup, f"{SEGMENT_DDL}, segment_no int", SEGMENT_KEY
        ),
        INPUT_COLUMNS,
    )
    column_names = ("test_folds", "copies", weight_col, "label", *INPUT_COLUMNS)
    segment_folds = list(folds_by_segment.values())

    def split_by_segment(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Columns]]:
        for batch in batches:
            segments, *columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            for segment_no in np.unique(segments).tolist():
                yield segment_no, [np.compress(segments == segment_no, columns, axis=1)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_no, (values,) in _coalesce_chunks(split_by_segment(batches)):
            yield pa.record_batch(
                {"segment_no": [segment_no], "piece": [values.tobytes()]}
            )

    def unpack(row: tuple[int, bytes]) -> Iterator[tuple[int, Columns]]:
        test_folds, copies, weights, *values = np.frombuffer(row[1]).reshape(
            len(column_names), -1
        )
        test_folds = test_folds.astype(np.int64)
        shared_cols = [SharedColumn(column) for column in values]
        for fold_idx, fold_number, n_unused in segment_folds[row[0]]:
            yield fold_idx, [
                test_folds >> fold_number & 1 == 1,
                copies,
                weights,
                *shared_cols[: len(shared_cols) - n_unused],
            ]

    doubles_df = segment_df.selectExpr(
        "segment_no",
        *(f"double({name}) AS value_{i}" for i, name in enumerate(column_names)),
    )
    return doubles_df.mapInArrow(pack, "segment_no long, piece binary").rdd.flatMap(
        unpack
    )


def _coalesce_chunks(
    pieces: Iterable[tuple[Hashable, Columns]],
) -> Iterator[tuple[Hashable, Columns]]:
    """Buffer chunks by key and concatenate them when they fill a block or the input ends."""
    buffers = defaultdict(list)
    sizes = defaultdict(int)

    def flush(key: Hashable) -> tuple[Hashable, Columns]:
        del sizes[key]
        return key, [
            np.concatenate(parts, axis=-1)
            for parts in zip(*buffers.pop(key), strict=True)
        ]

    for key, columns in pieces:
        buffers[key].append(columns)
        sizes[key] += columns[0].shape[-1]
        if sizes[key] >= _BLOCK_ROWS:
            yield flush(key)
    yield from map(flush, list(buffers))


def _summarise(piece: Columns) -> list:
    """Return the total row count, followed by the label and input ranges of the training rows."""
    is_test, copies, _, *columns = piece
    weights = copies * ~is_test
    return [len(is_test), *(column.ranges(weights) for column in columns)]


def _merge_summaries(one: list, other: list) -> list:
    return [one[0] + other[0], *map(Ranges.merge, one[1:], other[1:])]


def _bin_and_partition(
    grids: Sequence[Grid], bounds: np.ndarray, merge: bool, piece: tuple[int, Columns]
) -> Iterator[tuple]:
    """Bin a chunk and split it proportionally across its fold's partitions."""
    fold_idx, (is_test, _, weights, labels, *inputs) = piece
    grid, (start, end) = grids[fold_idx], bounds[fold_idx : fold_idx + 2]
    bins = np.array(
        [column.bins(cuts) for column, cuts in zip(inputs, grid.cuts, strict=True)]
    )
    labels = np.where(is_test, labels.values, grid.rounded(labels.values))
    scatter = np.zeros_like(is_test)
    if merge:
        is_test, bins, weights, labels, scatter = _merge_binned_rows(
            is_test, bins, weights, labels
        )
    columns = (
        is_test,
        bins,
        weights.astype(np.min_scalar_type(int(weights.max()))),
        labels,
        scatter,
    )
    for partition_id in range(math.floor(start), math.ceil(end)):
        low, high = (
            round(min(max((bound - start) / (end - start), 0), 1) * len(is_test))
            for bound in (partition_id, partition_id + 1)
        )
        if low < high:
            yield partition_id, (
                fold_idx,
                [column[..., low:high] for column in columns],
            )


def _merge_binned_rows(
    tested: np.ndarray, bins: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> Columns:
    """Group rows by bins and test flag, and compute each group's weight, label sum and sum of squared deviations."""
    keys = np.vstack([bins, tested])
    order = np.lexsort(keys)
    keys, weights, labels = (
        column.take(order, axis=-1) for column in (keys, weights, labels)
    )
    starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    weight_sums = np.add.reduceat(weights, starts)
    label_sums = np.add.reduceat(weights * labels, starts)
    deviations = labels - (label_sums / weight_sums).repeat(
        np.diff(starts, append=len(labels))
    )
    keys = keys.take(starts, axis=1)
    return (
        keys[-1] == 1,
        keys[:-1],
        weight_sums,
        label_sums,
        np.add.reduceat(weights * np.square(deviations), starts),
    )


def _as_block(piece: tuple[int, Columns]) -> Block:
    fold_idx, (is_test, *columns, scatter) = piece
    order = np.argsort(is_test, kind="stable")
    bins, weights, labels = (column.take(order, axis=-1) for column in columns)
    return Block(
        fold_idx,
        int(np.count_nonzero(~is_test)),
        bins,
        weights,
        labels[None],
        np.bincount(is_test, scatter, 2),
    )


def _compute_histograms(
    probes: Mapping[tuple[int, int], HistogramRequest],
    weigh: WeightFn,
    sample: SampleFn | None,
    blocks: Iterable[Block],
) -> Iterator[tuple]:
    histograms = {}
    for block in blocks:
        for key, request in probes.items():
            if key[0] == block.place:
                if key not in histograms:
                    histograms[key] = np.zeros(
                        (len(block.bins), len(request.nodes) * BIN_SLOTS), complex
                    )
                rows, offsets = request.select(
                    block.bins[:, : block.n_train], sample and sample(block, key[1])
                )
                accumulate_histograms(
                    histograms[key],
                    [take_unchecked(input_bins, rows) for input_bins in block.bins],
                    offsets,
                    *weigh(block, key[1], rows),
                )
    return (
        (key, _to_sparse_histogram(histogram)) for key, histogram in histograms.items()
    )


def _to_sparse_histogram(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the non-empty bins as a bitmask and values to reduce data transfer. Most bins of deep nodes are empty."""
    non_empty = histogram.real > 0
    return np.packbits(non_empty, axis=1), histogram[non_empty]


def _sum_sparse_histograms(
    histograms: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Sum sparse histograms into one dense histogram."""
    n_inputs, n_bytes = histograms[0][0].shape
    sums = np.zeros((n_inputs, 8 * n_bytes), complex)
    for bitmask, values in histograms:
        sums[np.unpackbits(bitmask, axis=1).view(bool)] += values
    return sums
