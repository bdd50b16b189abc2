"""Gradient boosting with squared-error loss, training all folds and hyperparameter settings together.

MLlib trains one model at a time, with a Spark job for every level of every tree. Here each job is shared by all
models, and their residuals are cached alongside the binned rows.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, cloudpickle
from pyspark.sql import DataFrame

from gridseer.models.binned_rows import (
    CACHE_STORAGE_LEVEL,
    BinnedRows,
    Block,
    sum_errors_by_model,
    grow,
    broadcast_pickled,
)
from gridseer.models.fits import Fold
from gridseer.models.histograms import Rows, PredictionRule, Tree, take_unchecked
from gridseer.models.trees import MAX_DEPTH, N_BINS, N_TREES
from gridseer.storage import scratch

# Periodically checkpoint the residuals to shared storage to truncate their lineage.
_STEPS_PER_CHECKPOINT = 20

Errors = tuple[float, float]


class BoosterSpec(NamedTuple):
    """Settings for one boosted model. ``start`` is the initial prediction; ``rates`` has one learning rate per tree."""

    rates: Sequence[float]
    max_depth: int
    min_leaf_rows: int = 1
    start: float = 0.0
    is_done: Callable[[list[Errors]], bool] | None = None
    """Early-stopping predicate, called with the errors after 0, 1, 2, ... trees."""


class BoostingResult(NamedTuple):
    """A model's trees and its train and test sums of squared errors: per step with early stopping, else final only."""

    trees: list[Tree]
    errors: list[Errors]


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting initialised to the mean label, with early stopping."""

    rate: float = 0.3
    max_trees: int = N_TREES
    patience: int = 5
    """Stop after this many consecutive trees fail to improve on the best held-out error."""
    max_depth: int = MAX_DEPTH
    n_bins: int = N_BINS

    def curve(self, rows: DataFrame, fold: Fold) -> list[Errors]:
        """Return the train and test RMSE after 0, 1, 2, ... trees. The fold must have both training and test rows."""
        return self.curves(rows, [fold])[0]

    def curves(self, rows: DataFrame, folds: Sequence[Fold]) -> list[list[Errors]]:
        """Compute the learning curves of several folds in shared Spark jobs. Early stopping applies per fold."""

        def should_stop(fold: Fold, errors: list[Errors]) -> bool:
            return len(errors) > best_step(_rmse(fold, errors)) + self.patience

        make_spec = partial(BoosterSpec, [self.rate] * self.max_trees, self.max_depth)
        specs = [
            [
                make_spec(
                    start=float(fold.train.mean[0]), is_done=partial(should_stop, fold)
                )
            ]
            for fold in folds
        ]
        results = boost(BinnedRows.of(rows, folds, self.n_bins), specs)
        return [
            _rmse(fold, results[fold_idx, 0].errors)
            for fold_idx, fold in enumerate(folds)
        ]


def best_step(errors: list[Errors]) -> int:
    """Return the first step with the lowest test error."""
    return min(range(len(errors)), key=lambda step: errors[step][1])


def boost(
    rows: BinnedRows, specs: Sequence[Sequence[BoosterSpec]]
) -> dict[tuple[int, int], BoostingResult]:
    """Train each fold's boosted models and return them keyed by (fold index, model index)."""
    active = {
        (fold_idx, model_idx): spec
        for fold_idx, fold_specs in enumerate(specs)
        for model_idx, spec in enumerate(fold_specs)
    }
    models = {key: BoostingResult([], []) for key in active}
    rules = {
        key: PredictionRule((), rows.grids[key[0]].rounded(np.array([spec.start])))
        for key, spec in active.items()
    }
    n_models = [len(fold_specs) for fold_specs in specs]
    initial_blocks = rows.blocks.map(
        lambda block: block._replace(
            labels=block.labels.repeat(n_models[block.place], axis=0)
        )
    )
    broadcasts, cached, checkpoints = [], [], []
    try:
        while active:
            step, active_folds = len(broadcasts), {fold_idx for fold_idx, _ in active}
            broadcasts.append(broadcast_pickled(initial_blocks, rules))
            source = cached[-1] if cached else initial_blocks
            cached.append(
                source.mapPartitions(
                    partial(_update_residuals, broadcasts[-1], active_folds)
                ).persist(CACHE_STORAGE_LEVEL)
            )
            if (
                step
                and not step % _STEPS_PER_CHECKPOINT
                and any(step < len(spec.rates) for spec in active.values())
            ):
                checkpoints.append(scratch.checkpoint(rows.spark, cached[-1]))

            eval_keys = {
                key
                for key, spec in active.items()
                if spec.is_done or step == len(spec.rates)
            }
            for key, errors in _squared_errors(cached[-1], eval_keys).items():
                models[key].errors.append(errors)
                if step == len(active[key].rates) or active[key].is_done(
                    models[key].errors
                ):
                    del active[key]

            trees = {
                key: Tree(spec.max_depth, spec.min_leaf_rows)
                for key, spec in active.items()
            }
            grow(cached[-1], trees, _get_weights_and_residuals)
            rules = {}
            for key, tree in trees.items():
                models[key].trees.append(tree)
                rules[key] = PredictionRule(
                    tree.levels,
                    rows.grids[key[0]].rounded(
                        active[key].rates[step] * tree.rule().values
                    ),
                )
            if len(cached) > 1:
                cached.pop(0).unpersist()
            if len(checkpoints) > 1:
                scratch.drop_checkpoint(rows.spark, checkpoints.pop(0))
        return models
    finally:
        for blocks in cached:
            blocks.unpersist()
        for blocks in checkpoints:
            scratch.drop_checkpoint(rows.spark, blocks)
        for broadcast in broadcasts:
            broadcast.destroy()


def _rmse(fold: Fold, errors: list[Errors]) -> list[Errors]:
    return [(fold.train.rmse(train), fold.test.rmse(test)) for train, test in errors]


def _update_residuals(
    step: Broadcast, places: set[int], blocks: Iterable[Block]
) -> Iterator[Block]:
    """Yield the blocks of the active folds, with this step's predictions subtracted from their residuals."""
    rules = cloudpickle.loads(step.value).items()
    for block in blocks:
        if block.place in places:
            residuals = block.labels.copy()
            for (fold_idx, model_idx), rule in rules:
                if fold_idx == block.place:
                    residuals[model_idx] -= block.weights * rule.predict(block.bins)
            yield block._replace(labels=residuals)


def _get_weights_and_residuals(
    block: Block, line: int, rows: Rows
) -> tuple[np.ndarray, np.ndarray]:
    return take_unchecked(block.weights, rows), take_unchecked(block.labels[line], rows)


def _squared_errors(
    blocks: RDD, keys: set[tuple[int, int]]
) -> Mapping[tuple[int, int], Errors]:
    def compute_block_errors(block: Block) -> dict[tuple[int, int], np.ndarray]:
        mean_residuals = {
            key: block.labels[key[1]] / block.weights
            for key in keys
            if key[0] == block.place
        }
        return {
            key: block.scatter + block.squared_errors(residuals, block.weights)
            for key, residuals in mean_residuals.items()
        }

    return sum_errors_by_model(blocks, compute_block_errors) if keys else {}
