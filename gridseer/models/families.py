"""Regression model families. Any ``ModelFamily`` implementation can be evaluated alongside the built-in ones."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any, Protocol

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame

from gridseer.functions.hashing import SEED
from gridseer.models.binned_rows import BinnedRows
from gridseer.models.boosting import BoosterSpec, boost
from gridseer.models.ensembles import Ensemble
from gridseer.models.fits import FitResult, Fold, FoldedRows
from gridseer.models.forests import (
    BOOTSTRAP_KEY,
    forest_errors,
    grow_forests,
    explode_weighted_rows,
    build_prediction_rules,
)
from gridseer.models.linear import fit_least_squares
from gridseer.models.trees import (
    MAX_DEPTH,
    N_BINS,
    N_TREES,
    TreeModel,
    repartition_for_training,
)
from gridseer.operators.copies import explode_copies
from gridseer.session import map_concurrently
from gridseer.targets import TARGETS, get_feature_columns


class ModelFamily(Protocol):
    """A type of regressor. Its ``repr`` should include its hyperparameters, which must match for a run to resume."""

    name: str

    def learner(self, data: FoldedRows) -> Callable[[Fold], FitResult]:
        """Run the setup shared by all folds and return a function that fits one fold. It must be thread-safe."""


@dataclass(frozen=True)
class LinearFamily:
    """Least squares regression with an intercept. Fitting and scoring need no extra pass over the data."""

    name: str = "linear"
    penalty: float = 0.0
    """L2 regularization strength: ``penalty`` times the sum of squared weights is added to the mean squared error."""
    left_out: tuple[str, ...] = ()
    """Features excluded from the model."""

    def learner(self, data: FoldedRows) -> Callable[[Fold], FitResult]:
        return self._fit

    def _fit(self, fold: Fold) -> FitResult:
        excluded_indices = [
            idx
            for idx, name in enumerate(fold.segment.target.inputs)
            if name in self.left_out
        ]
        model = fit_least_squares(fold.train, self.penalty, excluded_indices)
        return FitResult(
            fold,
            self.name,
            model,
            model.squared_error(fold.train),
            model.squared_error(fold.test),
        )


@dataclass(frozen=True)
class EnsembleFamily(ABC):
    """Base class for squared-error tree ensembles. All folds are fitted together, each on its own training rows."""

    name: str
    n_trees: int
    max_depth: int

    def learner(self, data: FoldedRows) -> Callable[[Fold], FitResult]:
        df = data.rows
        return lambda fold: next(self.fit_all(df, [fold], [[self]]))

    @staticmethod
    @abstractmethod
    def fit_all(
        df: DataFrame, folds: Sequence[Fold], families_by_fold: Sequence[Sequence]
    ) -> Iterator[FitResult]:
        """Fit every fold's families in shared Spark jobs. All families must be instances of this class."""


@dataclass(frozen=True)
class BoostedFamily(EnsembleFamily):
    """Gradient-boosted trees. As in MLlib, the first tree is fitted to the labels and has weight 1."""

    rate: float
    min_leaf_rows: int

    @property
    def booster(self) -> BoosterSpec:
        return BoosterSpec(
            [1.0] + [self.rate] * (self.n_trees - 1), self.max_depth, self.min_leaf_rows
        )

    @staticmethod
    def fit_all(
        df: DataFrame, folds: Sequence[Fold], families_by_fold: Sequence[Sequence]
    ) -> Iterator[FitResult]:
        binned = BinnedRows.of(df, folds, N_BINS)
        results = boost(
            binned,
            [[family.booster for family in families] for families in families_by_fold],
        )
        for (fold_idx, family_idx), (trees, errors) in results.items():
            family, grid = (
                families_by_fold[fold_idx][family_idx],
                binned.grids[fold_idx],
            )
            ensemble = Ensemble(
                df.sparkSession,
                GBTRegressionModel,
                grid,
                trees,
                family.booster.rates,
                family.max_depth,
            )
            yield FitResult(
                folds[fold_idx], family.name, TreeModel(ensemble), *errors[-1]
            )


@dataclass(frozen=True)
class ForestFamily(EnsembleFamily):
    """A random forest. Only the largest forest per fold is trained; smaller or shallower ones are sliced from it."""

    @staticmethod
    def fit_all(
        df: DataFrame, folds: Sequence[Fold], families_by_fold: Sequence[Sequence]
    ) -> Iterator[FitResult]:
        requested = {
            (i, j): family
            for i, families in enumerate(families_by_fold)
            for j, family in enumerate(families)
        }
        binned = BinnedRows.of(
            explode_weighted_rows(df, folds), folds, N_BINS, BOOTSTRAP_KEY
        )
        n_trees = max(family.n_trees for family in requested.values())
        forests = grow_forests(
            binned, n_trees, max(family.max_depth for family in requested.values())
        )
        models, rules = {}, {}
        for key, family in requested.items():
            trees = forests[key[0]][: family.n_trees]
            grid = binned.grids[key[0]]
            depth = family.max_depth
            rules[key], weights = list(
                build_prediction_rules(trees, grid, depth).values()
            ), [1.0] * len(trees)
            model_cls = RandomForestRegressionModel
            ensemble = Ensemble(
                df.sparkSession,
                model_cls,
                grid,
                trees,
                weights,
                depth,
                grid.label_range,
            )
            models[key] = TreeModel(ensemble, len(trees) / max(len(rules[key]), 1))
        for key, errors in forest_errors(binned, rules).items():
            yield FitResult(folds[key[0]], requested[key].name, models[key], *errors)


@dataclass(frozen=True)
class TreeFamily:
    """An MLlib tree estimator with squared-error loss. Bins and trees are learned from the training rows only."""

    name: str
    estimator: type[Estimator]
    parameters: Mapping[str, Any]
    min_leaf_rows: int = 0
    n_bins: int = N_BINS

    def learner(self, data: FoldedRows) -> Callable[[Fold], FitResult]:
        df = data.rows
        return lambda fold: self._fit(df.filter(fold.segment.condition), fold)

    def _fit(self, df: DataFrame, fold: Fold) -> FitResult:
        estimator = self.estimator(
            maxBins=self.n_bins,
            **{"seed": SEED, **self.parameters, **self._leaf_limit(fold)},
        )
        train_df = df.filter(fold.trains)
        input_cols = fold.segment.target.input_columns
        if estimator.hasParam("bootstrap") and estimator.getBootstrap():
            # MLlib samples whole records regardless of weight, so bootstrapping needs one record per copy.
            train_df = repartition_for_training(
                explode_copies(train_df, scatter=True),
                input_cols,
                "copy_no",
                fold.train.n,
            )
        else:
            train_df = repartition_for_training(
                train_df, input_cols, "copies", train_df.count()
            )
            estimator.setWeightCol("copies")
        model = TreeModel.of(estimator.fit(train_df))
        return FitResult(
            fold, self.name, model, *fold.squared_errors(model.transform(df))
        )

    def _leaf_limit(self, fold: Fold) -> dict[str, float]:
        """Convert the minimum leaf size to MLlib's fraction (below 0.5), or disable splits if two leaves cannot fit."""
        if fold.train.n < 2 * self.min_leaf_rows:
            return {"maxDepth": 0}
        return {
            "minWeightFractionPerNode": max(self.min_leaf_rows - 0.5, 0) / fold.train.n
        }


@dataclass(frozen=True, repr=False)
class EstimatorFamily:
    """Any MLlib regressor that reads ``features`` and ``label``, fitted on each fold's exploded, unweighted rows."""

    name: str
    estimator: Estimator

    def __repr__(self) -> str:
        parameters = {
            parameter.name: value
            for parameter, value in self.estimator.extractParamMap().items()
        }
        explicit_parameters = sorted(
            item for item in parameters.items() if self.estimator.isSet(item[0])
        )
        return f"EstimatorFamily({self.name!r}, {type(self.estimator).__name__}, {explicit_parameters})"

    def learner(self, data: FoldedRows) -> Callable[[Fold], FitResult]:
        df = data.rows
        return lambda fold: self._fit(df.filter(fold.segment.condition), fold)

    def _fit(self, df: DataFrame, fold: Fold) -> FitResult:
        assembler = VectorAssembler(
            inputCols=list(fold.segment.target.input_columns), outputCol="features"
        )
        model = Pipeline(stages=[assembler, self.estimator.copy()]).fit(
            explode_copies(df.filter(fold.trains), scatter=True)
        )
        return FitResult(
            fold, self.name, model, *fold.squared_errors(model.transform(df))
        )


LINEAR = LinearFamily()
MEAN = LinearFamily("mean", left_out=tuple(get_feature_columns(TARGETS)))


def random_forest(
    n_trees: int = N_TREES, max_depth: int = MAX_DEPTH, name: str = "forest"
) -> ForestFamily:
    """Return a random forest family in which each tree uses all features and a bootstrap sample."""
    return ForestFamily(name, n_trees, max_depth)


def depth_limited_boosting(
    n_trees: int = N_TREES, learning_rate: float = 0.3, min_leaf_rows: int = 5
) -> BoostedFamily:
    """Return a boosted family of depth 6. Leaf values are unregularized, so the default disallows single-row leaves."""
    return BoostedFamily("gbt_depth", n_trees, MAX_DEPTH, learning_rate, min_leaf_rows)


def leaf_limited_boosting(
    n_trees: int = N_TREES, learning_rate: float = 0.1, min_leaf_rows: int = 20
) -> BoostedFamily:
    """Return a boosted family with at most 64 leaves per tree. Trees grow level-wise, so depth 6 enforces the limit."""
    return BoostedFamily("gbt_leaf", n_trees, MAX_DEPTH, learning_rate, min_leaf_rows)


def standard_families(
    n_forest_trees: int = N_TREES, n_boosted_trees: int = N_TREES
) -> tuple[ModelFamily, ...]:
    """Return the four standard model families in tie-breaking order."""
    return (
        LINEAR,
        random_forest(n_forest_trees),
        depth_limited_boosting(n_boosted_trees),
        leaf_limited_boosting(n_boosted_trees),
    )


def fit_ensembles(
    data: FoldedRows, fit_requests: Iterable[tuple[ModelFamily, Fold]]
) -> Iterator[FitResult]:
    """Fit the ensemble families in ``fit_requests`` and return the results in no particular order.

    Forests and boosted trees train concurrently, so one can run Spark tasks while the other selects splits.
    """
    requests_by_cls = defaultdict(dict)
    for family, fold in fit_requests:
        if isinstance(family, EnsembleFamily):
            requests_by_cls[type(family)].setdefault(
                (fold.segment, fold.number), (fold, [])
            )[1].append(family)
    fit_iterators = [
        cls.fit_all(data.rows, *zip(*by_fold.values(), strict=True))
        for cls, by_fold in requests_by_cls.items()
    ]
    return chain.from_iterable(
        map_concurrently(data.spark, lambda fits: [*fits], fit_iterators)
    )
