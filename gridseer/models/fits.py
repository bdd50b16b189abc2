"""Input and result types for fitting model families."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from gridseer.models.linear import LinearModel
from gridseer.models.moments import Moments, collect_moments
from gridseer.models.trees import TreeModel
from gridseer.operators.folds import FOLD_NUMBERS, is_test_row_sql
from gridseer.schema import SEGMENT_KEY
from gridseer.storage.scratch import stage
from gridseer.targets import INPUT_COLUMNS, Segment

# Every model type implements ``transform``, which adds ``prediction`` based on the input columns ``f1``, ``f2``, etc.
Model = LinearModel | TreeModel | PipelineModel


@dataclass(frozen=True)
class Fold:
    """A single fold for a region and target, with the moments of its training and test sets."""

    segment: Segment
    number: int
    train: Moments
    test: Moments

    @property
    def n_rows(self) -> int:
        return self.train.n + self.test.n

    @property
    def trains(self) -> str:
        """The SQL predicate that selects this fold's training rows within its segment."""
        return f"NOT {is_test_row_sql(self.number)}"

    def squared_errors(self, predictions_df: DataFrame) -> tuple[float, float]:
        """Return the training and test sums of squared errors, given the segment's rows with ``prediction``."""
        predicates = (self.trains, is_test_row_sql(self.number))
        error_exprs = (
            f"sum(IF({predicate}, copies * pow(label - prediction, 2), 0))"
            for predicate in predicates
        )
        return tuple(predictions_df.selectExpr(*error_exprs).first())


class FoldModel(NamedTuple):
    """The fitted model for a region, target and fold."""

    segment: Segment
    number: int
    model: Model


@dataclass(frozen=True)
class FitResult:
    """A family's fitted model for one fold, with its training and test sums of squared errors."""

    fold: Fold
    family: str
    model: Model
    train_error: float
    test_error: float

    @property
    def train_r2(self) -> float | None:
        return self.fold.train.r2(self.train_error)

    @property
    def test_r2(self) -> float | None:
        return self.fold.test.r2(self.test_error)


class FoldedRows:
    """Weighted model rows with a ``test_folds`` bitmask, and the summary statistics shared by all families.

    Statistics are computed on first access and cover all regions, targets and folds.
    """

    def __init__(
        self,
        df: DataFrame,
        fold_numbers: Sequence[int] = FOLD_NUMBERS,
        carried: Sequence[str] = (),
    ) -> None:
        """Select the columns required for fitting, plus the passthrough columns in ``carried``."""
        self.spark = df.sparkSession
        self.fold_numbers = fold_numbers
        self._rows = df.selectExpr(
            *SEGMENT_KEY, *carried, "label", *INPUT_COLUMNS, "copies", "test_folds"
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The staged rows, partitioned by region so that each region can be read independently."""
        self._rows = stage(self._rows, ["thing_cd"])
        return self._rows

    def staged(self) -> "FoldedRows":
        """Stage the rows eagerly to avoid recomputing them for the summary statistics."""
        self._rows = self.rows
        return self

    @cached_property
    def folds(self) -> list[Fold]:
        """The folds with a non-empty training set, sorted by region, target and fold number."""
        folds = []
        for segment, moments_by_mask in collect_moments(
            self._rows, "test_folds"
        ).items():
            for fold_no in self.fold_numbers:
                train = Moments.combine(
                    moments
                    for mask, moments in moments_by_mask.items()
                    if not mask >> fold_no & 1
                )
                test = Moments.combine(
                    moments
                    for mask, moments in moments_by_mask.items()
                    if mask >> fold_no & 1
                )
                if train.n:
                    folds.append(Fold(segment, fold_no, train, test))
        return folds
