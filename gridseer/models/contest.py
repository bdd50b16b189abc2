"""Cross-validate model families on shared folds and select one for each segment."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from statistics import fmean

from gridseer.models.families import ModelFamily, fit_ensembles
from gridseer.models.fits import FitResult, Fold, FoldedRows
from gridseer.session import map_concurrently
from gridseer.settings import MODELS_PER_JOB
from gridseer.targets import TARGETS, Segment, Target


@dataclass(frozen=True)
class ModelSelection:
    """The candidate model families for one target, in tie-breaking order."""

    target: Target
    families: Sequence[ModelFamily]
    keep: str | None = None
    """A family to select regardless of its score. If unset, the best mean held-out R² determines the selection."""
    tie_margin: float = 0.0
    """Scores within this margin of the best are treated as ties."""

    def __post_init__(self) -> None:
        names = [family.name for family in self.families]
        if not names or len(set(names)) < len(names):
            raise ValueError(
                f"a contest needs at least one family, and each with a name of its own, not {names}"
            )
        if self.keep is not None and self.keep not in names:
            raise ValueError(f"the family to keep, {self.keep!r}, is not among {names}")

    def winner(self, fits: Sequence[FitResult]) -> str:
        """Return the name of the selected family, given one segment's fits. Families without a score rank last."""
        if self.keep is not None:
            return self.keep
        names = [family.name for family in self.families]
        means = {
            name: mean_score(fit.test_r2 for fit in fits if fit.family == name)
            for name in names
        }
        scores = {name: mean for name, mean in means.items() if mean is not None}
        return next(
            (
                name
                for name in scores
                if scores[name] >= max(scores.values()) - self.tie_margin
            ),
            names[0],
        )


def selections_for_both_targets(
    *families: ModelFamily, tie_margin: float = 0.0
) -> list[ModelSelection]:
    """Return score-based model selections with the same candidates for beta and alpha."""
    return [
        ModelSelection(target, families, tie_margin=tie_margin) for target in TARGETS
    ]


def cross_validate(
    data: FoldedRows,
    selections: Sequence[ModelSelection],
    fold_filter: Callable[[Fold], bool] = lambda fold: True,
) -> Iterator[FitResult]:
    """Fit every family on every fold that passes ``fold_filter``, and yield the results in region order.

    Folds are processed in batches. Within a batch, ensembles are trained together and other fits run concurrently.
    """
    learners = {
        selection.target: [
            (family, family.learner(data)) for family in selection.families
        ]
        for selection in selections
    }
    folds = [fold for fold in data.folds if fold_filter(fold)]
    for batch in batched(folds, max(MODELS_PER_JOB.get(data.spark), 1)):
        fit_tasks = [
            (family, fit_fn, fold)
            for fold in batch
            for family, fit_fn in learners.get(fold.segment.target, ())
        ]
        yield from _fit_group(data, fit_tasks)


def group_by_family(
    fits: Iterable[FitResult],
) -> dict[tuple[Segment, str], list[FitResult]]:
    """Group per-fold fit results by segment and family."""
    grouped = defaultdict(list)
    for fit in fits:
        grouped[fit.fold.segment, fit.family].append(fit)
    return dict(grouped)


def select_best_families(
    fits: Iterable[FitResult], selections: Sequence[ModelSelection]
) -> dict[Segment, str]:
    """Return the name of the selected family for each segment."""
    selection_by_target = {selection.target: selection for selection in selections}
    grouped = defaultdict(list)
    for fit in fits:
        grouped[fit.fold.segment].append(fit)
    return {
        segment: selection_by_target[segment.target].winner(segment_fits)
        for segment, segment_fits in grouped.items()
    }


def mean_score(scores: Iterable[float | None]) -> float | None:
    """Return the mean of the non-null scores, or None if there are none."""
    valid_scores = [score for score in scores if score is not None]
    return fmean(valid_scores) if valid_scores else None


def _fit_group(
    data: FoldedRows,
    fit_tasks: Sequence[tuple[ModelFamily, Callable[[Fold], FitResult], Fold]],
) -> Iterator[FitResult]:
    ensembles = fit_ensembles(data, ((family, fold) for family, _, fold in fit_tasks))
    ensemble_fits = {
        (fit.family, fit.fold.segment, fit.fold.number): fit for fit in ensembles
    }

    def get_or_fit(
        family: ModelFamily, fit_fn: Callable[[Fold], FitResult], fold: Fold
    ) -> FitResult:
        return ensemble_fits.get((family.name, fold.segment, fold.number)) or fit_fn(
            fold
        )

    return map_concurrently(data.spark, lambda task: get_or_fit(*task), fit_tasks)
