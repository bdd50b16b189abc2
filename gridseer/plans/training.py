"""Training job that builds features, cross-validates, saves models and writes score logs for each listed region."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from itertools import islice
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from gridseer.functions.dates import LOOKBACK_MONTHS
from gridseer.functions.hashing import SEED
from gridseer.functions.paths import model_path
from gridseer.functions.regions import in_regions
from gridseer.models.contest import ModelSelection, cross_validate, select_best_families
from gridseer.models.families import EnsembleFamily, ModelFamily, standard_families
from gridseer.models.fits import FitResult, FoldedRows
from gridseer.models.trees import N_TREES
from gridseer.operators.folds import N_FOLDS, exact_folds, keyed_folds
from gridseer.operators.tiers import STANDARD_RULES, Rules
from gridseer.plans.features import FeaturePlan
from gridseer.session import map_concurrently, create_local_dataframe
from gridseer.sources.panel import load_panel
from gridseer.sources.tables import Source
from gridseer.storage import files, scratch
from gridseer.storage.model_store import FitRecord, ModelStore, SegmentRecord
from gridseer.storage.score_logs import build_log_rows, write_log
from gridseer.targets import ALPHA, BETA, Segment

logger = logging.getLogger(__name__)

# The model family that a standard run persists for each target.
PERSISTED_FAMILY = {BETA: "gbt_leaf", ALPHA: "gbt_depth"}

_SPLITTERS = {"exact": exact_folds, "keyed": keyed_folds}

_FITS_SCHEMA = """
    learning_date string, thing_cd bigint, thing_nm string, target_nm string, attempt int, model string,
    fold_number int, n_train bigint, n_test bigint, train_score double, test_score double, model_path string
"""


def standard_contests(
    families: Sequence[ModelFamily] = standard_families(),
) -> list[ModelSelection]:
    """Return model selections that fit and log every family and persist each target's default one."""
    return [
        ModelSelection(target, families, family_name)
        for target, family_name in PERSISTED_FAMILY.items()
    ]


def filter_persistable_families(
    selections: Sequence[ModelSelection],
) -> list[ModelSelection]:
    """Drop the families that would never be persisted. This yields the same saved models but shorter logs."""
    return [
        replace(
            selection,
            families=[
                family
                for family in selection.families
                if selection.keep in (None, family.name)
            ],
        )
        for selection in selections
    ]


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration that, together with the input data, determines what a run fits."""

    contests: Sequence[ModelSelection] = field(default_factory=standard_contests)
    folds: Literal["exact", "keyed"] = "exact"
    min_rows: int = N_FOLDS
    """Segments (region and target) with fewer model rows are skipped."""
    lookback_months: int = LOOKBACK_MONTHS
    rules: Rules = STANDARD_RULES
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.folds not in _SPLITTERS:
            raise ValueError(
                f"folds must be one of {list(_SPLITTERS)}, not {self.folds!r}"
            )
        if not self.contests or len(
            {selection.target for selection in self.contests}
        ) < len(self.contests):
            raise ValueError(
                "a run needs at least one contest, and at most one for each target"
            )


def boosted_run_settings(
    n_trees: int = N_TREES, fold_strategy: Literal["exact", "keyed"] = "exact"
) -> TrainingSettings:
    """Return settings that fit only the models a standard run persists."""
    return TrainingSettings(
        filter_persistable_families(
            standard_contests(standard_families(n_trees, n_trees))
        ),
        fold_strategy,
    )


class TrainingJob:
    """Resumable training job for one run date and one output folder.

    Regions are committed in order of region code, though trees for several regions are trained together. If the job
    is interrupted, rerunning it with the same arguments fits only the unfinished regions.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        run_date: str,
        regions: Mapping[int, str],
        output: str,
        settings: TrainingSettings | None = None,
    ) -> None:
        """Validate the run date, region names and source schema. Nothing is computed yet."""
        if len(set(regions.values())) < len(regions):
            raise ValueError(
                "two regions have the same name, so their models would overwrite each other"
            )
        for name in regions.values():
            files.safe_join_path(output, model_path(name, BETA.name, run_date, 0))
        self.spark = spark
        self.regions = dict(sorted(regions.items()))
        self.settings = settings or TrainingSettings()
        self.store = ModelStore(spark, output, run_date)
        self.panel = load_panel(
            spark, source, run_date, regions, self.settings.lookback_months
        )

    def run(
        self,
        refit: bool = False,
        on_finished: Callable[[int], None] = lambda region: None,
    ) -> DataFrame:
        """Train pending regions, write the logs, and return one row per fit. ``refit`` retrains all regions.

        ``on_finished`` is called with the code of each region that produces models, as soon as they are persisted.
        """
        if refit:
            for segment in self._segments(self.regions):
                self.store.write_record(segment, None)
        self._finish_regions(on_finished)
        return self._write_logs()

    def _finish_regions(self, on_finished: Callable[[int], None]) -> None:
        """Train all pending regions, building their features together and fitting them concurrently."""
        records = self._records()
        pending = [
            region
            for region in self.regions
            if not set(self._segments([region])) <= records.keys()
        ]
        if not pending:
            return
        attempt = 1 + max((record.attempt for record in records.values()), default=0)
        for segment in self._segments(pending):
            self.store.write_record(segment, None)
        with scratch.scope(self.spark), closing(
            self._cross_validate(tuple(pending))
        ) as fitted_regions:
            for region, fits in fitted_regions:
                self._finish(region, fits, attempt)
                pending.remove(region)
                logger.info("region %s (%s) is finished", region, self.regions[region])
                on_finished(region)
        for region in pending:
            logger.info(
                "region %s (%s) has too few rows and is passed over",
                region,
                self.regions[region],
            )
            self._finish(region, [], attempt)

    def _segments(self, regions: Iterable[int]) -> list[Segment]:
        return [
            Segment(region, selection.target)
            for region in regions
            for selection in self.settings.contests
        ]

    def _signature(self, segment: Segment) -> str:
        return repr((self.regions[segment.region], self.settings))

    def _records(self) -> dict[Segment, SegmentRecord]:
        """Return the records of segments completed with the current settings."""
        records = {
            segment: self.store.read_record(segment)
            for segment in self._segments(self.regions)
        }
        return {
            key: record
            for key, record in records.items()
            if record and record.settings == self._signature(key)
        }

    def _cross_validate(
        self, regions: Sequence[int]
    ) -> Iterator[tuple[int, list[FitResult]]]:
        """Yield each region's fits as soon as they are all complete, even if a later region fails."""
        settings = self.settings
        plan = FeaturePlan.of(self.panel.filter(in_regions(regions)), settings.rules)
        model_rows = plan.model_rows(
            [selection.target for selection in settings.contests]
        )
        data = FoldedRows(_SPLITTERS[settings.folds](model_rows, settings.seed))
        if any(
            isinstance(family, EnsembleFamily)
            for selection in settings.contests
            for family in selection.families
        ):
            data = data.staged()
        eligible_fold_counts = Counter(
            fold.segment for fold in data.folds if fold.n_rows >= settings.min_rows
        )
        with closing(
            cross_validate(
                data,
                settings.contests,
                lambda fold: fold.segment in eligible_fold_counts,
            )
        ) as fits:
            for region in regions:
                n_fits = sum(
                    eligible_fold_counts[Segment(region, selection.target)]
                    * len(selection.families)
                    for selection in settings.contests
                )
                if n_fits:
                    yield region, list(islice(fits, n_fits))

    def _finish(self, region: int, fits: Sequence[FitResult], attempt: int) -> None:
        selected_families = select_best_families(fits, self.settings.contests)

        def save_fit(fit: FitResult) -> tuple[Segment, FitRecord]:
            fold, path = fit.fold, None
            if fit.family == selected_families[fold.segment]:
                path = model_path(
                    self.regions[region],
                    fold.segment.target.name,
                    self.store.run_date,
                    fold.number,
                )
                self.store.save(path, fit.model)
            scores = (fit.train_r2, fit.test_r2)
            return fold.segment, FitRecord(
                fit.family, fold.number, fold.train.n, fold.test.n, *scores, path
            )

        results = list(map_concurrently(self.spark, save_fit, fits))
        for segment in self._segments([region]):
            segment_fits = [
                record for fit_segment, record in results if fit_segment == segment
            ]
            self.store.write_record(
                segment, SegmentRecord(self._signature(segment), attempt, segment_fits)
            )

    def _write_logs(self) -> DataFrame:
        """Rewrite the logs in full from the segment records, so retries cannot drop or duplicate lines."""
        run_date = self.store.run_date
        fit_rows = [
            (
                run_date,
                segment.region,
                self.regions[segment.region],
                segment.target.name,
                record.attempt,
                *fit,
            )
            for segment, record in self._records().items()
            for fit in record.fits
        ]
        fits_df = create_local_dataframe(self.spark, fit_rows, _FITS_SCHEMA)
        for selection in self.settings.contests:
            target_df = fits_df.filter(fits_df.target_nm == selection.target.name)
            write_log(
                build_log_rows(target_df),
                2 * len(fit_rows),
                self.store.root,
                selection.target.name,
                run_date,
            )
        return fits_df
