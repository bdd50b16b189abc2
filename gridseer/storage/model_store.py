"""Model persistence, with records that track which segments a run has completed.

A record is written after its segment's models and acts as the commit marker for readers. Models without a
record are partially written or stale, and are overwritten by the next attempt.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import SparkSession

from gridseer.functions.dates import parse_date
from gridseer.models.fits import FoldModel, Model
from gridseer.models.linear import LinearModel
from gridseer.models.trees import TreeModel
from gridseer.operators.folds import N_FOLDS
from gridseer.session import map_concurrently
from gridseer.settings import MODELS_PER_JOB
from gridseer.storage import files
from gridseer.targets import TARGETS, Segment, Target

_TREE_FORMATS = {
    model_class.__name__: model_class
    for model_class in (
        DecisionTreeRegressionModel,
        GBTRegressionModel,
        RandomForestRegressionModel,
    )
}


class UnfinishedRun(RuntimeError):
    """Raised when models are requested from a run that has not started, is in progress, or was interrupted."""


class FitRecord(NamedTuple):
    """Metadata for one fit. ``model_path`` is set only for the selected model family."""

    model: str
    fold_number: int
    n_train: int
    n_test: int
    train_score: float | None
    test_score: float | None
    model_path: str | None


@dataclass(frozen=True)
class SegmentRecord:
    """Completion record for a segment. ``fits`` is empty if the segment had too few rows."""

    settings: str
    attempt: int
    fits: list[FitRecord]


@dataclass(frozen=True)
class ModelStore:
    """Stores the models for one run date in an output folder."""

    spark: SparkSession
    root: str
    run_date: str

    def __post_init__(self) -> None:
        parse_date(self.run_date)

    def save(self, path: str, model: Model) -> None:
        """Save a model at a path relative to the root: MLlib components in their native format, the rest as JSON."""
        folder = files.safe_join_path(self.root, path)
        if isinstance(model, LinearModel):
            metadata = {"format": "linear", **asdict(model)}
        elif isinstance(model, TreeModel):
            files.write_json(self.spark, f"{folder}/model.json", None)
            metadata = {"format": model.save(folder).__name__, "scale": model.scale}
        else:
            model.write().overwrite().save(folder)
            metadata = {"format": "pipeline"}
        files.write_json(self.spark, f"{folder}/model.json", metadata)

    def load(self, path: str) -> Model:
        """Load a model written by ``save``."""
        folder = files.safe_join_path(self.root, path)
        metadata = files.read_json(self.spark, f"{folder}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"no complete model at {folder}")
        if metadata["format"] == "linear":
            return LinearModel(metadata["intercept"], tuple(metadata["weights"]))
        if metadata["format"] == "pipeline":
            return PipelineModel.load(files.escape_glob(folder))
        return TreeModel(
            _TREE_FORMATS[metadata["format"]].load(files.escape_glob(folder)),
            metadata["scale"],
        )

    def read_record(self, segment: Segment) -> SegmentRecord | None:
        """Return the segment's record, or ``None`` if the segment is incomplete."""
        payload = files.read_json(self.spark, self._record_path(segment))
        return payload and SegmentRecord(
            payload["settings"],
            payload["attempt"],
            [FitRecord(**fit) for fit in payload["fits"]],
        )

    def write_record(self, segment: Segment, record: SegmentRecord | None) -> None:
        """Mark a segment as complete. Pass ``None`` to invalidate it before overwriting its models."""
        payload = record and {
            **vars(record),
            "fits": [fit._asdict() for fit in record.fits],
        }
        files.write_json(self.spark, self._record_path(segment), payload)

    def load_kept(
        self, regions: Iterable[int], targets: Sequence[Target] = TARGETS
    ) -> "KeptModels":
        """Return the regions' selected fold models. Skipped segments are omitted; incomplete ones raise an error."""
        segments = [Segment(region, target) for region in regions for target in targets]
        records = {segment: self.read_record(segment) for segment in segments}
        if incomplete_keys := [
            segment.key for segment, record in records.items() if record is None
        ]:
            raise UnfinishedRun(
                f"the run of {self.run_date} in {self.root} is not finished: "
                f"{len(incomplete_keys)} regions and targets, the first {incomplete_keys[0]}, have no models yet"
            )
        selected_fits = {
            segment: [fit for fit in record.fits if fit.model_path]
            for segment, record in records.items()
        }
        return KeptModels(
            self, {segment: fits for segment, fits in selected_fits.items() if fits}
        )

    def _record_path(self, segment: Segment) -> str:
        return files.safe_join_path(
            self.root,
            f"Runs/{self.run_date}/{segment.region}_{segment.target.name}.json",
        )


class KeptModels(Mapping[Segment, list[Model]]):
    """A completed run's fold models by segment, loaded lazily and held in an LRU cache."""

    def __init__(
        self, store: ModelStore, fits: Mapping[Segment, list[FitRecord]]
    ) -> None:
        self.store = store
        self.fits = fits
        self._loaded = lru_cache(max(MODELS_PER_JOB.get(store.spark) // N_FOLDS, 1))(
            self._load
        )

    def __getitem__(self, segment: Segment) -> list[Model]:
        return self._loaded(segment)

    def __iter__(self) -> Iterator[Segment]:
        return iter(self.fits)

    def __len__(self) -> int:
        return len(self.fits)

    def by_fold(self) -> Iterator[FoldModel]:
        """Yield each model with its segment and fold number."""
        for segment, fits in self.fits.items():
            for fit, model in zip(fits, self[segment], strict=True):
                yield FoldModel(segment, fit.fold_number, model)

    def _load(self, segment: Segment) -> list[Model]:
        return list(
            map_concurrently(
                self.store.spark,
                self.store.load,
                [fit.model_path for fit in self.fits[segment]],
            )
        )
