"""Access to a folder with one Parquet table per input, and the run settings shared by the queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridseer import schema
from gridseer.functions.dates import Period
from gridseer.plans.features import FeaturePlan
from gridseer.plans.training import TrainingJob, TrainingSettings
from gridseer.sources.panel import load_panel, select_panel
from gridseer.sources.tables import read_regions, read_stream, read_table
from gridseer.storage import files, scratch
from gridseer.storage.model_store import KeptModels, ModelStore

PREVIOUS_RUN_DATE = "20241201"
RUN_DATE = "20250101"
NEXT_RUN_DATE = "20250108"

TABLE_SCHEMAS = {
    "grid_observations": schema.DELIVERIES_SCHEMA,
    "observation_updates": schema.DELIVERIES_SCHEMA,
    "run_regions": schema.REGIONS_SCHEMA,
    "grid_cells": schema.CELLS_SCHEMA,
    "scoring_requests": schema.REQUESTS_SCHEMA,
    "past_predictions": schema.PREDICTIONS_SCHEMA,
    "fit_scores": schema.FIT_SCORES_SCHEMA,
    "log_files": schema.LOG_FILES_SCHEMA,
}


@dataclass
class Dataset:
    """Input tables stored at ``{folder}/{name}.parquet``, each a single file or a folder of files."""

    spark: SparkSession
    folder: str
    kept_in: str | None = None
    """Optional output folder for results that should persist after the application ends."""

    def path(self, name: str) -> str:
        return files.safe_join_path(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table and validate it against its declared schema."""
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream."""
        return read_stream(self.spark, self.path(name), TABLE_SCHEMAS[name])

    @property
    def observations(self) -> str:
        """Path to the source observations table."""
        return self.path("grid_observations")

    @cached_property
    def regions(self) -> dict[int, str]:
        """Mapping from code to name for the regions listed in ``run_regions``."""
        return read_regions(self.spark, self.path("run_regions"))

    @cached_property
    def output(self) -> str:
        """Output folder: ``kept_in`` if set, otherwise a temporary folder under the shared checkpoint folder."""
        return self.kept_in or scratch.create_temp_folder(self.spark)

    def panel(self, run_date: str = RUN_DATE) -> DataFrame:
        """Load the listed regions' observations for the year before the run date."""
        return load_panel(self.spark, self.observations, run_date, self.regions)

    def panel_stream(self) -> DataFrame:
        """Read the panel as a stream, including ``loaded_at``."""
        return select_panel(
            self.stream("grid_observations"), Period.before(RUN_DATE), self.regions
        )

    def features(self) -> FeaturePlan:
        """Build the feature plan: the panel's temporal split and the tables derived from it."""
        return FeaturePlan.of(self.panel())

    def training_job(
        self, settings: TrainingSettings, run_date: str = RUN_DATE
    ) -> TrainingJob:
        """Create a job that trains on the panel and writes to ``output``."""
        return TrainingJob(
            self.spark, self.observations, run_date, self.regions, self.output, settings
        )

    def saved_models(self, settings: TrainingSettings) -> KeptModels:
        """Run the training job, skipping completed regions, and load its persisted models from ``output``."""
        self.training_job(settings).run()
        return ModelStore(self.spark, self.output, RUN_DATE).load_kept(self.regions)
