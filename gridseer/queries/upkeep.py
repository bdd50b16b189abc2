"""Maintenance queries that update stored tables and read back the results."""

from pyspark.sql import DataFrame, SparkSession

from gridseer.plans.backfill import TrainingTables
from gridseer.plans.sliding import SlidingStatistics
from gridseer.plans.upserts import ObservationStore
from gridseer.queries.dataset import NEXT_RUN_DATE, RUN_DATE, Dataset

PAST_RUN_DATES = ("20241101", "20241201", RUN_DATE)


def upsert_observations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the latest row per cell hour, then upsert the next batch of new and corrected rows."""
    dataset = Dataset(spark, folder, output)
    store = ObservationStore(spark, dataset.output)
    store.merge(dataset.table("grid_observations"), "base")
    store.merge(dataset.table("observation_updates"), "updates")
    return store.read()


def slide_cell_statistics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store statistics per cell and time slot, then slide the window by a week without rescanning the year."""
    dataset = Dataset(spark, folder, output)
    statistics = SlidingStatistics(spark, dataset.output, dataset.regions)
    observations_df = dataset.table("grid_observations")
    statistics.advance(observations_df, RUN_DATE)
    statistics.advance(observations_df, NEXT_RUN_DATE)
    return statistics.read(NEXT_RUN_DATE)


def backfill_training_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill point-in-time training tables for three run dates and return a summary."""
    dataset = Dataset(spark, folder, output)
    tables = TrainingTables(
        spark, dataset.observations, dataset.regions, dataset.output
    )
    tables.backfill(PAST_RUN_DATES)
    return tables.summary(PAST_RUN_DATES)
