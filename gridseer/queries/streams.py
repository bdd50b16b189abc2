"""Streaming queries that process all available input and return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from gridseer.functions.dates import Period
from gridseer.plans.forecasting import stored_lookups
from gridseer.plans.upserts import ObservationStore
from gridseer.queries.dataset import RUN_DATE, Dataset
from gridseer.queries.serving import LINEAR_RUN
from gridseer.session import run_concurrently
from gridseer.streaming import aggregates
from gridseer.streaming.alpha_rate import AlphaRateStream
from gridseer.streaming.ingest import PanelIngest
from gridseer.streaming.requests import RequestScoring
from gridseer.streaming.runner import await_queries
from gridseer.streaming.upserts import UpsertStream


def stream_panel_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append incoming observations to the stored panel and report daily volume and late arrivals."""
    dataset = Dataset(spark, folder, output)
    ingest = PanelIngest(spark, dataset.output)
    await_queries(
        *ingest.start(
            dataset.stream("grid_observations"),
            Period.before(RUN_DATE),
            dataset.regions,
        )
    )
    return ingest.daily_volume()


def stream_observation_upserts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert a stream of new and corrected observations and report the outcome for each key."""
    dataset = Dataset(spark, folder, output)
    store = ObservationStore(spark, dataset.output)
    store.merge(dataset.table("grid_observations"), "base")
    upsert_stream = UpsertStream(store)
    await_queries(upsert_stream.start(dataset.stream("observation_updates")))
    return upsert_stream.outcomes()


def stream_cell_statistics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update each cell's overall, time slot and weekday statistics as observations arrive."""
    dataset = Dataset(spark, folder, output)
    statistics = aggregates.cell_statistics(dataset.panel_stream(), dataset.output)
    await_queries(statistics.start())
    return statistics.read()


def stream_alpha_rate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Normalize each incoming alpha count by its cell's running maximum and flag new maxima."""
    dataset = Dataset(spark, folder, output)
    alpha_rate_stream = AlphaRateStream(spark, dataset.output)
    await_queries(alpha_rate_stream.start(dataset.panel_stream()))
    return alpha_rate_stream.read()


def stream_request_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save lookup tables and least-squares models, then use them to score each incoming request once."""
    dataset = Dataset(spark, folder, output)
    panel_df, output = dataset.panel(), dataset.output
    models, lookups = run_concurrently(
        spark,
        lambda: dataset.saved_models(LINEAR_RUN),
        lambda: stored_lookups(panel_df, output, RUN_DATE),
    )
    scoring = RequestScoring(spark, output)
    await_queries(scoring.start(dataset.stream("scoring_requests"), lookups, models))
    return scoring.read()


def stream_family_accuracy(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update each model family's test R-squared and RMSE as predictions arrive."""
    dataset = Dataset(spark, folder, output)
    accuracy = aggregates.family_accuracy(
        dataset.stream("past_predictions"), dataset.output
    )
    await_queries(accuracy.start())
    return accuracy.read()
