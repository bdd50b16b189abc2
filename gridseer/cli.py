"""Command-line interface. Each command runs one job; ``spark-submit`` controls where it runs."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridseer import schema
from gridseer.functions.dates import LOOKBACK_MONTHS, Period, format_date, parse_date
from gridseer.models.contest import selections_for_both_targets
from gridseer.models.families import standard_families
from gridseer.models.prediction import FoldModels
from gridseer.models.trees import N_TREES
from gridseer.operators.tiers import Rules
from gridseer.plans import forecasting
from gridseer.plans.backfill import TrainingTables
from gridseer.plans.exports import validate_source
from gridseer.plans.promotion import Promotion
from gridseer.plans.sliding import SlidingStatistics
from gridseer.plans.training import TrainingJob, TrainingSettings, standard_contests
from gridseer.plans.upserts import ObservationStore
from gridseer.settings import RECOMMENDED_SPARK_CONF
from gridseer.sources.panel import load_panel, select_outcomes, select_panel
from gridseer.sources.tables import read_regions, read_stream, read_table
from gridseer.storage import files
from gridseer.storage.model_store import ModelStore, UnfinishedRun
from gridseer.streaming import aggregates
from gridseer.streaming.alpha_rate import AlphaRateStream
from gridseer.streaming.ingest import PanelIngest
from gridseer.streaming.requests import RequestScoring
from gridseer.streaming.runner import await_queries
from gridseer.streaming.upserts import UpsertStream

logger = logging.getLogger(__name__)

# Reports are also stored in the job's output directory, so only the first rows are printed.
_MAX_DISPLAY_ROWS = 200


def check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the source's data quality violations by region and quarantine the invalid rows."""
    return validate_source(
        spark,
        options.source,
        options.cells,
        read_regions(spark, options.regions),
        options.output,
    )


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a delivery of new rows and corrections into the stored observations."""
    ObservationStore(spark, options.output).merge(
        read_table(spark, options.source, schema.DELIVERIES_SCHEMA), options.name
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the merged deliveries into one plain table and print its path, which can be used as a run's source."""
    table = ObservationStore(spark, options.output).table
    print(table.compact())
    for path in table.superseded():
        logger.info("%s is superseded and may be deleted", path)


def backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backfill the missing training tables for the given run dates."""
    regions = read_regions(spark, options.regions)
    tables = TrainingTables(
        spark, options.source, regions, options.output, options.lookback_months
    )
    tables.backfill(options.run_dates)
    return tables.summary(options.run_dates)


def slide(spark: SparkSession, options: argparse.Namespace) -> None:
    """Advance the stored cell statistics to a run date, reading only days that enter or leave the lookback window."""
    statistics = SlidingStatistics(
        spark,
        options.output,
        read_regions(spark, options.regions),
        options.lookback_months,
    )
    statistics.advance(options.source, options.run_date)


def train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Cross-validate the model families in every unfinished region, save the selected models and write the logs."""
    families = {
        family.name: family
        for family in standard_families(options.forest_trees, options.boosted_trees)
    }
    if options.best_of:
        model_selections = selections_for_both_targets(
            *(families[name] for name in options.best_of)
        )
    else:
        model_selections = standard_contests(list(families.values()))
    settings = TrainingSettings(
        model_selections,
        options.folds,
        lookback_months=options.lookback_months,
        rules=Rules(options.stats_scope),
    )
    regions = read_regions(spark, options.regions)
    return TrainingJob(
        spark, options.source, options.run_date, regions, options.output, settings
    ).run(options.refit)


def forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a day's hourly forecasts for every registered cell, using a run's saved models."""
    regions, panel, models = _load_run(spark, options)
    cells = read_table(spark, options.cells, schema.CELLS_SCHEMA)
    forecasting.publish_day(
        panel, cells, regions, options.day or options.run_date, models, options.output
    )


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a table of forecast requests with a run's saved models."""
    _, panel, models = _load_run(spark, options)
    predictions = forecasting.score_requests(
        panel, read_table(spark, options.requests, schema.REQUESTS_SCHEMA), models
    )
    files.write_parquet(
        predictions, files.safe_join_path(options.output, f"Scores/name={options.name}")
    )


def promote(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Evaluate a finished run against an earlier one on later observations and record which serves each region."""
    regions = read_regions(spark, options.regions)
    run_dates = (options.against, options.run_date)
    for run_date in run_dates:
        panel = load_panel(
            spark, options.source, run_date, regions, options.lookback_months
        )
        forecasting.stored_lookups(panel, options.output, run_date)
    outcomes = select_outcomes(
        read_table(spark, options.source, schema.OBSERVATIONS_SCHEMA),
        options.run_date,
        regions,
    )
    return Promotion(spark, options.output, regions).hold_trial(outcomes, *run_dates)


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream incoming observations into the stored panel, the running cell statistics and the alpha rates."""
    regions = read_regions(spark, options.regions)
    period = Period.before(options.run_date, options.lookback_months)
    observations = read_stream(spark, options.source, schema.DELIVERIES_SCHEMA)
    panel = select_panel(observations, period, regions)
    await_queries(
        *PanelIngest(spark, options.output).start(
            observations, period, regions, options.every
        ),
        aggregates.cell_statistics(panel, options.output).start(options.every),
        AlphaRateStream(spark, options.output).start(panel, options.every),
    )


def correct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a stream of new rows and corrections into the stored observations."""
    updates = read_stream(spark, options.source, schema.DELIVERIES_SCHEMA)
    await_queries(
        UpsertStream(ObservationStore(spark, options.output)).start(
            updates, options.every
        )
    )


def serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a stream of forecast requests with a run's saved models. Lookup tables are saved on the first start."""
    _, panel, models = _load_run(spark, options)
    lookups = forecasting.stored_lookups(panel, options.output, options.run_date)
    requests = read_stream(spark, options.requests, schema.REQUESTS_SCHEMA)
    await_queries(
        RequestScoring(spark, options.output).start(
            requests, lookups, models, options.every
        )
    )


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Aggregate a stream of fold predictions into a running held-out score for each model family."""
    predictions = read_stream(spark, options.source, schema.PREDICTIONS_SCHEMA)
    await_queries(
        aggregates.family_accuracy(predictions, options.output).start(options.every)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` (by default, the command-line arguments) and print its report, if any."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridseer").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"gridseer {options.job.__name__}")
        .config(map=RECOMMENDED_SPARK_CONF)
        .getOrCreate()
    )
    try:
        report = options.job(spark, options)
    except UnfinishedRun as error:
        raise SystemExit(str(error)) from None
    if report is not None:
        report.orderBy(*report.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _load_run(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[dict[int, str], DataFrame, FoldModels]:
    regions = read_regions(spark, options.regions)
    models = ModelStore(spark, options.output, options.run_date).load_kept(regions)
    if not models:
        raise SystemExit(
            f"{options.output} holds no models of {options.run_date} for these regions"
        )
    return (
        regions,
        load_panel(
            spark, options.source, options.run_date, regions, options.lookback_months
        ),
        models,
    )


def _date(text: str) -> str:
    try:
        return format_date(parse_date(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


_ARGUMENTS = {
    "--source": dict(
        required=True,
        help="the table to read, or for a stream the folder in which files arrive",
    ),
    "--output": dict(
        required=True, help="the folder for everything that the jobs write"
    ),
    "run_date": dict(type=_date, help="the day after the look-back, as yyyyMMdd"),
    "run_dates": dict(type=_date, nargs="+"),
    "--regions": dict(
        required=True, help="the table that lists the regions to run for"
    ),
    "--lookback-months": dict(type=int, default=LOOKBACK_MONTHS),
    "--cells": dict(required=True, help="the cell register"),
    "--requests": dict(
        required=True, help="the table of requests, or the folder in which they arrive"
    ),
    "--name": dict(
        required=True, help="a name for this input, under which its results are stored"
    ),
    "--day": dict(type=_date, help="the day to forecast, if not the run date"),
    "--against": dict(type=_date, required=True, help="the date of the earlier run"),
    "--every": dict(
        help="keep running with this interval, such as '5 minutes'; without it, catch up and end"
    ),
    "--best-of": dict(
        nargs="+",
        choices=[family.name for family in standard_families()],
        help="fit only these and keep the best",
    ),
    "--forest-trees": dict(type=int, default=N_TREES),
    "--boosted-trees": dict(type=int, default=N_TREES),
    "--folds": dict(
        choices=["exact", "keyed"],
        default="exact",
        help="exact in size, or stable under new data",
    ),
    "--stats-scope": dict(
        choices=["all", "history"], default="all", help="history avoids leakage"
    ),
    "--refit": dict(action="store_true", help="fit finished regions again"),
}

_RUN_ARGUMENTS = ("--source", "run_date", "--regions", "--lookback-months")

# Arguments each job accepts in addition to --output.
_ARGUMENTS_BY_JOB = {
    check: ("--source", "--regions", "--cells"),
    merge: ("--source", "--name"),
    compact: (),
    backfill: ("--source", "run_dates", "--regions", "--lookback-months"),
    slide: _RUN_ARGUMENTS,
    train: (
        *_RUN_ARGUMENTS,
        "--best-of",
        "--forest-trees",
        "--boosted-trees",
        "--folds",
        "--stats-scope",
        "--refit",
    ),
    forecast: (*_RUN_ARGUMENTS, "--cells", "--day"),
    score: (*_RUN_ARGUMENTS, "--requests", "--name"),
    promote: (*_RUN_ARGUMENTS, "--against"),
    ingest: (*_RUN_ARGUMENTS, "--every"),
    correct: ("--source", "--every"),
    serve: (*_RUN_ARGUMENTS, "--requests", "--every"),
    watch: ("--source", "--every"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridseer", description="Tables are catalog names or Parquet paths."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, argument_names in _ARGUMENTS_BY_JOB.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in ("--output", *argument_names):
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser
