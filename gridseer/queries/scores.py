"""Queries over the outputs of previous runs: predictions, fit scores and archived logs."""

from pyspark.sql import DataFrame, SparkSession

from gridseer.operators import metrics, scoreboard
from gridseer.queries.dataset import Dataset
from gridseer.sources import log_archive
from gridseer.storage import score_logs


def r2_by_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute R-squared for each fit on its train and test sets."""
    return metrics.score_fits(Dataset(spark, folder).table("past_predictions"))


def district_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute test errors per model family and district, including the cell with the largest error."""
    return metrics.district_errors(Dataset(spark, folder).table("past_predictions"))


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of each model family's test errors, for prediction intervals."""
    return metrics.error_quantiles(Dataset(spark, folder).table("past_predictions"))


def family_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each model family's test scores and train-test gap across folds."""
    return scoreboard.family_scores(Dataset(spark, folder).table("fit_scores"))


def best_family(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best model family per region, run and target, breaking ties by declaration order."""
    return scoreboard.best_family(Dataset(spark, folder).table("fit_scores"))


def winner_model_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fold model and log paths for each run's best family, flagging each region's latest run."""
    return scoreboard.best_model_manifest(Dataset(spark, folder).table("fit_scores"))


def export_training_logs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one sorted CSV log per target and run date, then read the logs back."""
    dataset = Dataset(spark, folder, output)
    return score_logs.read_logs(
        spark, score_logs.export_logs(dataset.table("fit_scores"), dataset.output)
    )


def read_log_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the archived CSV logs into one typed table and quarantine malformed lines."""
    dataset = Dataset(spark, folder, output)
    return log_archive.read_archive(dataset.table("log_files"), dataset.output)


def score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each region's archived test scores across runs to detect model degradation."""
    return scoreboard.score_trend(
        log_archive.parse_valid_lines(Dataset(spark, folder).table("log_files"))
    )
