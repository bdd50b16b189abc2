"""Queries that fit least-squares models, as a baseline for other model families and for feature diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from gridseer.models.families import LINEAR
from gridseer.models.fits import FoldedRows
from gridseer.operators.copies import explode_copies
from gridseer.operators.folds import keyed_folds
from gridseer.operators.pairing import MODEL_ROW_KEYS
from gridseer.plans import diagnostics, evaluation
from gridseer.queries.dataset import Dataset

BACKTEST_MONTHS = ("202410", "202411", "202412")


def linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the least-squares coefficients and goodness of fit for each region and target."""
    return diagnostics.linear_weights(Dataset(spark, folder).features().model_rows())


def linear_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train and test R-squared of the least-squares model for each keyed fold."""
    return evaluation.fit_scores(_load_keyed_folds(spark, folder), LINEAR).drop("model")


def linear_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each fold's train and test rows with that fold's least-squares model."""
    folded_rows = _load_keyed_folds(spark, folder, "stdr_de", "stdr_tm", "mtr_no")
    predictions = explode_copies(evaluation.fold_predictions(folded_rows, LINEAR))
    return predictions.select(
        *MODEL_ROW_KEYS, "label", "fold_number", "data_set", "prediction"
    )


def error_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Report held-out error by fallback tier to show the effect of coarser features."""
    return diagnostics.error_by_tier(
        evaluation.fold_predictions(_load_keyed_folds(spark, folder, "tier"), LINEAR)
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label."""
    return diagnostics.correlations(Dataset(spark, folder).features().model_rows())


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Score the model with each feature left out in turn to show which lookups are worth building."""
    return diagnostics.ablation(_load_keyed_folds(spark, folder))


def leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much computing cell statistics before the split inflates held-out R-squared."""
    return diagnostics.leakage_audit(Dataset(spark, folder).features())


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Run a walk-forward backtest with leak-free features: fit on earlier months and score the next."""
    return diagnostics.monthly_backtest(
        Dataset(spark, folder).features().leak_free_table(), BACKTEST_MONTHS
    )


def _load_keyed_folds(
    spark: SparkSession, folder: str, *passthrough_columns: str
) -> FoldedRows:
    return FoldedRows(
        keyed_folds(Dataset(spark, folder).features().model_rows()),
        carried=passthrough_columns,
    )
