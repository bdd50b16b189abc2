"""Queries for model training rows and their cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from gridseer.operators import folds
from gridseer.operators.copies import explode_copies
from gridseer.operators.pairing import MODEL_COLUMNS, MODEL_ROW_KEYS
from gridseer.plans.exports import export_folds
from gridseer.queries.dataset import Dataset
from gridseer.schema import OBSERVATION_KEY
from gridseer.targets import ALPHA, BETA


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label and ordered features used to train each target's regressors."""
    return explode_copies(Dataset(spark, folder).features().model_rows()).select(
        *MODEL_COLUMNS
    )


def shuffle_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return five independent random 80/20 splits of each region's beta rows, with exact sizes."""
    split_df = folds.assign_exact_folds_per_copy(
        Dataset(spark, folder).features().label_rows([BETA])
    )
    return folds.explode_folds(split_df).select(
        *OBSERVATION_KEY, "label", "fold_number", "data_set"
    )


def kfold_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly assign each region's alpha rows to five folds of exact sizes."""
    folds_df = folds.assign_exact_folds_per_copy(
        Dataset(spark, folder).features().label_rows([ALPHA])
    )
    return (
        folds.explode_folds(folds_df)
        .filter(folds.is_test_row_sql("fold_number"))
        .select(*OBSERVATION_KEY, "label", "fold_number")
    )


def keyed_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign folds by observation key alone, so assignments are stable across reruns and as new data arrives."""
    folds_df = folds.keyed_folds(Dataset(spark, folder).features().label_rows())
    return folds.explode_folds(explode_copies(folds_df)).select(
        *MODEL_ROW_KEYS, "label", "fold_number", "data_set"
    )


def fold_datasets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each keyed fold's train and test rows for external training, and return a summary of fold balance."""
    dataset = Dataset(spark, folder, output)
    return export_folds(
        folds.keyed_folds(dataset.features().model_rows()), dataset.output
    )
