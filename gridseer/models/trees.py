"""Tree models, and input preparation that makes MLlib training deterministic for a given set of rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.models.ensembles import Ensemble
from gridseer.storage import files, scratch
from gridseer.targets import INPUT_COLUMNS

N_BINS = 256
MAX_DEPTH = 6
N_TREES = 100

# MLlib samples per partition, so these values affect the fitted model and are deliberately not configurable.
_SINGLE_TASK_MAX_ROWS = 10_000
_TARGET_ROWS_PER_TASK = 500_000

_FLOAT32_MAX = float(np.finfo(np.float32).max)


@dataclass(frozen=True)
class TreeModel:
    """An MLlib tree model whose predictions are multiplied by ``scale``."""

    source: Transformer | Ensemble
    scale: float = 1.0

    @cached_property
    def trees(self) -> Transformer:
        """The MLlib model. Ensembles are converted lazily because most are only scored or saved."""
        if not isinstance(self.source, Ensemble):
            return self.source
        with scratch.scope(self.source.spark):
            temp_dir = scratch.create_temp_folder(self.source.spark)
            return self.save(temp_dir).load(files.escape_glob(temp_dir))

    def save(self, path: str) -> type:
        """Save the model in MLlib format and return the class that loads it."""
        if isinstance(self.source, Ensemble):
            self.source.save(path)
            return self.source.kind
        self.source.write().overwrite().save(path)
        return type(self.source)

    @classmethod
    def of(cls, model: Transformer) -> "TreeModel":
        """Wrap an MLlib model, rescaling forests to exclude trees that predict 0 due to an empty bootstrap sample."""
        if not isinstance(model, RandomForestRegressionModel):
            return cls(model)
        has_samples = [
            tree.rootNode().impurityStats().count() > 0
            for tree in model._java_obj.trees()
        ]
        return cls(model, len(has_samples) / max(sum(has_samples), 1))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        predictions_df = self.trees.transform(
            with_feature_vector(df, INPUT_COLUMNS[: self.trees.numFeatures])
        )
        return predictions_df.drop("features").withColumn(
            "prediction", F.col("prediction") * self.scale
        )


def with_feature_vector(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column containing the inputs rounded to single precision.

    In double precision, a split could separate rows whose means differ only because of summation order.
    """
    features_sql = ", ".join(
        f"double({_clamped_float_sql(name)})" for name in input_cols
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))


def cast_inputs_to_float(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Clamp and round the input columns to finite single-precision values, matching ``with_feature_vector``."""
    return df.withColumns(
        {name: F.expr(f"double({_clamped_float_sql(name)})") for name in input_cols}
    )


def get_num_fit_tasks(n_rows: int) -> int:
    """Return the number of Spark tasks to use when fitting ``n_rows`` rows.

    At each tree level, a task shuffles histograms whose size is independent of its row count. Both task count and
    task size therefore scale with the square root of ``n_rows``, until tasks reach ``_TARGET_ROWS_PER_TASK``.
    """
    return math.ceil(
        max(math.sqrt(n_rows / _SINGLE_TASK_MAX_ROWS), n_rows / _TARGET_ROWS_PER_TASK)
    )


def repartition_for_training(
    df: DataFrame, input_cols: Sequence[str], tie_breaker: str, n_rows: int
) -> DataFrame:
    """Repartition and sort deterministically, based only on row values and ``n_rows``, then add ``features``."""
    key_cols = [
        *(F.expr(_clamped_float_sql(name)) for name in input_cols),
        F.col("label"),
        F.col(tie_breaker),
    ]
    partitioned_df = df.repartition(get_num_fit_tasks(n_rows), *key_cols)
    return with_feature_vector(
        partitioned_df.sortWithinPartitions(*key_cols), input_cols
    )


def _clamped_float_sql(col_name: str) -> str:
    return f"float(greatest(least({col_name}, {_FLOAT32_MAX}D), -{_FLOAT32_MAX}D))"
