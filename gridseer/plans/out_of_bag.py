"""Out-of-bag (OOB) forest validation: predict each row with the trees not trained on it, so no holdout set is needed."""

from collections.abc import Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseer.functions.hashing import SEED
from gridseer.models.binned_rows import BinnedRows
from gridseer.models.binning import Grid
from gridseer.models.fits import FoldedRows
from gridseer.models.forests import (
    BOOTSTRAP_KEY,
    grow_forests,
    bootstrap_counts,
    build_prediction_rules,
)
from gridseer.models.histograms import PredictionRule
from gridseer.models.prediction import union_in_groups
from gridseer.models.trees import MAX_DEPTH, N_BINS, N_TREES, cast_inputs_to_float
from gridseer.operators.copies import explode_copies_with_ids
from gridseer.operators.pairing import MODEL_ROW_KEYS
from gridseer.schema import SEGMENT_KEY
from gridseer.settings import MODELS_PER_JOB
from gridseer.targets import Segment

_OOB_STATS_SCHEMA = (
    "struct<n_trees_out: int, prediction: double, prediction_sd: double>"
)


def predict_out_of_bag(
    model_rows: DataFrame, n_trees: int = N_TREES, seed: int = SEED
) -> DataFrame:
    """Return each copy of each model row with ``n_trees_out`` and the mean and standard deviation of its OOB predictions.

    Trees with an empty bootstrap sample, which can occur on very small inputs, are excluded.
    """
    exploded_df = DataFrame.union(*explode_copies_with_ids(model_rows, seed))
    passthrough_columns = [
        *(name for name in MODEL_ROW_KEYS if name not in SEGMENT_KEY),
        "identity",
    ]
    data = FoldedRows(
        exploded_df.withColumns({"copies": F.expr("1L"), "test_folds": F.lit(0)}),
        [0],
        passthrough_columns,
    )
    df = data.rows
    output_columns = (*MODEL_ROW_KEYS, "label")

    def train_forests() -> Iterator[tuple[Segment, Grid, Mapping[int, PredictionRule]]]:
        for folds in batched(data.folds, max(MODELS_PER_JOB.get(data.spark), 1)):
            binned = BinnedRows.of(df, folds, N_BINS, BOOTSTRAP_KEY)
            for fold, grid, trees in zip(
                folds,
                binned.grids,
                grow_forests(binned, n_trees, MAX_DEPTH),
                strict=True,
            ):
                yield fold.segment, grid, build_prediction_rules(trees, grid)

    def predict_segment(
        forest: tuple[Segment, Grid, Mapping[int, PredictionRule]],
    ) -> DataFrame:
        segment_df = cast_inputs_to_float(
            df.filter(forest[0].condition), forest[0].target.input_columns
        )
        return segment_df.select(
            *output_columns, _oob_prediction_stats(*forest).alias("votes")
        )

    empty_df = df.limit(0).selectExpr(
        *output_columns, f"CAST(NULL AS {_OOB_STATS_SCHEMA}) AS votes"
    )
    return union_in_groups(empty_df, predict_segment, train_forests()).select(
        *output_columns, "votes.*"
    )


def _oob_prediction_stats(
    segment: Segment, grid: Grid, rules: Mapping[int, PredictionRule]
) -> Column:
    """Return a struct column with each row's OOB tree count and the mean and standard deviation of their predictions."""

    def compute_stats(keys: pa.Array, inputs: pa.Array) -> pa.Array:
        bins = grid.bins(inputs.flatten().to_numpy().reshape(len(keys), -1).T)
        predictions = np.zeros((len(rules), len(keys)))
        oob_mask = np.zeros((len(rules), len(keys)), bool)
        for i, (tree_number, rule) in enumerate(rules.items()):
            predictions[i], oob_mask[i] = (
                rule.predict(bins),
                bootstrap_counts(keys.to_numpy(), tree_number) == 0,
            )
        counts = oob_mask.sum(axis=0, dtype=np.int32)
        mean = ((predictions * oob_mask).sum(axis=0) / np.maximum(counts, 1)).clip(
            *grid.label_range
        )
        stddev = np.sqrt(
            np.square((predictions - mean) * oob_mask).sum(axis=0)
            / np.maximum(counts, 1)
        )
        fields = [
            pa.array(counts),
            *(pa.array(values, mask=counts == 0) for values in (mean, stddev)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_trees_out", "prediction", "prediction_sd"]
        )

    return F.arrow_udf(compute_stats, _OOB_STATS_SCHEMA)(
        F.expr(BOOTSTRAP_KEY), F.array(*segment.target.input_columns)
    )
