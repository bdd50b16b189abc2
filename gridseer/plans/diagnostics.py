"""Feature diagnostics based on least squares, computed in a single pass over the model rows."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.models.contest import (
    ModelSelection,
    group_by_family,
    cross_validate,
    selections_for_both_targets,
    mean_score,
)
from gridseer.models.families import LINEAR, LinearFamily
from gridseer.models.fits import FitResult, FoldedRows
from gridseer.models.linear import fit_least_squares
from gridseer.models.moments import Moments, collect_moments
from gridseer.operators.folds import keyed_folds
from gridseer.operators.pairing import unpivot_targets
from gridseer.plans.features import FeaturePlan
from gridseer.schema import SEGMENT_KEY, SEGMENT_DDL, TEST_SET
from gridseer.session import map_concurrently, create_local_dataframe
from gridseer.targets import INPUT_COLUMNS, TARGETS, Segment


def linear_weights(model_rows: DataFrame) -> DataFrame:
    """Fit least squares to all rows of each segment and return the coefficients, training RMSE and R-squared."""
    records = []
    for segment, moments in _segment_moments(model_rows).items():
        model = fit_least_squares(moments)
        squared_error = model.squared_error(moments)
        padding = [None] * (len(INPUT_COLUMNS) - len(model.weights))
        scores = (moments.rmse(squared_error), moments.r2(squared_error))
        records.append(
            (
                *segment.key,
                moments.n,
                model.intercept,
                *model.weights,
                *padding,
                *scores,
            )
        )
    weights_ddl = ", ".join(f"w{i + 1} double" for i in range(len(INPUT_COLUMNS)))
    schema = f"{SEGMENT_DDL}, n_rows bigint, intercept double, {weights_ddl}, rmse double, r2 double"
    return create_local_dataframe(model_rows.sparkSession, records, schema)


def correlations(model_rows: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among each segment's features and label to detect collinearity."""
    records = []
    for segment, moments in _segment_moments(model_rows).items():
        indices = {name: i for i, name in enumerate(("label", *segment.target.inputs))}
        for name_a, name_b in combinations(sorted(indices), 2):
            records.append(
                (
                    *segment.key,
                    name_a,
                    name_b,
                    moments.n,
                    moments.correlation(indices[name_a], indices[name_b]),
                )
            )
    schema = f"{SEGMENT_DDL}, name_a string, name_b string, n_rows bigint, correlation double"
    return create_local_dataframe(model_rows.sparkSession, records, schema)


def ablation(data: FoldedRows) -> DataFrame:
    """Return cross-validated scores with each feature left out in turn, plus a ``none`` baseline using all features."""
    selections = [
        ModelSelection(
            target,
            [
                LinearFamily("none"),
                *(LinearFamily(name, left_out=(name,)) for name in target.inputs),
            ],
        )
        for target in TARGETS
    ]
    family_fits = group_by_family(cross_validate(data, selections))
    records = [
        (*segment.key, name, *_mean_scores(fits))
        for (segment, name), fits in family_fits.items()
    ]
    return create_local_dataframe(
        data.spark,
        records,
        f"{SEGMENT_DDL}, left_out string, mean_train_r2 double, mean_test_r2 double",
    )


def leakage_audit(plan: FeaturePlan) -> DataFrame:
    """Return cross-validated scores using statistics from all rows and from history only. The gap measures leakage."""

    def evaluate_scope(scope: str) -> list[tuple]:
        data = FoldedRows(
            keyed_folds(plan.under(replace(plan.rules, stats_scope=scope)).model_rows())
        )
        family_fits = group_by_family(
            cross_validate(data, selections_for_both_targets(LINEAR))
        ).items()
        return [
            (*segment.key, scope, fits[0].fold.n_rows, *_mean_scores(fits))
            for (segment, _), fits in family_fits
        ]

    spark = plan.panel.sparkSession
    records = [
        row
        for rows in map_concurrently(spark, evaluate_scope, ("all", "history"))
        for row in rows
    ]
    schema = f"{SEGMENT_DDL}, stats_scope string, n_rows bigint, mean_train_r2 double, mean_test_r2 double"
    return create_local_dataframe(spark, records, schema)


def monthly_backtest(
    training_table: DataFrame, test_months: Sequence[str]
) -> DataFrame:
    """Evaluate least squares on each ``yyyyMM`` test month, training on all earlier rows (expanding window)."""
    model_rows = unpivot_targets(training_table, TARGETS).withColumn("copies", F.lit(1))
    records = []
    for segment, monthly_moments in collect_moments(
        model_rows, "left(stdr_de, 6)"
    ).items():
        for test_month in test_months:
            train = Moments.combine(
                moments
                for month, moments in monthly_moments.items()
                if month < test_month
            )
            if train.n and (test := monthly_moments.get(test_month)):
                squared_error = fit_least_squares(train).squared_error(test)
                records.append(
                    (
                        *segment.key,
                        test_month,
                        train.n,
                        test.n,
                        test.rmse(squared_error),
                        test.r2(squared_error),
                    )
                )
    schema = f"{SEGMENT_DDL}, test_month string, n_train bigint, n_test bigint, test_rmse double, test_r2 double"
    return create_local_dataframe(model_rows.sparkSession, records, schema)


def error_by_tier(predictions: DataFrame) -> DataFrame:
    """Compute the weighted test MAE and RMSE of fold predictions per segment and fallback tier."""
    return (
        predictions.filter(F.col("data_set") == TEST_SET)
        .selectExpr(*SEGMENT_KEY, "tier", "copies", "abs(label - prediction) AS error")
        .groupBy(*SEGMENT_KEY, "tier")
        .agg(
            F.expr("sum(copies) AS n_predictions"),
            F.expr("sum(copies * error) / sum(copies) AS mae"),
            F.expr("sqrt(sum(copies * error * error) / sum(copies)) AS rmse"),
        )
    )


def _segment_moments(model_rows: DataFrame) -> dict[Segment, Moments]:
    return {
        segment: Moments.combine(parts.values())
        for segment, parts in collect_moments(model_rows).items()
    }


def _mean_scores(fits: Sequence[FitResult]) -> tuple[float | None, float | None]:
    return mean_score(fit.train_r2 for fit in fits), mean_score(
        fit.test_r2 for fit in fits
    )
