"""Tests that least-squares fits computed from moments match fits computed directly from the rows."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from gridseer.models.linear import fit_least_squares
from gridseer.models.moments import Moments, collect_moments
from gridseer.queries import features_sql, linear, resampling_sql
from gridseer.session import create_local_dataframe
from gridseer.targets import (
    ALPHA,
    TARGET_BY_NAME,
    TARGETS,
    Segment,
    get_feature_columns,
)
from tests import brute_force
from tests.brute_force import (
    SEGMENT_KEY,
    folded_rows,
    input_columns,
    mean_ignoring_nulls,
    r2,
    rmse,
)
from tests.support import assert_same_rows, run_sql, to_pandas

TOLERANCE = 1e-7


def compute_moments(rows):
    rows = np.asarray(rows, float)
    deviations = rows - rows.mean(axis=0)
    return Moments(
        len(rows),
        rows.mean(axis=0),
        deviations.T @ deviations,
        rows[:, 0].min(),
        rows[:, 0].max(),
    )


def iter_segment_scores(scores):
    for segment, folds in scores.groupby(SEGMENT_KEY):
        yield segment, folds, (
            mean_ignoring_nulls(folds.train_r2),
            mean_ignoring_nulls(folds.test_r2),
        )


small_tables = st.lists(
    st.lists(st.integers(-2, 2), min_size=4, max_size=4), min_size=2, max_size=9
)


@given(small_tables, st.data())
@settings(deadline=None)
def test_combined_moments_match_full_dataset_moments(rows, data):
    split_index = data.draw(st.integers(1, len(rows) - 1))
    combined = Moments.combine(
        [compute_moments(rows[:split_index]), compute_moments(rows[split_index:])]
    )
    expected = compute_moments(rows)
    assert (combined.n, combined.label_min, combined.label_max) == (
        expected.n,
        expected.label_min,
        expected.label_max,
    )
    np.testing.assert_allclose(combined.mean, expected.mean, atol=1e-12)
    np.testing.assert_allclose(combined.scatter, expected.scatter, atol=1e-12)


@given(small_tables, st.sampled_from([0.0, 1.0]))
@settings(deadline=None)
def test_constant_and_collinear_features_get_minimum_norm_weights(rows, penalty):
    columns = ["f1", "f2", "f3"]
    reference_model = brute_force.fit(
        pd.DataFrame(rows, columns=["label", *columns]), columns, penalty
    )
    model = fit_least_squares(compute_moments(rows), penalty)
    test_inputs = np.vstack([np.zeros(3), np.eye(3)])
    predictions = model.intercept + test_inputs @ model.weights
    np.testing.assert_allclose(
        predictions,
        reference_model(pd.DataFrame(test_inputs, columns=columns)),
        atol=1e-8,
    )


def test_fit_handles_features_with_very_different_scales():
    features = np.random.default_rng(1).normal(size=(50, 2)) * [1e-6, 1e6]
    model = fit_least_squares(
        compute_moments(np.column_stack([3 + features @ [2e6, -1e-6], features]))
    )
    assert (model.intercept, *model.weights) == pytest.approx((3, 2e6, -1e-6))


def test_moments_are_weighted_by_copies_and_numerically_stable(spark):
    rows = [
        (1e9 + n % 7, 1e9 + n % 3, float(n), 0.1, -1.0, n % 5 + 1) for n in range(60)
    ]
    schema = "thing_cd long, target_nm string, label double, f1 double, f2 double, f3 double, f4 double, copies long"
    weighted_df = create_local_dataframe(
        spark, [(1, "alpha", *row) for row in rows], schema
    ).selectExpr("*", "double(NULL) AS f5")
    (actual,) = collect_moments(weighted_df)[Segment(1, ALPHA)].values()
    expected = compute_moments(
        [values for *values, copies in rows for _ in range(copies)]
    )
    assert actual.n == expected.n
    np.testing.assert_allclose(actual.scatter, expected.scatter, rtol=1e-6, atol=1e-4)


def test_reported_weights_reproduce_least_squares_error(spark, folder):
    segments = (
        run_sql(folder, resampling_sql.MODEL_ROWS).to_pandas().groupby(SEGMENT_KEY)
    )
    fits = to_pandas(linear.linear_fit(spark, folder)).set_index(SEGMENT_KEY)
    assert sorted(fits.index) == sorted(segments.groups)
    for segment, rows in segments:
        actual = fits.loc[segment]
        columns = input_columns(segment[1])
        weights = actual[["w1", "w2", "w3", "w4", "w5"]].dropna().to_numpy()
        for predictions in (
            actual.intercept + rows[columns].to_numpy() @ weights,
            brute_force.fit(rows, columns)(rows),
        ):
            expected = (
                len(rows),
                rmse(rows.label, predictions),
                r2(rows.label, predictions),
            )
            assert (actual.n_rows, actual.rmse, actual.r2) == pytest.approx(
                expected, abs=TOLERANCE
            )


def test_cross_validation(spark, folder):
    expected = brute_force.cross_validation(folded_rows(folder))
    assert_same_rows(linear.linear_cross_validation(spark, folder), expected, TOLERANCE)


def test_fold_predictions(spark, folder):
    expected = brute_force.fold_predictions(folded_rows(folder))
    assert_same_rows(linear.linear_fold_predictions(spark, folder), expected, TOLERANCE)


def test_error_by_tier(spark, folder):
    test_predictions = brute_force.fold_predictions(folded_rows(folder)).query(
        "data_set == 'test set'"
    )
    expected = [
        (
            *key,
            len(rows),
            (rows.label - rows.prediction).abs().mean(),
            rmse(rows.label, rows.prediction),
        )
        for key, rows in test_predictions.groupby([*SEGMENT_KEY, "tier"])
    ]
    assert_same_rows(linear.error_by_tier(spark, folder), expected, TOLERANCE)


def test_ablation(spark, folder):
    expected = [
        (*segment, feature, *mean_scores)
        for feature in ("none", *get_feature_columns(TARGETS))
        for segment, _, mean_scores in iter_segment_scores(
            brute_force.cross_validation(folded_rows(folder), left_out=[feature])
        )
        if feature in ("none", *TARGET_BY_NAME[segment[1]].features)
    ]
    assert_same_rows(linear.feature_ablation(spark, folder), expected, TOLERANCE)


def test_leakage_audit(spark, folder):
    expected = []
    for scope, predicate in {"all": "true", "history": "side = 'history'"}.items():
        training_sql = features_sql.join_targets_sql(
            features_sql.match_history_sql(features_sql.SPLIT_PANEL, predicate)
        )
        rows = folded_rows(
            folder,
            resampling_sql.with_keyed_folds_sql(
                resampling_sql.model_rows_sql(training_sql)
            ),
        )
        for segment, folds, mean_scores in iter_segment_scores(
            brute_force.cross_validation(rows)
        ):
            expected.append(
                (*segment, scope, (folds.n_train + folds.n_test).max(), *mean_scores)
            )
    assert_same_rows(linear.leakage_audit(spark, folder), expected, TOLERANCE)


def test_monthly_backtest(spark, folder):
    model_rows = run_sql(
        folder, resampling_sql.model_rows_sql(features_sql.LEAK_FREE_TRAINING_TABLE)
    ).to_pandas()
    expected = []
    for segment, rows in model_rows.groupby(SEGMENT_KEY):
        for month in ("202410", "202411", "202412"):
            train = rows[rows.stdr_de < month]
            test = rows[rows.stdr_de.str.startswith(month)]
            if len(train) and len(test):
                predictions = brute_force.fit(train, input_columns(segment[1]))(test)
                scores = (rmse(test.label, predictions), r2(test.label, predictions))
                expected.append((*segment, month, len(train), len(test), *scores))
    assert_same_rows(linear.monthly_backtest(spark, folder), expected, TOLERANCE)
