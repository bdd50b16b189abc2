"""Tests that random forests and boosted trees depend only on training data and are accurate on held-out data."""

import inspect

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F

from gridseer.models.boosting import Boosting
from gridseer.models.contest import ModelSelection, cross_validate, select_best_families
from gridseer.models.families import (
    LINEAR,
    EstimatorFamily,
    depth_limited_boosting,
    random_forest,
    leaf_limited_boosting,
    standard_families,
)
from gridseer.models.fits import FoldedRows
from gridseer.models.trees import get_num_fit_tasks
from gridseer.operators.copies import explode_copies
from gridseer.plans.out_of_bag import predict_out_of_bag
from gridseer.targets import ALPHA, Segment
from tests import brute_force
from tests.brute_force import SEGMENT_KEY, folded_rows, r2
from tests.support import SMALL_LIMITS_CONF, assert_same_rows, configured, to_pandas

ROW_COLUMNS = [*SEGMENT_KEY, "stdr_de", "stdr_tm", "mtr_no", "label", "data_set"]

LINEAR_LABEL_EXPR = "3 + 2 * f1 - f2 + 0.5 * f3"
STEP_LABEL_EXPR = "IF(f1 BETWEEN 3 AND 7, 10D, 0D)"
NOISY_LABEL_EXPR = f"{STEP_LABEL_EXPR} + f2 * f4 + sin(id * id)"


def make_synthetic_fold(spark, label_expr, n=2000):
    """Build a single-fold dataset for the alpha target, with labels computed by the SQL expression ``label_expr``."""
    feature_exprs = (
        "double(id % 11) AS f1",
        "double(id % 13) AS f2",
        "double(id % 7) AS f3",
        "sin(id % 91) AS f4",
    )
    df = spark.range(n).selectExpr("*", *feature_exprs, "double(NULL) AS f5")
    metadata_exprs = (
        "1L AS thing_cd",
        "'alpha' AS target_nm",
        "id % 3 + 1 AS copies",
        "int(id % 5 = 0) AS test_folds",
    )
    return FoldedRows(
        df.selectExpr("*", f"{label_expr} AS label", *metadata_exprs), [0], ["id"]
    )


def fit_all(data, *families):
    return list(cross_validate(data, [ModelSelection(ALPHA, families)]))


def get_first_trainable_fold(folder):
    """Return the rows of keyed fold 0 for trainable segments, along with their least squares scores."""
    fold_pdf = folded_rows(folder).query("fold_number == 0")
    scores = brute_force.cross_validation(fold_pdf)
    return fold_pdf.merge(scores[SEGMENT_KEY]), scores.set_index(SEGMENT_KEY)


@pytest.mark.parametrize(
    "label, best",
    [
        (LINEAR_LABEL_EXPR, {"linear"}),
        (STEP_LABEL_EXPR, {"forest", "gbt_depth", "gbt_leaf"}),
    ],
)
def test_selects_best_family_for_label(spark, label, best):
    families = standard_families(5, 3)
    fits = fit_all(make_synthetic_fold(spark, label), *families)
    selected_family = select_best_families(fits, [ModelSelection(ALPHA, families)])[
        Segment(1, ALPHA)
    ]
    assert selected_family in best
    assert [
        fit.test_r2 for fit in fits if fit.family == selected_family
    ] == pytest.approx([1])


def test_r2_from_summary_statistics_matches_row_level_r2(spark):
    data = make_synthetic_fold(spark, NOISY_LABEL_EXPR)
    for fit in fit_all(
        data,
        *standard_families(5, 3),
        EstimatorFamily("stump", DecisionTreeRegressor(maxDepth=1)),
    ):
        pdf = to_pandas(
            fit.model.transform(explode_copies(data.rows)).select(
                "test_folds", "label", "prediction"
            )
        )
        expected = [
            r2(split.label, split.prediction) for _, split in pdf.groupby("test_folds")
        ]
        assert [fit.train_r2, fit.test_r2] == pytest.approx(
            expected, abs=1e-9
        ), fit.family


def test_least_squares_matches_mllib(spark):
    ols, mllib = fit_all(
        make_synthetic_fold(spark, NOISY_LABEL_EXPR),
        LINEAR,
        EstimatorFamily("mllib", LinearRegression(solver="normal")),
    )
    assert ols.model.weights == pytest.approx(list(mllib.model.stages[-1].coefficients))
    assert ols.test_r2 == pytest.approx(mllib.test_r2)


def fit_and_predict(data, family, scoring_df):
    (fit,) = fit_all(data, family)
    return fit.model.transform(scoring_df).select("id", "prediction").toArrow()


def test_boosting_on_weighted_rows_matches_exploded_rows(spark):
    data = make_synthetic_fold(spark, NOISY_LABEL_EXPR)
    exploded = FoldedRows(
        explode_copies(data.rows).selectExpr("*", "1L AS copies"), [0]
    )
    train_df = data.rows.where("test_folds = 0")
    assert_same_rows(
        *(
            fit_and_predict(dataset, depth_limited_boosting(3), train_df)
            for dataset in (data, exploded)
        )
    )


def test_forest_bootstraps_individual_rows_with_identical_features(spark):
    df = make_synthetic_fold(spark, "double(id)", n=5).rows.withColumns(
        dict.fromkeys(ALPHA.input_columns, F.lit(1.0))
    )
    (fit,) = fit_all(
        FoldedRows(df.withColumn("copies", F.lit(100)), [0]), random_forest()
    )
    tree_predictions = [
        tree.predict(Vectors.dense([1.0] * 4)) for tree in fit.model.trees.trees
    ]
    assert len(tree_predictions) == 100
    assert np.std(tree_predictions) == pytest.approx(
        np.std([1, 2, 3, 4]) / np.sqrt(400), rel=0.25
    )


def test_empty_bootstrap_samples_do_not_bias_forest_towards_zero(spark):
    data = FoldedRows(
        make_synthetic_fold(spark, "7D", n=4).rows.where("id IN (0, 3)"), [0], ["id"]
    )
    assert_same_rows(
        fit_and_predict(data, random_forest(), data.rows), [(0, 7.0), (3, 7.0)]
    )


@pytest.mark.parametrize("family", [random_forest(3), leaf_limited_boosting(2)])
def test_model_is_independent_of_test_rows_partitioning_and_size_limits(spark, family):
    df = make_synthetic_fold(spark, NOISY_LABEL_EXPR, n=90_000).rows.withColumn(
        "f4", F.sin("id")
    )
    scoring_df = df.where("id < 1000")
    expected = fit_and_predict(FoldedRows(df, [0]), family, scoring_df)
    modified_df = df.withColumns(
        {
            name: F.expr(f"IF(test_folds = 1, -id, {name})")
            for name in ("label", "f1", "f4")
        }
    )
    with configured(spark, {**SMALL_LIMITS_CONF, "spark.sql.shuffle.partitions": 13}):
        (fit,) = fit_all(
            FoldedRows(modified_df.where("id % 10 != 0").repartition(3), [0]), family
        )
    assert_same_rows(
        fit.model.transform(scoring_df).select("id", "prediction"), expected
    )


def test_fit_task_count_scales_with_row_count():
    assert [get_num_fit_tasks(10**power) for power in (0, 4, 5, 6, 8, 10)] == [
        1,
        1,
        4,
        10,
        200,
        20_000,
    ]


def test_node_with_too_few_rows_for_two_leaves_is_not_split(spark):
    (fit,) = fit_all(
        make_synthetic_fold(spark, NOISY_LABEL_EXPR, n=24), leaf_limited_boosting(2)
    )
    assert 30 < fit.fold.train.n < 40 and fit.model.trees.totalNumNodes == 2


def test_predictions_are_robust_to_feature_rounding_errors(spark):
    data = make_synthetic_fold(spark, NOISY_LABEL_EXPR)
    (fit,) = fit_all(data, depth_limited_boosting(2))
    perturbed_df = data.rows.withColumns(
        {name: data.rows[name] * (1 - 1e-14) for name in ALPHA.input_columns}
    )
    assert_same_rows(
        *(
            fit.model.transform(df).select("id", "prediction")
            for df in (perturbed_df, data.rows)
        )
    )


def test_trees_respect_max_leaves_and_min_leaf_rows(spark):
    data = make_synthetic_fold(spark, NOISY_LABEL_EXPR)
    (fit,) = fit_all(data, leaf_limited_boosting(2, min_leaf_rows=50))
    fit.model.trees.setLeafCol("leaves")
    rows = (
        fit.model.transform(explode_copies(data.rows.where("test_folds = 0")))
        .select("leaves")
        .collect()
    )
    for leaf_ids in np.array([row.leaves.toArray() for row in rows]).T:
        _, leaf_sizes = np.unique(leaf_ids, return_counts=True)
        assert 8 < len(leaf_sizes) <= 64 and leaf_sizes.min() >= 50


def test_train_error_decays_by_learning_rate_when_trees_fit_residuals_exactly(spark):
    data = make_synthetic_fold(spark, STEP_LABEL_EXPR)
    train_errors = [
        train for train, _ in Boosting(max_trees=11).curve(data.rows, data.folds[0])
    ]
    assert train_errors == pytest.approx(
        [train_errors[0] * 0.7**step for step in range(12)]
    )


def test_boosting_curve_computes_bins_from_training_rows_only(spark):
    original_df = make_synthetic_fold(spark, NOISY_LABEL_EXPR).rows.withColumn(
        "f4", F.sin("id")
    )
    modified_df = original_df.withColumn(
        "f4", F.expr("IF(test_folds = 1, -id, f4)")
    ).repartition(3)
    original_data, modified_data = (
        FoldedRows(df, [0]) for df in (original_df, modified_df)
    )
    curves = [
        Boosting(max_trees=2).curve(data.rows, data.folds[0])
        for data in (original_data, modified_data)
    ]
    assert [train for train, _ in curves[0]] == pytest.approx(
        [train for train, _ in curves[1]]
    )


def test_out_of_bag_predictions_exclude_trees_trained_on_the_row(spark):
    # One row has an outlier label and a unique feature value, so any tree that sampled it can isolate it.
    df = make_synthetic_fold(
        spark, f"IF(id = 0, 1e6, {STEP_LABEL_EXPR})", n=1200
    ).rows.withColumn("f4", F.expr("double(id = 0)"))
    key_exprs = (
        "'20240101' AS stdr_de",
        "0 AS stdr_tm",
        "id AS mtr_no",
        "id AS key_hash",
        "copies > 1 AS is_repeated",
    )
    oob_pdf = to_pandas(predict_out_of_bag(df.selectExpr("*", *key_exprs), n_trees=30))
    assert len(oob_pdf) == 2400
    assert oob_pdf.n_trees_out.mean() == pytest.approx(30 / np.e, rel=0.03)
    assert oob_pdf.n_trees_out.var() == pytest.approx(
        30 / np.e * (1 - 1 / np.e), rel=0.1
    )
    assert oob_pdf.groupby("mtr_no").n_trees_out.nunique().max() == 3
    assert list(oob_pdf.prediction) == pytest.approx(
        list(oob_pdf.label.where(oob_pdf.mtr_no > 0, 0))
    )
    assert oob_pdf.prediction_sd.max() < 1e-9
