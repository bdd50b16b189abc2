"""Tests for fold assignment: exact sizes, randomness, and independence from row order and partitioning."""

import math
from itertools import combinations

import pytest

from gridseer.operators.folds import (
    FOLD_NUMBERS,
    explode_folds,
    exact_folds,
    keyed_folds,
)
from gridseer.queries import resampling, resampling_sql
from tests.support import (
    SMALL_LIMITS_CONF,
    assert_same_rows,
    configured,
    run_sql,
    to_pandas,
)

ROW_COLUMNS = ["thing_cd", "stdr_de", "stdr_tm", "mtr_no", "label"]


def make_segment_df(spark, n_rows, target_name, region=1, copies=1):
    return spark.range(n_rows).selectExpr(
        f"{region}L AS thing_cd",
        f"'{target_name}' AS target_nm",
        "'20240701' AS stdr_de",
        "0 AS stdr_tm",
        "id AS mtr_no",
        "1D AS label",
        "id AS key_hash",
        f"{copies}L AS copies",
        f"{copies > 1} AS is_repeated",
    )


def get_test_set_sizes(folds_df):
    exploded_pdf = to_pandas(explode_folds(folds_df)).assign(
        tested=lambda pdf: pdf.copies * (pdf.data_set == "test set")
    )
    sizes = (
        exploded_pdf.groupby(["thing_cd", "target_nm", "fold_number"])
        .tested.sum()
        .unstack()
    )
    return {segment: list(row) for segment, row in sizes.iterrows()}


def kfold_sizes(n_rows):
    return [n_rows // 5 + (fold < n_rows % 5) for fold in FOLD_NUMBERS]


def query_model_rows(folder, target_name):
    sql = f"SELECT {', '.join(ROW_COLUMNS)} FROM ({resampling_sql.MODEL_ROWS}) WHERE target_nm = '{target_name}'"
    return run_sql(folder, sql)


def test_fold_sizes_are_exact_for_small_segments(spark):
    df = make_segment_df(spark, 0, "beta")
    expected = {}
    for n in (1, 4, 5, 11):
        df = df.union(make_segment_df(spark, n, "beta", n)).union(
            make_segment_df(spark, n, "alpha", n)
        )
        expected |= {(n, "beta"): [math.ceil(n / 5)] * 5, (n, "alpha"): kfold_sizes(n)}
    assert expected[11, "alpha"] == [3, 2, 2, 2, 2]
    assert get_test_set_sizes(exact_folds(df)) == expected


@pytest.mark.parametrize("copies", [3, 10, 500_001])
def test_fold_sizes_are_exact_and_duplicates_stay_aggregated(spark, copies):
    df = make_segment_df(spark, 1, "alpha", copies=copies).union(
        make_segment_df(spark, 1, "beta", copies=copies)
    )
    folds_df = exact_folds(df.union(df))
    n_rows = 2 * copies
    assert get_test_set_sizes(folds_df) == {
        (1, "alpha"): kfold_sizes(n_rows),
        (1, "beta"): [math.ceil(n_rows / 5)] * 5,
    }
    assert folds_df.count() <= 5 + 2**5


def test_heavily_duplicated_rows_are_sampled_like_individual_rows(spark):
    df = make_segment_df(spark, 400, "beta", copies=25).union(
        make_segment_df(spark, 400, "alpha", copies=25)
    )
    assignments = exact_folds(df).toArrow()
    for target_name, target_rows in assignments.to_pandas().groupby("target_nm"):
        test_counts = [
            target_rows.copies * (target_rows.test_folds // 2**fold % 2)
            for fold in FOLD_NUMBERS
        ]
        # Of a row's 25 copies, the number in each fold's test set is binomial with variance 4.
        assert all(
            3 < counts.groupby(target_rows.mtr_no).sum().var() < 5
            for counts in test_counts
        )
        for first, second in combinations(test_counts, 2):
            assert first[second > 0].sum() / first.sum() == pytest.approx(
                0.2 * (target_name == "beta"), abs=0.04
            )
    with pytest.raises(AssertionError):
        assert_same_rows(exact_folds(df, seed=1), assignments)


def test_folds_depend_on_seed_but_not_order_partitioning_or_limits(spark):
    df = make_segment_df(spark, 9000, "beta").union(
        make_segment_df(spark, 300, "alpha", copies=3)
    )
    baseline = exact_folds(df).toArrow()
    with configured(spark, SMALL_LIMITS_CONF):
        assert_same_rows(
            exact_folds(
                df.repartition(5).sortWithinPartitions("mtr_no", ascending=False)
            ),
            baseline,
        )
    with pytest.raises(AssertionError):
        assert_same_rows(exact_folds(df, seed=1), baseline)


def test_keyed_folds_are_stable_when_rows_are_added(spark):
    def make_folds_df(n_rows):
        return keyed_folds(
            make_segment_df(spark, n_rows, "beta").union(
                make_segment_df(spark, n_rows, "alpha")
            )
        )

    assert_same_rows(make_folds_df(500).where("mtr_no < 100"), make_folds_df(100))


def test_shuffle_splits(spark, folder):
    splits_df = resampling.shuffle_splits(spark, folder)
    for fold in (0, 4):
        assert_same_rows(
            splits_df.where(f"fold_number = {fold}").select(*ROW_COLUMNS),
            query_model_rows(folder, "beta"),
        )
    for _, rows in to_pandas(splits_df).groupby("thing_cd"):
        n_rows, test_rows = len(rows) // 5, rows[rows.data_set == "test set"]
        assert (
            list(test_rows.groupby("fold_number").size()) == [math.ceil(n_rows / 5)] * 5
        )
        if n_rows >= 5000:
            test_sets = [
                set(fold[ROW_COLUMNS].itertuples(index=False))
                for _, fold in test_rows.groupby("fold_number")
            ]
            assert all(
                0.15 < len(first & second) / len(first) < 0.25
                for first, second in combinations(test_sets, 2)
            )
            test_fractions = (
                (rows.data_set == "test set")
                .groupby([rows.stdr_de.str[:6], rows.fold_number])
                .mean()
            )
            assert test_fractions.between(0.15, 0.25).all()


def test_kfold_split(spark, folder):
    folds_df = resampling.kfold_split(spark, folder)
    assert_same_rows(folds_df.select(*ROW_COLUMNS), query_model_rows(folder, "alpha"))
    for _, rows in to_pandas(folds_df).groupby("thing_cd"):
        assert [
            (rows.fold_number == fold).sum() for fold in FOLD_NUMBERS
        ] == kfold_sizes(len(rows))
        if len(rows) >= 5000:
            assert (
                rows.groupby(rows.stdr_de.str[:6])
                .fold_number.value_counts(normalize=True)
                .between(0.15, 0.25)
                .all()
            )
