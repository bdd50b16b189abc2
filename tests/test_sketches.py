"""Tests for sketch error bounds and the statistical properties of sampling."""

import math

import numpy as np
import pytest
from gridseer.operators.sampling import sample_cell_hours
from gridseer.operators.sketches import LOOKUPS, feature_bins
from gridseer.queries import features, features_sql, quality, resampling_sql
from gridseer.queries.dataset import Dataset
from gridseer.schema import OBSERVATION_KEY
from gridseer.targets import TARGET_BY_NAME
from tests.brute_force import SEGMENT_KEY
from tests.support import assert_same_rows, run_sql, to_pandas

KEY = list(OBSERVATION_KEY)


def assert_near_quantiles(values, estimates, probabilities):
    values = np.sort(values)
    estimates = np.asarray(estimates, float)
    probabilities = np.asarray(probabilities)
    tol = 1e-9 * np.abs(estimates)
    low_rank = np.searchsorted(values, estimates - tol)
    high_rank = np.searchsorted(values, estimates + tol, "right")
    assert (low_rank < high_rank).all(), "an estimate is not one of the values"
    assert (low_rank <= np.ceil((probabilities + 0.002) * len(values))).all()
    assert (high_rank >= np.floor((probabilities - 0.002) * len(values))).all()
    assert (np.diff(estimates) >= 0).all()


def test_lookup_sizes(spark, folder):
    regions = run_sql(folder, features_sql.PANEL).to_pandas().groupby("thing_cd")
    sizes = quality.approx_lookup_sizes(spark, folder).collect()
    assert sorted(size[:2] for size in sizes) == sorted(
        (region, name) for region in regions.groups for name in LOOKUPS
    )
    for region, name, n_rows, approx_keys in sizes:
        keys = regions.get_group(region)[list(LOOKUPS[name])].dropna()
        assert n_rows == len(keys)
        assert approx_keys == pytest.approx(
            len(keys.drop_duplicates()), rel=0.03, abs=1
        )


def test_feature_bins(spark, folder):
    segments = (
        run_sql(folder, resampling_sql.MODEL_ROWS).to_pandas().groupby(SEGMENT_KEY)
    )
    bins = (
        to_pandas(quality.approx_feature_bins(spark, folder))
        .sort_values("cut_no")
        .groupby([*SEGMENT_KEY, "feature"])
    )
    assert len(bins) == sum(
        len(TARGET_BY_NAME[name].inputs) for _, name in segments.groups
    )
    for (region, name, feature), cuts in bins:
        values = segments.get_group((region, name))[
            f"f{TARGET_BY_NAME[name].inputs.index(feature) + 1}"
        ]
        assert list(cuts.cut_no) == list(range(1, 255)) and set(cuts.n_rows) == {
            len(values)
        }
        assert_near_quantiles(values, cuts.cut_value, cuts.cut_no / 255)


def test_feature_bins_use_copies_as_weights_without_exploding_rows(spark):
    feature_exprs = [f"double(id) AS f{index}" for index in range(1, 6)]
    copies_expr = "IF(id = 1, 3000000000000L, 1000000000000L) AS copies"
    df = spark.range(3).selectExpr(
        "1L AS thing_cd", "'beta' AS target_nm", *feature_exprs, copies_expr
    )
    cuts = (
        feature_bins(df, n_bins=7)
        .where("feature = 'ext_hd_scr'")
        .orderBy("cut_no")
        .collect()
    )
    assert [(cut.cut_value, cut.n_rows) for cut in cuts] == [
        (value, 5 * 10**12) for value in (0, 1, 1, 1, 1, 2)
    ]


def test_sample_selects_20_percent_of_keys_with_all_their_rows(spark, folder):
    panel_pdf = run_sql(folder, features_sql.PANEL).to_pandas()
    sample = features.sample_panel(spark, folder).toArrow()
    sampled_keys = sample.to_pandas()[KEY].drop_duplicates()
    assert_same_rows(sample, panel_pdf.merge(sampled_keys))
    keys = (
        panel_pdf[KEY]
        .drop_duplicates()
        .merge(sampled_keys.assign(kept=1), how="left")
        .fillna({"kept": 0})
    )
    for stratum in (keys.thing_cd, keys.stdr_de.str[:6], keys.stdr_tm):
        for _, group in keys.groupby(stratum):
            assert (
                abs(group.kept.sum() - len(group) / 5) <= 2 * math.sqrt(len(group)) + 2
            )


def test_higher_sampling_probability_returns_superset(spark, awkward_folder):
    panel_df = Dataset(spark, awkward_folder).panel()
    assert sample_cell_hours(panel_df, 0).isEmpty()
    assert (
        sample_cell_hours(panel_df.repartition(3), 0.2)
        .exceptAll(sample_cell_hours(panel_df, 0.3))
        .isEmpty()
    )
    assert (
        not sample_cell_hours(panel_df, 0.2, seed=1)
        .exceptAll(sample_cell_hours(panel_df, 0.3))
        .isEmpty()
    )
    assert_same_rows(sample_cell_hours(panel_df, 1), panel_df)
    with pytest.raises(ValueError):
        sample_cell_hours(panel_df, 20)
