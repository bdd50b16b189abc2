"""Tests for job resource usage: shuffles, writes and per-task memory."""

import re

from gridseer.operators import pairing
from gridseer.operators.cells import profile_data
from gridseer.operators.folds import keyed_folds
from gridseer.operators.joins import prefilter_by_join_keys
from gridseer.operators.statistics import weather_table
from gridseer.operators.tiers import TIERS_WITHIN_CELL
from gridseer.plans.exports import export_folds
from gridseer.plans.features import FeaturePlan
from gridseer.settings import BROADCAST_ROWS, SKEWED_CELL_ROWS
from gridseer.storage import keyed_table, scratch
from gridseer.streaming.aggregates import cell_statistics
from tests.support import assert_same_rows, configured
from tests.test_scale import get_final_plan, make_panel_df


def get_pre_shuffle_plan(df, capsys):
    return get_final_plan(df, capsys).rpartition("- Exchange")[2]


def test_within_cell_lookups_need_no_extra_shuffle(spark, capsys):
    lookups = FeaturePlan.of(make_panel_df(spark, 5000)).lookups(TIERS_WITHIN_CELL)
    assert get_final_plan(lookups, capsys).count("- Exchange") == 1


def test_join_key_prefilter_keeps_all_matches_with_few_false_positives(spark):
    candidates_df = prefilter_by_join_keys(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"], 10_000
    )
    assert candidates_df.filter("id % 10 = 0").count() == 10_000
    assert candidates_df.count() < 12_000


def test_only_duplicate_keys_are_staged_for_pairing(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        pairing,
        "stage",
        lambda df: staged_dfs.append(scratch.stage(df)) or staged_dfs[-1],
    )
    panel = make_panel_df(spark, 366, cell="1")
    training_df = FeaturePlan.of(
        panel.union(panel.filter("stdr_de = '20241231'"))
    ).training_table()
    assert (
        training_df.filter("stdr_de = '20241231'").count() == 4
        and training_df.count() > 180
    )
    assert [df.count() for df in staged_dfs] == [2]


def test_cell_statistics_avoids_map_side_aggregation(spark, output, capsys):
    assert "Aggregate" not in get_pre_shuffle_plan(
        cell_statistics(make_panel_df(spark, 5000), output).groups, capsys
    )


def test_large_key_lookup_prefilters_stored_table_before_join(
    spark, output, monkeypatch
):
    df = spark.range(50_000).selectExpr("id", "0 AS part", "-id AS value")
    original_join = keyed_table.join_lookup
    join_inputs = []
    table = keyed_table.KeyedTable(
        spark, output, df.schema, ("id",), ("value",), "part"
    )
    table.merge(df)
    monkeypatch.setattr(
        keyed_table,
        "join_lookup",
        lambda left_df, *args: join_inputs.append(left_df)
        or original_join(left_df, *args),
    )
    with configured(spark, {BROADCAST_ROWS.key: 500}):
        assert_same_rows(
            table.rows_for(df.filter("id % 50 = 0")), df.filter("id % 50 = 0")
        )
    assert join_inputs[0].count() < 2500


def test_weather_table_avoids_map_side_aggregation_for_non_skewed_cells(spark, capsys):
    assert "Aggregate" not in get_pre_shuffle_plan(
        weather_table(make_panel_df(spark, 5000)), capsys
    )


def test_skew_handling_does_not_change_weather_means(spark):
    panel = make_panel_df(spark, 10_000, "IF(id % 2 = 0, 0, id % 1000)")
    baseline = weather_table(panel).toArrow()
    with configured(spark, {SKEWED_CELL_ROWS.key: 1000}):
        assert profile_data(panel, for_training=False).crowded_buckets
        assert_same_rows(weather_table(panel), baseline)


def test_each_export_task_writes_one_fold_of_one_target(spark, output):
    export_folds(
        keyed_folds(FeaturePlan.of(make_panel_df(spark, 5000)).model_rows()), output
    )
    paths = spark.read.parquet(f"{output}/Folds").inputFiles()
    task_outputs = {
        re.search(r"target_nm=(\w+)/fold_number=(\d).*/part-(\d+)", path).groups()
        for path in paths
    }
    assert len({task for _, _, task in task_outputs}) == len(task_outputs) >= 10
