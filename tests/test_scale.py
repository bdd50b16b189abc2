"""Scalability tests: scan pruning, shuffle counts, skew handling and shared scratch storage."""

import re
from pathlib import Path

import pytest

from gridseer.models.moments import collect_moments
from gridseer.operators import cells
from gridseer.operators.cells import profile_data
from gridseer.operators.copies import explode_copies
from gridseer.operators.joins import join_lookup
from gridseer.operators.positions import with_row_positions
from gridseer.operators.statistics import enrich_observations
from gridseer.plans.features import FeaturePlan, features_from_lookups, serving_lookups
from gridseer.queries import features, features_sql, linear, resampling
from gridseer.queries.dataset import Dataset
from gridseer.session import map_concurrently
from gridseer.settings import BLOCK_ROWS, BROADCAST_ROWS, SKEWED_CELL_ROWS
from gridseer.storage import scratch
from gridseer.targets import BETA, Segment
from tests.support import (
    assert_same_rows,
    configured,
    make_observation,
    run_sql,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_final_plan(df, capsys):
    df.collect()
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def max_partition_fraction(df):
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def make_panel_df(spark, n_rows, cell="id % 1000", day="id % 366", slot="id % 23"):
    return spark.range(n_rows, numPartitions=8).selectExpr(
        "1L AS thing_cd",
        f"date_format(date_add(DATE '2024-01-01', int({day})), 'yyyyMMdd') AS stdr_de",
        f"int({slot}) AS stdr_tm",
        f"bigint({cell}) AS mtr_no",
        "10L AS admd_cd",
        "'Mon' AS day_nm",
        "double(id % 7) AS hd_val",
        "double(id % 11) AS atp_val",
        "double(id % 13) AS dcr_estn_scr",
        "id % 5 AS falpha_co",
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_folder, capsys):
    plan = get_final_plan(features.cell_profile(spark, sample_folder), capsys)
    assert re.search(r"PushedFilters: .*In\(thing_cd.*In\(stdr_de", plan)
    assert (
        "struct<thing_cd:bigint,stdr_de:string,mtr_no:bigint,dcr_estn_scr:double,falpha_co:bigint>"
        in plan
    )


def test_features_use_one_scan_one_shuffle_and_one_arrow_pass(
    spark, sample_folder, capsys, monkeypatch
):
    plans = []

    def stage_and_explain(df):
        plans.append(get_final_plan(df, capsys))
        return scratch.stage(df)

    monkeypatch.setattr(cells, "stage", stage_and_explain)
    downstream_plan = get_final_plan(
        Dataset(spark, sample_folder).features().model_rows(), capsys
    )
    assert [
        "".join(plans).count(node) for node in ("FileScan", "- Exchange", "MapInArrow")
    ] == [1, 1, 1]
    assert (
        "MapInArrow" not in downstream_plan and "SortMergeJoin" not in downstream_plan
    )


def test_supports_region_list_too_large_for_literal(spark, tmp_path):
    codes = range(1500)
    rows = [
        make_observation(
            thing_cd=code,
            stdr_de=f"2024{month:02d}01",
            dcr_estn_scr=float(code + month),
        )
        for code in codes
        for month in range(1, 13)
    ]
    regions = [{"thing_cd": code, "thing_nm": f"Region {code}"} for code in codes]
    folder = write_tables(
        tmp_path,
        grid_observations=[*rows, make_observation(thing_cd=-1)],
        run_regions=regions,
    )
    assert_same_rows(
        features.load_region_panel(spark, folder), run_sql(folder, features_sql.PANEL)
    )
    assert_same_rows(
        features.cell_profile(spark, folder), run_sql(folder, features_sql.CELL_PROFILE)
    )
    fits = linear.linear_cross_validation(spark, folder).collect()
    assert {(fit.thing_cd, fit.n_train + fit.n_test) for fit in fits} == {
        (code, 6) for code in codes
    }


def test_data_profile_counts_districts_exactly_and_finds_no_skew_in_sample(
    spark, sample_folder
):
    plan = Dataset(spark, sample_folder).features()
    assert (
        plan.census.n_districts
        == plan.panel.select("thing_cd", "admd_cd").distinct().count()
    )
    assert not plan.census.crowded_buckets


def test_districts_are_not_broadcast_above_row_threshold(spark, tiny_folder, capsys):
    with configured(
        spark, {BROADCAST_ROWS.key: 1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "Broadcast" not in get_final_plan(
            Dataset(spark, tiny_folder).features().model_rows(), capsys
        )


@pytest.mark.parametrize("cell, n_crowded", [("0", 1), ("NULL", 0)])
def test_hot_or_null_cell_key_does_not_skew_partitions(spark, cell, n_crowded):
    with configured(spark, {**NO_COALESCE_CONF, SKEWED_CELL_ROWS.key: 2000}):
        panel_df = make_panel_df(spark, 40_000, f"IF(id % 2 = 0, {cell}, id % 1000)")
        assert len(profile_data(panel_df).crowded_buckets) == n_crowded
        assert max_partition_fraction(enrich_observations(panel_df)) < 0.25


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, capsys):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with configured(spark, skew_join_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"]).where(
            "value <=> count"
        )
        assert "skew=true" in get_final_plan(joined_df, capsys)


def test_small_request_batch_does_not_shuffle_lookups(spark, tiny_folder, capsys):
    data = Dataset(spark, tiny_folder)
    lookups = scratch.stage(serving_lookups(data.panel()))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "- Exchange" not in get_final_plan(
            features_from_lookups(lookups, data.table("scoring_requests")), capsys
        )


def test_hot_key_join_pairs_are_spread_across_partitions(spark):
    with configured(spark, {**NO_COALESCE_CONF, BLOCK_ROWS.key: 1000}):
        df = FeaturePlan.of(
            make_panel_df(spark, 301, cell="1", day="IF(id = 0, 0, 99)", slot="9")
        ).training_table()
        assert df.count() == 300 * 300
        assert max_partition_fraction(df) < 0.25


def test_hot_key_model_rows_are_spread_across_partitions_even_for_small_cell(spark):
    panel_df = make_panel_df(spark, 4001, cell="1", day="IF(id = 0, 0, 99)", slot="9")
    assert (
        max_partition_fraction(
            explode_copies(FeaturePlan.of(panel_df).label_rows([BETA]))
        )
        < 0.25
    )


@pytest.mark.parametrize("query", [resampling.shuffle_splits, resampling.kfold_split])
def test_hot_key_rows_are_spread_across_partitions_in_exact_size_folds(
    spark, tmp_path, query
):
    rows = [make_observation(), *[make_observation(stdr_de="20241201")] * 2000]
    folder = write_tables(
        tmp_path,
        grid_observations=rows,
        run_regions=[{"thing_cd": 1, "thing_nm": "Hot"}],
    )
    assert max_partition_fraction(query(spark, folder)) < 0.25


def test_moments_count_join_pairs_without_materializing_them(spark):
    panel_df = make_panel_df(
        spark, 200_001, cell="1", day="IF(id = 0, 0, 99)", slot="9"
    )
    (moments,) = collect_moments(FeaturePlan.of(panel_df).model_rows([BETA]))[
        Segment(1, BETA)
    ].values()
    assert moments.n == 200_000**2


def test_row_positions_are_contiguous_across_partitions(spark):
    df = spark.range(5000).selectExpr(
        "IF(id < 4000, 1, id % 3) AS region", "id % 10 AS value", "id"
    )
    with configured(spark, NO_COALESCE_CONF):
        numbered_pdf = with_row_positions(df, ["region"], ["value", "id"]).toPandas()
    for _, region_pdf in numbered_pdf.sort_values(["value", "id"]).groupby("region"):
        assert list(region_pdf.position) == list(range(len(region_pdf)))


def test_staging_uses_checkpoint_dir_and_cleanup_preserves_unrelated_files(
    spark, tmp_path
):
    Path(tmp_path, "someone_elses").touch()
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": tmp_path}), scratch.scope(
            spark
        ):
            staged_dfs = list(
                map_concurrently(spark, scratch.stage, [spark.range(3), spark.range(4)])
            )
            assert all(
                str(tmp_path) in path for df in staged_dfs for path in df.inputFiles()
            )
    assert [
        path.name
        for path in tmp_path.iterdir()
        if not path.is_dir() or any(path.iterdir())
    ] == ["someone_elses"]


def test_shuffle_output_is_recomputed_after_executor_loss(spark, awkward_folder):
    training_df = Dataset(spark, awkward_folder).features().training_table()
    expected = training_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(training_df, expected)
