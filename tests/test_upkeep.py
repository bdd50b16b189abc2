"""Tests for stored tables: idempotent reruns, recovery from interrupted writes, and incremental processing."""

import csv
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from gridseer.operators.folds import keyed_folds
from gridseer.plans.backfill import TrainingTables
from gridseer.plans.exports import validate_source, export_folds
from gridseer.plans.sliding import SlidingStatistics
from gridseer.plans.upserts import ObservationStore, accepted_rows
from gridseer.queries import resampling_sql, upkeep_sql
from gridseer.queries.dataset import Dataset
from gridseer.schema import CELLS_SCHEMA, FIT_SCORES_SCHEMA, LOG_FILES_SCHEMA
from gridseer.settings import BLOCK_ROWS
from gridseer.sources.log_archive import read_archive
from gridseer.storage import keyed_table
from gridseer.storage.score_logs import export_logs
from tests.awkward_tables import REGIONS
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    make_observation,
    run_sql,
)


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def count_stored_rows(directory):
    return sum(
        pq.read_metadata(path).num_rows for path in get_data_file_mtimes(directory)
    )


def test_merge_is_idempotent_and_order_independent(spark, awkward_folder, output):
    dataset = Dataset(spark, awkward_folder)
    store = ObservationStore(spark, output)
    updates_df = dataset.table("observation_updates")
    store.merge(updates_df.filter("day(loaded_at) > 15"), "late")
    store.merge(dataset.table("grid_observations"), "base")
    store.merge(updates_df, "all")
    store.merge(updates_df.limit(0), "none")
    assert_same_rows(
        store.read(), run_sql(awkward_folder, upkeep_sql.CURRENT_OBSERVATIONS)
    )


def test_merge_quarantines_invalid_rows(spark, output):
    invalid_rows = [
        make_observation(stdr_de="20240230"),
        make_observation(stdr_tm=None),
        make_observation(mtr_no=None),
    ]
    for _ in range(2):
        ObservationStore(spark, output).merge(
            make_df(spark, [make_observation(stdr_de="20240202"), *invalid_rows]),
            "next",
        )
    reasons_df = spark.read.parquet(f"{output}/Quarantine/deliveries").select(
        "delivery", "reason"
    )
    assert_same_rows(
        reasons_df, [("next", "bad_date"), ("next", "no_slot"), ("next", "no_cell")]
    )


def test_merge_writes_only_updated_rows_and_compaction_removes_stale_versions(
    spark, output
):
    store = ObservationStore(spark, output)
    month_starts = [f"2024{month:02d}01" for month in range(1, 13)]
    store.merge(
        make_df(
            spark,
            [
                make_observation(stdr_de=day, mtr_no=cell)
                for day in month_starts
                for cell in range(100)
            ],
        ),
        "base",
    )
    mtimes_before = get_data_file_mtimes(store.table.folder)
    store.merge(
        make_df(
            spark, [make_observation(stdr_de=day, falpha_co=9) for day in month_starts]
        ),
        "corrections",
    )
    assert mtimes_before.items() < get_data_file_mtimes(store.table.folder).items()
    assert count_stored_rows(store.table.folder) == 1200 + 12

    merged = store.read().toArrow()
    assert sum(merged["falpha_co"].to_pylist()) == 1200 + 12 * 8
    assert_same_rows(spark.read.parquet(store.table.compact()).drop("month"), merged)
    assert count_stored_rows(store.table.folder) == 1200


def test_compaction_retains_layers_from_other_runs_and_reports_them_as_superseded(
    spark, output
):
    for run_number in (1, 2):
        ObservationStore(spark, output).merge(
            make_df(spark, [make_observation(falpha_co=run_number)]),
            f"run-{run_number}",
        )
    table = ObservationStore(spark, output).table
    mtimes_before = get_data_file_mtimes(table.folder)
    table.compact()
    assert {
        path: mtime
        for layer_dir in table.superseded()
        for path, mtime in get_data_file_mtimes(layer_dir).items()
    } == mtimes_before
    assert_same_rows(table.read().select("falpha_co"), [(2,)])


def test_delta_layers_are_compacted_together_until_they_exceed_base_layer_size(
    spark, output, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    table = ObservationStore(spark, output).table
    layer_counts = []
    for cells in ([1, 2, 3], [4], [5], [6]):
        table.merge(
            accepted_rows(
                make_df(spark, [make_observation(mtr_no=cell) for cell in cells])
            )
        )
        table.compact_if_due()
        layer_counts.append(len(list(Path(table.folder).iterdir())))
    assert layer_counts == [1, 2, 2, 1] and table.read().count() == 6


@pytest.mark.parametrize("step", ["merge", "compact"])
def test_interrupted_layer_write_causes_no_data_loss_or_duplicates(
    spark, output, monkeypatch, step
):
    table = ObservationStore(spark, output).table
    write_parquet = DataFrameWriter.parquet
    first_df, second_df, third_df = (
        accepted_rows(make_df(spark, [make_observation(mtr_no=n % 2, falpha_co=n)]))
        for n in (1, 2, 3)
    )
    table.merge(first_df)
    table.merge(second_df)

    def simulate_interrupted_write(writer, path):
        write_parquet(writer, path)
        Path(path, "_SUCCESS").unlink()
        for part_file in get_data_file_mtimes(path):
            part_file.write_bytes(b"")
        raise OSError("the job was killed")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DataFrameWriter, "parquet", simulate_interrupted_write)
        table.merge(third_df) if step == "merge" else table.compact()
    assert_same_rows(table.read().select("mtr_no", "falpha_co"), [(0, 2), (1, 1)])
    table.merge(third_df)
    assert_same_rows(
        spark.read.parquet(table.compact()).select("mtr_no", "falpha_co"),
        [(0, 2), (1, 3)],
    )


def test_advance_reads_only_days_entering_or_leaving_the_window(
    spark, awkward_folder, output
):
    observations_df = Dataset(spark, awkward_folder).table("grid_observations")
    statistics = SlidingStatistics(spark, output, REGIONS)
    statistics.advance(observations_df, "20241101")
    for run_date in ("20241215", "20250108"):
        statistics.advance(
            observations_df.filter("stdr_de NOT BETWEEN '20240108' AND '20241031'"),
            run_date,
        )
    assert_same_rows(
        statistics.read("20250108"),
        run_sql(awkward_folder, upkeep_sql.ADVANCED_CELL_STATISTICS),
    )

    mtimes_before = get_data_file_mtimes(output)
    statistics.advance(observations_df, "20250108")
    assert get_data_file_mtimes(output) == mtimes_before
    with pytest.raises(ValueError, match="was stored for"):
        SlidingStatistics(spark, output, [1]).advance(observations_df, "20250115")


def test_advance_evicts_expired_outliers_and_maxima_without_subtracting_late_arriving_rows(
    spark, output
):
    rows = [
        make_observation(dcr_estn_scr=1e300, falpha_co=2**62),
        make_observation(stdr_de="20240601", dcr_estn_scr=0.1),
    ]
    statistics = SlidingStatistics(spark, output, [1])
    statistics.advance(make_df(spark, [*rows, make_observation(stdr_tm=3)]), "20250101")
    late_row = make_observation(loaded_at=datetime(2025, 1, 2))
    statistics.advance(
        make_df(spark, [*rows, make_observation(stdr_tm=3), late_row]), "20250108"
    )
    assert_same_rows(statistics.read("20250108"), [(1, 1, 9, 1, 0.1, 1.0, 1)])


def test_backfill_builds_only_incomplete_partitions(spark, awkward_folder, output):
    tables = TrainingTables(
        spark, Dataset(spark, awkward_folder).observations, REGIONS, output
    )
    run_dates = ["20241101", "20241201", "20200101"]
    assert tables.backfill(run_dates) == run_dates
    summary = tables.summary(run_dates).toArrow()
    november_mtimes = get_data_file_mtimes(f"{output}/TrainingTables/run_date=20241101")

    Path(output, "TrainingTables/run_date=20241201/_SUCCESS").unlink()
    assert tables.backfill(run_dates) == ["20241201"]
    assert (
        get_data_file_mtimes(f"{output}/TrainingTables/run_date=20241101")
        == november_mtimes
    )
    assert_same_rows(tables.summary(run_dates), summary)


def test_export_folds_partitions_by_fold_and_split_and_overwrites_all_partitions(
    spark, awkward_folder, output
):
    folds_df = keyed_folds(Dataset(spark, awkward_folder).features().model_rows())
    export_folds(folds_df.filter("thing_cd < 3"), output)
    export_folds(folds_df.filter("thing_cd = 1"), output)
    assert [path.name for path in Path(output, "Folds").glob("thing_cd=*")] == [
        "thing_cd=1"
    ]
    split_df = spark.read.parquet(
        f"{output}/Folds/thing_cd=1/target_nm=beta/fold_number=2/data_set=test set"
    )
    condition = (
        "(thing_cd, target_nm, fold_number, data_set) = (1, 'beta', 2, 'test set')"
    )
    sql = f"SELECT {', '.join(split_df.columns)} FROM ({resampling_sql.FOLDED_ROWS}) WHERE {condition}"
    assert_same_rows(split_df, run_sql(awkward_folder, sql))


def test_invalid_row_is_quarantined_once_with_all_rule_violations(spark, output):
    observations_df = make_df(
        spark,
        [
            make_observation(),
            make_observation(stdr_tm=24, day_nm="Tue", falpha_co=-1),
            make_observation(mtr_no=2),
        ],
    )
    validate_source(
        spark,
        observations_df,
        make_df(spark, [{"mtr_no": 1, "thing_cd": 1}], CELLS_SCHEMA),
        [1],
        output,
    )
    quarantine_df = spark.read.parquet(f"{output}/Quarantine/observations").select(
        "mtr_no", "broken_rules"
    )
    assert dict(quarantine_df.collect()) == {
        1: ["bad_slot", "wrong_weekday", "placeholder_label"],
        2: ["unknown_cell"],
    }


def test_large_log_is_exported_as_sorted_csv_parts_and_overwritten_on_rerun(
    spark, output
):
    def make_scores_df(names):
        defaults = {
            "learning_date": "20240101",
            "target_nm": "beta",
            "model": "linear",
            "fold_number": 0,
        }
        return make_df(
            spark,
            [defaults | {"thing_nm": name, "test_score": 0.5625} for name in names],
            FIT_SCORES_SCHEMA,
        )

    names = [f' "{n}", é ' for n in range(20)]
    with configured(spark, {BLOCK_ROWS.key: 10}):
        export_logs(make_scores_df(["earlier"] * 50), output)
        assert export_logs(make_scores_df(names), output) == [
            f"{output}/Logs/beta_log_20240101"
        ]
    parts = [
        list(csv.reader(path.read_text("utf-8").splitlines()))
        for path in sorted(get_data_file_mtimes(output))
    ]
    assert [",".join(part[0]) for part in parts] == [
        "learning_date,thing_nm,model,data_set,foldNumber,r2_score"
    ] * 4
    assert [row for part in parts for row in part[1:]] == [
        ["20240101", name, "linear", split, "0", score]
        for name in sorted(names)
        for split, score in (("test set", "0.562"), ("train set", ""))
    ]


def test_malformed_log_lines_are_quarantined_without_affecting_valid_lines(
    spark, output
):
    # Synthetic log with an unclosed quote, a blank line, a very long name and a truncated last line.
    long_name = '""' * 50_000
    lines = [
        "header",
        'a,"Open,linear,test set,0,0.5',
        "",
        f'a,"{long_name}",linear,test set,2.0,',
        "a,Aby,lin",
    ]
    path = "site/Logs/beta_log_20230101.csv"
    valid_df = read_archive(
        make_df(
            spark,
            [{"file_path": path, "file_text": "\r\n".join(lines)}],
            LOG_FILES_SCHEMA,
        ),
        output,
    )
    assert_same_rows(
        valid_df,
        [(path, 4, "beta", "20230101", '"' * 50_000, "linear", "test set", 2, None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/Quarantine/log_lines"),
        [(path, 2, lines[1]), (path, 5, lines[4])],
    )
