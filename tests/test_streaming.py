"""Streaming recovery tests: each stream processes three micro-batches and replays the second after a restart."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridseer.functions.dates import Period
from gridseer.plans.upserts import ObservationStore
from gridseer.queries import streams_sql, upkeep_sql
from gridseer.queries.dataset import RUN_DATE, TABLE_SCHEMAS, Dataset
from gridseer.sources.panel import select_panel
from gridseer.sources.tables import read_stream
from gridseer.streaming import aggregates
from gridseer.streaming.alpha_rate import AlphaRateStream
from gridseer.streaming.ingest import PanelIngest
from gridseer.streaming.runner import append_to_table, for_each_batch, await_queries
from gridseer.streaming.upserts import UpsertStream
from tests.awkward_tables import REGIONS
from tests.support import assert_same_rows, run_sql

YEAR = Period.before(RUN_DATE)


@pytest.fixture
def replay(spark, awkward_folder, output, tmp_path):
    """Run ``start_queries`` on a table's stream, deleting the second batch's commit so it is replayed on restart."""

    def run(table_name, start_queries, order_col=None):
        table = pq.read_table(f"{awkward_folder}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        if order_col:
            timestamps, ranks = np.unique(
                table[order_col].to_numpy(), return_inverse=True
            )
            row_batch_ids = 3 * ranks // len(timestamps)
        else:
            row_batch_ids = np.arange(len(table)) % 3

        def write_and_process_batches(*batch_ids):
            for batch_id in batch_ids:
                pq.write_table(
                    table.filter(row_batch_ids == batch_id),
                    input_dir / f"{batch_id}.parquet",
                )
                os.utime(
                    input_dir / f"{batch_id}.parquet", (1e9 + batch_id, 1e9 + batch_id)
                )
            queries = start_queries(
                read_stream(
                    spark, str(input_dir), TABLE_SCHEMAS[table_name], files_per_batch=1
                )
            )
            await_queries(*(queries if isinstance(queries, tuple) else [queries]))

        write_and_process_batches(0, 1)
        commits = [
            path
            for pattern in ("1", ".1.crc")
            for path in Path(output).rglob(f"commits/{pattern}")
        ]
        assert commits
        for commit in commits:
            commit.unlink()
        write_and_process_batches(2)

    return run


def test_ingest(spark, awkward_folder, output, replay):
    ingest = PanelIngest(spark, output)
    replay("grid_observations", lambda stream: ingest.start(stream, YEAR, REGIONS))
    assert_same_rows(
        ingest.daily_volume(), run_sql(awkward_folder, streams_sql.DAILY_VOLUME)
    )

    source_df = Dataset(spark, awkward_folder).table("grid_observations")
    assert_same_rows(ingest.read(), select_panel(source_df, YEAR, REGIONS))
    quarantine_counts = dict(
        spark.read.parquet(f"{output}/Quarantine/panel")
        .groupBy("reason")
        .count()
        .collect()
    )
    assert set(quarantine_counts) == {"unlisted_region", "bad_date", "outside_period"}
    assert sum(quarantine_counts.values()) + ingest.read().count() == source_df.count()


def test_upserts(spark, awkward_folder, output, replay):
    store = ObservationStore(spark, output)
    store.merge(Dataset(spark, awkward_folder).table("grid_observations"), "base")
    assert UpsertStream(store).outcomes().isEmpty()
    replay("observation_updates", UpsertStream(store).start)
    assert_same_rows(
        UpsertStream(store).outcomes(),
        run_sql(awkward_folder, streams_sql.UPSERT_OUTCOMES),
    )
    assert_same_rows(
        store.read(), run_sql(awkward_folder, upkeep_sql.CURRENT_OBSERVATIONS)
    )


def test_cell_statistics(spark, awkward_folder, output, replay):
    def build_aggregation(stream):
        return aggregates.cell_statistics(select_panel(stream, YEAR, REGIONS), output)

    replay("grid_observations", lambda stream: build_aggregation(stream).start())
    stored_df = build_aggregation(
        Dataset(spark, awkward_folder).stream("grid_observations")
    ).read()
    assert_same_rows(
        stored_df, run_sql(awkward_folder, streams_sql.RUNNING_CELL_STATISTICS)
    )


def test_family_accuracy(spark, awkward_folder, output, replay):
    replay(
        "past_predictions",
        lambda stream: aggregates.family_accuracy(stream, output).start(),
    )
    stored_df = aggregates.family_accuracy(
        Dataset(spark, awkward_folder).stream("past_predictions"), output
    ).read()
    assert_same_rows(stored_df, run_sql(awkward_folder, streams_sql.FAMILY_ACCURACY))


def test_alpha_rate(spark, awkward_folder, output, replay):
    rate_stream = AlphaRateStream(spark, output)
    replay(
        "grid_observations",
        lambda stream: rate_stream.start(select_panel(stream, YEAR, REGIONS)),
        "loaded_at",
    )
    assert_same_rows(
        rate_stream.read(), run_sql(awkward_folder, streams_sql.ALPHA_RATES)
    )


def test_one_failing_query_stops_the_others(spark, awkward_folder, output):
    def fail(batch_df, batch_id):
        raise OSError("the disk is gone")

    stream = Dataset(spark, awkward_folder).stream("run_regions")
    long_running_query = append_to_table(stream, output, "Regions", "1 second")
    with pytest.raises(StreamingQueryException, match="the disk is gone"):
        await_queries(
            long_running_query, for_each_batch(stream, output, "Failing", fail, None)
        )
    assert not long_running_query.isActive
