"""Run streaming queries with checkpoint recovery and exactly-once processing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridseer.storage import files, scratch


def append_to_table(
    stream: DataFrame,
    root: str,
    table: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append the stream to a Parquet table in the output folder. Spark's file sink guarantees exactly-once writes."""
    writer = (
        _build_stream_writer(stream, root, table, interval)
        .format("parquet")
        .partitionBy(*partition_by)
    )
    return writer.start(files.safe_join_path(root, table))


def for_each_batch(
    stream: DataFrame,
    root: str,
    name: str,
    handler: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart.

    Each batch is staged first so that state is updated only once, however often the handler reads it. It is read
    back in the caller's session because the stream's session has no adaptive query execution to handle skew.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(spark):
            staging_path = f"{scratch.create_temp_folder(spark)}/batch"
            files.write_parquet(batch_df, staging_path)
            handler(files.read_parquet(spark, staging_path, batch_df.schema), batch_id)

    return (
        _build_stream_writer(stream, root, name, interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _build_stream_writer(
    stream: DataFrame, root: str, name: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every ``interval`` (e.g. ``5 minutes``), or uses ``availableNow``."""
    writer = stream.writeStream.option(
        "checkpointLocation", files.safe_join_path(root, f"Progress/{name}")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
