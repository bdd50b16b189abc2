"""Assign row numbers within each group without moving the whole group into one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseer.storage.scratch import stage


def with_row_positions(
    df: DataFrame, group_keys: Sequence[str], sort_keys: Sequence[str]
) -> DataFrame:
    """Add ``position``, a zero-based row number within each group. The group keys must not be null.

    Rows that tie on ``sort_keys`` are sorted by a single task, so end the list with a tiebreaker column.
    """
    return with_presorted_positions(
        df.orderBy(*group_keys, *sort_keys).withColumn("block", F.spark_partition_id()),
        group_keys,
    )


def with_presorted_positions(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add ``position`` to rows that are already ordered, such as sorted partitions or lines read from files.

    Rows with the same group and ``block`` must be contiguous within one partition, and blocks are numbered
    in ascending order. Each task numbers its own rows; only the block sizes are summed across tasks.
    """
    numbered = stage(df.withColumn("serial", F.monotonically_increasing_id()))
    blocks = numbered.groupBy(*group_keys, "block").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_position = (
        F.sum("size").over(Window.partitionBy(*group_keys).orderBy("block")) - 1
    )
    offsets = stage(
        blocks.select(
            *group_keys, "block", (last_position - F.col("last_serial")).alias("shift")
        )
    )
    columns = [name for name in df.columns if name != "block"]
    return numbered.join(offsets, [*group_keys, "block"]).selectExpr(
        *columns, "serial + shift AS position"
    )
