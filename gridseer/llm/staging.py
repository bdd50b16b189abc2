"""Checkpoint helpers that limit a multi-step job's disk usage to that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridseer.storage import files, scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory and let Spark clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return scratch.stage(df)


def checkpoint_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the DataFrame returned by ``build_fn``, then delete the intermediate checkpoints it created."""
    checkpoint_path = files.safe_join_path(scratch.create_temp_folder(spark), "rows")
    with scratch.scope(spark):
        df = build_fn()
        with _shuffle_cleanup_enabled(spark):
            return files.write_parquet(df, checkpoint_path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
