"""Intermediate tables in the cluster's shared checkpoint directory.

Results used by several jobs are materialized there once. Unlike cached blocks, they survive executor loss and
give readers column pruning, partition pruning and accurate size statistics.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from gridseer.storage import files

# Staged tables mostly contain averages, for which dictionary encoding costs time and saves little space.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)
_root_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _root_lock:
        # MLlib truncates lineage during boosting only if the SparkContext has a checkpoint directory.
        if sc.getCheckpointDir() is None:
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="gridseer-"))
    return configured_dir or sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession) -> str:
    """Create a temporary folder, deleted when the enclosing ``scope`` exits or, without one, at application exit."""
    folder = files.safe_join_path(
        get_scratch_root(spark), f"gridseer-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    temp_folders = _scoped_folders.get()
    if temp_folders is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        temp_folders.append(folder)
    return folder


def stage(
    rows: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Materialize the rows as Parquet in a temporary folder and return a DataFrame that reads from it."""
    return files.write_parquet(
        rows,
        f"{create_temp_folder(rows.sparkSession)}/rows",
        partition_by,
        **_WRITE_OPTIONS | options,
    )


def checkpoint(spark: SparkSession, rdd: RDD) -> RDD:
    """Mark the RDD for checkpointing. Its next job writes it to the shared directory and truncates its lineage."""
    get_scratch_root(spark)
    rdd.checkpoint()
    return rdd


def drop_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the RDD's checkpoint files. Call this only once nothing depends on the RDD."""
    if folder := rdd.getCheckpointFile():
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that ``create_temp_folder`` created within this context."""
    temp_folders: list[str] = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)
