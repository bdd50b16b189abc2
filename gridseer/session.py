"""``SparkSession`` helpers for DataFrame creation, repartitioning and concurrent jobs."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridseer.settings import CONCURRENT_JOBS

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_PENDING_PER_JOB = 8
_GROUPS_PER_TASK = 500_000


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so Spark knows its size and needs no Python worker."""
    schema = to_struct_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def n_partitions(spark: SparkSession) -> int:
    """Return the number of partitions needed to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, since AQE would coalesce partitions based on their current size."""
    return df.repartition(n_partitions(df.sparkSession), *keys)


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition about ``n_rows`` rows so that each task can hold one group per row in memory."""
    return df.repartition(
        max(n_partitions(df.sparkSession), n_rows // _GROUPS_PER_TASK), *keys
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if it has fewer partitions than cores."""
    return (
        repartition_for_fanout(df)
        if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Yield ``func(item)`` in input order, submitting Spark jobs for multiple items concurrently.

    Jobs inherit the caller's job group and scheduler pool. The number of pending results is bounded,
    and items that have not started are cancelled if one fails or the caller stops iterating.
    """

    def run(inherit_properties: Callable[[], None], item: Item) -> Result:
        # Call func outside Spark's wrapper, or every job would be named after the thread pool instead of its call site.
        inherit_properties()
        return func(item)

    n_jobs = CONCURRENT_JOBS.get(spark)
    pool = ThreadPoolExecutor(n_jobs)
    futures = deque()
    try:
        for item in items:
            futures.append(
                pool.submit(
                    copy_context().run,
                    run,
                    inheritable_thread_target(spark)(lambda: None),
                    item,
                )
            )
            if len(futures) > _MAX_PENDING_PER_JOB * n_jobs:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return list(map_concurrently(spark, lambda step: step(), steps))
