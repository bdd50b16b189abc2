"""Directory and small-file I/O through the Hadoop file system that Spark uses for each path."""

import json
import re
from collections.abc import Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridseer.session import to_struct_type, create_local_dataframe

# Spark writes this marker last, so a directory without it is incomplete.
SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URL."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def safe_join_path(root: str, relative_path: str) -> str:
    """Build a path strictly under ``root``. Names come from input data, so path traversal is rejected."""
    parts = relative_path.split("/")
    if ".." in parts or parts[-1] in ("", "."):
        raise ValueError(
            f"{relative_path!r} does not name a place of its own inside {root!r}"
        )
    return f"{root.rstrip('/')}/{relative_path}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains a success marker."""
    return is_file(spark, f"{directory}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write a success marker for a multi-table directory, as Spark does for a single table."""
    file_system, marker_path = resolve_hadoop_path(
        spark, f"{directory}/{SUCCESS_MARKER}"
    )
    file_system.create(marker_path, True).close()


def list_complete_folders(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of completed subdirectories, or an empty list if ``parent_dir`` does not exist."""
    file_system, pattern = resolve_hadoop_path(
        spark, f"{escape_glob(parent_dir)}/*/{SUCCESS_MARKER}"
    )
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file, returning ``None`` if it is missing or partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.isFile(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None
    finally:
        stream.close()


def write_parquet(
    df: DataFrame, directory: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the entire directory with ``df`` as Parquet, mark it complete, and read it back."""
    (
        df.write.mode("overwrite")
        .options(**options)
        .option("partitionOverwriteMode", "STATIC")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by)
        .parquet(directory)
    )
    return read_parquet(df.sparkSession, directory, df.schema)


def read_parquet(
    spark: SparkSession, directory: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet with an explicit schema, which preserves partition column types and handles empty tables."""
    schema = to_struct_type(schema)
    return (
        spark.read.schema(schema)
        .parquet(escape_glob(directory))
        .selectExpr(*schema.names)
    )


def read_parquet_if_exists(
    spark: SparkSession, directory: str, schema: StructType | str
) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if no batch has created it yet."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    return (
        read_parquet(spark, directory, schema)
        if file_system.exists(hadoop_path)
        else create_local_dataframe(spark, [], schema)
    )
