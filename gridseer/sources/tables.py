"""Batch and streaming table readers with schema validation."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridseer import schema
from gridseer.storage import files

Source = str | DataFrame

# Fail on corrupt or missing files, even if the cluster is configured to ignore them.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def validate_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Validate the expected columns and select them in schema order. Extra columns are dropped."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df.selectExpr(*expected_schema.names)


def read_table(
    spark: SparkSession, source: Source, expected_schema: StructType
) -> DataFrame:
    """Read and validate a catalog table, a Parquet file or directory, or a DataFrame such as a SQL result."""
    if isinstance(source, DataFrame):
        df = source
    elif re.fullmatch(
        r"\w+(\.\w+){0,2}", source, re.ASCII
    ) and spark.catalog.tableExists(source):
        df = spark.table(source)
    else:
        df = _read_files(spark, source, expected_schema)
    return validate_schema(df, expected_schema)


def read_stream(
    spark: SparkSession,
    path: str,
    expected_schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest first, or replay a single file.

    Existing files are validated up front, since a stream would read a missing column as nulls.
    """
    try:
        validate_schema(_read_files(spark, path, expected_schema), expected_schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(expected_schema).options(**_STRICT_READ_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so match the single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{files.escape_glob(parent_dir)}{separator}{{{files.escape_glob(file_name)}}}"
    return reader.parquet(path)


def read_regions(spark: SparkSession, source: Source) -> dict[int, str]:
    """Read a run's regions as a mapping from code to name, rejecting duplicate codes."""
    rows = read_table(spark, source, schema.REGIONS_SCHEMA).collect()
    regions = dict(sorted(rows))
    if len(regions) < len(rows):
        raise ValueError("the region list names a code twice")
    return regions


def _read_files(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read Parquet with the expected partition column types instead of inferred ones, as paths are untyped."""
    reader = spark.read.options(**_STRICT_READ_OPTIONS)
    df = reader.parquet(path)
    common_columns = set(df.columns) & set(expected_schema.names)
    mismatched_columns = [
        name
        for name in common_columns
        if df.schema[name].dataType != expected_schema[name].dataType
    ]
    if not mismatched_columns or not (
        sample_row := df.select("_metadata.file_path").first()
    ):
        return df
    partition_columns = [
        name for name in mismatched_columns if f"/{name}=" in sample_row.file_path
    ]
    fields = [
        expected_schema[field.name] if field.name in partition_columns else field
        for field in df.schema
    ]
    return reader.schema(StructType(fields)).parquet(path)
