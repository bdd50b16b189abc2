"""Helpers for building small test tables and comparing results."""

import inspect
from contextlib import contextmanager
from datetime import datetime
from functools import cache, partial
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gridseer import settings
from gridseer.queries.dataset import TABLE_SCHEMAS
from gridseer.schema import DELIVERIES_SCHEMA

# Thresholds low enough that a few thousand rows trigger the code paths for very large or skewed data.
SMALL_LIMITS_CONF = {
    settings.SKEWED_CELL_ROWS.key: 60,
    settings.BROADCAST_ROWS.key: 0,
    settings.BLOCK_ROWS.key: 7,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 13,
}


@contextmanager
def configured(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_observation(**values):
    """Build an observation in the deliveries schema, overriding defaults with the given values."""
    defaults = (
        1,
        "20240101",
        9,
        1,
        10,
        "Mon",
        50.0,
        5.0,
        10.0,
        1,
        datetime(2024, 1, 1, 10),
    )
    return dict(zip(DELIVERIES_SCHEMA.names, defaults, strict=True)) | values


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=DELIVERIES_SCHEMA):
    """Create a DataFrame from row dictionaries."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder, **tables):
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


@cache
def run_sql(folder, sql):
    """Run SQL in DuckDB against the folder's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def with_small_ensembles(query):
    """Bind a small `n_trees` if the query accepts it. Full ensembles take minutes to fit, even on tiny inputs."""
    return (
        partial(query, n_trees=4)
        if "n_trees" in inspect.signature(query).parameters
        else query
    )


def to_pandas(table):
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pandas()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within `tolerance`.

    `expected` may be a Spark DataFrame, an Arrow table, a pandas DataFrame or a list of tuples.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    nullable_schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, nullable_schema, preserve_index=False)
    elif isinstance(expected, list):
        expected = pa.Table.from_pylist(
            [dict(zip(nullable_schema.names, row, strict=True)) for row in expected],
            nullable_schema,
        )

    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.schema.names:
        assert (
            actual[name].is_null() == expected[name].is_null()
        ), f"{name} has other nulls"
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name] == expected[name], f"{name} has other values"


def _sort_rows(table):
    """Sort by the non-float columns first, then by the rounded float columns."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.schema.names if name not in float_columns
    }
    sort_keys |= {
        name: np.round(table[name].to_numpy() + np.pi, 6) for name in float_columns
    }
    return table.take(
        pa.compute.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
