"""Append group aggregates to every row of an Arrow batch.

With Spark window functions, each set of keys would need another sort and another copy of every row. Here all
groupings share one columnar pass, which takes about half the time.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Aggregate(NamedTuple):
    """An aggregate over a column's non-null values, optionally filtered by the boolean column ``where``."""

    function: Literal["mean", "max", "count"]
    column: str
    where: str | None = None


class Grouping(NamedTuple):
    """Grouping keys and the aggregates to compute per group, by output column name.

    A row with a null key belongs to no group and gets null aggregates, unless ``nulls_match`` is set.
    """

    keys: tuple[str, ...]
    aggregates: Mapping[str, Aggregate]
    nulls_match: bool = False


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by a non-null key column so that no key spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if buffered and buffered[-1][column][-1] == batch[column][-1]:
            buffered.append(batch)
            continue
        last_key_start = pc.index(batch[column], batch[column][-1]).as_py()
        if buffered or last_key_start:
            yield pa.concat_batches([*buffered, batch.slice(0, last_key_start)])
        buffered = [batch.slice(last_key_start)]
    if buffered:
        yield pa.concat_batches(buffered)


def with_aggregates(
    batch: pa.RecordBatch, groupings: Sequence[Grouping]
) -> pa.RecordBatch:
    """Add the aggregates as columns. A grouping may aggregate columns added by an earlier one."""
    columns = dict(zip(batch.schema.names, batch.columns, strict=True))
    group_id_cache: dict[tuple[str, ...], pa.Array] = {}
    for keys, aggregates, nulls_match in groupings:
        group_ids = _encode_group_ids(columns, keys, group_id_cache)
        inputs = {
            name: (
                pc.if_else(columns[where], columns[column], None)
                if where
                else columns[column]
            )
            for name, (_, column, where) in aggregates.items()
        }
        agg_specs = [
            (name, aggregate.function) for name, aggregate in aggregates.items()
        ]
        results = (
            pa.table({"group": group_ids, **inputs})
            .group_by("group", use_threads=False)
            .aggregate(agg_specs)
        )
        result_indices = pc.sort_indices(results["group"]).take(group_ids)
        for key in () if nulls_match else keys:
            result_indices = pc.if_else(columns[key].is_valid(), result_indices, None)
        for name, function in agg_specs:
            columns[name] = (
                results[f"{name}_{function}"].combine_chunks().take(result_indices)
            )
    return pa.record_batch(columns)


def _encode_group_ids(
    columns: Mapping[str, pa.Array],
    keys: tuple[str, ...],
    cache: dict[tuple[str, ...], pa.Array],
) -> pa.Array:
    """Encode each key combination as a dense integer id, reusing cached ids for subsets of the keys."""
    if keys not in cache:
        if len(keys) > 1:
            prefix_ids, last_key_ids = (
                _encode_group_ids(columns, subset, cache)
                for subset in (keys[:-1], keys[-1:])
            )
            values = pc.add(pc.multiply(prefix_ids, len(last_key_ids)), last_key_ids)
        elif pa.types.is_floating(columns[keys[0]].type):
            # Adding zero normalises -0.0 to 0.0, matching Spark, which treats them as the same key.
            values = pc.add(columns[keys[0]], 0.0)
        else:
            values = columns[keys[0]]
        cache[keys] = pc.dictionary_encode(values, null_encoding="encode").indices.cast(
            pa.int64()
        )
    return cache[keys]
