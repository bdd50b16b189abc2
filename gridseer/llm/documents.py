"""Helpers for keying documents and passing their texts to NumPy in batches.

A documents table has an integer ``doc_id`` column and a ``text`` column. Operators read only the columns they need, so
additional columns may have any name.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseer.llm.arrays import is_run_start, lengths_to_offsets

KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Process texts in slices of roughly this many bytes so the working arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 18
_ROW_BYTES = 64


def document_key() -> Column:
    """Return a composite key of the id and text hash, which is safe to join on even when ids are null or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text")).cast(KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key as ``doc``, along with ``text``."""
    return docs.select(document_key().alias("doc"), F.col("text").cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def slice_by_size(texts: pa.Array) -> Iterator[slice]:
    """Split an array into slices of bounded byte size. Texts are never split, so a long one may exceed the bound."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array], texts: Column, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice at a time."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in slice_by_size(batch)]
        )

    return F.arrow_udf(process_batch, return_type)(texts.cast("string"))


def map_slices(
    df: DataFrame,
    sized_by: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Map ``func`` over record batches of ``df``, sliced by the byte size of the ``sized_by`` text column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch[sized_by]):
                yield func(batch[row_slice])

    return df.mapInArrow(process_batches, schema)
