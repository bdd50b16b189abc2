"""Annotate each row with the corpus-wide frequency of each of its tokens.

Exploding, counting and joining back would shuffle about 50 bytes per token. Instead, each task pre-aggregates token
counts for a *chunk* of rows and sends one packed array to each hash-range *bucket*. The bucket sums the counts across
chunks and returns one byte per token. It receives one entry per token per chunk, however many rows contain the token.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridseer.llm.arrays import (
    is_run_start,
    to_binary_array,
    flatten_bytes,
    list_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from gridseer.llm.documents import slice_by_size

# Maps a slice of rows to (output columns, flattened 64-bit token hashes, token count per row).
Tokeniser = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, np.ndarray, np.ndarray]]

# Target number of tokens per chunk and per bucket.
BLOCK_TOKENS = 1_500_000

# A chunk exceeds this row limit by at most one slice, so row indices fit in 15 bits. The 16th flags a token's first entry.
_CHUNK_ROWS = 28_000
_FIRST_OWNER_FLAG = 1 << 15

# A negative bucket marks the chunk payload: serialised rows in `keys` and each token's row index in `values`.
_MESSAGE_SCHEMA = "chunk long, bucket long, keys binary, values binary"


def with_token_frequency_levels(
    df: DataFrame,
    sized_by: str,
    tokenise: Tokeniser,
    schema: str,
    n_tokens: int,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return the columns produced by ``tokenise``, plus ``levels`` and ``n_repeated``.

    ``levels`` has one byte per token in the row, in ascending hash order, holding ``ceil(log2(count))``.
    ``n_repeated`` is the number of non-zero levels. Identical tokens get the same level. Hash collisions affect a
    few tokens in ten thousand, so a level may be overestimated but never underestimated.

    ``n_tokens`` is an estimated total used to choose the number of buckets. The columns other than ``sized_by`` must
    uniquely identify a row: they are the sort key that keeps chunking deterministic across task retries.
    """
    n_buckets = max(
        n_tokens // block_tokens + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    emit_requests = partial(
        _emit_count_requests, sized_by, tokenise, n_buckets, block_tokens
    )
    requests = df.sortWithinPartitions(*df.drop(sized_by).columns).mapInArrow(
        emit_requests, _MESSAGE_SCHEMA
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, _MESSAGE_SCHEMA
    )
    return responses.groupBy("chunk").applyInArrow(
        _attach_frequency_levels, f"{schema}, levels binary, n_repeated long"
    )


def _emit_count_requests(
    sized_by: str,
    tokenise: Tokeniser,
    n_buckets: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk_id = TaskContext.get().partitionId() << 32
    buffer, n_tokens, n_rows = [], 0, 0
    for batch in batches:
        for row_slice in slice_by_size(batch[sized_by]):
            columns, tokens, lengths = tokenise(batch[row_slice])
            buffer.append((columns, tokens, lengths))
            n_tokens = n_tokens + len(tokens)
            n_rows = n_rows + len(lengths)
            if n_tokens >= block_tokens or n_rows >= _CHUNK_ROWS:
                yield from _build_chunk_messages(chunk_id, buffer, n_buckets)
                chunk_id = chunk_id + 1
                buffer = []
                n_tokens = 0
                n_rows = 0
    if buffer:
        yield from _build_chunk_messages(chunk_id, buffer, n_buckets)


def _build_chunk_messages(
    chunk_id: int, buffer: list[tuple], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    columns, tokens, lengths = zip(*buffer, strict=True)
    entries = np.concatenate(tokens) >> 16 << 16
    entries |= offsets_to_parent_indices(
        lengths_to_offsets(np.concatenate(lengths))
    ).view(np.uint64)
    entries.sort()
    row_indices = entries.astype(np.uint16)
    entries >>= 16
    run_starts = np.flatnonzero(is_run_start(entries))
    row_indices[run_starts] |= _FIRST_OWNER_FLAG
    yield pa.record_batch(
        {
            "chunk": [chunk_id],
            "bucket": [-1 - chunk_id],
            "keys": [_serialise_batch(columns)],
            "values": [row_indices.tobytes()],
        }
    )

    keys = entries[run_starts]
    counts = np.diff(run_starts, append=len(entries))
    buckets = (keys // ((1 << 48) // n_buckets + 1)).view(np.int64)
    bucket_starts = np.flatnonzero(is_run_start(buckets))
    offsets = np.append(bucket_starts, len(keys))
    yield pa.record_batch(
        {
            "chunk": np.full(len(bucket_starts), chunk_id),
            "bucket": buckets[bucket_starts],
            "keys": to_binary_array(keys.astype(np.uint32), offsets),
            "values": to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    if questions["bucket"][0].as_py() < 0:
        return questions
    keys, offsets = flatten_bytes(questions["keys"])
    counts = flatten_bytes(questions["values"])[0].view(np.uint32)
    entries = keys.view(np.uint32).astype(np.uint64) << 32 | np.arange(
        len(counts), dtype=np.uint64
    )
    entries.sort()
    order = entries.astype(np.uint32)
    run_starts = np.flatnonzero(is_run_start(entries >> 32))
    totals = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    levels = np.empty(len(order), np.uint8)
    levels[order] = np.repeat(
        np.frexp(totals - 1)[1], np.diff(run_starts, append=len(order))
    )
    responses = questions.select(["chunk", "bucket"]).append_column(
        "keys", pa.nulls(len(questions), pa.binary())
    )
    return responses.append_column("values", to_binary_array(levels, offsets // 4))


def _attach_frequency_levels(messages: pa.Table) -> pa.Table:
    messages = messages.sort_by("bucket")
    rows = pa.ipc.open_stream(messages["keys"][0].as_py()).read_all()
    flagged_indices = np.frombuffer(messages["values"][0].as_py(), np.uint16)
    row_indices = flagged_indices % _FIRST_OWNER_FLAG
    token_indices = np.cumsum(flagged_indices >= _FIRST_OWNER_FLAG) - 1
    levels = flatten_bytes(messages["values"][1:])[0][token_indices][
        np.argsort(row_indices, kind="stable")
    ]
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(rows)))
    rows = rows.append_column("levels", to_binary_array(levels, offsets))
    return rows.append_column(
        "n_repeated", pa.array(list_sums(levels > 0, offsets, np.int64))
    )


def _serialise_batch(batches: tuple[pa.RecordBatch, ...]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema) as stream:
        stream.write(pa.concat_batches(batches))
    return sink.getvalue().to_pybytes()
