"""Exact substring deduplication using longest previous factor (LPF) arrays.

A byte belongs to a later duplicate if it lies in the first ``min_bytes`` of a suffix whose LPF is at least that
long. Only this fixed-length *prefix* matters, so the corpus's suffix array can be built in independent blocks as
long as equal prefixes are partitioned into the same block.

A suffix's partition *key* is its minimizer: the smallest hash among the half-length k-grams of its prefix. Adjacent
suffixes usually share a key and are shuffled together as one *segment* of text. A segment with a unique key cannot
match anything and is never shuffled. Hot keys with too many segments for one block are flagged as ``crowded``. Their
segments are deduplicated first and, if still skewed, re-split using longer k-grams, up to the full prefix.

Hashes are used only for partitioning. Prefixes are always compared byte for byte.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseer.llm.arrays import (
    is_run_start,
    byte_window_hashes,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    ranges,
    sliding_min_or_max,
)
from gridseer.llm.documents import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    map_slices,
    unique_column_name,
)
from gridseer.llm.frequencies import BLOCK_TOKENS, with_token_frequency_levels
from gridseer.llm.staging import checkpoint_and_release, checkpoint_result
from gridseer.llm.suffix_arrays import longest_previous_factors, suffix_array
from gridseer.operators.joins import join_lookup
from gridseer.session import ensure_min_parallelism, repartition_for_fanout

_SEGMENT_SCHEMA = f"doc {KEY_TYPE}, start long, bytes binary, key long, crowded boolean"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SuffixDedupConfig:
    """Deduplication and partitioning settings. Only ``min_bytes`` and ``keep_first`` affect results.

    Occurrences are ordered by document id (nulls first), then offset. If ``keep_first`` is false, the first
    occurrence is removed as well.
    """

    min_bytes: int = 200
    keep_first: bool = True
    block_suffixes: int = 32_768
    crowded_segments: int = 512
    piece_bytes: int = 1 << 20
    block_tokens: int = BLOCK_TOKENS

    def __post_init__(self) -> None:
        if self.min_bytes < 1:
            raise ValueError("min_bytes must be positive")

    @property
    def reach(self) -> int:
        """Initial minimizer window size in k-grams, which is also the maximum number of suffixes per segment."""
        return self.min_bytes // 2 + 1


def find_repeats(
    docs: DataFrame, dedup: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the duplicate ``spans`` and the remaining ``kept`` bytes for each row.

    Spans are maximal, zero-based ``[start, end)`` ranges of UTF-8 bytes. Matches may overlap or occur within a single
    document, but never cross document boundaries. Null text is treated as empty. Rows with null or duplicate ids are
    processed normally; rows with the same id and text count as one document, and each receives its result.
    """
    joined_df = select_keyed_texts(docs).join(
        _find_duplicate_spans(docs, dedup).hint("shuffle_hash"), "doc", "left"
    )
    joined_df = joined_df.select(
        "doc.doc_id",
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
        "spans",
    )
    return joined_df.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
        F.coalesce(
            _remove_spans(F.col("bytes"), F.col("spans")).cast("binary"), "bytes"
        ).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, dedup: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, preserving all other columns.

    A character is removed if its last byte is in a span, so the text remains valid UTF-8. Rows whose entire text is
    removed are dropped; null and empty texts are left unchanged.
    """
    join_key, spans_col, bytes_col = (
        unique_column_name(docs, name) for name in ("doc", "spans", "bytes")
    )
    df = docs.withColumn(join_key, document_key())
    df = df.join(
        _find_duplicate_spans(docs, dedup)
        .toDF(join_key, spans_col)
        .hint("shuffle_hash"),
        join_key,
        "left",
    )
    df = df.withColumn(bytes_col, F.col("text").cast("binary"))
    char_aligned_spans = F.transform(
        spans_col,
        lambda span: F.struct(
            *(
                _character_start(F.col(bytes_col), span[bound]).alias(bound)
                for bound in ("start", "end")
            )
        ),
    )
    first_span = F.get(spans_col, 0)
    return (
        df.filter(
            first_span.isNull()
            | (first_span["end"] - first_span["start"] < F.octet_length("text"))
        )
        .withColumn(
            "text",
            F.coalesce(_remove_spans(F.col(bytes_col), char_aligned_spans), "text"),
        )
        .drop(join_key, spans_col, bytes_col)
    )


def _find_duplicate_spans(docs: DataFrame, dedup: SuffixDedupConfig) -> DataFrame:
    """Return ``doc`` and ``spans`` for documents with at least one span to remove."""

    def build_spans() -> DataFrame:
        segments = checkpoint_and_release(
            _find_repeated_segments(select_keyed_texts(docs), dedup)
        )
        reach = dedup.reach
        segments_to_sort = [segments.filter("NOT crowded")]
        duplicate_ranges = []
        skewed_segments = segments.filter("crowded")
        while not skewed_segments.isEmpty():
            unique_segments, segment_ranges = _deduplicate_segments(
                skewed_segments, dedup, reach
            )
            duplicate_ranges.append(segment_ranges)
            segments_to_sort.append(unique_segments.filter("NOT crowded"))
            reach = max(reach // 8, 1)
            resplit = partial(_resplit_segments, dedup.min_bytes, reach)
            skewed_segments = checkpoint_and_release(
                map_slices(
                    unique_segments.filter("crowded"), "bytes", resplit, _SEGMENT_SCHEMA
                )
            )
        duplicate_ranges.append(
            _sort_in_blocks(reduce(DataFrame.unionByName, segments_to_sort), dedup)
        )
        return _merge_ranges(reduce(DataFrame.unionByName, duplicate_ranges))

    return checkpoint_result(docs.sparkSession, build_spans)


def _find_repeated_segments(texts: DataFrame, dedup: SuffixDedupConfig) -> DataFrame:
    """Return the segments whose key occurs more than once. Long texts are processed in overlapping chunks."""
    pieces = (
        texts.select("doc", F.col("text").cast("binary").alias("bytes"))
        .filter(F.length("bytes") >= dedup.min_bytes)
        .withColumn(
            "start",
            F.explode(
                F.expr(
                    f"sequence(0L, length(bytes) - {dedup.min_bytes}, {dedup.piece_bytes})"
                )
            ),
        )
        .withColumn(
            "bytes",
            F.substring(
                "bytes", F.col("start") + 1, dedup.piece_bytes + dedup.min_bytes - 1
            ),
        )
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    key_frequencies = with_token_frequency_levels(
        ensure_min_parallelism(pieces),
        "bytes",
        partial(_extract_segment_keys, dedup),
        f"doc {KEY_TYPE}, start long",
        2 * n_bytes // dedup.reach,
        dedup.block_tokens,
    )
    key_frequencies = checkpoint_and_release(
        key_frequencies.filter("n_repeated > 0")
    ).dropDuplicates(["doc", "start"])
    pieces_with_repeats = pieces.join(
        key_frequencies.hint("shuffle_hash"), ["doc", "start"]
    )
    return map_slices(
        pieces_with_repeats,
        "bytes",
        partial(_extract_repeated_segments, dedup),
        _SEGMENT_SCHEMA,
    )


def _deduplicate_segments(
    segments: DataFrame, dedup: SuffixDedupConfig, reach: int
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct segment, and the byte ranges to remove as exact duplicates."""
    position = F.struct("doc", "start")
    distinct_segments = checkpoint_and_release(
        segments.groupBy("key", "bytes").agg(
            F.min(position).alias("first"), F.max(position).alias("last")
        )
    )
    retained = (
        distinct_segments
        if dedup.keep_first
        else distinct_segments.filter("first = last")
    ).select("first.*", "bytes")
    skew_flags = distinct_segments.groupBy("key").agg(
        ((F.count("*") > dedup.crowded_segments) & F.lit(reach > 1)).alias("crowded")
    )
    first_occurrences = join_lookup(
        distinct_segments, skew_flags, ["key"], "inner"
    ).select("first.*", "bytes", "key", "crowded")
    return checkpoint_and_release(first_occurrences), _ranges_except(segments, retained)


def _ranges_except(segments: DataFrame, retained: DataFrame) -> DataFrame:
    """Return the byte ranges of all segments that are not in ``retained``.

    Grouping by position rather than text avoids skew: duplicates of one passage stay distributed across tasks.
    """
    columns = ("doc", "start", "start + length(bytes) AS end")
    flagged = segments.selectExpr(*columns, "true AS goes").union(
        retained.selectExpr(*columns, "false AS goes")
    )
    return (
        flagged.groupBy("doc", "start", "end")
        .agg(F.bool_and("goes").alias("goes"))
        .filter("goes")
        .drop("goes")
    )


def _sort_in_blocks(segments: DataFrame, dedup: SuffixDedupConfig) -> DataFrame:
    n_suffixes = (
        segments.agg(F.sum(F.length("bytes") - dedup.min_bytes + 1)).first()[0] or 0
    )
    block_id = F.pmod("key", F.lit(n_suffixes // dedup.block_suffixes + 1)).alias(
        "block"
    )

    def find_block_duplicates(block: pa.Table) -> pa.Table:
        return _find_duplicate_ranges(dedup, block)

    blocks = repartition_for_fanout(
        segments.select(block_id, "doc", "start", "bytes"), "block"
    ).groupBy("block")
    return blocks.applyInArrow(
        find_block_duplicates, f"doc {KEY_TYPE}, start long, end long"
    )


def _merge_ranges(duplicate_ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent byte ranges within each document.

    Starts and ends are sorted independently; a gap occurs wherever a start is greater than the previous end.
    """
    bounds = duplicate_ranges.groupBy("doc").agg(
        *(
            F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
            for bound in ("start", "end")
        )
    )
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    ends = F.filter(
        "ends",
        lambda end, i: (i == F.size("ends") - 1) | (end < F.get("starts", i + 1)),
    )
    return bounds.select(
        "doc", F.arrays_zip(starts, ends).cast(_SPANS_TYPE).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans`` as a string, or null if ``spans`` is null."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "")


def _character_start(data: Column, offset: Column) -> Column:
    """Return the start offset of the UTF-8 character containing the byte at ``offset``."""
    is_continuation = [
        F.substring(data, offset + 1 - i, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
        for i in range(3)
    ]
    return offset - F.when(~is_continuation[0], 0).when(~is_continuation[1], 1).when(
        ~is_continuation[2], 2
    ).otherwise(3)


def _find_segments(
    texts: pa.Array, min_bytes: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row index, offset within that row's text, suffix count and key.

    A segment that may contain an internal repeat is emitted twice so that its key counts as repeated.
    """
    data, offsets = flatten_bytes(texts)
    hashes = byte_window_hashes(data, min_bytes - reach + 1)
    keys = sliding_min_or_max(np.minimum, hashes, reach)
    is_segment_start = is_run_start(keys)
    is_segment_start[offsets[offsets < len(keys)]] = True
    starts = np.flatnonzero(is_segment_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(keys)), offsets[rows + 1] - min_bytes + 1
    )

    # Periodic text can produce unbounded runs of the same key, so split runs every `reach` suffixes.
    n_parts = np.maximum(-((starts - ends) // reach), 0)
    rows, ends = np.repeat(rows, n_parts), np.repeat(ends, n_parts)
    starts = np.repeat(starts, n_parts) + reach * ranges(0, n_parts)
    n_suffixes = np.minimum(ends - starts, reach)
    n_copies = 1 + _may_contain_repeat(hashes, starts + n_suffixes - 1, reach)
    return tuple(
        np.repeat(values, n_copies)
        for values in (rows, starts - offsets[rows], n_suffixes, mix64(keys[starts]))
    )


def _may_contain_repeat(
    hashes: np.ndarray, last_suffixes: np.ndarray, reach: int
) -> np.ndarray:
    """Flag segments that may contain two equal prefixes.

    Every prefix in a segment contains the k-gram starting at the segment's last suffix. If two prefixes are equal,
    that k-gram must recur within the next ``reach - 1`` positions.
    """
    if not len(last_suffixes):
        return np.zeros(0, bool)
    lookahead = sliding_window_view(hashes.astype(np.uint16), reach)[last_suffixes]
    return (lookahead[:, 1:] == lookahead[:, :1]).any(axis=1)


def _extract_segment_keys(
    dedup: SuffixDedupConfig, pieces: pa.RecordBatch
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    rows, _, _, keys = _find_segments(pieces["bytes"], dedup.min_bytes, dedup.reach)
    return (
        pieces.select(["doc", "start"]),
        keys,
        np.bincount(rows, minlength=len(pieces)),
    )


def _extract_repeated_segments(
    dedup: SuffixDedupConfig, pieces: pa.RecordBatch
) -> pa.RecordBatch:
    rows, _, _, keys = segments = _find_segments(
        pieces["bytes"], dedup.min_bytes, dedup.reach
    )
    frequency_levels = np.empty(len(keys), np.uint8)
    frequency_levels[np.lexsort((keys, rows))] = flatten_bytes(pieces["levels"])[0]
    is_repeated = frequency_levels > 0
    is_skewed = frequency_levels[is_repeated] >= dedup.crowded_segments.bit_length()
    return _build_segment_batch(
        pieces, dedup.min_bytes, [values[is_repeated] for values in segments], is_skewed
    )


def _resplit_segments(
    min_bytes: int, reach: int, segments: pa.RecordBatch
) -> pa.RecordBatch:
    subsegments = _find_segments(segments["bytes"], min_bytes, reach)
    return _build_segment_batch(
        segments, min_bytes, list(subsegments), np.ones(len(subsegments[0]), bool)
    )


def _build_segment_batch(
    pieces: pa.RecordBatch,
    min_bytes: int,
    segments: list[np.ndarray],
    is_skewed: np.ndarray,
) -> pa.RecordBatch:
    rows, starts, n_suffixes, keys = segments
    texts = pieces["bytes"].to_pylist()
    ends = starts + n_suffixes + min_bytes - 1
    segment_bounds = zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True)
    return pa.record_batch(
        {
            "doc": pieces["doc"].take(rows),
            "start": pieces["start"].to_numpy()[rows] + starts,
            "bytes": pa.array(
                [texts[row][start:end] for row, start, end in segment_bounds],
                pa.binary(),
            ),
            "key": keys.view(np.int64),
            "crowded": is_skewed,
        }
    )


def _find_duplicate_ranges(dedup: SuffixDedupConfig, segments: pa.Table) -> pa.Table:
    """Build the suffix and LPF arrays for one block, and return the byte ranges of the duplicate prefixes to remove."""
    data, offsets = flatten_bytes(segments["bytes"])
    n_suffixes = np.diff(offsets) - dedup.min_bytes + 1
    suffixes = ranges(offsets[:-1], n_suffixes)
    order, lcp = suffix_array(data, suffixes, dedup.min_bytes)
    positions = ranges(
        (_document_ranks(segments["doc"]) << 32) + segments["start"].to_numpy(),
        n_suffixes,
    )
    lpf, match_ranks = longest_previous_factors(positions[order], lcp, dedup.min_bytes)

    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[order[lpf > 0]] = True
    if not dedup.keep_first:
        is_duplicate[order[match_ranks[lpf > 0]]] = True
    duplicate_indices = np.flatnonzero(is_duplicate)
    run_starts = np.flatnonzero(
        is_run_start(positions[duplicate_indices] - np.arange(len(duplicate_indices)))
    )
    starts = positions[duplicate_indices[run_starts]] & 0xFFFFFFFF
    rows = (
        np.searchsorted(
            lengths_to_offsets(n_suffixes), duplicate_indices[run_starts], "right"
        )
        - 1
    )
    ends = (
        starts
        + np.diff(run_starts, append=len(duplicate_indices))
        + dedup.min_bytes
        - 1
    )
    return pa.table({"doc": segments["doc"].take(rows), "start": starts, "end": ends})


def _document_ranks(keys: pa.ChunkedArray) -> np.ndarray:
    """Return the dense rank of each document key, matching Spark's sort order."""
    ids, text_hashes = keys.flatten()
    fields = [
        field.to_numpy() for field in (text_hashes, ids.fill_null(0), ids.is_valid())
    ]
    order = np.lexsort(fields)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(
        np.any([is_run_start(field[order]) for field in fields], axis=0)
    )
    return ranks
