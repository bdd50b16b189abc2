"""Detect benchmark contamination in documents, including copies with different numbers, names and units.

Items and documents are tokenised in both template and literal mode, and their token windows (n-grams) are joined by
hash. Nearby hits for one item in a document form an *occurrence*. An item with a repeating pattern, such as a list, also
matches at neighbouring offsets, so an occurrence's tokens are aligned one-to-one using the best-supported shift.
Its slots are consistent if equal values in the item map to equal values in the document, and distinct names remain
distinct. This distinguishes a question with new parameters from a text that only shares its template.

A Bloom filter over the item windows prunes nearly all corpus windows before the join. Its size is capped; a benchmark
that saturates it only raises the false positive rate.

A *common phrase* (``is_stock``), such as "which of the following statements is true of the", appears in many items and
is too short to be a leak. It is joined only for document-item pairs that already match on another window. This avoids
a many-to-many join explosion while still counting the phrase towards every leak.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseer.llm.arrays import lengths_to_offsets, window_hashes
from gridseer.llm.documents import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    map_slices,
    unique_column_name,
)
from gridseer.llm.question_templates import (
    NAME,
    WORD,
    Tokens,
    tokenise_literal_and_template,
)
from gridseer.llm.staging import checkpoint_and_release, checkpoint_result
from gridseer.operators.joins import join_lookup
from gridseer.session import ensure_min_parallelism

_TOKEN_TYPE = "struct<first: long, after: long, kind: tinyint, value: long>"
_WINDOW_SCHEMA = f"window long, n_words long, is_literal boolean, position long, tokens array<{_TOKEN_TYPE}>"

_FILTER_BITS_PER_WINDOW = 64
_MAX_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for leak detection.

    An occurrence is a leak if it matches at least ``min_coverage`` of the item's words or ``passage_words`` words, and
    at least ``min_consistency`` of its slots are consistent. Items shorter than a window must match in full. Items with
    fewer than ``min_item_words`` words are too generic and are ignored, as are template windows with fewer non-slot
    words than that. A contiguous literal match that meets the length threshold is a leak regardless of slot consistency.
    """

    window_tokens: int = 8
    min_item_words: int = 4
    min_coverage: float = 0.6
    passage_words: int = 13
    min_consistency: float = 0.8

    def is_long_enough(self, n_matched: Column, n_words: Column) -> Column:
        """Return whether matching ``n_matched`` of an item's ``n_words`` words meets the length threshold for a leak."""
        return (n_matched / n_words >= self.min_coverage) | (
            n_matched >= self.passage_words
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``leaks`` sorted by item id for each row of ``docs``.

    Each leak has the ``item_id``, the index of its first word in the document, the item ``coverage``, the slot
    ``consistency`` and the number of ``changed`` slots. Null and empty texts never match. Ids may be null or
    duplicated in either input; duplicate rows get the same result, and duplicate items count once.
    """
    leak = F.struct("item_id", "start_word", "coverage", "consistency", "changed")
    leaks_by_doc = (
        _compute_leaks(docs, benchmark, rules)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    )
    joined = select_keyed_texts(docs).select("doc").join(leaks_by_doc, "doc", "left")
    return joined.selectExpr(
        "doc.doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns."""
    join_key = unique_column_name(docs, "doc")
    contaminated_keys = _compute_leaks(docs, benchmark, rules).select(
        F.col("doc").alias(join_key)
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    def build_leaks() -> DataFrame:
        items = select_keyed_texts(
            benchmark.selectExpr("item_id AS doc_id", "text")
        ).distinct()
        windows = checkpoint_and_release(
            map_slices(
                items,
                "text",
                partial(_item_windows, rules),
                f"doc {KEY_TYPE}, {_WINDOW_SCHEMA}",
            )
        )
        flagged_windows = checkpoint_and_release(_flag_common_phrases(windows, rules))
        n_windows, widths = flagged_windows.agg(
            F.count("*"), F.collect_set(F.size("tokens"))
        ).first()
        probe = partial(
            _document_windows,
            _build_bloom_filter(flagged_windows, n_windows),
            sorted({*widths, rules.window_tokens}),
        )
        doc_windows = map_slices(
            ensure_min_parallelism(select_keyed_texts(docs)),
            "text",
            probe,
            f"doc {KEY_TYPE}, {_WINDOW_SCHEMA}",
        )
        item_windows = flagged_windows.withColumnsRenamed(
            {"doc": "item", "position": "item_position", "tokens": "item_tokens"}
        )
        hits = _occurrences(
            _match_windows(doc_windows.drop("n_words", "is_literal"), item_windows),
            rules,
        )
        return _filter_leaks(_align_tokens(_with_literal_runs(hits)), rules)

    return checkpoint_result(docs.sparkSession, build_leaks)


def _flag_common_phrases(windows: DataFrame, rules: DecontaminationConfig) -> DataFrame:
    """Flag each item's most frequent repeated windows as ``is_stock`` while their combined span is too short for a leak."""
    counts = windows.groupBy("window").agg(F.count("*").alias("n_uses"))
    start = F.col("tokens")[0]["first"]
    end = F.element_at("tokens", -1)["after"]
    by_frequency = Window.partitionBy("doc").orderBy(F.desc("n_uses"), start)
    span = F.max(end).over(by_frequency) - F.min(start).over(by_frequency)
    is_common = (F.col("n_uses") > 1) & ~rules.is_long_enough(span, F.col("n_words"))
    return (
        join_lookup(windows, counts, ["window"], "inner")
        .withColumn("is_stock", is_common)
        .drop("n_uses")
    )


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join windows by hash, keeping only document-item pairs that share more than common phrases."""
    common_windows = item_windows.filter("is_stock")
    if common_windows.isEmpty():
        return doc_windows.join(item_windows, "window")
    doc_windows = checkpoint_and_release(doc_windows)
    seed_hits = doc_windows.join(item_windows.filter("NOT is_stock"), "window")
    candidates = seed_hits.select("doc", "item").distinct()
    return seed_hits.unionByName(
        candidates.join(common_windows, "item").join(doc_windows, ["doc", "window"])
    )


def _occurrences(hits: DataFrame, rules: DecontaminationConfig) -> DataFrame:
    """Group the hits of each document-item pair into numbered occurrences."""
    hits = hits.withColumn(
        "shift", F.col("tokens")[0]["first"] - F.col("item_tokens")[0]["first"]
    )
    by_shift = Window.partitionBy("doc", "item").orderBy("shift")
    is_new_occurrence = F.col("shift") - F.lag("shift").over(by_shift) >= F.least(
        "n_words", F.lit(rules.window_tokens)
    )
    return hits.withColumn("is_apart", is_new_occurrence).withColumn(
        "occurrence", F.count_if("is_apart").over(by_shift)
    )


def _with_literal_runs(hits: DataFrame) -> DataFrame:
    """Add ``n_literal``, the word count of the contiguous literal match containing each hit, or 0 for template hits."""
    diagonal_keys = ("doc", "item", "is_literal", "shift")
    by_position = Window.partitionBy(*diagonal_keys).orderBy("position")
    hits = hits.withColumn("run", F.col("position") - F.dense_rank().over(by_position))
    by_run = Window.partitionBy(*diagonal_keys, "run")
    run_length = (
        F.max("position").over(by_run)
        - F.min("position").over(by_run)
        + F.size("tokens")
    )
    return hits.withColumn(
        "n_literal", F.when(F.col("is_literal"), run_length).otherwise(0)
    )


def _align_tokens(hits: DataFrame) -> DataFrame:
    """Align item and document tokens one-to-one for each occurrence and tokenisation mode.

    Shifts are ranked by hit count, then by number of unchanged values, then by distance from the best shift.
    Shifts are measured in tokens here, so a longer name or number does not offset the tokens after it.
    """
    group_keys = ("doc", "item", "occurrence", "is_literal")
    hits = hits.withColumn("shift", F.col("position") - F.col("item_position"))
    is_unchanged = F.zip_with(
        "item_tokens.value",
        "tokens.value",
        lambda item_value, doc_value: item_value == doc_value,
    )
    by_shift = Window.partitionBy(*group_keys, "shift")
    hits = hits.withColumns(
        {
            "support": F.count("*").over(by_shift),
            "n_kept": F.sum(F.size(F.array_remove(is_unchanged, False))).over(by_shift),
        }
    )
    support_order = (F.desc("support"), F.desc("n_kept"))
    by_group = Window.partitionBy(*group_keys).orderBy(*support_order, "shift")
    by_group = by_group.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hits = hits.withColumns(
        {
            "drift": F.abs(F.col("shift") - F.first("shift").over(by_group)),
            "n_literal": F.max("n_literal").over(by_group),
        }
    )
    tokens = F.inline(
        F.arrays_zip(
            F.col("item_tokens").alias("asked"), F.col("tokens").alias("found")
        )
    )
    pairs = hits.select(
        *group_keys,
        "n_words",
        "n_literal",
        "support",
        "n_kept",
        "drift",
        "shift",
        tokens,
    )
    for position_col in ("asked.first", "found.first"):
        by_token = Window.partitionBy(*group_keys, position_col).orderBy(
            *support_order, "drift", "shift"
        )
        pairs = pairs.withColumn("choice", F.row_number().over(by_token)).filter(
            "choice = 1"
        )
    return pairs.select(
        "doc", "item", "occurrence", "n_words", "n_literal", "asked", "found"
    )


def _filter_leaks(pairs: DataFrame, rules: DecontaminationConfig) -> DataFrame:
    occurrence_keys = ("doc", "item", "occurrence", "n_words")

    def maps_consistently(source_col: str, target_col: str):
        """Return whether a slot has the same target value as the first slot with its source value."""
        by_source = Window.partitionBy(
            *occurrence_keys, "asked.kind", source_col
        ).orderBy("asked.first", "found.first")
        return F.col(target_col) == F.first(target_col).over(by_source)

    forward_ok = maps_consistently("asked.value", "found.value")
    reverse_ok = maps_consistently("found.value", "asked.value")
    pairs = pairs.withColumn(
        "agrees", forward_ok & (reverse_ok | (F.col("asked.kind") != NAME))
    )
    is_slot = F.col("asked.kind") != WORD
    matched_positions = F.array_distinct(
        F.flatten(F.collect_list(F.sequence("asked.first", F.col("asked.after") - 1)))
    )
    scored = pairs.groupBy(*occurrence_keys).agg(
        F.min("found.first").alias("start_word"),
        F.size(matched_positions).alias("n_matched"),
        F.max("n_literal").alias("n_literal"),
        F.coalesce(
            F.avg(F.when(is_slot, F.col("agrees").cast("int"))), F.lit(1.0)
        ).alias("consistency"),
        F.count_if(F.col("asked.value") != F.col("found.value")).alias("changed"),
    )
    scored = scored.withColumns(
        {
            "item_id": F.col("item.doc_id"),
            "coverage": F.col("n_matched") / F.col("n_words"),
        }
    )
    is_long_match = rules.is_long_enough(F.col("n_matched"), F.col("n_words"))
    is_literal_leak = rules.is_long_enough(F.col("n_literal"), F.col("n_words"))
    return scored.filter(
        is_literal_leak
        | (is_long_match & (F.col("consistency") >= rules.min_consistency))
    )


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each window sets two bits in one 64-bit word.

    The low bits of the hash select the word, and the top twelve select the two bit positions.
    """
    words = np.zeros(
        min(
            1 << (n_windows * _FILTER_BITS_PER_WINDOW // 16).bit_length(),
            _MAX_FILTER_WORDS,
        ),
        np.int64,
    )
    bitmask = F.expr(
        "shiftleft(1L, int(window >>> 58)) | shiftleft(1L, int(window >>> 52) & 63)"
    )
    by_word = item_windows.groupBy(
        F.col("window").bitwiseAND(len(words) - 1).alias("word")
    )
    word_masks = by_word.agg(F.bit_or(bitmask).alias("bits")).toArrow()
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return words.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bloom_filter[(hashes & np.uint64(len(bloom_filter) - 1)).view(np.int64)]
    return ((words >> (hashes >> 58)) & (words >> (hashes >> 52 & 63)) & 1).astype(bool)


def _item_windows(
    rules: DecontaminationConfig, items: pa.RecordBatch
) -> pa.RecordBatch:
    batches = []
    for tokens, width, hashes in _hashed_windows(
        items, range(rules.min_item_words, rules.window_tokens + 1)
    ):
        n_tokens = np.diff(tokens.offsets)
        plain_word_cumsum = lengths_to_offsets(tokens.kinds == WORD)
        matches_width = np.repeat(
            np.minimum(n_tokens, rules.window_tokens) == width, n_tokens
        )[: len(hashes)]
        has_min_words = (
            plain_word_cumsum[width:] - plain_word_cumsum[:-width]
            >= rules.min_item_words
        )
        batches.append(
            _build_window_batch(
                items,
                tokens,
                width,
                hashes,
                np.flatnonzero(matches_width & has_min_words),
            )
        )
    return pa.concat_batches(batches)


def _document_windows(
    bloom_filter: np.ndarray, widths: list[int], docs: pa.RecordBatch
) -> pa.RecordBatch:
    return pa.concat_batches(
        _build_window_batch(
            docs,
            tokens,
            width,
            hashes,
            np.flatnonzero(_might_contain(bloom_filter, hashes)),
        )
        for tokens, width, hashes in _hashed_windows(docs, widths)
    )


def _hashed_windows(
    texts: pa.RecordBatch, widths: range | list[int]
) -> Iterator[tuple[Tokens, int, np.ndarray]]:
    """Yield window hashes for each tokenisation mode and width.

    Hashes are salted by mode so windows never match across modes: a slot is compared only if both sides parse it as one.
    """
    for mode, tokens in enumerate(tokenise_literal_and_template(texts["text"])):
        for width in widths:
            yield tokens, width, window_hashes(tokens.symbols, width) + np.uint64(mode)


def _build_window_batch(
    texts: pa.RecordBatch,
    tokens: Tokens,
    width: int,
    hashes: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    """Build a record batch of the windows at ``starts``, dropping any that cross a text boundary."""
    rows = np.searchsorted(tokens.offsets, starts, "right") - 1
    in_bounds = starts + width <= tokens.offsets[rows + 1]
    rows, starts = rows[in_bounds], starts[in_bounds]
    text_word_offsets = tokens.word_offsets[tokens.offsets]
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    base_offsets = np.repeat(text_word_offsets[rows], width)
    fields = {
        "first": tokens.word_offsets[token_indices] - base_offsets,
        "after": tokens.word_offsets[token_indices + 1] - base_offsets,
        "kind": tokens.kinds[token_indices].view(np.int8),
        "value": tokens.values[token_indices].view(np.int64),
    }
    token_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.record_batch(
        {
            "doc": texts["doc"].take(rows),
            "window": hashes[starts].view(np.int64),
            "n_words": np.diff(text_word_offsets)[rows],
            "is_literal": np.full(len(starts), tokens.is_literal),
            "position": starts - tokens.offsets[rows],
            "tokens": pa.ListArray.from_arrays(
                width * np.arange(len(starts) + 1, dtype=np.int32), token_structs
            ),
        }
    )
