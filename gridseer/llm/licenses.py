"""Detect license text in documents, ignoring case, punctuation and line breaks, and tolerating small edits.

Texts and templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003), which keeps the minimum
k-gram hash in each sliding window. A text's fingerprints are looked up in an inverted index of template fingerprints.
Where enough hits agree on a template and offset, the candidate is verified with a banded word alignment.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridseer.llm.alignment import Alignment, banded_alignment
from gridseer.llm.arrays import (
    KeyIndex,
    is_run_start,
    byte_window_hashes,
    lengths_to_offsets,
    ranges,
    sliding_min_or_max,
)
from gridseer.llm.documents import apply_to_texts
from gridseer.llm.license_templates import STANDARD_TEMPLATES, Template
from gridseer.llm.words import SPACE_BYTE, Words, split_alphanumeric
from gridseer.session import ensure_min_parallelism

# Capped because every task holds the index. The limit is several times the total size of the SPDX license texts.
MAX_TEMPLATE_CHARS = 20_000_000

_SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64())]
_MATCH_FIELDS = [
    ("license_id", pa.string()),
    ("kind", pa.string()),
    ("coverage", pa.float64()),
    *_SPAN_FIELDS,
]
_MATCHES_TYPE = pa.list_(
    pa.struct([*_MATCH_FIELDS, ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))])
)


@dataclass(frozen=True)
class LicenseScanConfig:
    """Scan settings. Sharing ``gram_bytes + window - 1`` consecutive letters or digits with a template guarantees a hit.

    A region with at least ``min_hit_share`` of a template's fingerprints is aligned within ``band_words`` of the
    hits. It is reported if at least ``min_coverage`` of the template's words match.
    """

    gram_bytes: int = 8
    window: int = 4
    min_hit_share: float = 0.25
    band_words: int = 16
    min_coverage: float = 0.8


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``license_id``, ``kind``, ``coverage``, ``start``, ``end`` and ``spans``.

    ``coverage`` is the fraction of template words matched, and ``spans`` are the contiguous runs of matched words.
    Character offsets are zero-based and end-exclusive. Overlapping matches are resolved by alignment score, then
    coverage, then template order. An unmatched row, including one with null or empty text, yields one row with only
    its id set. Rows are scanned independently, so ids may be null and duplicate rows produce duplicate matches.
    """
    index = TemplateIndex(templates, config)
    matches = apply_to_texts(
        index.matches, F.col("text"), from_arrow_type(_MATCHES_TYPE).simpleString()
    )
    return ensure_min_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", F.inline_outer(matches)
    )


class TemplateIndex:
    """Template word hashes, with an inverted index from fingerprints to templates and word positions."""

    def __init__(
        self, templates: Sequence[Template], config: LicenseScanConfig
    ) -> None:
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"the templates have more than {MAX_TEMPLATE_CHARS:,} characters; scan in several runs"
            )
        words = split_alphanumeric(
            pa.array([template.text for template in templates], pa.string())
        )
        fingerprints, template_ids, positions = winnow(words, config)
        self._scan = config
        self._names = [template[:2] for template in templates]
        self._words = np.split(words.hashes(), words.offsets[1:-1])
        # Hits a full template length apart belong to separate occurrences of the template.
        self._slack = np.minimum(np.diff(words.offsets) - 1, config.band_words)
        self._n_fingerprints = np.bincount(template_ids, minlength=len(templates))
        if not self._n_fingerprints.all():
            raise ValueError(
                f"a template needs at least {config.gram_bytes + config.window - 1} letters or digits"
            )
        order = np.argsort(fingerprints, kind="stable")
        self._index = KeyIndex(fingerprints[order])
        self._owners = template_ids[order]
        self._places = positions[order]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text, ordered by position."""
        words = split_alphanumeric(texts)
        hashes = np.split(words.hashes(), words.offsets[1:-1])
        matches_by_row = defaultdict(list)
        for row, template_id, low, high in self._candidates(words):
            alignment = banded_alignment(
                self._words[template_id], hashes[row], low, high
            )
            coverage = len(alignment.matched) / len(self._words[template_id])
            if coverage >= self._scan.min_coverage:
                matches_by_row[row].append((alignment, coverage, template_id))
        results = [
            [
                self._describe(words, row, *match)
                for match in _drop_overlapping_matches(matches_by_row[row])
            ]
            for row in range(len(texts))
        ]
        return pa.array(results, _MATCHES_TYPE)

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Cluster hits on nearby diagonals and yield the row, template and band of each that meets ``min_hit_share``."""
        fingerprints, rows, positions = winnow(words, self._scan)
        hits, start = self._index.find(fingerprints)
        n_postings = (
            np.searchsorted(self._index.keys, fingerprints[hits], "right") - start
        )
        hits = np.repeat(hits, n_postings)
        postings = ranges(start, n_postings)
        hit_keys = np.stack(
            [
                positions[hits] - self._places[postings],
                self._owners[postings],
                rows[hits],
            ]
        )
        diagonals, template_ids, rows = hit_keys[:, np.lexsort(hit_keys)]

        slack = self._slack[template_ids]
        cluster_starts = np.flatnonzero(
            is_run_start(rows)
            | is_run_start(template_ids)
            | (np.diff(diagonals, prepend=0) > slack)
        )
        cluster_sizes = np.diff(cluster_starts, append=len(rows))
        has_min_hits = (
            cluster_sizes
            >= self._scan.min_hit_share
            * self._n_fingerprints[template_ids[cluster_starts]]
        )
        for start, size in zip(
            cluster_starts[has_min_hits], cluster_sizes[has_min_hits], strict=True
        ):
            low = diagonals[start] - slack[start]
            high = diagonals[start + size - 1] + slack[start]
            yield rows[start], template_ids[start], low, high

    def _describe(
        self,
        words: Words,
        row: int,
        alignment: Alignment,
        coverage: float,
        template_id: int,
    ) -> tuple:
        matched = np.array(alignment.matched) + words.offsets[row]
        runs = np.split(matched, np.flatnonzero(np.diff(matched) > 1) + 1)
        byte_spans = np.array(
            [(words.starts[run[0]], words.ends[run[-1]]) for run in runs]
        )
        spans = [
            tuple(span) for span in words.character_offsets(row, byte_spans).tolist()
        ]
        return *self._names[template_id], coverage, spans[0][0], spans[-1][1], spans


def winnow(
    words: Words, config: LicenseScanConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return fingerprints of the texts' alphanumeric content, with the text index and starting word index of each."""
    word_starts = lengths_to_offsets(words.ends - words.starts)
    text_starts = word_starts[words.offsets]
    hashes = byte_window_hashes(
        words.folded[words.folded != SPACE_BYTE], config.gram_bytes
    )
    window_minima = sliding_min_or_max(np.minimum, hashes, config.window).copy()
    boundary_windows = (
        text_starts[1:, None] - np.arange(1, config.gram_bytes + config.window - 1)
    ).ravel()
    window_minima[
        boundary_windows[
            (boundary_windows >= 0) & (boundary_windows < len(window_minima))
        ]
    ] = 0
    # A hash is the minimum of some window containing it if it equals the maximum of those windows' minima.
    max_of_minima = sliding_min_or_max(
        np.maximum, np.pad(window_minima, config.window - 1), config.window
    )[: len(hashes)]
    selected = np.flatnonzero(hashes == max_of_minima)
    rows = np.repeat(
        np.arange(len(text_starts) - 1), np.diff(np.searchsorted(selected, text_starts))
    )
    byte_to_word = np.repeat(np.arange(len(words.starts)), np.diff(word_starts))
    return hashes[selected], rows, byte_to_word[selected] - words.offsets[rows]


def _drop_overlapping_matches(
    matches: list[tuple[Alignment, float, int]],
) -> list[tuple[Alignment, float, int]]:
    covered_positions, selected_matches = set(), []
    for match in sorted(
        matches, key=lambda match: (-match[0].score, -match[1], match[2])
    ):
        if covered_positions.isdisjoint(match[0].matched):
            covered_positions.update(match[0].matched)
            selected_matches.append(match)
    return sorted(selected_matches, key=lambda match: match[0].matched[0])
