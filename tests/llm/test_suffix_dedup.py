import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridseer.llm import queries, suffix_dedup
from gridseer.llm.suffix_arrays import longest_previous_factors, suffix_array
from gridseer.llm.suffix_dedup import SuffixDedupConfig, find_repeats, remove_repeats
from gridseer.llm.tables import read_corpus_table
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    random_text,
    brute_force_repeated_spans,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import configured

PASSAGE = random_text("passage", 70)
SMALL_BLOCK_OPTIONS = {
    "block_suffixes": 2000,
    "crowded_segments": 4,
    "piece_bytes": 700,
    "block_tokens": 300,
}


def make_corpus_rows():
    texts = [
        None,
        "",
        "short",
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "xy" * 900,
        "\0" * 300,
        "日本語のé" * 40,
    ]
    texts += [
        f"{random_text(n, n % 30)} {PASSAGE} {random_text(-n, n % 17)}"
        for n in range(40)
    ]
    texts += [PASSAGE[:199], PASSAGE[:200], PASSAGE[:120], PASSAGE[120:]]
    texts += [
        random_text("twice", 60) * 2,
        random_text("long", 60_000),
        replace_random_words(random_text("long", 3000), 1, 40),
    ]
    texts += [random_text("copy", 90)] * 6
    random.Random(2).shuffle(texts)
    return [(i - 10, text) for i, text in enumerate(texts)]


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=30))
def test_longest_previous_factors_match_brute_force(text):
    data = np.frombuffer(text.encode() + bytes(range(len(text))), np.uint8)
    order, lcp = suffix_array(data, np.arange(len(text)), len(text))
    factors, sources = longest_previous_factors(order, lcp, at_least=1)
    for start, factor, source in zip(order, factors, sources, strict=True):
        assert factor == max(
            [len(os.path.commonprefix([text[start:], text[i:]])) for i in range(start)],
            default=0,
        )
        assert not factor or (
            order[source] < start
            and text[order[source] :].startswith(text[start : start + factor])
        )


@pytest.mark.parametrize(
    "dedup",
    [
        SuffixDedupConfig(200, keep_first=True),
        SuffixDedupConfig(200, keep_first=True, **SMALL_BLOCK_OPTIONS),
        SuffixDedupConfig(200, keep_first=False, **SMALL_BLOCK_OPTIONS),
        SuffixDedupConfig(13, keep_first=False),
    ],
)
def test_repeated_spans_match_brute_force(spark, dedup):
    rows = make_corpus_rows()
    results = find_repeats(
        with_conflicting_columns(make_documents_df(spark, rows)), dedup
    ).collect()
    assert len(results) == len(rows)
    actual = {
        row.doc_id: (row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in results
    }
    assert actual == brute_force_repeated_spans(rows, dedup.min_bytes, dedup.keep_first)


def test_removes_later_occurrences_at_character_boundaries(spark):
    # In UTF-8, é shares its first byte with è and its last byte with ©, so the match starts and ends mid-character.
    first_text = f"é{PASSAGE}é"
    unrelated_text = random_text("own", 80)
    rows = [
        (None, first_text),
        (2, f"x©{PASSAGE}èy"),
        (3, PASSAGE),
        (4, None),
        (5, ""),
        (6, unrelated_text),
        (6, unrelated_text),
        (6, "z"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[0], (2, "xèy"), *rows[3:]]
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_duplicate_segments_do_not_cause_partition_skew(spark, keep_first):
    doc_expr = "struct(id AS doc_id, 0L AS text_hash) AS doc"
    segments_df = spark.range(4000).selectExpr(
        doc_expr, "0L AS start", "binary(repeat('x', 250)) AS bytes", "1L AS key"
    )
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, large_data_conf):
        _, removed_df = suffix_dedup._deduplicate_segments(
            segments_df, SuffixDedupConfig(keep_first=keep_first), reach=1
        )
        partition_sizes = [
            size
            for _, size in removed_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4000 - keep_first
    assert max(partition_sizes) < 1000


def test_empty_table_has_no_repeats(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []


def test_repeated_passages_query_also_removes_first_occurrences(spark, tiny_folder):
    rows = (
        read_corpus_table(spark, tiny_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in brute_force_repeated_spans(
            rows, 200, keep_first=False
        ).items()
    ]
    assert to_multiset(queries.repeated_passages(spark, tiny_folder)) == to_multiset(
        expected
    )
