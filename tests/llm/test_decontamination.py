"""Tests for benchmark decontamination. All benchmark items defined here are synthetic."""

import pytest

from gridseer.llm import decontamination, queries
from gridseer.llm.decontamination import drop_contaminated, find_leaks
from gridseer.llm.tables import SCHEMAS, read_corpus_table
from gridseer.session import create_local_dataframe
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and {3} walks {4} {5} to the river. "
    "If {6} then rests while {7} goes on, how many {8} is {9} ahead of {10} at the end?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", 5, "miles", "Alice", "Bob", "miles", "Bob", "Alice"
)
PASSAGE = random_text("item", 60)
SHORT = "name the largest ocean basin"
SUM = "what is 12 + 15 * 3 - 4 / 2"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (2, PASSAGE),
    (2, PASSAGE),
    (None, SHORT),
    (4, SUM),
    (5, None),
    (6, ""),
    (7, "the end"),
]

LIST_QUESTION_TEMPLATE = "{} has {} apples, {} has {} apples, {} has {} apples. How many apples do they have in all?"
LIST_QUESTION = LIST_QUESTION_TEMPLATE.format("Tom", 3, "Ann", 5, "Bob", 7)
STORY_TEMPLATE = "{} met {} at the gate, and {} told {} that the old road was shut for the winter and would not open before {}."
BENCHMARK_ITEMS += [
    (8, LIST_QUESTION),
    (9, STORY_TEMPLATE.format("Ida", "Max", "Ida", "Max", "spring")),
]

CASES = {
    "verbatim": BENCHMARK_QUESTION,
    "shouted": BENCHMARK_QUESTION.upper().replace(" ", " ,\n"),
    "new parameters": QUESTION_TEMPLATE.format(
        "Mary Ann",
        "1,250.5",
        "km",
        "Émile",
        "two",
        "km",
        "Mary Ann",
        "Émile",
        "km",
        "Émile",
        "Mary Ann",
    ),
    "same frame": QUESTION_TEMPLATE.format(
        "Carl", 1, "km", "Dana", 2, "hours", "Eve", "Fred", "grams", "Gus", "Hal"
    ),
    "one name for two": QUESTION_TEMPLATE.format(
        "Carl", 1, "km", "Carl", 2, "km", "Carl", "Carl", "km", "Carl", "Carl"
    ),
    "passage": " ".join(PASSAGE.split()[20:35]),
    "few words": " ".join(PASSAGE.split()[20:30]),
    "added word": " ".join([*PASSAGE.split()[:30], "indeed", *PASSAGE.split()[30:]]),
    "twice": f"{SHORT} {SHORT}",
    "sum": SUM,
    "other sum": "what is 1 + 2 * 3 - 5 / 7",
    "clean": "the end",
    "list": LIST_QUESTION,
    "list twice": f"{LIST_QUESTION} {LIST_QUESTION}",
    "new list": LIST_QUESTION_TEMPLATE.format(
        "Mary Ann", "1,250", "Tom", 9, "Jean Luc Roy", 4
    ),
    "list with one name": LIST_QUESTION_TEMPLATE.format(
        "Carl", 1, "Carl", 2, "Carl", 4
    ),
    "end of list": LIST_QUESTION.removeprefix("Tom has 3 apples, "),
    "start of list": "Tom has 3 apples, Ann has 5 apples",
    "long quote": STORY_TEMPLATE.format("Carl", "Dana", "Eve", "Fred", "spring"),
    "short quote": STORY_TEMPLATE.format(
        "Carl", "Dana", "Eve", "Fred", "spring"
    ).replace("would", "will"),
}


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["benchmark"])
    )


@pytest.fixture(scope="module")
def leaks(spark):
    rows = [
        (n, f"{random_text(n, 10)}. {text} {random_text(-n, 10)}")
        for n, text in enumerate(CASES.values())
    ]
    results = sorted(
        find_leaks(make_documents_df(spark, rows), make_benchmark_df(spark)).collect()
    )
    assert all(row.contaminated == bool(row.leaks) for row in results)
    return {
        case: [tuple(leak) for leak in row.leaks]
        for case, row in zip(CASES, results, strict=True)
    }


def test_detects_copies_regardless_of_case_and_punctuation(leaks):
    assert leaks["verbatim"] == leaks["shouted"] == [(1, 10, 1, 1, 0)]


def test_detects_question_with_substituted_numbers_names_and_units(leaks):
    assert leaks["new parameters"] == [(1, 10, 1, 1, 11)]


def test_ignores_same_template_with_inconsistent_slots(leaks):
    assert leaks["same frame"] == leaks["one name for two"] == []


def test_partial_match_requires_minimum_passage_length(leaks):
    assert leaks["passage"] == [(2, 10, 0.25, 1, 0)]
    assert leaks["added word"] == [(2, 10, 1, 1, 0)]
    assert leaks["few words"] == leaks["clean"] == []


def test_short_and_mostly_numeric_items_require_exact_match(leaks):
    assert leaks["twice"] == [(None, 10, 1, 1, 0), (None, 15, 1, 1, 0)]
    assert leaks["sum"] == [(4, 10, 1, 1, 0)] and leaks["other sum"] == []


def test_item_with_repeated_pattern_is_scored_on_single_alignment(leaks):
    assert leaks["list"] == [(8, 10, 1, 1, 0)]
    assert leaks["list twice"] == [(8, 10, 1, 1, 0), (8, 30, 1, 1, 0)]
    assert leaks["new list"] == [(8, 10, 1, 1, 6)]
    assert leaks["list with one name"] == []


def test_document_word_aligns_to_only_one_word_of_repeated_pattern(leaks):
    assert leaks["end of list"] == [(8, 10, 0.8, 1, 0)]
    assert leaks["start of list"] == []


def test_detects_long_literal_match_despite_inconsistent_slots(leaks):
    assert leaks["long quote"] == [(9, 10, 1, 0.5, 4)]
    assert leaks["short quote"] == []


def test_common_phrase_counts_towards_leak_without_join_explosion(spark, monkeypatch):
    common_phrase = "which of the following statements is most likely true of the"
    items = [(n, f"{common_phrase} {random_text(f'item {n}', 29)}") for n in range(200)]
    rows = [(n, f"{random_text(n, 10)} {common_phrase} weather") for n in range(300)]
    # This document reaches 13 matched words only if its first window, which all items share, is counted.
    words = items[7][1].split()
    rows.append((300, " ".join([*words[:8], "indeed", *words[5:13]])))
    candidate_pairs = set()
    original_occurrences = decontamination._occurrences

    def spy_occurrences(hits, rules):
        candidate_pairs.update(
            (hit.doc.doc_id, hit.item.doc_id)
            for hit in hits.select("doc", "item").collect()
        )
        return original_occurrences(hits, rules)

    monkeypatch.setattr(decontamination, "_occurrences", spy_occurrences)
    result_df = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert result_df.filter("contaminated").select("doc_id", "leaks").collect() == [
        (300, [(7, 0, 13 / 40, 1, 0)])
    ]
    assert candidate_pairs == {(300, 7)}


def test_handles_edge_case_rows(spark):
    split_item_rows = [(8, SHORT[:8]), (9, SHORT[8:])]
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (4, "fine"),
        (4, "fine"),
        *split_item_rows,
    ]
    contaminated_rows = [
        (4, BENCHMARK_QUESTION),
        (None, BENCHMARK_QUESTION),
        (6, BENCHMARK_QUESTION),
        (6, BENCHMARK_QUESTION),
        (7, f"{random_text(7, 100_000)} {PASSAGE}"),
    ]
    result_df = drop_contaminated(
        with_conflicting_columns(
            make_documents_df(spark, clean_rows + contaminated_rows)
        ),
        make_benchmark_df(spark),
    )
    assert to_multiset(result_df) == to_multiset(
        with_conflicting_columns(make_documents_df(spark, clean_rows))
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(make_documents_df(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert find_leaks(
        make_documents_df(spark, [(1, BENCHMARK_QUESTION)]),
        make_benchmark_df(spark, []),
    ).collect() == [(1, False, [])]


def test_query_finds_all_substring_matches_with_few_extras(spark, sample_folder):
    items = [
        " ".join(item.text.split())
        for item in read_corpus_table(spark, sample_folder, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, sample_folder, "documents").collect()
    texts = {doc.doc_id: " ".join(doc.text.split()) for doc in docs}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_folder)
        .filter("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
