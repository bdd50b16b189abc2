import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridseer.llm import queries
from gridseer.llm.mixing import (
    MixingConfig,
    mix_documents,
    explode_copies,
    allocate_by_weight,
    word_count,
)
from gridseer.llm.recipes import mix_by_source
from gridseer.llm.tables import read_corpus_table
from gridseer.session import create_local_dataframe
from tests.llm.corpus import to_multiset, make_documents_df, with_conflicting_columns


def make_sized_documents_df(spark, rows):
    docs = create_local_dataframe(
        spark, rows, "doc_id long, source string, lang string, n_words long"
    )
    return with_conflicting_columns(docs).withColumn("size", F.col("n_words"))


def random_rows():
    rng = random.Random(5)
    sources = rng.choices(["a", "b", None], [6, 3, 1], k=1500)
    languages = [rng.choice("xyy" if source else "xxy") for source in sources]
    return [(n, sources[n], languages[n], rng.randint(1, 200)) for n in range(1500)]


def totals(rows, group_column, weight_column):
    sums = Counter()
    for row in rows:
        sums[row[group_column]] += row[weight_column] * row["size"]
    return sums


def test_allocation_redistributes_all_excess_over_cap():
    sizes = {"a": 1000, "b": 10, "c": 130, "d": 0}
    weights = {"a": 1, "b": 2, "c": 1, "d": 3}
    assert allocate_by_weight(sizes, weights, 1140, max_copies=3) == {
        "a": 720,
        "b": 30,
        "c": 390,
        "d": 0,
    }


def test_sampling_rates_meet_marginal_targets_and_factorize_by_column(spark):
    rows = random_rows()
    total = sum(row[3] for row in rows)
    targets = {
        "source": {"a": 0.3 * total, "b": 0.55 * total, None: 0.15 * total},
        "lang": {"x": total / 2, "y": total / 2},
    }
    mixed = mix_documents(make_sized_documents_df(spark, rows), targets).collect()
    for column, expected in targets.items():
        assert totals(mixed, column, "rate") == pytest.approx(expected, rel=1e-6)
        assert totals(mixed, column, "copies") == pytest.approx(expected, abs=100)
    rates = {(row.source, row.lang): row.rate for row in mixed}
    assert rates["a", "x"] / rates["a", "y"] == pytest.approx(
        rates[None, "x"] / rates[None, "y"]
    )
    assert all(abs(row.copies - row.rate) < 1 for row in mixed)


def test_copies_depend_on_seed_but_not_partitioning(spark):
    docs = make_sized_documents_df(spark, random_rows())
    targets = {"source": {"a": 60_000.0, "b": 0.0}}
    baseline = mix_documents(docs, targets).collect()
    assert {row.copies for row in baseline if row.source == "b"} == {0}
    assert {row.copies for row in baseline if row.source is None} == {1}
    assert to_multiset(mix_documents(docs.repartition(7), targets)) == to_multiset(
        baseline
    )
    assert to_multiset(
        mix_documents(docs, targets, MixingConfig(seed=1))
    ) != to_multiset(baseline)


def test_rejects_targets_exceeding_copy_cap(spark):
    with pytest.raises(ValueError, match="cannot be met"):
        mix_documents(
            make_sized_documents_df(spark, [(1, "a", "x", 10)]),
            {"source": {"a": 31.0}},
            MixingConfig(max_iterations=5),
        )


def test_mix_by_source_handles_edge_cases(spark):
    rows = [
        (1, "big", None, 10**9),
        (2, "big", None, 10**9),
        (3, "void", None, 0),
        (4, "void", None, None),
    ]
    rows += [(None, None, None, 5), (6, None, None, 7), (6, None, None, 7)]
    mixed_df = mix_by_source(make_sized_documents_df(spark, rows))
    expected = [(n, 2 * 10**9, 2 * 10**9 + 19 - 57, 1) for n in (1, 2)]
    expected += [(3, 0, 0, 0), (4, 0, 0, 0), *((n, 19, 57, 3) for n in (None, 6, 6))]
    assert to_multiset(
        mixed_df.select("doc_id", "source_size", "target", "copies")
    ) == to_multiset(expected)
    assert to_multiset(explode_copies(mixed_df).select("copy")) == {
        (1,): 5,
        (2,): 3,
        (3,): 3,
    }
    assert mix_by_source(make_sized_documents_df(spark, [])).collect() == []


def test_word_count_splits_on_ascii_whitespace_only(spark):
    docs = make_documents_df(
        spark, enumerate([None, "", " a\x0bb\xa0c\n", "x " * 400_000])
    )
    counts_df = docs.select("doc_id", word_count(F.col("text")))
    assert [n for _, n in sorted(counts_df.collect())] == [0, 0, 2, 400_000]


def test_source_mix_query_meets_targets_within_tolerance(spark, sample_folder):
    mixed = queries.source_mix(spark, sample_folder).collect()
    docs = read_corpus_table(spark, sample_folder, "documents").collect()
    assert {row.doc_id: row["size"] for row in mixed} == {
        doc.doc_id: len(doc.text.encode().split()) for doc in docs
    }
    targets = {row.source: row.target for row in mixed}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in mixed))
    assert totals(mixed, "source", "copies") == pytest.approx(targets, rel=0.03)
    assert all(
        row.taken == row.copies * row["size"] and 0 <= row.copies <= 3 for row in mixed
    )
