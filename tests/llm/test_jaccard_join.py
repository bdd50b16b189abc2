import random

import pytest

from gridseer.llm import queries, queries_sql
from gridseer.llm.components import connected_components
from gridseer.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_documents,
)
from gridseer.session import create_local_dataframe
from tests.llm.corpus import (
    to_multiset,
    run_corpus_sql,
    make_documents_df,
    brute_force_jaccard_links,
    random_text,
    replace_random_words,
    with_conflicting_columns,
)

LONG_TEXT = random_text("long", 80_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, " one\x0b"),
    (6, "one two"),
    (7, "É é"),
    (8, "é é"),
    (9, "one two"),
    (10, LONG_TEXT),
    (11, replace_random_words(LONG_TEXT, 0, 30)),
    (12, random_text(12, 40)),
    (12, random_text(12, 40)),
    (12, random_text(13, 40)),
    (None, random_text(13, 40)),
    (None, random_text(14, 40)),
]


def families():
    rng, texts = random.Random(1), []
    for cluster_id in range(12):
        variants = [random_text(cluster_id, rng.randint(30, 200))]
        for variant_id in range(60 if cluster_id == 0 else rng.randint(0, 6)):
            variants.append(
                replace_random_words(
                    rng.choice(variants),
                    f"{cluster_id} {variant_id}",
                    rng.randint(0, 2),
                )
            )
        texts += variants
    texts += [
        f"{random_text('shared', 60)} {random_text(f'tail {n}', n)}" for n in range(25)
    ]
    texts += [
        random_text("form", 100) + f" field{n}" * (n % 3) + f" {n} {-n}" * (n % 2)
        for n in range(30)
    ]
    texts += [
        " ".join(
            [
                random_text("form", 100),
                *(f"own{n}.{word_index}" for word_index in range(8)),
            ]
        )
        for n in range(4)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(3, 0.9),
        JaccardJoinConfig(5, 0.8, tile_classes=4, block_tokens=500),
        JaccardJoinConfig(1, 0.5, n_orders=1),
    ],
)
def test_links_match_brute_force(spark, join):
    rows = families() + [
        (doc_id and doc_id + 1000, text) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = brute_force_jaccard_links(
        rows, join.shingle_words, round(100 * join.threshold)
    )
    assert to_multiset(
        cluster_documents(
            with_conflicting_columns(make_documents_df(spark, rows)), join
        )
    ) == to_multiset(expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(12)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:11])), (3, " ".join(words[:10]))]
    assert to_multiset(
        cluster_documents(make_documents_df(spark, rows), JaccardJoinConfig(3, 0.9))
    ) == to_multiset([(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)])


def test_templated_pages_are_not_compared_pairwise(spark):
    pages_df = spark.range(50_000).selectExpr(
        "id AS doc_id", f"concat('{random_text(0, 40)} ', id) AS text"
    )
    assert cluster_documents(pages_df).select(
        "component_id", "n_links"
    ).distinct().collect() == [(0, 49_999)]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(n,) for n in (1, 2, 3, 4, 6, 7, 8, 9, 10, 12, 12, None)]
    )


def test_handles_empty_input(spark):
    assert cluster_documents(make_documents_df(spark, [])).collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoinConfig(threshold=0)


def test_connected_components_converges_on_path_and_star_graphs(spark):
    path_edges = [(n, n + 1) for n in range(40)]
    star_edges = [(100, n) for n in range(101, 160)]
    edges_df = create_local_dataframe(
        spark, [*path_edges, *star_edges, (200, 201)], "node long, neighbour long"
    )
    labels = dict(connected_components(edges_df).collect())
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == {
        frozenset(range(41)),
        frozenset(range(100, 160)),
        frozenset({200, 201}),
    }


def test_small_graph_is_not_shuffled_into_single_group(spark, capsys):
    components_df = connected_components(
        create_local_dataframe(
            spark, [(1, 2), (2, 3), (7, 7)], "node long, neighbour long"
        )
    )
    components_df.explain()
    assert "FlatMapGroups" not in capsys.readouterr().out
    labels = dict(components_df.collect())
    assert labels[1] == labels[2] == labels[3] != labels[7] == 7


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(sample_folder, queries_sql.SIMILAR_DOCUMENTS_SQL)
    assert to_multiset(queries.similar_documents(spark, sample_folder)) == expected
