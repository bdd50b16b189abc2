import random

import pytest
from pyspark.sql import functions as F

from gridseer.llm import queries, queries_sql
from gridseer.llm.hamming_search import (
    HammingSearchConfig,
    find_nearest_neighbours,
    binary_quantise,
)
from gridseer.session import create_local_dataframe
from tests.llm.corpus import to_multiset, run_corpus_sql, with_conflicting_columns


def make_codes_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "id long, code binary")
    )


def brute_force_knn(rows, query_rows, k):
    rows, query_rows = (
        {(row_id, code) for row_id, code in table if row_id is not None and code}
        for table in (rows, query_rows)
    )
    for query_id, query_code in query_rows:
        distances = sorted(
            ((int.from_bytes(query_code) ^ int.from_bytes(code)).bit_count(), row_id)
            for row_id, code in rows
            if row_id != query_id and len(code) == len(query_code)
        )
        yield from (
            (query_id, rank, row_id, distance)
            for rank, (distance, row_id) in enumerate(distances[:k], 1)
        )


@pytest.mark.parametrize(
    "search",
    [HammingSearchConfig(10), HammingSearchConfig(3, shard_rows=400, block_queries=20)],
)
def test_neighbours_match_brute_force(spark, search):
    rng = random.Random(3)
    frequent_code = rng.randbytes(8)
    codes = [frequent_code if n % 3 == 0 else rng.randbytes(8) for n in range(1500)]
    codes += [rng.randbytes(n_bytes) for n_bytes in (1, 3, 40) for _ in range(100)]
    rows = [
        *enumerate(codes),
        (0, frequent_code),
        (None, frequent_code),
        (2000, None),
        (2025, b""),
    ]
    rows += [(2050, b"\0" * 5), (2051, b"\xff" * 5)]
    query_rows = [row for row in rows if (row[0] or 0) % 25 == 0]
    neighbours_df = find_nearest_neighbours(
        make_codes_df(spark, rows), make_codes_df(spark, query_rows), search
    )
    assert to_multiset(neighbours_df) == to_multiset(
        brute_force_knn(rows, query_rows, search.k)
    )


def test_handles_empty_corpus_or_queries(spark):
    codes_df = make_codes_df(spark, [(1, b"a")])
    empty_df = make_codes_df(spark, [])
    assert (
        find_nearest_neighbours(codes_df, empty_df).collect()
        == find_nearest_neighbours(empty_df, codes_df).collect()
        == []
    )


def test_binary_quantise_packs_sign_bits(spark):
    vectors = [[1.0, -1.0, 0.0, float("nan"), None, 2.0, 1.0, 1.0, 1.0], [], None]
    codes_df = create_local_dataframe(
        spark, zip(vectors), "vector array<double>"
    ).select(binary_quantise(F.col("vector")))
    assert [code for (code,) in codes_df.collect()] == [
        bytes([0b10000111, 0b10000000]),
        b"",
        None,
    ]


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(sample_folder, queries_sql.NEAREST_EMBEDDINGS_SQL)
    assert (
        expected
        and to_multiset(queries.nearest_embeddings(spark, sample_folder)) == expected
    )
