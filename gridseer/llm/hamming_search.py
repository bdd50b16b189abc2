"""Exact nearest neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into m 16-bit segments, each with its own hash table. Once segments 0 to s have been searched to
radius r and the rest to r - 1, any unseen code differs from the query in more than m * r + s bits. The search radius
grows one segment at a time until that bound reaches the kth smallest verified distance.

Rows are hash-partitioned into shards by id, so frequent codes do not cause skew. Every block of queries searches
every shard, and Spark merges the per-shard top k results.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gridseer.llm.arrays import is_run_start, flatten_bytes, lengths_to_offsets, ranges
from gridseer.llm.staging import checkpoint_and_release
from gridseer.session import repartition_for_fanout

_SEGMENT_BITS = 16
_HIT_SCHEMA = "query_id long, neighbour_id long, distance int"


@dataclass(frozen=True)
class HammingSearchConfig:
    """Number of neighbours to return, and target row and query counts per task. Task sizes do not affect results."""

    k: int = 10
    shard_rows: int = 250_000
    block_queries: int = 2_000


def binary_quantise(vector: Column) -> Column:
    """Quantise a vector to one bit per element, set if positive. Null and NaN elements give 0; a null vector gives null."""
    bits = F.transform(
        vector, lambda value: F.when((value > 0) & ~F.isnan(value), "1").otherwise("0")
    )
    octets = F.regexp_extract_all(F.array_join(bits, ""), F.lit(".{1,8}"), 0)
    hex_bytes = F.transform(
        octets, lambda octet: F.lpad(F.conv(F.rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return F.unhex(F.array_join(hex_bytes, ""))


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    config: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Return each query's k nearest rows as ``query_id``, 1-based ``rank``, ``neighbour_id`` and Hamming ``distance``.

    Both inputs have an integer ``id`` and a binary ``code``. Ties are broken by ascending id, and rows with the query's
    own id are excluded. Only codes of equal length are compared. Rows and queries with a null id or a null or empty
    code are dropped, and the rest are deduplicated. Queries with the same id share one result list, and an id with
    multiple codes may appear in it once per code. A query with fewer than k candidates returns all of them.
    """
    corpus = _prepare_codes(corpus)
    queries = _prepare_codes(queries)
    n_shards = corpus.count() // config.shard_rows + 1
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(queries.count() // config.block_queries + 1, n_cores // n_shards)

    def group_by_tile(
        codes: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        tiled = codes.withColumns(
            {
                "n_bytes": F.length("code"),
                partition_col: F.pmod(F.hash("id"), F.lit(n_partitions)),
            }
        )
        tiled = tiled.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return repartition_for_fanout(tiled, "n_bytes", "shard", "block").groupBy(
            "n_bytes", "shard", "block"
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, config.k)

    shards = group_by_tile(corpus, "shard", n_shards, "block", n_blocks)
    blocks = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    hits = shards.cogroup(blocks).applyInArrow(search_tile, _HIT_SCHEMA)
    return hits.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    ).filter(F.col("rank") <= config.k)


class MultiIndex:
    """Index with one hash table per segment, built from a matrix with one row of 16-bit segments per code."""

    def __init__(self, codes: np.ndarray) -> None:
        patterns = np.arange(1 << _SEGMENT_BITS)
        self._codes = codes
        self._flips = [
            patterns[np.bitwise_count(patterns) == radius]
            for radius in range(_SEGMENT_BITS + 1)
        ]
        self._sizes = [
            np.bincount(segment, minlength=len(patterns)) for segment in codes.T
        ]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]
        self._rows = [np.argsort(segment, kind="stable") for segment in codes.T]

    def nearest(
        self, query: np.ndarray, k: int, excluded: slice = slice(0)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the k nearest rows outside ``excluded``, breaking ties by row index."""
        seen = np.zeros(len(self._codes), bool)
        seen[excluded] = True
        top_k = np.zeros(0, np.int64)
        for search_radius, (flip_masks, segment) in enumerate(
            product(self._flips, range(len(query)))
        ):
            buckets = flip_masks ^ query[segment]
            rows = self._rows[segment][
                ranges(self._starts[segment][buckets], self._sizes[segment][buckets])
            ]
            rows = rows[~seen[rows]]
            seen[rows] = True
            distances = np.bitwise_count(self._codes[rows] ^ query).sum(
                axis=1, dtype=np.int64
            )
            top_k = np.sort(np.concatenate([top_k, distances << 32 | rows]))[:k]
            if len(top_k) == k and top_k[-1] >> 32 <= search_radius:
                break
        return top_k & 0xFFFFFFFF, top_k >> 32


def _prepare_codes(codes: DataFrame) -> DataFrame:
    return checkpoint_and_release(
        codes.selectExpr("bigint(id)", "code")
        .filter("id IS NOT NULL AND length(code) > 0")
        .distinct()
    )


def _segments(codes: pa.ChunkedArray) -> np.ndarray:
    code_bytes = flatten_bytes(codes)[0].reshape(len(codes), -1)
    return np.ascontiguousarray(
        np.pad(code_bytes, ((0, 0), (0, code_bytes.shape[1] % 2)))
    ).view(np.uint16)


def _search_tile(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if len(shard) and len(block):
        shard = _prune_candidates(shard, k).sort_by("id")
        ids = shard["id"].to_numpy()
        index = MultiIndex(_segments(shard["code"]))
        for query_id, query in zip(
            block["id"].to_numpy(), _segments(block["code"]), strict=True
        ):
            self_matches = slice(
                np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right")
            )
            rows, distances = index.nearest(query, k, self_matches)
            hits.append(np.stack([np.full(len(rows), query_id), ids[rows], distances]))
    query_ids, neighbour_ids, distances = np.concatenate(hits, axis=1)
    return pa.table(
        {
            "query_id": query_ids,
            "neighbour_id": neighbour_ids,
            "distance": distances.astype(np.int32),
        }
    )


def _prune_candidates(shard: pa.Table, k: int) -> pa.Table:
    """Keep the k + 1 smallest ids per code. Rows with the same code always tie, so the rest cannot reach the top k."""
    shard = shard.sort_by([("code", "ascending"), ("id", "ascending")])
    run_starts = np.flatnonzero(
        np.any(
            [is_run_start(segment) for segment in _segments(shard["code"]).T], axis=0
        )
    )
    return shard.filter(ranges(0, np.diff(run_starts, append=len(shard))) <= k)
