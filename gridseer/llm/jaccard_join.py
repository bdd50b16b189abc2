"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global shingle ordering, two sets that meet the threshold share a shingle in their short *prefixes*.
Each ordering sorts shingles by ascending log corpus frequency and breaks ties with a differently seeded hash.
The first ordering generates candidates; only pairs that pass the prefix filter under every ordering are verified.

Pairs are never materialized as rows. Documents with identical sets form an equivalence *class*. Linked classes that
differ only in shingles unique to them, such as pages built from one template, form a *family* and are compared as one.
Candidates are grouped by the *host* of each shingle in their first prefix: the smallest class id with that shingle in
its first prefix. Large groups are split into tiles, and each tile emits a spanning forest and link counts, one row per
class.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.llm.arrays import (
    is_run_start,
    flatten_bytes,
    list_sums,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    sort_lists,
    window_hashes,
)
from gridseer.llm.components import connected_components, local_connected_components
from gridseer.llm.documents import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    map_slices,
    unique_column_name,
)
from gridseer.llm.frequencies import BLOCK_TOKENS, with_token_frequency_levels
from gridseer.llm.staging import checkpoint_and_release, checkpoint_result
from gridseer.llm.words import split_on_whitespace
from gridseer.operators.joins import join_lookup
from gridseer.session import ensure_min_parallelism, repartition_for_fanout

_BYTES_PER_WORD = 6
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and partitioning settings. Only ``shingle_words`` and ``threshold`` affect results."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    tile_classes: int = 512
    tile_shingles: int = 500_000
    block_tokens: int = BLOCK_TOKENS

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.n_orders) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and shingle_words and n_orders must be positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def cluster_documents(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than ``shingle_words`` yields
    a single shingle of all its words. Shingles are compared by 64-bit hashes. ``component_id`` is the smallest id in
    the connected component, and ``n_links`` counts the other rows whose similarity to this row meets the threshold.

    Null texts and texts without words have an empty set and no links. Rows with null or duplicate ids are processed
    normally, so duplicate rows link to each other; ``component_id`` is null if no member has an id.
    """
    return _compute_clusters(docs, join).select(
        "doc.doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_documents`` component, preserving all columns.

    Rows without words are kept. Rows with the same id and text are deduplicated.
    """
    key = unique_column_name(docs, "doc")
    duplicate_keys = (
        _compute_clusters(docs, join).filter("is_later").select(F.col("doc").alias(key))
    )
    return (
        docs.withColumn(key, document_key())
        .join(duplicate_keys, key, "left_anti")
        .dropDuplicates([key])
        .drop(key)
    )


def _compute_clusters(docs: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    def build() -> DataFrame:
        texts = select_keyed_texts(docs)
        profiles = checkpoint_and_release(_build_shingle_profiles(texts, join))
        classes = checkpoint_and_release(_group_identical_sets(profiles))
        sets = checkpoint_and_release(_sets_with_prefixes(texts, classes, join))
        family_components = _cluster_families(
            checkpoint_and_release(_aggregate_families(sets)), join
        )
        return _assign_document_components(
            profiles,
            classes,
            join_lookup(
                sets.select("class_id", "family"), family_components, ["family"]
            ),
        )

    return checkpoint_result(docs.sparkSession, build)


def _build_shingle_profiles(texts: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Compute each row's set size and digest, plus shingle frequency levels if it shares enough shingles to link."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    profiles = with_token_frequency_levels(
        ensure_min_parallelism(texts),
        "text",
        partial(_profile_batch, join.shingle_words),
        f"doc {KEY_TYPE}, n_shingles long, digest binary",
        n_bytes // _BYTES_PER_WORD,
        join.block_tokens,
    )
    numerator, denominator = join.ratio
    is_candidate = F.expr(
        f"n_shingles > 0 AND {denominator} * n_repeated >= {numerator} * n_shingles"
    )
    return profiles.select(
        "doc",
        "n_shingles",
        "digest",
        F.when(is_candidate, F.col("levels")).alias("levels"),
    )


def _group_identical_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct candidate set, represented by its smallest document key (null ids last)."""
    classes = profiles.filter("levels IS NOT NULL").groupBy("digest", "n_shingles")
    return classes.agg(
        F.min(F.struct(F.isnull("doc.doc_id").alias("has_no_id"), "doc")).alias(
            "first"
        ),
        F.count("*").alias("n_copies"),
        F.first("levels").alias("levels"),
    ).withColumn("class_id", F.monotonically_increasing_id())


def _sets_with_prefixes(
    texts: DataFrame, classes: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    representatives = classes.select(
        "first.doc", "class_id", "n_shingles", "n_copies", "levels"
    )
    return map_slices(
        texts.join(representatives.hint("shuffle_hash"), "doc").dropDuplicates(["doc"]),
        "text",
        partial(_extract_prefixes, join),
        "class_id long, n_shingles long, n_copies long, family binary, shared array<long>, prefixes array<array<long>>",
    )


def _aggregate_families(sets: DataFrame) -> DataFrame:
    """Aggregate each family into one row with its smallest class id and total document count."""
    first_value_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "shared", "prefixes")
    )
    return sets.groupBy("family").agg(
        F.min("class_id").alias("class_id"),
        F.sum("n_copies").alias("n_copies"),
        *first_value_aggs,
    )


def _cluster_families(families: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return each ``family`` with its ``component`` and per-document ``n_links``."""
    tile_results = checkpoint_and_release(_compare_in_tiles(families, join))
    edges = tile_results.filter("class_id != root").selectExpr(
        "class_id AS node", "root AS neighbour"
    )
    components = connected_components(edges).withColumnRenamed("node", "class_id")
    external_link_counts = tile_results.groupBy("class_id").agg(
        F.sum("n_links").alias("n_outside")
    )
    clustered = families.join(components, "class_id", "left").join(
        external_link_counts, "class_id", "left"
    )
    return clustered.selectExpr(
        "family",
        "coalesce(component, class_id) AS component",
        "n_copies - 1 + coalesce(n_outside, 0) AS n_links",
    )


def _compare_in_tiles(sets: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Compare candidates tile by tile, returning ``class_id``, ``root`` and ``n_links`` per linked class and tile."""
    weight = F.greatest(
        F.least("n_shingles", F.lit(join.tile_shingles)),
        F.lit(join.tile_shingles / join.tile_classes),
    )
    postings = sets.select(
        "class_id",
        weight.alias("weight"),
        F.explode(F.col("prefixes")[0]).alias("shingle"),
    )
    hosts = postings.groupBy("shingle").agg(
        F.min("class_id").alias("host"), F.count("*").alias("n_classes")
    )
    class_hosts = checkpoint_and_release(
        join_lookup(postings, hosts.filter("n_classes > 1"), ["shingle"], "inner")
        .groupBy("class_id", "weight")
        .agg(F.collect_set("host").alias("hosts"))
    ).withColumn("host", F.explode("hosts"))
    block_counts = class_hosts.groupBy("host").agg(
        F.ceil(F.sum("weight") / join.tile_shingles).alias("n_blocks")
    )
    block_assignments = join_lookup(
        class_hosts, block_counts, ["host"], "inner"
    ).select(
        "class_id",
        "host",
        "n_blocks",
        F.filter("hosts", lambda other_host: other_host < F.col("host")).alias(
            "earlier_hosts"
        ),
        F.pmod(F.xxhash64("class_id"), "n_blocks").alias("block"),
    )
    tiles = (
        sets.join(block_assignments, "class_id")
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(join, tile)

    by_tile = repartition_for_fanout(tiles, "host", "low", "high").groupBy(
        "host", "low", "high"
    )
    return by_tile.applyInArrow(compare, "class_id long, root long, n_links long")


def _assign_document_components(
    profiles: DataFrame, classes: DataFrame, class_components: DataFrame
) -> DataFrame:
    members = checkpoint_and_release(
        classes.join(class_components, "class_id", "left").select(
            "digest",
            "first",
            F.coalesce("component", "class_id").alias("component"),
            F.coalesce("n_links", F.col("n_copies") - 1).alias("n_links"),
        )
    )
    canonical_docs = members.groupBy("component").agg(
        F.min("first")["doc"].alias("leader")
    )
    members = join_lookup(members, canonical_docs, ["component"], "inner")
    canonical_key = F.coalesce("leader", "doc")
    return profiles.join(members, "digest", "left").select(
        "doc",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (canonical_key != F.col("doc")).alias("is_later"),
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array with offsets."""
    words = split_on_whitespace(texts)
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    padded_offsets = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], n_words)] = words.hashes()
    lengths = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = window_hashes(padded, shingle_words)[
        ranges(padded_offsets[:-1], lengths)
    ]
    offsets = lengths_to_offsets(lengths)
    sort_lists(shingles, offsets)
    is_first_occurrence = is_run_start(shingles)
    is_first_occurrence[offsets[:-1][lengths > 0]] = True
    return shingles[is_first_occurrence], lengths_to_offsets(
        list_sums(is_first_occurrence, offsets, np.int64)
    )


def _profile_batch(
    shingle_words: int, rows: pa.RecordBatch
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    shingles, offsets = _shingle_sets(rows["text"], shingle_words)
    digests = pa.array(
        [
            _digest(len(shingle_set), shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
        pa.binary(),
    )
    sizes = np.diff(offsets)
    return (
        pa.record_batch({"doc": rows["doc"], "n_shingles": sizes, "digest": digests}),
        shingles,
        sizes,
    )


def _extract_prefixes(
    join: JaccardJoinConfig, classes: pa.RecordBatch
) -> pa.RecordBatch:
    """Build each class's prefixes. Shingles unique to a class are omitted: they always sort first and cannot match."""
    numerator, denominator = join.ratio
    all_shingles, offsets = _shingle_sets(classes["text"], join.shingle_words)
    all_levels = flatten_bytes(classes["levels"])[0].astype(np.uint64)
    seeds = np.arange(join.n_orders, dtype=np.uint64)[:, None]
    candidate_rows = []
    families = []
    shared_sets = []
    prefixes = []
    for row, n_copies in enumerate(classes["n_copies"].to_pylist()):
        shingles, levels = (
            values[offsets[row] : offsets[row + 1]]
            for values in (all_shingles, all_levels)
        )
        is_shared = levels >= n_copies.bit_length()
        shared = shingles[is_shared]
        min_overlap = -(-numerator * len(shingles) // denominator)
        if len(shared) >= min_overlap:
            orders = np.argsort(
                levels[is_shared] << 58 | mix64(shared + seeds) >> 6, kind="stable"
            )
            can_form_family = denominator * len(shared) >= numerator * (
                2 * len(shingles) - len(shared)
            )
            candidate_rows.append(row)
            families.append(
                _digest(len(shingles), shared if can_form_family else shingles)
            )
            shared_sets.append(shared.view(np.int64))
            prefixes.append(
                list(shared_sets[-1][orders[:, : len(shared) - min_overlap + 1]])
            )
    sets = classes.select(["class_id", "n_shingles", "n_copies"]).take(
        np.array(candidate_rows, np.int64)
    )
    sets = sets.append_column("family", pa.array(families, pa.binary()))
    sets = sets.append_column("shared", pa.array(shared_sets, pa.list_(pa.int64())))
    return sets.append_column(
        "prefixes", pa.array(prefixes, pa.list_(pa.list_(pa.int64())))
    )


def _digest(n_shingles: int, shingles: np.ndarray) -> bytes:
    return blake2b(n_shingles.to_bytes(8) + shingles.tobytes(), digest_size=16).digest()


def _compare_tile(join: JaccardJoinConfig, tile: pa.Table) -> pa.Table:
    """Filter and verify a tile's candidate pairs. A pair sharing several hosts is counted only under the smallest."""
    numerator, denominator = join.ratio
    arrays = {name: tile[name].to_numpy() for name in tile.column_names}
    ids = arrays["class_id"]
    sizes = arrays["n_shingles"]
    n_copies = arrays["n_copies"]
    left, right = (
        np.flatnonzero(arrays["block"] == arrays[side]) for side in ("low", "high")
    )

    def count_overlaps(sets: np.ndarray | list[np.ndarray]) -> np.ndarray:
        counts = np.zeros(candidates.shape, np.int64)
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        if len(rows):
            counts[np.ix_(rows, columns)] = _intersection_sizes(
                [sets[i] for i in left[rows]], [sets[i] for i in right[columns]]
            )
        return counts

    min_sizes = np.minimum.outer(sizes[left], sizes[right])
    max_sizes = np.maximum.outer(sizes[left], sizes[right])
    candidates = denominator * min_sizes >= numerator * max_sizes
    if arrays["low"][0] == arrays["high"][0]:
        candidates = np.triu(candidates, 1)
    candidates &= count_overlaps(arrays["earlier_hosts"]) == 0
    for order in range(join.n_orders):
        candidates &= (
            count_overlaps([prefixes[order] for prefixes in arrays["prefixes"]]) > 0
        )
    overlap = count_overlaps(arrays["shared"])
    rows, columns = np.nonzero(
        candidates
        & (denominator * overlap >= numerator * (min_sizes + max_sizes - overlap))
    )

    src, dst = left[rows], right[columns]
    n_links = np.bincount(src, n_copies[dst], len(ids)) + np.bincount(
        dst, n_copies[src], len(ids)
    )
    roots = local_connected_components(len(ids), src, dst)
    has_links = n_links > 0
    return pa.table(
        {
            "class_id": ids[has_links],
            "root": ids[roots[has_links]],
            "n_links": n_links[has_links].astype(np.int64),
        }
    )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every left/right pair by multiplying incidence matrices in bounded chunks."""
    sets = left + right
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(members) for members in sets])
    )[order]
    value_ids = np.cumsum(is_run_start(values[order])) - 1
    n_distinct = int(value_ids[-1]) + 1 if len(values) else 0
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_distinct, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(value_ids, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, n_distinct - start)), np.float32
        )
        incidence[set_indices[chunk], value_ids[chunk] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts
