"""Connected components of a graph given as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.llm.staging import checkpoint_and_release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (a member's id) for every endpoint of the ``(node, neighbour)`` edges.

    Each round merges nodes whose neighbourhoods share the same minimum node under a random ordering (Łącki, Mirrokni
    and Włodarczyk, 2018). A star or clique contracts in one round and a path shrinks by a constant factor. Adjacency
    lists are never materialised: a round is one min aggregation and two joins. Rounds repeat until no edges remain.
    """
    edges = checkpoint_and_release(edges.select("node", "neighbour"))
    merge_mappings = []
    while not edges.isEmpty():
        merge_mappings.append(
            checkpoint_and_release(_find_merge_targets(edges, seed=len(merge_mappings)))
        )
        edges = checkpoint_and_release(_contract_edges(edges, merge_mappings[-1]))
    components = (merge_mappings.pop() if merge_mappings else edges).toDF(
        "node", "component"
    )
    for mapping in reversed(merge_mappings):
        joined = mapping.join(
            components.withColumnRenamed("node", "target"), "target", "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return components


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node in ``range(n_nodes)`` of an in-memory graph."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("id"))
        for name in edges.columns
    ]
    endpoints = edges.select(
        F.explode(F.array("node", "neighbour")).alias("end"),
        F.least(*ranked).alias("first"),
    )
    return endpoints.groupBy(F.col("end").alias("node")).agg(
        F.min("first")["id"].alias("target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges.join(mapping.toDF("node", "one"), "node").join(
        mapping.toDF("neighbour", "other"), "neighbour"
    )
    pairs = remapped.filter("one != other").select(
        F.least("one", "other"), F.greatest("one", "other")
    )
    return pairs.toDF("node", "neighbour").distinct()
