"""Cluster near-duplicate vectors by finding the connected components of a similarity graph.

An edge is a (keys, id, parent) row with ``parent < id``. A component has converged once it is a
star, meaning that every id points directly to the lowest id in the component.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.functions.arrays import iter_row_slices, to_matrix, nonzero_indices
from kinlist.functions.columns import RANK_SCALE
from kinlist.operators.blocks import Blocks, map_blocks
from kinlist.operators.tiles import map_block_pairs
from kinlist.runtime import checkpoint, materialize_lookup, union_all

LINK_BLOCK_ROWS = 2_048
TASK_EDGES = 1_000_000

_EDGE = "id bigint, parent bigint"


def cluster_by_similarity(
    vectors: DataFrame, keys: Sequence[str], min_cosine: float
) -> DataFrame:
    """Return (keys, id, cluster_id, cluster_size) per vector, labelling clusters by lowest id.

    Two vectors are connected if their cosine similarity, rounded to nine decimals, is at least
    ``min_cosine``. Each tile deduplicates vectors before comparing them and reduces its edges to
    stars, so it emits only n - 1 edges for a clique of n vectors.
    """
    if min_cosine > 1:
        raise ValueError(f"min_cosine must be at most 1, got {min_cosine}")
    keys = list(keys)
    blocks = Blocks(vectors, keys, LINK_BLOCK_ROWS)
    kernel = partial(_tile_to_stars, floor=min_cosine - 0.5 / RANK_SCALE)
    star_edges = checkpoint(map_block_pairs(vectors, blocks, kernel, _EDGE))
    if blocks.any_split:
        star_edges = checkpoint(connected_components(star_edges, keys))
    star_edges = star_edges.withColumnRenamed("parent", "cluster_id")
    cluster_sizes = star_edges.groupBy(*keys, "cluster_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    return (
        vectors.join(star_edges, [*keys, "id"], "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "id"))
        .join(materialize_lookup(cluster_sizes), [*keys, "cluster_id"], "left")
        .selectExpr(
            *keys, "id", "cluster_id", "coalesce(cluster_size, 1L) AS cluster_size"
        )
    )


def connected_components(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Reduce each group's graph to stars, in a single task if small or with iterative joins."""
    small_graphs, large_graphs = Blocks(edges, keys, TASK_EDGES).separate(edges)
    star_edges = map_blocks(small_graphs, keys, [], _edges_to_stars, _EDGE)
    return (
        star_edges
        if large_graphs is None
        else union_all(star_edges, contract_to_stars(large_graphs, keys))
    )


def contract_to_stars(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Alternate the large-star and small-star steps of Kiveris et al. (SoCC 2014).

    Both steps preserve connectivity, never increase the edge count, and shorten paths
    geometrically.
    """
    node_keys = [*keys, "id"]

    def get_min_parents(edges: DataFrame) -> DataFrame:
        # A separate shuffle lets AQE split skewed join partitions caused by high-degree nodes.
        return (
            edges.groupBy(*node_keys)
            .agg(F.min("parent").alias("lowest"))
            .hint("rebalance")
        )

    while True:
        reversed_edges = edges.selectExpr(*keys, "parent AS id", "id AS child")
        edges = checkpoint(
            reversed_edges.join(get_min_parents(edges), node_keys, "left")
            .selectExpr(*keys, "child AS id", "coalesce(lowest, id) AS parent")
            .distinct()
        )
        edges = checkpoint(
            edges.join(get_min_parents(edges), node_keys)
            .selectExpr(
                *keys, "if(parent = lowest, id, parent) AS id", "lowest AS parent"
            )
            .distinct()
        )
        if _is_star_forest(edges, keys):
            return edges


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        *keys, "stack(2, id, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy(*keys, "node").agg(
        F.expr("any(is_child) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


class _UnitVectors:
    """A block's deduplicated unit ``vectors``, their representative ids and edges to duplicates."""

    def __init__(self, block: pa.Table):
        ids = block["id"].to_numpy()
        matrix = to_matrix(block["features"])
        unique_vectors, first_idx, inverse_idx = np.unique(
            matrix, return_index=True, return_inverse=True, axis=0
        )
        self.vectors = unique_vectors / np.linalg.norm(
            unique_vectors, axis=1, keepdims=True
        )
        self.ids = ids[first_idx]
        self.links_to_copies = ids, self.ids[inverse_idx]


def _tile_to_stars(
    first: pa.Table, second: pa.Table, floor: float
) -> Iterator[Sequence]:
    left = _UnitVectors(first)
    right = _UnitVectors(second)
    edge_batches = [left.links_to_copies] if first is second else []
    for row_slice in iter_row_slices(len(left.ids)):
        left_idx, right_idx = nonzero_indices(
            left.vectors[row_slice] @ right.vectors.T > floor
        )
        edge_batches.append(
            _compute_star_edges(left.ids[row_slice][left_idx], right.ids[right_idx])
        )
    yield _compute_star_edges(*map(np.concatenate, zip(*edge_batches)))


def _edges_to_stars(edges: pa.Table) -> Iterator[Sequence]:
    yield _compute_star_edges(edges["id"].to_numpy(), edges["parent"].to_numpy())


def _compute_star_edges(
    ids: np.ndarray, other_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to star edges using hooking and pointer jumping."""
    nodes, endpoints = np.unique(np.concatenate([ids, other_ids]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]
