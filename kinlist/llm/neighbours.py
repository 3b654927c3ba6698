"""Approximate nearest neighbours by inner product, based on SRS (Sun et al., VLDB 2015).

An extra coordinate maps all vectors onto a sphere, where maximizing inner product is equivalent to
minimizing distance. Gaussian (2-stable) random projections then reduce the dimensionality, so each
projected squared distance is the true one times a chi-square variable. A query visits its projected
neighbours nearest first and scores them on the original vectors. It stops once any vector better
than its current k-th best would already have been found with the required confidence.

The k-d tree has two levels. The top level is fitted on a bounded sample and partitions all rows into
cells, and each task builds a local tree over its part of a cell. A query searches its own cell
first, then probes only the cells that the stopping test does not prune.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlist.functions.arrays import (
    iter_row_slices,
    to_lists,
    to_matrix,
    nonzero_indices,
)
from kinlist.llm.kd_tree import KdTree
from kinlist.llm.scratch import discard, store
from kinlist.operators.numbering import top_n_per_group
from kinlist.operators.tiles import Grid

N_NEIGHBOURS = 20
N_PROJECTIONS = 12
CONFIDENCE = 0.98
# Approximate sample size limit for fitting the top-level tree. All vectors are still indexed.
SAMPLE_ROWS = 200_000
CELL_ROWS = 6_000
LEAF_ROWS = 128

_PAIRS_AT_ONCE = 1_024


class Projection:
    """Random projection of vectors to points, with a chi-square bound on projected distances."""

    def __init__(
        self, width: int, radius: float, n_projections: int, confidence: float
    ):
        self._matrix = np.random.RandomState(0).standard_normal(
            (width + 1, n_projections)
        )
        self._radius = radius
        self._quantile = chi_square_quantile(confidence, n_projections)

    def of_candidates(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._radius
        extra_coordinate = np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))
        return np.column_stack([scaled, extra_coordinate]) @ self._matrix

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / _norms(vectors)[:, None] @ self._matrix[:-1]

    def reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the squared search radius that covers each score at the configured confidence."""
        squared_distances = 2 - 2 * scores / _norms(queries) / self._radius
        return self._quantile * (squared_distances.clip(min=0) + 1e-9)


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = N_NEIGHBOURS,
    confidence: float = CONFIDENCE,
    n_projections: int = N_PROJECTIONS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top ``k`` inner products found per query.

    ``is_query`` selects queries by ``vec_id``, and every other row is a candidate. Each true
    neighbour is found with probability at least ``confidence``; 1 makes the search exact. Scores
    are exact in double precision, and ties are broken by the smaller id.

    Rows with a null id are ignored, as are vectors that are null, empty or zero or contain a null
    or non-finite value. Short vectors are zero-padded. Rows are deduplicated by id, keeping the
    vector that sorts first. Other columns are dropped.
    """
    valid_embeddings = store(_filter_valid_embeddings(embeddings))
    n_rows, width, radius = valid_embeddings.selectExpr(
        "count(*)", "max(size(vector))", "max(norm)"
    ).first()
    width = width or 1
    projection = Projection(width, radius or 1.0, n_projections, confidence)
    zeros = F.array_repeat(F.lit(0.0), width - F.size("vector"))
    padded = valid_embeddings.select("id", F.concat("vector", zeros).alias("vector"))
    top_tree = _fit_top_level_tree(
        padded, n_rows, projection, n_projections, sample_rows
    )

    def assign_cell(project) -> Column:
        def find_leaves(vectors: pa.Array) -> pa.Array:
            return pa.array(top_tree.leaf_of(project(to_matrix(vectors))))

        return F.arrow_udf(find_leaves, "long")("vector")

    # Keep k + 1 copies of each vector. Ties go to the smallest ids, so the rest are never returned.
    candidates = top_n_per_group(padded, ["vector"], ["id"], k + 1, "copy").drop("copy")
    index = store(candidates.withColumn("cell", assign_cell(projection.of_candidates)))
    queries = padded.withColumn("vec_id", F.col("id")).filter(is_query)
    initial_probes = store(
        queries.select("id", "vector", assign_cell(projection.of_queries).alias("cell"))
    )
    discard(valid_embeddings)

    def search(probes: DataFrame) -> DataFrame:
        grid = Grid.between(probes, index, ["cell"])
        kernel = partial(_search_tile, projection, k)
        schema = "query_id long, vec_id long, score double"
        return grid.map(probes, index, ["cell"], kernel, schema).drop("cell")

    def select_top_k(matches: DataFrame) -> DataFrame:
        return top_n_per_group(
            matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )

    def find_extra_cells(
        vectors: pa.Array, min_scores: pa.Array, query_cells: pa.Array
    ) -> pa.Array:
        return _find_candidate_cells(
            top_tree, projection, to_matrix(vectors), min_scores, query_cells
        )

    initial_matches = store(
        select_top_k(search(initial_probes.withColumn("floor", F.lit(-math.inf))))
    )
    min_scores = initial_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    extra_cells = F.arrow_udf(find_extra_cells, "array<long>")(
        "vector", "floor", "cell"
    )
    extra_probes = initial_probes.join(min_scores, "id", "left").fillna(
        -math.inf, "floor"
    )
    extra_probes = store(extra_probes.withColumn("cell", extra_cells)).withColumn(
        "cell", F.explode("cell")
    )
    matches = select_top_k(
        initial_matches.drop("rank").unionByName(search(extra_probes))
    )
    return matches.select("query_id", "rank", "vec_id", "score")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for even degrees of freedom, where the CDF is a Poisson sum."""
    if dof < 2 or dof % 2 or not 0 < probability <= 1:
        raise ValueError(
            "Give an even number of projections and a confidence above 0, at most 1"
        )
    if probability == 1:
        return math.inf
    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        rate = (low + high) / 4
        log_terms = (
            n * math.log(rate) - rate - math.lgamma(n + 1) for n in range(dof // 2)
        )
        tail = sum(map(math.exp, log_terms))
        low, high = (2 * rate, high) if 1 - tail < probability else (low, 2 * rate)
    return high


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    norm_expr = "aggregate(vector, 0D, (norm, value) -> hypot(norm, value))"
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS id", "cast(embedding AS array<double>) AS vector"
        )
        .selectExpr("*", f"{norm_expr} AS norm")
        .filter("id IS NOT NULL AND norm > 0 AND norm < double('infinity')")
        .groupBy("id")
        .agg(F.min(F.struct("vector", "norm")).alias("first"))
        .select("id", "first.*")
    )


def _fit_top_level_tree(
    df: DataFrame,
    n_rows: int,
    projection: Projection,
    n_projections: int,
    sample_rows: int,
) -> KdTree:
    def project(vectors: pa.Array) -> pa.Array:
        points = projection.of_candidates(to_matrix(vectors))
        return to_lists(points.ravel(), np.full(len(points), n_projections))

    sample = df.filter(F.pmod(F.xxhash64("id"), F.lit(max(n_rows, 1))) < sample_rows)
    points = sample.select(F.arrow_udf(project, "array<double>")("vector")).toArrow()[0]
    points = to_matrix(points) if len(points) else np.zeros((1, n_projections))
    return KdTree(points, n_rows / CELL_ROWS)


def _find_candidate_cells(
    top_tree: KdTree,
    projection: Projection,
    queries: np.ndarray,
    min_scores: pa.Array,
    query_cells: pa.Array,
) -> pa.Array:
    points = projection.of_queries(queries)
    squared_radii = projection.reach(queries, min_scores.to_numpy())
    cell_lists = []
    for batch in iter_row_slices(len(queries)):
        should_probe = top_tree.gaps(points[batch]) <= squared_radii[batch, None]
        should_probe[np.arange(len(should_probe)), query_cells[batch].to_numpy()] = (
            False
        )
        cell_lists.append(
            to_lists(nonzero_indices(should_probe)[1], should_probe.sum(axis=1))
        )
    return pa.concat_arrays(cell_lists)


def _search_tile(
    projection: Projection, k: int, probes: pa.Table, candidates: pa.Table, _: pa.Table
) -> Iterator[list]:
    """Search a tile for all its queries, probing leaves nearest first in rounds of doubling size."""
    query_ids = probes["id"].to_numpy()
    queries = to_matrix(probes["vector"])
    ids = candidates["id"].to_numpy()
    vectors = to_matrix(candidates["vector"])
    query_points = projection.of_queries(queries)
    points = projection.of_candidates(vectors)
    tree = KdTree(points, len(points) / LEAF_ROWS)
    leaves = tree.leaf_of(points)
    members_by_leaf = {
        leaf: np.flatnonzero(leaves == leaf) for leaf in np.unique(leaves)
    }
    leaf_distances = tree.gaps(query_points)
    probe_rounds = np.log2(
        leaf_distances.argsort(axis=1, kind="stable").argsort(axis=1) + 1
    ).astype(int)
    min_scores = probes["floor"].to_numpy().copy()
    tolerance = (
        2
        * queries.shape[1]
        * np.finfo(float).eps
        * _norms(queries)
        * _norms(vectors).max()
    )
    top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for probe_round in range(probe_rounds.max() + 1):
        squared_radii = projection.reach(queries, min_scores)
        should_probe = (probe_rounds == probe_round) & (
            leaf_distances <= squared_radii[:, None]
        )
        matches = [top_k]
        for leaf, members in members_by_leaf.items():
            active = np.flatnonzero(should_probe[:, leaf])
            in_radius = (
                _squared_distances(query_points[active], points[members])
                <= squared_radii[active, None]
            )
            # Prune most of the leaf's candidates with one matrix product, allowing for rounding error.
            below_min = (
                queries[active] @ vectors[members].T
                < (min_scores - tolerance)[active, None]
            )
            rows, columns = nonzero_indices(in_radius & ~below_min)
            rows, columns = active[rows], members[columns]
            scores = _inner_products(queries, rows, vectors, columns)
            is_match = (scores >= min_scores[rows]) & (query_ids[rows] != ids[columns])
            matches.append((rows[is_match], ids[columns[is_match]], scores[is_match]))
        top_k = _keep_top_k(*map(np.concatenate, zip(*matches)), k, min_scores)
    yield [query_ids[top_k[0]], *top_k[1:]]


def _keep_top_k(
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each query's top ``k`` matches, raising ``min_scores`` in place to the k-th score."""
    order = np.lexsort((ids, -scores, rows))
    ranks = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
    top_indices = order[ranks < k]
    kth_indices = order[ranks == k - 1]
    min_scores[rows[kth_indices]] = scores[kth_indices]
    return rows[top_indices], ids[top_indices], scores[top_indices]


def _inner_products(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products pair by pair, so equal vectors get identical scores in every tile."""
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        left = queries.take(rows[batch], axis=0)
        right = vectors.take(columns[batch], axis=0)
        scores[batch] = np.einsum("ij,ij->i", left, right)
    return scores


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0)
