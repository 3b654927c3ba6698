"""Tests for projection-based nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinlist.llm import neighbours
from kinlist.llm.kd_tree import KdTree
from kinlist.llm.queries import embedding_neighbours
from kinlist.operators import tiles
from tests.comparing import collect_sorted_rows
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(matrix, query_stride, k):
    expected = {}
    for query_id in range(0, len(matrix), query_stride):
        scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        top_k = [int(n) for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        expected |= {
            (query_id, vec_id): (rank, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        }
    return expected


def collect_neighbours(df):
    return {(row.query_id, row.vec_id): (row.rank, row.score) for row in df.collect()}


@pytest.mark.parametrize(
    "confidence, min_recall", [(neighbours.CONFIDENCE, 0.95), (1, 1)]
)
def test_recall_across_cells_with_skewed_vectors(
    spark, monkeypatch, confidence, min_recall
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 400)
    monkeypatch.setattr(tiles, "TILE_COLUMNS", 600)
    rng = np.random.default_rng(9)
    matrix = (rng.normal(size=(3_000, 24)) * rng.uniform(0.5, 2, (3_000, 1))).astype(
        "f"
    )
    matrix[::3] = 2 * matrix[0]
    vectors_df = corpus.documents(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    actual = collect_neighbours(
        neighbours.find_nearest_neighbours(
            vectors_df, F.col("vec_id") % 20 == 0, 10, confidence
        )
    )
    expected = brute_force(matrix, 20, 10)
    assert len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= min_recall * len(expected)
    for pair in actual.keys() & expected.keys():
        assert actual[pair][1] == pytest.approx(expected[pair][1], rel=1e-12)
        assert actual[pair][0] <= expected[pair][0]


def test_recall_on_sample_table(spark, sample_dir):
    table = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toArrow()
    )
    expected = brute_force(np.array(table["embedding"].to_pylist()), 20, 20)
    actual = collect_neighbours(embedding_neighbours(spark, sample_dir))
    assert len(actual.keys() & expected.keys()) >= 0.95 * len(expected)


def test_ranking_of_near_tied_scores_is_independent_of_tiling(spark, monkeypatch):
    # Candidates are permutations of one vector and the query is all ones, so only rounding differs.
    rng = np.random.default_rng(19)
    permutations = rng.permuted(np.tile(rng.normal(size=48), (900, 1)), axis=1)
    vectors = enumerate([[1.0] * 48, *permutations.tolist()])
    vectors_df = corpus.documents(
        spark, vectors, "vec_id long, embedding array<double>"
    )
    full_ranking = collect_sorted_rows(
        neighbours.find_nearest_neighbours(vectors_df, F.col("vec_id") == 0, 900, 1)
    )
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    top_k = collect_sorted_rows(
        neighbours.find_nearest_neighbours(vectors_df, F.col("vec_id") == 0, 30, 1)
    )
    assert top_k == full_ranking[:30]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0]),
        (1, [3.0]),
        (2, [-1.0, 5.0]),
        *[(3, [2.0, 9.0])] * 2,
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = corpus.with_conflicting_columns(
        corpus.documents(spark, rows, VECTORS_SCHEMA)
    )
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, F.col("vec_id").isin(0, 10, 12, 14)
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, -1.0),
    ]


def test_empty_table(spark):
    empty_df = corpus.documents(spark, [], VECTORS_SCHEMA)
    assert neighbours.find_nearest_neighbours(empty_df, F.lit(True)).collect() == []


def test_kd_tree_box_distances_lower_bound_point_distances():
    points, query_points = np.split(
        np.random.default_rng(10).normal(size=(520, 4)), [500]
    )
    tree = KdTree(points, 16)
    squared_distances = ((query_points[:, None] - points) ** 2).sum(axis=2)
    assert (tree.gaps(query_points)[:, tree.leaf_of(points)] <= squared_distances).all()
    assert np.ptp(np.bincount(tree.leaf_of(points))) <= 1


def test_chi_square_quantiles_match_reference_values():
    assert neighbours.chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert neighbours.chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)
