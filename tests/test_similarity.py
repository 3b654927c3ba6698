"""Tests for similarity search and clustering, using brute-force NumPy results as a reference."""

import numpy as np
import pyarrow as pa
import pytest

from kinlist.functions.arrays import to_vectors
from kinlist.operators import approximate, clusters, similarity, tiles
from kinlist.queries import lists as list_queries
from kinlist.runtime import create_literal_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

GROUP_KEY = ["segment_id"]


def make_vectors_df(spark, matrix: np.ndarray, segment: str = "a"):
    columns = {"id": np.arange(1, len(matrix) + 1), "features": to_vectors(matrix)}
    return spark.createDataFrame(
        pa.table({"segment_id": [segment] * len(matrix), **columns})
    )


def pairwise_cosines(matrix: np.ndarray) -> np.ndarray:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = normalized @ normalized.T
    np.fill_diagonal(cosines, 0)
    return cosines


def test_excludes_self_pairs_and_non_positive_cosines(spark):
    matrix = np.array([[1.0, 0], [1, 1], [-1, 0], [0, 0], [0, -1], [2, 0]])
    vectors_df = similarity.select_nonzero_vectors(
        make_vectors_df(spark, matrix), "id", GROUP_KEY
    )
    pairs = collect_sorted_rows(
        similarity.compute_positive_cosine_pairs(vectors_df, GROUP_KEY),
        "id",
        "other_id",
        "cosine",
    )
    cos_45 = pytest.approx(0.5**0.5)
    assert pairs == [
        (1, 2, cos_45),
        (1, 6, 1),
        (2, 1, cos_45),
        (2, 6, cos_45),
        (6, 1, 1),
        (6, 2, cos_45),
    ]


def measure_replication_factor(vectors_df, monkeypatch) -> float:
    """Return the mean number of copies per vector shuffled by ``compute_positive_cosine_pairs``."""
    with monkeypatch.context() as patch:
        patch.setattr(tiles, "map_blocks", lambda replicated_df, *_: replicated_df)
        return (
            similarity.compute_positive_cosine_pairs(vectors_df, GROUP_KEY).count()
            / vectors_df.count()
        )


def test_replication_factor_does_not_grow_with_group_size(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIR_BLOCK_ROWS", 10)
    small_df, large_df = (
        make_vectors_df(spark, np.ones((n_rows, 2))) for n_rows in (10_000, 40_000)
    )
    assert (
        1
        < measure_replication_factor(large_df, monkeypatch)
        <= measure_replication_factor(small_df, monkeypatch)
    )


def test_block_size_is_capped_by_memory_limit(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIR_BLOCK_ROWS", 10)
    monkeypatch.setattr(similarity, "PAIR_BLOCK_NUMBERS", 100)
    assert (
        measure_replication_factor(
            make_vectors_df(spark, np.ones((10_000, 2))), monkeypatch
        )
        == 200
    )


def test_enlarged_blocks_emit_each_positive_pair_once(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIR_BLOCK_ROWS", 2)
    monkeypatch.setattr(similarity, "TILES_PER_CORE", 1e-3)
    matrix = np.eye(60)[np.arange(similarity.SPAN_COLUMNS + 100) % 60]
    matrix += np.roll(matrix, 1, axis=1) * np.random.default_rng(3).normal(
        size=(len(matrix), 1)
    )
    pairs = similarity.compute_positive_cosine_pairs(
        make_vectors_df(spark, matrix), GROUP_KEY
    ).toPandas()
    pairs = pairs.sort_values(["id", "other_id"])
    cosines = pairwise_cosines(matrix)
    np.testing.assert_array_equal(
        pairs[["id", "other_id"]] - 1, np.argwhere(cosines > 0)
    )
    np.testing.assert_allclose(pairs.cosine, cosines[cosines > 0])


def test_two_level_ann_index_meets_recall_threshold(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_COLUMNS", 60)
    monkeypatch.setattr(approximate, "TARGETS_PER_PIVOT", 16)
    matrix = np.random.default_rng(1).normal(size=(3_600, 10))
    matrix[::3] = matrix[0]
    small_group_df = make_vectors_df(spark, matrix[:30], "b")
    vectors_df = make_vectors_df(spark, matrix).union(small_group_df)
    approx_df = similarity.find_top_neighbours(
        vectors_df, GROUP_KEY, 10, approximate=True
    ).cache()
    exact_df = similarity.find_top_neighbours(small_group_df, GROUP_KEY, 10)
    assert_same_rows(approx_df.where("segment_id = 'b'"), exact_df)

    neighbours = (
        approx_df.where("segment_id = 'a'").orderBy("id", "neighbour_rank").toPandas()
    )
    approx_df.unpersist()
    cosines = pairwise_cosines(matrix)
    np.testing.assert_allclose(
        neighbours.cosine, cosines[neighbours.id - 1, neighbours.other_id - 1]
    )
    assert not neighbours.duplicated(["id", "other_id"]).any()
    assert (neighbours.neighbour_rank == neighbours.groupby("id").cumcount() + 1).all()
    assert (neighbours.groupby("id").cosine.diff().dropna() < 1e-9).all()
    top_10_cutoff = np.sort(cosines, axis=1)[:, -10]
    assert (
        neighbours.cosine >= top_10_cutoff[neighbours.id - 1] - 1e-9
    ).sum() >= 0.9 * len(matrix) * 10


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_approx_recommendations_are_valid_and_meet_recall_threshold(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    recommendations_df = list_queries.approx_recommendations(spark, data_dir)
    columns = "segment_id, grade, user_id, recent_item, reco_item, round(reco_value, 7)"
    [metrics] = run_sql(
        f"""
        WITH exact AS (SELECT segment_id, grade, user_id, min(reco_value) AS cut, count(*) AS n
                       FROM ({list_queries.STORED_VECTOR_LISTS_SQL}) GROUP BY ALL)
        SELECT (SELECT count(*) FROM (
                    SELECT {columns} FROM found EXCEPT ALL
                    SELECT {columns} FROM ({list_queries.UNTAKEN_CANDIDATES_SQL}))) AS n_wrong,
               (SELECT count(*) FROM found JOIN exact USING (segment_id, grade, user_id)
                WHERE reco_value >= cut - 1e-9) / (SELECT sum(n) FROM exact) AS recall
        """,
        data_dir,
        found=recommendations_df,
    ).to_pylist()
    assert metrics["n_wrong"] == 0
    assert metrics["recall"] >= 0.9


@pytest.mark.parametrize("n_items", [3, 40, 900, 4_000])
def test_quantile_rank_error_is_within_one_percentage_point(spark, n_items):
    matrix = np.random.default_rng(n_items).normal(0.3, 1, size=(n_items, 10))
    matrix[:3] += 2
    estimates_df = similarity.estimate_similarity_quantiles(
        make_vectors_df(spark, matrix), GROUP_KEY, (50, 90, 99)
    )
    cosines = pairwise_cosines(matrix)
    cosines = cosines[cosines > 0]
    rows = collect_sorted_rows(estimates_df, "percent_point", "n_items", "cosine")
    assert [row[:2] for row in rows] == [(50, n_items), (90, n_items), (99, n_items)]
    for percentile, _, estimate in rows:
        assert 100 * np.mean(cosines < estimate - 1e-6) <= percentile + 1
        assert 100 * np.mean(cosines <= estimate + 1e-6) >= percentile - 1


def test_path_and_star_graphs_each_form_one_connected_component(spark, monkeypatch):
    monkeypatch.setattr(clusters, "TASK_EDGES", 10)
    path_nodes = (np.random.default_rng(2).permutation(60) + 1).tolist()
    edges = [("a", max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])]
    edges += [("a", 200, leaf) for leaf in range(100, 130)] + [("b", 2, 1), ("b", 3, 2)]
    edges_df = create_literal_df(
        spark, edges, "segment_id string, id bigint, parent bigint"
    )
    assert collect_sorted_rows(clusters.connected_components(edges_df, GROUP_KEY)) == [
        *(("a", node, 1) for node in range(2, 61)),
        *(("a", node, 100) for node in [*range(101, 130), 200]),
        ("b", 2, 1),
        ("b", 3, 1),
    ]
