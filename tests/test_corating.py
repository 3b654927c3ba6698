"""Compare rating-based item neighbours with a dense NumPy reference implementation."""

import tracemalloc

import numpy as np
import pyarrow as pa

from kinlist.operators import corating


def test_rating_neighbours_match_numpy_with_bounded_task_memory(spark, monkeypatch):
    rng = np.random.default_rng(4)
    matrix = rng.integers(1, 6, (5_000, 200)) * (rng.random((5_000, 200)) < 0.2)
    users, items = np.nonzero(matrix)
    columns = {
        "user_id": users,
        "item_id": items,
        "rating": matrix[users, items].astype(np.int32),
    }
    ratings = spark.createDataFrame(
        pa.table({"segment_id": ["a"] * len(users), **columns})
    )
    kernel = corating._best_pairs
    n_bytes = spark.sparkContext.accumulator(0)

    def profiled_kernel(*tables: pa.Table, count: int):
        tracemalloc.start()
        yield from kernel(*tables, count=count)
        n_bytes.add(
            tracemalloc.get_traced_memory()[1] + sum(table.nbytes for table in tables)
        )
        tracemalloc.stop()

    monkeypatch.setattr(corating, "_best_pairs", profiled_kernel)
    actual = corating.find_rating_neighbours(ratings, 5).toPandas()
    assert 0 < n_bytes.value < 150 * len(users)

    normalized = matrix / np.linalg.norm(matrix, axis=0)
    cosines = normalized.T @ normalized - np.eye(200)
    top_k = np.argsort(-cosines.round(9), axis=1, kind="stable")[:, :5]
    actual = actual.sort_values(["item_id", "neighbour_rank"])
    indices = actual.item_id, actual.other_item
    np.testing.assert_array_equal(actual.other_item, top_k.ravel())
    np.testing.assert_allclose(actual.cosine, cosines[indices])
    np.testing.assert_array_equal(
        actual.n_common, (np.sign(matrix).T @ np.sign(matrix))[indices]
    )
