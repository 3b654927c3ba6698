"""Unrated user-item pairs in each segment, and model predictions for them.

Users and items are processed in tiles, and each rating is routed to a single tile to mask its
cell. The user-item cross product is never joined or shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.functions.arrays import iter_row_slices, to_matrix, nonzero_indices
from kinlist.operators.als import Model
from kinlist.operators.ratings import MEMBER
from kinlist.operators.search import Metric, best_matches, explode_matches
from kinlist.operators.tiles import Grid, TileIndex
from kinlist.runtime import checkpoint, run_concurrently

_SEGMENT_KEY = ["segment_id"]
_PAIR_SCHEMA = "user_id bigint, item_id bigint"


def unseen_pairs(ratings: DataFrame) -> DataFrame:
    """Return every unrated (segment_id, user_id, item_id) among a segment's rated users and items."""
    users, items = (
        ratings.selectExpr("segment_id", f"{id_col} AS id").distinct()
        for id_col in ("user_id", "item_id")
    )
    grid = Grid.between(users, items, _SEGMENT_KEY, heavy_rows=True)
    return grid.map(
        users, items, _SEGMENT_KEY, _iter_unrated_pairs, _PAIR_SCHEMA, _cells(ratings)
    )


def filter_model_to_rated(model: Model, ratings: DataFrame) -> Model:
    """Filter the model's vectors to the users and items that appear in ``ratings``."""
    checkpoint_tasks = (
        partial(
            checkpoint,
            vectors.join(ratings.select(*join_key).distinct(), join_key, "left_semi"),
        )
        for vectors, join_key in (
            (model.users, MEMBER),
            (model.items, ["segment_id", "item_id"]),
        )
    )
    return Model(*run_concurrently(ratings.sparkSession, *checkpoint_tasks))


def unseen_scores(model: Model, ratings: DataFrame) -> DataFrame:
    """Compute a ``prediction`` for every unrated pair of the model's users and items."""
    users, items, grid = _prepare_user_item_grid(model)
    output_schema = f"{_PAIR_SCHEMA}, prediction double"
    return grid.map(
        users, items, _SEGMENT_KEY, _score_unrated_pairs, output_schema, _cells(ratings)
    )


def rank_unseen_items(
    model: Model, ratings: DataFrame, top_k: int, single_precision: bool = False
) -> DataFrame:
    """Return each user's ``top_k`` highest ``unseen_scores``, with the rank in ``reco_rank``.

    Args:
        single_precision: Rank and return the predictions as float32, matching the vectors.
    """
    users, items, grid = _prepare_user_item_grid(model)
    queries = users.withColumn("depth", F.lit(top_k))
    metric = Metric(single_precision=single_precision)
    matches = best_matches(queries, items, _SEGMENT_KEY, grid, metric, _cells(ratings))
    return explode_matches(matches, _SEGMENT_KEY).selectExpr(
        "segment_id",
        "id AS user_id",
        "rank AS reco_rank",
        "other_id AS item_id",
        "float(score) AS prediction" if single_precision else "score AS prediction",
    )


def _prepare_user_item_grid(model: Model) -> tuple[DataFrame, DataFrame, Grid]:
    users = model.users.selectExpr("segment_id", "user_id AS id", "features")
    items = model.items.selectExpr("segment_id", "item_id AS id", "features")
    return users, items, Grid.between(users, items, _SEGMENT_KEY, heavy_rows=True)


def _cells(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr("segment_id", "user_id AS id", "item_id AS other_id")


def _iter_unrated_batches(
    users: pa.Table, items: pa.Table, rated: pa.Table
) -> Iterator[tuple[slice, np.ndarray, Sequence]]:
    """Yield each user batch's row slice, mask of unrated pairs, and their user and item ids."""
    rated_index = TileIndex(users, items, rated)
    user_ids = users["id"].to_numpy()
    item_ids = items["id"].to_numpy()
    for batch in iter_row_slices(users.num_rows):
        is_unrated = np.ones((batch.stop - batch.start, items.num_rows), dtype=bool)
        is_unrated[rated_index.within(batch)] = False
        rows, columns = nonzero_indices(is_unrated)
        yield batch, is_unrated, (user_ids[batch][rows], item_ids[columns])


def _iter_unrated_pairs(
    users: pa.Table, items: pa.Table, rated: pa.Table
) -> Iterator[Sequence]:
    return (ids for _, _, ids in _iter_unrated_batches(users, items, rated))


def _score_unrated_pairs(
    users: pa.Table, items: pa.Table, rated: pa.Table
) -> Iterator[Sequence]:
    user_vectors = to_matrix(users["features"])
    item_vectors = to_matrix(items["features"])
    for batch, is_unrated, ids in _iter_unrated_batches(users, items, rated):
        yield *ids, (user_vectors[batch] @ item_vectors.T)[is_unrated]
