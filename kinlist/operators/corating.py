"""Item-item cosine similarity computed directly from the rating matrix, without a model.

A self-join of ratings on user would shuffle a number of rows quadratic in each user's history.
Instead, the matrix is partitioned into user blocks and item tiles, and each task pre-aggregates its
users' rating products per item pair. Ratings are passed to the task as one array per item, to avoid
storing keys per rating. When a segment has multiple user blocks, their partial sums are shuffled as
one array per item and tile, then merged and reduced to the top k before being expanded into rows.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.functions import arrays
from kinlist.functions.columns import descending_score_key
from kinlist.operators.blocks import Blocks
from kinlist.operators.numbering import top_n_per_group
from kinlist.operators.ratings import get_max_ratings
from kinlist.operators.tiles import Grid
from kinlist.runtime import (
    checkpoint,
    materialize_lookup,
    run_concurrently,
    repartition_for_compute,
    union_all,
)

USER_BLOCK_RATINGS = 500_000
# Target number of pairwise rating products held in memory at once.
BATCH_PRODUCTS = 32_768

_SEGMENT = ["segment_id"]
_ITEM = ["segment_id", "id"]
_BLOCK = ["segment_id", "block"]
_RANKED = (
    "id bigint, neighbour_rank int, other_id bigint, cosine double, n_common bigint"
)
_SHARES = "id bigint, sums array<struct<other_id long, norms double, dot double, n_common long>>"


def find_rating_neighbours(ratings: DataFrame, count: int) -> DataFrame:
    """Return each item's top ``count`` neighbours by cosine similarity of their rating vectors.

    An item's vector contains each user's maximum rating for it. ``n_common`` is the number of users
    who rated both items; pairs with no users in common are excluded.
    """
    matrix = checkpoint(get_max_ratings(ratings).withColumnRenamed("item_id", "id"))
    norms = matrix.groupBy(*_ITEM).agg(F.expr("sqrt(sum(rating * rating)) AS norm"))
    blocks, grid = run_concurrently(
        ratings.sparkSession,
        lambda: Blocks(matrix, _SEGMENT, USER_BLOCK_RATINGS),
        lambda: Grid.within(norms, _SEGMENT),
    )
    block_ratings = (
        blocks.assign(matrix, "user_id")
        .groupBy(*_BLOCK, "n_blocks", "id")
        .agg(F.expr("collect_list(struct(user_id, rating)) AS ratings"))
    )

    single_block = block_ratings.filter("n_blocks = 1").drop("n_blocks")
    neighbours = grid.map(
        single_block, single_block, _BLOCK, partial(_best_pairs, count=count), _RANKED
    )
    if blocks.any_split:
        multi_block = (
            block_ratings.filter("n_blocks > 1")
            .drop("n_blocks")
            .join(materialize_lookup(norms), _ITEM)
        )
        partial_sums = repartition_for_compute(
            grid.map(multi_block, multi_block, _BLOCK, _partial_sums, _SHARES), *_ITEM
        )

        def merge_item_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _merge_partial_sums(batches, count)

        merged = partial_sums.groupBy(*_ITEM).applyInArrow(
            merge_item_sums, f"segment_id string, {_RANKED}"
        )
        neighbours = union_all(neighbours, merged)
    if grid.splits_columns:
        order_by = [descending_score_key("cosine"), "other_id"]
        neighbours = top_n_per_group(
            neighbours, _ITEM, order_by, count, "neighbour_rank"
        )
    return neighbours.selectExpr(
        "segment_id",
        "id AS item_id",
        "neighbour_rank",
        "other_id AS other_item",
        "cosine",
        "n_common",
    )


class _TileRatings:
    """Ratings for a tile's row or column items, with items indexed in ascending id order.

    If the ratings cover only a subset of a segment's users, the input must include each item's
    segment-wide ``norm``.
    """

    def __init__(self, items: pa.Table, by_user: bool = False):
        self.ids, item_indices = np.unique(items["id"], return_inverse=True)
        item_indices = item_indices.astype(np.int32).repeat(
            pc.list_value_length(items["ratings"])
        )
        users, ratings = (
            field.to_numpy() for field in pc.list_flatten(items["ratings"]).flatten()
        )
        order = np.argsort(users if by_user else item_indices, kind="stable")
        self.items = item_indices[order]
        self.users = users[order]
        self.ratings = ratings[order]
        if "norm" in items.column_names:
            self.norms = items.select(["id", "norm"]).sort_by("id")["norm"].to_numpy()
        else:
            self.norms = np.sqrt(np.bincount(self.items, self.ratings**2))


def _pair_sums(
    left: _TileRatings, right: _TileRatings
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield dot products and co-rating counts per slice of left items against all right items."""
    match_starts = np.searchsorted(right.users, left.users)
    n_matches = np.searchsorted(right.users, left.users, "right") - match_starts
    for row_slice in arrays.iter_row_slices(len(left.ids)):
        shape = row_slice.stop - row_slice.start, len(right.ids)
        dots = np.zeros(np.prod(shape))
        n_common = np.zeros(np.prod(shape), dtype=np.int64)
        left_indices = np.arange(
            *np.searchsorted(left.items, [row_slice.start, row_slice.stop])
        )
        batch_ids = n_matches[left_indices].cumsum() // BATCH_PRODUCTS
        for batch in np.split(left_indices, np.flatnonzero(np.diff(batch_ids)) + 1):
            repeats = n_matches[batch]
            offsets = match_starts[batch] - (repeats.cumsum() - repeats)
            right_indices = np.arange(repeats.sum()) + offsets.repeat(repeats)
            flat_indices = (
                (left.items[batch] - row_slice.start) * np.intp(shape[1])
            ).repeat(repeats)
            flat_indices += right.items[right_indices]
            products = (
                left.ratings[batch].astype(float).repeat(repeats)
                * right.ratings[right_indices]
            )
            np.add.at(dots, flat_indices, products)
            np.add.at(n_common, flat_indices, 1)
        dots = dots.reshape(shape)
        n_common = n_common.reshape(shape)
        dots[left.ids[row_slice, None] == right.ids] = 0
        yield row_slice, dots, n_common


def _best_pairs(
    rows: pa.Table, columns: pa.Table, _: pa.Table, count: int
) -> Iterator[Sequence]:
    """Yield each item's top ``count`` neighbours within a tile.

    The tile must cover all of the segment's users, so that its sums are final.
    """
    left = _TileRatings(rows)
    right = _TileRatings(columns, by_user=True)
    for row_slice, dots, n_common in _pair_sums(left, right):
        cosines = dots / np.outer(left.norms[row_slice], right.norms)
        indices = arrays.find_top_k_candidates(cosines, count, 0.0)
        scores = arrays.quantize_scores(cosines[indices])
        top_k, lengths = arrays.top_k_per_row(
            indices[0], scores, np.full(len(dots), count)
        )
        row_idx, col_idx = indices = indices[0][top_k], indices[1][top_k]
        ranks = np.arange(1, len(top_k) + 1) - (lengths.cumsum() - lengths)[row_idx]
        yield left.ids[row_slice][row_idx], ranks, right.ids[col_idx], cosines[
            indices
        ], n_common[indices]


def _partial_sums(rows: pa.Table, columns: pa.Table, _: pa.Table) -> Iterator[Sequence]:
    left = _TileRatings(rows)
    right = _TileRatings(columns, by_user=True)
    for row_slice, dots, n_common in _pair_sums(left, right):
        row_idx, col_idx = indices = arrays.nonzero_indices(dots > 0)
        fields = (
            right.ids[col_idx],
            left.norms[row_slice][row_idx] * right.norms[col_idx],
            dots[indices],
        )
        field_names = "other_id", "norms", "dot", "n_common"
        sums = pa.StructArray.from_arrays([*fields, n_common[indices]], field_names)
        item_indices, lengths = np.unique_counts(row_idx)
        yield left.ids[row_slice][item_indices], arrays.to_lists(sums, lengths)


def _merge_partial_sums(
    batches: Iterator[pa.RecordBatch], count: int
) -> pa.RecordBatch:
    """Incrementally merge one item's partial sums and return its top ``count`` neighbours."""
    totals = []
    for batch in batches:
        sums = pa.concat_tables(
            [*totals, pa.Table.from_struct_array(batch["sums"].flatten())]
        )
        grouped = sums.group_by(["other_id", "norms"], use_threads=False)
        aggregated = grouped.aggregate([("dot", "sum"), ("n_common", "sum")])
        totals = [aggregated.rename_columns(sums.column_names)]
    other_ids, norms, dots, n_common = (
        column.to_numpy() for column in totals[0].columns
    )
    cosines = dots / norms
    top_k = np.lexsort((other_ids, -arrays.quantize_scores(cosines)))[:count]
    return pa.record_batch(
        {name: pa.repeat(batch[name][0], len(top_k)) for name in _ITEM}
        | {"neighbour_rank": np.arange(1, len(top_k) + 1, dtype=np.int32)}
        | {
            "other_id": other_ids[top_k],
            "cosine": cosines[top_k],
            "n_common": n_common[top_k],
        }
    )
