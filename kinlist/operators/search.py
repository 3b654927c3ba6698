"""Exact top-k search between two sets of vectors.

``queries`` have the group keys, an ``id``, ``features`` and a ``depth``, the maximum number of
matches to return. ``targets`` have the keys, an ``id`` and ``features``. Matches are ranked by
their score rounded to nine decimals, with ties broken by lowest target id.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.functions import arrays
from kinlist.functions.columns import RANK_SCALE
from kinlist.operators.tiles import Grid, TileIndex

ALL_MATCHES = 2**31 - 1


@dataclass(frozen=True)
class Metric:
    """Options for scoring a query against a target.

    Attributes:
        normalised: Divide the dot product by both L2 norms. Requires nonzero vectors.
        neighbours_only: Exclude self-matches and keep only positive scores.
        single_precision: Round scores to float32 and rank by those exact values.
    """

    normalised: bool = False
    neighbours_only: bool = False
    single_precision: bool = False


DOT_PRODUCT = Metric()
COSINE = Metric(normalised=True)
SIMILARITY = Metric(normalised=True, neighbours_only=True)


def best_matches(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    grid: Grid,
    measure: Metric = SIMILARITY,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Return one (keys, id, depth, matches) row per query whose group has targets.

    ``matches`` is an array of up to ``depth`` structs, best first. Each holds the target's id as
    ``other_id``, its ``score``, and any extra columns of ``targets``. The arrays are shuffled
    again only if a group's targets span several tiles.

    Args:
        grid: The tiling, with queries as rows and targets as columns.
        barred: (keys, id, other_id) pairs to exclude before ranking.
    """
    tile_matches = find_matches_per_tile(queries, targets, keys, grid, measure, barred)
    return (
        merge_matches(tile_matches, keys, measure)
        if grid.splits_columns
        else tile_matches
    )


def find_matches_per_tile(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    grid: Grid,
    measure: Metric,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Like ``best_matches``, but return one row per query and tile that contains targets."""
    details = {
        name: dtype
        for name, dtype in targets.dtypes
        if name not in (*keys, "id", "features")
    }
    fields = ", ".join(
        ["other_id bigint", "score double", *map(" ".join, details.items())]
    )
    output_schema = f"id bigint, depth int, matches array<struct<{fields}>>"
    kernel = partial(_top_k_in_tile, measure=measure, details=list(details))
    return grid.map(queries, targets, keys, kernel, output_schema, barred)


def merge_matches(
    tile_matches: DataFrame, keys: Sequence[str], measure: Metric
) -> DataFrame:
    """Merge each query's per-tile matches, deduplicate by target and keep the top ``depth``."""
    query_key = [*keys, "id", "depth"]
    score_sql = (
        "m.score" if measure.single_precision else f"rint(m.score * {RANK_SCALE}D)"
    )
    sortable_sql = f"transform(found, m -> struct(-{score_sql} AS sort_key, m))"
    is_first_sql = (
        "(m, position) -> NOT m.other_id <=> get(ranked, position - 1).other_id"
    )
    return (
        tile_matches.repartition(*query_key)
        .groupBy(*query_key)
        .agg(F.expr("flatten(collect_list(matches)) AS found"))
        .selectExpr(*query_key, f"sort_array({sortable_sql}).m AS ranked")
        .selectExpr(
            *query_key, f"slice(filter(ranked, {is_first_sql}), 1, depth) AS matches"
        )
    )


def explode_matches(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one (keys, id, rank, other_id, score) row per match, with ranks starting at 1."""
    exploded = matches.selectExpr(
        *keys, "id", "posexplode_outer(matches) AS (position, match)"
    )
    return exploded.filter("position IS NOT NULL").selectExpr(
        *keys, "id", "position + 1 AS rank", "match.*"
    )


def _top_k_in_tile(
    queries: pa.Table,
    targets: pa.Table,
    barred: pa.Table,
    measure: Metric,
    details: list[str],
) -> Iterator[Sequence]:
    ids = queries["id"].to_numpy()
    depths = queries["depth"].to_numpy()
    excluded_pairs = [barred.select(["id", "other_id"])] if barred.num_rows else []
    if measure.neighbours_only:
        excluded_pairs.append(pa.table({"id": ids, "other_id": ids}))
    # Duplicate vectors tie and the lowest ids win, so keep at most depth + exclusions of each.
    max_exclusions = sum(
        np.unique_counts(table["id"]).counts.max() for table in excluded_pairs
    )
    targets = targets.sort_by("id")
    right = arrays.to_matrix(targets["features"])
    keep_mask = arrays.first_occurrences_mask(right, int(depths.max()) + max_exclusions)
    targets, right = targets.filter(keep_mask).combine_chunks(), right[keep_mask]
    exclusion_indexes = [TileIndex(queries, targets, table) for table in excluded_pairs]

    left = arrays.to_matrix(queries["features"])
    left_scale, right_scale = (
        np.linalg.norm(matrix, axis=1) if measure.normalised else np.ones(len(matrix))
        for matrix in (left, right)
    )
    threshold = 0.0 if measure.neighbours_only else -np.inf
    scaled_left = left / left_scale[:, None]
    scaled_right = (right / right_scale[:, None]).T

    for batch in arrays.iter_row_slices(len(left)):
        approx_scores = scaled_left[batch] @ scaled_right
        for index in exclusion_indexes:
            approx_scores[index.within(batch)] = -np.inf
        rows, columns = arrays.find_top_k_candidates(
            approx_scores, int(depths[batch].max()), threshold - 1e-12
        )
        # Rounding in a matrix product depends on the tile's shape. Rescore the few candidates
        # with a fixed summation order so that a pair gets the same score in any tile.
        scores = (left[batch].take(rows, axis=0) * right.take(columns, axis=0)).sum(
            axis=1
        )
        scores /= left_scale[batch][rows] * right_scale[columns]
        rows, columns, scores = (
            values[scores > threshold] for values in (rows, columns, scores)
        )
        if measure.single_precision:
            scores = rank_scores = scores.astype(np.float32).astype(np.float64)
        else:
            rank_scores = arrays.quantize_scores(scores)
        top_indices, lengths = arrays.top_k_per_row(rows, rank_scores, depths[batch])
        other_ids, *detail_arrays = (
            targets[name].chunk(0).take(columns[top_indices])
            for name in ["id", *details]
        )
        matches = pa.StructArray.from_arrays(
            [other_ids, scores[top_indices], *detail_arrays],
            ["other_id", "score", *details],
        )
        yield ids[batch], depths[batch], arrays.to_lists(matches, lengths)
