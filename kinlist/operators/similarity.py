"""Cosine similarity within groups of vectors.

Input rows have the group keys, an ``id`` and finite ``features`` of equal dimension. Zero vectors
are excluded because their cosine similarity is undefined.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinlist.functions.arrays import iter_row_slices, to_matrix, nonzero_indices
from kinlist.functions.vectors import is_nonzero
from kinlist.operators.approximate import approximate_matches
from kinlist.operators.blocks import Blocks, map_blocks
from kinlist.operators.search import best_matches, explode_matches
from kinlist.operators.tiles import Grid, map_block_pairs

# All-pairs block size: the minimum number of vectors, and the element count that limits growth.
PAIR_BLOCK_ROWS = 512
PAIR_BLOCK_NUMBERS = 2**21
TILES_PER_CORE = 16
# Number of similarity matrix columns held in memory at once for each row batch.
SPAN_COLUMNS = 2_048
QUANTILE_ACCURACY = 1_024


def select_nonzero_vectors(
    vectors: DataFrame, id_col: str, keys: Sequence[str]
) -> DataFrame:
    """Drop zero vectors and select the (keys, id, features) columns that this module expects."""
    return vectors.filter(is_nonzero("features")).select(
        *keys, F.col(id_col).alias("id"), "features"
    )


def compute_positive_cosine_pairs(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (keys, id, other_id, cosine) for all pairs of different ids with a positive cosine.

    Each pair is computed once and emitted in both directions. The output is inherently quadratic
    in the group size; nothing else in the library depends on it.
    """
    blocks = Blocks(vectors, keys, _pairwise_block_size(vectors.sparkSession))
    return map_block_pairs(
        vectors,
        blocks,
        _iter_symmetric_pairs,
        "id bigint, other_id bigint, cosine double",
    )


def find_nearest_matches(
    vectors: DataFrame, keys: Sequence[str], count: int, approximate: bool = False
) -> DataFrame:
    """Return (keys, id, matches) per vector, with its ``count`` nearest neighbours as an array."""
    search_args = vectors.withColumn("depth", F.lit(count)), vectors, keys
    if approximate:
        return approximate_matches(*search_args).drop("depth")
    return best_matches(*search_args, Grid.within(vectors, keys)).drop("depth")


def find_top_neighbours(
    vectors: DataFrame, keys: Sequence[str], count: int, approximate: bool = False
) -> DataFrame:
    """Return each vector's top ``count`` matches as (keys, id, neighbour_rank, other_id, cosine)."""
    matches = explode_matches(
        find_nearest_matches(vectors, keys, count, approximate), keys
    )
    return matches.withColumnsRenamed({"rank": "neighbour_rank", "score": "cosine"})


def estimate_similarity_quantiles(
    vectors: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate percentiles of each group's positive cosines, in time linear in the group size.

    The same algorithm is used for all group sizes. Vectors are hashed into blocks of up to about
    ``accuracy`` rows and compared pairwise within each block. Each block's sorted cosines are
    summarised by ``accuracy`` evenly spaced samples, weighted in proportion to the number of
    cosines they represent. The rank error is on the order of 1 / ``accuracy``.
    """
    blocked = Blocks(vectors, keys, accuracy).assign(vectors, "id")
    kernel = partial(_sample_cosine_quantiles, count=accuracy)
    window = Window.partitionBy(*keys)
    percent = (
        100
        * F.sum("weight").over(window.orderBy("cosine"))
        / F.sum("weight").over(window)
    )
    # Bucket cosines at six decimals to bound the number of rows per group.
    cdf = (
        map_blocks(blocked, keys, ["block"], kernel, "cosine double, weight bigint")
        .groupBy(*keys, F.rint(F.col("cosine") * 1e6))
        .agg(F.max("cosine").alias("cosine"), F.sum("weight").alias("weight"))
        .withColumn("percent", percent)
    )
    estimates = (
        cdf.withColumn("percent_point", F.explode(F.lit(list(percentiles))))
        .filter("percent >= percent_point")
        .groupBy(*keys, "percent_point")
        .agg(F.min("cosine").alias("cosine"))
    )
    sizes = vectors.groupBy(*keys).agg(F.count("*").alias("n_items"))
    return estimates.join(sizes, list(keys)).select(
        *keys, "percent_point", "n_items", "cosine"
    )


def _pairwise_block_size(spark: SparkSession) -> Column:
    """Return an aggregate expression for a block size that scales with the group size.

    Each vector is shuffled once per block in its group, so use just enough blocks to keep all
    cores busy, adding more only to bound task memory.
    """
    target_blocks = math.ceil(
        math.sqrt(2 * TILES_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    max_rows = F.floor(PAIR_BLOCK_NUMBERS / F.max(F.size("features")))
    block_rows = F.least(F.ceil(F.count("*") / target_blocks), max_rows)
    return F.greatest(block_rows, F.lit(PAIR_BLOCK_ROWS))


def _iter_positive_pairs(first: pa.Table, second: pa.Table) -> Iterator[Sequence]:
    """Yield the ids and cosines of a tile's unordered pairs that have a positive cosine."""
    left = to_matrix(first["features"])
    right = to_matrix(second["features"])
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    left_ids = first["id"].to_numpy()
    right_ids = second["id"].to_numpy()
    for row_slice, col_slice in product(
        iter_row_slices(len(left)), iter_row_slices(len(right), SPAN_COLUMNS)
    ):
        # Dividing after the product keeps the cosine of orthogonal vectors at exactly zero.
        cosines = (
            left[row_slice]
            @ right[col_slice].T
            / np.outer(left_norms[row_slice], right_norms[col_slice])
        )
        keep_mask = cosines > 0
        if first is second:
            keep_mask &= left_ids[row_slice, None] < right_ids[col_slice]
        rows, columns = nonzero_indices(keep_mask)
        yield left_ids[row_slice][rows], right_ids[col_slice][columns], cosines[
            keep_mask
        ]


def _iter_symmetric_pairs(first: pa.Table, second: pa.Table) -> Iterator[Sequence]:
    for ids, other_ids, cosines in _iter_positive_pairs(first, second):
        yield ids, other_ids, cosines
        yield other_ids, ids, cosines


def _sample_cosine_quantiles(block: pa.Table, count: int) -> Iterator[Sequence]:
    cosines = np.sort(
        np.concatenate([scores for _, _, scores in _iter_positive_pairs(block, block)])
    )
    if n_pairs := len(cosines):
        yield cosines[np.arange(1, 2 * count, 2) * n_pairs // (2 * count)], np.full(
            count, n_pairs
        )
