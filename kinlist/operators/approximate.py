"""Approximate nearest-neighbour search for groups too large for an all-pairs comparison.

Builds an inverted-file (IVF) index in Spark. About one in ``TARGETS_PER_PIVOT`` targets is sampled
by hash as a pivot. Each target is assigned to the cells of its nearest few pivots, and each query
probes only the cells of its own nearest pivots. Pivots follow the density of the data, so cell
sizes stay roughly balanced.

Finding the nearest pivots is the same problem with far fewer targets, and is solved recursively.
Each level has a fixed cost per vector, so the total cost is O(n log n). The same algorithm is used
at every size, with one optimisation that does not affect the result: a group with so few pivots
that every target would be assigned to every cell is treated as a single cell.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.operators.numbering import top_n_per_group
from kinlist.operators.search import (
    COSINE,
    SIMILARITY,
    Metric,
    find_matches_per_tile,
    merge_matches,
)
from kinlist.operators.tiles import Grid
from kinlist.runtime import checkpoint, materialize_lookup, union_all

TARGETS_PER_PIVOT = 64
# Number of cells each target is assigned to and each query probes. Together they give about
# 95% recall on uniformly distributed 10-dimensional vectors.
TARGET_CELLS = 4
QUERY_CELLS = "int(ceil(4 + 1.2 * sqrt(depth)))"


def approximate_matches(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    measure: Metric = SIMILARITY,
    level: int = 0,
) -> DataFrame:
    """Approximate ``best_matches`` for a normalised metric. A few top matches may be missed.

    An id must refer to the same vector in both inputs. Scores are exact cosine similarities, and
    results are deterministic and independent of partitioning. Each ``level`` of the index samples
    its pivots with a different hash.
    """
    keys = list(keys)
    queries = checkpoint(queries)
    # Duplicate vectors tie and ties are broken by lowest id, so excess duplicates can never match.
    # Dropping them prevents a heavily duplicated vector from skewing one cell.
    max_depth = queries.agg(F.max("depth")).first()[0] or 0
    targets = checkpoint(
        top_n_per_group(targets, [*keys, "features"], ["id"], max_depth + 1, "copy_no")
    )
    pivots = targets.filter(
        f"copy_no = 1 AND pmod(xxhash64({level}, id), {TARGETS_PER_PIVOT}) = 0"
    )
    indexed_groups = materialize_lookup(
        pivots.groupBy(*keys).count().filter(F.col("count") > TARGET_CELLS)
    )
    cells = None
    if not indexed_groups.isEmpty():
        inputs = (
            df.join(indexed_groups, keys, "left_semi")
            for df in (queries, targets, pivots)
        )
        cells = _find_nearest_cells(*inputs, keys, level)

    def assign_cells(df: DataFrame, n_cells: str | int) -> DataFrame:
        if cells is None:
            return df.withColumn("cell", F.lit(0))
        nearest_cells_sql = f"coalesce(slice(cells, 1, {n_cells}), array(0L))"
        with_cells = df.join(cells, [*keys, "id"], "left")
        return with_cells.selectExpr(
            *df.columns, f"explode({nearest_cells_sql}) AS cell"
        )

    inputs = assign_cells(queries, QUERY_CELLS), assign_cells(
        targets.drop("copy_no"), TARGET_CELLS
    )
    search_args = *inputs, [*keys, "cell"]
    return merge_matches(
        find_matches_per_tile(*search_args, Grid.between(*search_args), measure),
        keys,
        measure,
    )


def _find_nearest_cells(
    queries: DataFrame,
    targets: DataFrame,
    pivots: DataFrame,
    keys: list[str],
    level: int,
) -> DataFrame:
    """Return the nearest ``cells`` for each id, enough for its use as a query or a target."""
    combined = union_all(
        queries.withColumn("depth", F.expr(QUERY_CELLS)),
        targets.withColumn("depth", F.lit(TARGET_CELLS)),
    )
    vectors = combined.groupBy(*keys, "id").agg(
        F.first("features").alias("features"), F.max("depth").alias("depth")
    )
    pivots = pivots.select(*keys, "id", "features")
    nearest_pivots = approximate_matches(vectors, pivots, keys, COSINE, level + 1)
    return checkpoint(
        nearest_pivots.selectExpr(*keys, "id", "matches.other_id AS cells")
    )
