"""Tiled all-pairs comparison within groups, without a cross join.

Both sides of a group are hash-partitioned into blocks by ``id``, and each pair of blocks (a tile)
is processed by one task. Only vectors are shuffled. Pairs exist only as cells of a bounded matrix
inside the task, which emits just the cells that the caller needs.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.functions.arrays import find_indices
from kinlist.operators.blocks import (
    Blocks,
    Kernel,
    assign_block,
    explode_blocks,
    map_blocks,
    find_oversized_groups,
)
from kinlist.runtime import union_all

TILE_ROWS = 4_096
HEAVY_TILE_ROWS = 512
TILE_COLUMNS = 8_192

_ROLES = _ROW, _COLUMN, _CELL = range(3)
_TILE = ["row_block", "column_block"]


class Grid:
    """Partitioning of each group's matrix into tiles.

    Args:
        sizes: Per-group upper bounds ``n_rows`` and ``n_columns`` on each side's number of ids.
        heavy_rows: Use fewer rows per tile, for rows that each consume or produce many cells.

    Attributes:
        splits_columns: Whether any group's columns span more than one tile.
    """

    def __init__(self, sizes: DataFrame, keys: Sequence[str], heavy_rows: bool = False):
        self._keys = list(keys)
        tile_rows = HEAVY_TILE_ROWS if heavy_rows else TILE_ROWS
        block_counts = sizes.selectExpr(
            *keys,
            f"int(greatest(ceil(n_rows / {tile_rows}), 1)) AS n_row_blocks",
            f"int(greatest(ceil(n_columns / {TILE_COLUMNS}), 1)) AS n_column_blocks",
        )
        self._oversized = find_oversized_groups(
            block_counts.filter("n_row_blocks > 1 OR n_column_blocks > 1")
        )
        self._any_split = self._oversized is not None
        self.splits_columns = (
            self._any_split
            and not self._oversized.filter("n_column_blocks > 1").isEmpty()
        )

    @classmethod
    def between(
        cls,
        rows: DataFrame,
        columns: DataFrame,
        keys: Sequence[str],
        heavy_rows: bool = False,
    ) -> "Grid":
        """Build a grid for two inputs with one row per id. It is also valid for their subsets."""
        combined = union_all(
            rows.selectExpr(*keys, "1 AS row"), columns.selectExpr(*keys, "1 AS col")
        )
        counts = [F.expr("count(row) AS n_rows"), F.expr("count(col) AS n_columns")]
        return cls(combined.groupBy(*keys).agg(*counts), keys, heavy_rows)

    @classmethod
    def within(
        cls, df: DataFrame, keys: Sequence[str], heavy_rows: bool = False
    ) -> "Grid":
        """Build a grid whose rows and columns both come from ``df``."""
        counts = [F.expr("count(*) AS n_rows"), F.expr("count(*) AS n_columns")]
        return cls(df.groupBy(*keys).agg(*counts), keys, heavy_rows)

    def map(
        self,
        rows: DataFrame,
        columns: DataFrame,
        keys: Sequence[str],
        kernel: Kernel,
        output: str,
        cells: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``kernel(rows, columns, cells)`` on every tile that has both rows and columns.

        Args:
            rows: The keys, an ``id``, and any fields the kernel needs; likewise for ``columns``.
            keys: The grid's group keys, plus any keys that subdivide its groups.
            cells: Individual (keys, id, other_id) pairs, each routed only to its own tile.
        """

        def process_tile(tile: pa.Table) -> Iterable[Sequence]:
            inputs = [_filter_tile(tile, "role", role) for role in _ROLES]
            return kernel(*inputs) if inputs[0].num_rows and inputs[1].num_rows else ()

        tiled_dfs = [
            self._placed(rows, _ROW, "id", None),
            self._placed(columns, _COLUMN, None, "id"),
        ]
        if cells is not None:
            tiled_dfs.append(self._placed(cells, _CELL, "id", "other_id"))
        return map_blocks(
            union_all(*tiled_dfs),
            keys,
            _TILE if self._any_split else [],
            process_tile,
            output,
        )

    def _placed(
        self, df: DataFrame, role: int, row_id: str | None, column_id: str | None
    ) -> DataFrame:
        """Assign a block per axis by id, replicating to all blocks on an axis with no id column."""
        df = df.withColumn("role", F.lit(role))
        if self._any_split:
            df = df.join(self._oversized, self._keys, "left")
            for block_col, id_col in zip(_TILE, (row_id, column_id)):
                n_blocks = f"coalesce(n_{block_col}s, 1)"
                df = df.withColumn(
                    block_col,
                    (
                        assign_block(n_blocks, id_col)
                        if id_col
                        else explode_blocks(n_blocks)
                    ),
                )
        return df.drop("n_row_blocks", "n_column_blocks")


class TileIndex:
    """Row and column indices of (id, other_id) pairs within a tile. Unknown ids are ignored."""

    def __init__(self, rows: pa.Table, columns: pa.Table, pairs: pa.Table):
        coords = np.empty((2, 0), dtype=np.int32)
        if pairs.num_rows:
            row_idx = find_indices(pairs["id"], rows["id"])
            col_idx = find_indices(pairs["other_id"], columns["id"])
            coords = np.stack([row_idx, col_idx])[:, (row_idx >= 0) & (col_idx >= 0)]
        self._rows, self._columns = coords[:, np.argsort(coords[0])]

    def within(self, row_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, column) indices of the pairs in ``row_slice``, relative to its start."""
        start, stop = np.searchsorted(self._rows, [row_slice.start, row_slice.stop])
        return self._rows[start:stop] - row_slice.start, self._columns[start:stop]


def map_block_pairs(
    df: DataFrame, blocks: Blocks, kernel: Kernel, output: str
) -> DataFrame:
    """Run ``kernel(first, second)`` once per unordered pair of a group's blocks.

    For a symmetric metric this is half the work of a ``Grid``. On the diagonal, ``second`` is
    the same object as ``first``.
    """

    def process_tile(tile: pa.Table) -> Iterable[Sequence]:
        row_block, column_block = (tile[name][0].as_py() for name in _TILE)
        first = _filter_tile(tile, "block", row_block)
        second = (
            first
            if row_block == column_block
            else _filter_tile(tile, "block", column_block)
        )
        return kernel(first, second) if first.num_rows and second.num_rows else ()

    tiled_df = (
        blocks.assign(df, "id")
        .withColumn("partner", explode_blocks("n_blocks"))
        .selectExpr(
            *df.columns,
            "block",
            "least(block, partner) AS row_block",
            "greatest(block, partner) AS column_block",
        )
    )
    return map_blocks(tiled_df, blocks.keys, _TILE, process_tile, output)


def _filter_tile(tile: pa.Table, name: str, value: int) -> pa.Table:
    return tile.filter(pc.equal(tile[name], value))
