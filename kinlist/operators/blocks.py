"""Split skewed groups into blocks of bounded size and process them block by block.

A single segment or popular item can account for a third of all rows. Groups are therefore counted
first, and those above a size limit are hash-partitioned into as many blocks as needed. No rows are
dropped, and groups that fit in one block are not split.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from kinlist.runtime import (
    BROADCAST_ROWS,
    checkpoint,
    create_literal_df,
    repartition_for_compute,
)

# A kernel takes the Arrow tables of one block and yields batches, each a sequence of columns.
Kernel = Callable[..., Iterable[Sequence]]


class Blocks:
    """Block counts for each group in ``df``, targeting about ``rows_per_block`` rows per block.

    ``rows_per_block`` may be an aggregate expression, which sets the block size per group.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], rows_per_block: int | Column
    ):
        self.keys = list(keys)
        n_blocks = F.ceil(F.count("*") / rows_per_block).cast("int")
        block_counts = df.groupBy(*keys).agg(n_blocks.alias("n_blocks"))
        self._oversized = find_oversized_groups(block_counts.where("n_blocks > 1"))
        self.any_split = self._oversized is not None

    def assign(self, df: DataFrame, *by: str) -> DataFrame:
        """Add the group's ``n_blocks`` and a ``block`` index hashed from the ``by`` columns."""
        if not self.any_split:
            return df.selectExpr("*", "1 AS n_blocks", "0 AS block")
        return self._with_counts(df).withColumn("block", assign_block("n_blocks", *by))

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into single-block groups and oversized groups (None if there are none)."""
        if not self.any_split:
            return df, None
        return tuple(
            df.join(self._oversized, self.keys, how) for how in ("anti", "semi")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``block`` of its group."""
        with_counts = self._with_counts(df)
        return with_counts.withColumn("block", explode_blocks("n_blocks")).drop(
            "n_blocks"
        )

    def _with_counts(self, df: DataFrame) -> DataFrame:
        return df.join(self._oversized, self.keys, "left").fillna(1, "n_blocks")


def find_oversized_groups(block_counts: DataFrame) -> DataFrame | None:
    """Return the block counts of oversized groups as a lookup table, or None if empty.

    The table is usually small, in which case it is broadcast.
    """
    head = block_counts.take(BROADCAST_ROWS + 1)
    if len(head) > BROADCAST_ROWS:
        return checkpoint(block_counts)
    if not head:
        return None
    return F.broadcast(
        create_literal_df(block_counts.sparkSession, head, block_counts.schema)
    )


def assign_block(n_blocks: str, *names: str) -> Column:
    """Hash the columns in ``names`` to a zero-based block index."""
    return F.expr(f"int(pmod(xxhash64({', '.join(names)}), {n_blocks}))")


def explode_blocks(n_blocks: str) -> Column:
    """Generate one row per block index."""
    return F.explode(F.expr(f"sequence(0, {n_blocks} - 1)"))


def salted_join(users: DataFrame, lookup: DataFrame, blocks: Blocks) -> DataFrame:
    """Join ``users`` to ``lookup`` on ``blocks.keys``, salting hot keys by block.

    Downstream work is hundreds of times the size of ``users``, so skew becomes a problem long
    before adaptive query execution (AQE) would detect it in the input.
    """
    join_keys = blocks.keys
    if blocks.any_split:
        users = blocks.assign(users, "user_id")
        lookup = blocks.replicate(lookup)
        join_keys = [*join_keys, "block"]
    return (
        repartition_for_compute(users, *join_keys)
        .join(lookup.hint("merge"), join_keys)
        .drop("n_blocks", "block")
    )


def map_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    kernel: Kernel,
    output: str,
) -> DataFrame:
    """Run ``kernel`` on each block of each group, returning the ``keys`` and ``output`` columns."""
    schema = _result_schema(df, keys, output)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        yield from _keyed_batches(table, keys, kernel(table), arrow_schema)

    return (
        repartition_for_compute(df, *keys, *block_cols)
        .groupBy(*keys, *block_cols)
        .applyInArrow(apply_kernel, schema)
    )


def cogroup_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], kernel: Kernel, output: str
) -> DataFrame:
    """Cogroup both inputs and run ``kernel`` on each ``block`` that has rows on both sides.

    An input is not shuffled again if ``repartition_for_compute`` has already partitioned it by
    ``keys`` and ``block``.
    """
    schema = _result_schema(left, keys, output)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(first: pa.Table, second: pa.Table) -> pa.Table:
        batches = kernel(first, second) if first.num_rows and second.num_rows else ()
        return pa.Table.from_batches(
            _keyed_batches(first, keys, batches, arrow_schema), arrow_schema
        )

    block_keys = [*keys, "block"]
    # Re-alias the columns to avoid ambiguous references when one side is derived from the other.
    left = repartition_for_compute(left, *block_keys)
    right = repartition_for_compute(right.toDF(*right.columns), *block_keys)
    return (
        left.groupBy(*block_keys)
        .cogroup(right.groupBy(*block_keys))
        .applyInArrow(apply_kernel, schema)
    )


def _result_schema(df: DataFrame, keys: Sequence[str], output: str) -> StructType:
    key_fields = [StructField(key, df.schema[key].dataType) for key in keys]
    return StructType([*key_fields, *StructType.fromDDL(output)])


def _keyed_batches(
    block: pa.Table, keys: Sequence[str], batches: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in batches:
        if n_rows := len(columns[0]):
            key_columns = [pa.repeat(block[key][0], n_rows) for key in keys]
            yield from pa.table([*key_columns, *columns], schema=schema).to_batches()
