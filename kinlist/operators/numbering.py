"""Row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlist.runtime import checkpoint, materialize_lookup


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | Column,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    With a constant limit, Spark also applies the per-group limit on the map side.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def number_rows(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each non-null group, without shuffling a group to one task.

    Rows are range-partitioned, sorted and counted per partition. A window over just those counts
    gives each partition its starting offset. The checkpoint fixes the sampled range boundaries,
    so that row numbers stay consistent across task retries.
    """
    partitioned = checkpoint(
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {
                "range_no": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    running_count = F.sum("n_rows").over(
        Window.partitionBy(group_col).orderBy("range_no")
    )
    offsets = materialize_lookup(
        partitioned.groupBy(group_col, "range_no")
        .agg(F.count("*").alias("n_rows"), F.max("position").alias("last"))
        .select(group_col, "range_no", (running_count - F.col("last")).alias("shift"))
    )
    row_number = (F.col("position") + F.col("shift")).alias(output_col)
    return partitioned.join(offsets, [group_col, "range_no"]).select(
        *df.columns, row_number
    )


def with_dense_id(df: DataFrame, group_col: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``dense_id``, a 0-based 32-bit row index within each group."""
    overflow_error = "raise_error('More distinct ids than 32 bits can number')"
    return number_rows(df, group_col, order_by, "row_no").selectExpr(
        *df.columns,
        f"coalesce(try_cast(row_no - 1 AS int), {overflow_error}) AS dense_id",
    )
