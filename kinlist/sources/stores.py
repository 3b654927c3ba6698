"""Parquet tables per run date: models, rating matrices, id mappings, validated and rejected rows.

Rewriting a run date overwrites only that date's table. Reads use explicit schemas, which also
prevents partition type inference from parsing segment '007' as the integer 7.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from kinlist.operators.numbering import number_rows
from kinlist.sources.layout import RunFolders

FACTORS_SCHEMA = "segment_id string, side string, vector_id bigint, n_ratings bigint, features array<float>"
RATINGS_SCHEMA = (
    "segment_id string, row_no bigint, user_id bigint, item_id bigint, rating int"
)
DENSE_IDS_SCHEMA = "side string, source_id bigint, dense_id int, n_rows bigint"


def overwrite_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that overwrites all partitions, ignoring the session's overwrite mode."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_cols)


def save_factors(factors: DataFrame, folders: RunFolders) -> None:
    """Save trained factor vectors with their original ids, partitioned by segment."""
    sorted_df = factors.hint("rebalance", "segment_id").sortWithinPartitions(
        "segment_id", "side"
    )
    overwrite_writer(sorted_df, "segment_id").parquet(folders.models)


def load_factors(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """Load the factor vectors written by ``save_factors`` for a run date."""
    return _read(spark, folders.models, FACTORS_SCHEMA)


def save_ratings(ratings: DataFrame, folders: RunFolders) -> None:
    """Save ratings partitioned by segment, numbered and sorted by user, item and rating.

    Large segments are written by multiple tasks, each handling a contiguous range of rows.
    """
    numbered_df = number_rows(
        ratings, "segment_id", ["user_id", "item_id", "rating"], "row_no"
    )
    sorted_df = numbered_df.sortWithinPartitions("segment_id", "row_no")
    overwrite_writer(sorted_df, "segment_id").parquet(folders.ratings)


def load_ratings(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """Load the saved ratings. Filters on ``segment_id`` use partition pruning."""
    return _read(spark, folders.ratings, RATINGS_SCHEMA)


def save_dense_ids(mapping: DataFrame, folders: RunFolders) -> None:
    """Save the user and item mappings between original and dense ids."""
    overwrite_writer(mapping, "side").parquet(folders.dense_ids)


def load_dense_ids(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """Load the mappings written by ``save_dense_ids`` for a run date."""
    return _read(spark, folders.dense_ids, DENSE_IDS_SCHEMA)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet and restore the declared column order, as Spark puts partition columns last."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )
