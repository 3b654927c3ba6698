"""Published recommendation lists: TSV files with a header, partitioned by segment and grade.

Writers take one row per list and output one row per recommendation. They also take ``audience``,
the (segment_id, grade, user_id) rows that the lists were generated for, which determines the
number of output files per work item.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinlist.operators.blocks import Blocks
from kinlist.operators.lists import LIST, explode_lists
from kinlist.operators.segments import WORK_ITEM_KEY
from kinlist.runtime import checkpoint, repartition_for_compute
from kinlist.sources import files
from kinlist.sources.layout import RunFolders
from kinlist.sources.stores import overwrite_writer

LIST_SCHEMA = (
    "segment_id string, grade int, user_id bigint, recent_item bigint, "
    "reco_item bigint, reco_value double, reco_rank int"
)
TSV_DIALECT = {"header": True, "sep": "\t"}
# Approximate maximum number of lists per file, about 35 MB with full-length lists.
FILE_LISTS = 5_000

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary, "
    "segment_id string, grade int"
)


def read_lists(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """Read all output for a run date, including any incomplete output."""
    df = spark.read.csv(folders.lists, LIST_SCHEMA, **TSV_DIALECT)
    return df.select(*StructType.fromDDL(LIST_SCHEMA).names)


def read_packed_lists(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """Aggregate the output of ``read_lists`` back into one row per list."""
    ranked_expr = (
        "sort_array(collect_list(struct(reco_rank, reco_item, reco_value))) AS places"
    )
    array_exprs = ["places.reco_item AS reco_items", "places.reco_value AS reco_values"]
    lists = (
        read_lists(spark, folders)
        .groupBy(*LIST, "recent_item")
        .agg(F.expr(ranked_expr))
    )
    return lists.selectExpr(*LIST, "recent_item", *array_exprs)


def write_all_lists(lists: DataFrame, audience: DataFrame, folders: RunFolders) -> None:
    """Overwrite the run date's entire output with ``lists``."""
    overwrite_writer(_repartition_for_write(lists, audience), *WORK_ITEM_KEY).csv(
        folders.lists, **TSV_DIALECT
    )


def write_work_items(
    lists: DataFrame, audience: DataFrame, work_items: DataFrame, folders: RunFolders
) -> None:
    """Overwrite the partitions of ``work_items`` with ``lists``, leaving the others unchanged."""
    spark = lists.sparkSession
    if files.exists(spark, f"{folders.lists}/segment_id=*/grade=*/part-*"):
        lists = checkpoint(lists)
        # Dynamic partition overwrite skips work items that have no new rows, so an extra
        # write replaces their stale partitions with header-only files.
        non_empty_df = (
            lists.filter("size(reco_items) > 0").select(*WORK_ITEM_KEY).distinct()
        )
        stale_df = _list_written_work_items(spark, folders).join(
            work_items, WORK_ITEM_KEY, "left_semi"
        )
        header = TSV_DIALECT["sep"].join(
            explode_lists(lists).drop(*WORK_ITEM_KEY).columns
        )
        header_only_df = stale_df.join(
            non_empty_df, WORK_ITEM_KEY, "left_anti"
        ).withColumn("header", F.lit(header))
        _work_item_overwrite_writer(header_only_df).text(folders.lists)
    _work_item_overwrite_writer(_repartition_for_write(lists, audience)).csv(
        folders.lists, **TSV_DIALECT
    )


def _work_item_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*WORK_ITEM_KEY)


def _repartition_for_write(lists: DataFrame, audience: DataFrame) -> DataFrame:
    """Repartition to one file per small work item and several per large one, then explode.

    AQE would size partitions by the packed lists, which are much smaller than the output text.
    """
    blocked_df = Blocks(audience, WORK_ITEM_KEY, FILE_LISTS).assign(lists, "user_id")
    partitioned_df = repartition_for_compute(
        blocked_df, *WORK_ITEM_KEY, "block"
    ).sortWithinPartitions(*LIST)
    return explode_lists(partitioned_df.select(*lists.columns))


def _list_written_work_items(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """List the work items that have output files, without opening any file."""
    reader = spark.read.format("binaryFile").schema(_LISTING_SCHEMA)
    return reader.load(folders.lists).select(*WORK_ITEM_KEY).distinct()
