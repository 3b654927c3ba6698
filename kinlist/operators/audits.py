"""Data quality reports on the inputs: column profiles, referential integrity and item usage."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.functions.vectors import norm
from kinlist.runtime import create_literal_df, union_all

# 2^13 HyperLogLog registers give a standard error of 1.1% in at most 4 KB per item and month.
SKETCH_BITS = 13


class ForeignKey(NamedTuple):
    """A column whose values in table ``source`` are expected to exist in table ``target``."""

    source: str
    target: str
    column: str


EXTRACT_FOREIGN_KEYS = {
    "usage_segment": ForeignKey("usage_log", "segment_map", "user_id"),
    "usage_item": ForeignKey("usage_log", "item_topic", "item_id"),
    "member_profile": ForeignKey("segment_map", "user_profile", "user_id"),
    "map_topic": ForeignKey("item_topic", "topic_catalog", "topic_id"),
    "taken_topic": ForeignKey("taken_log", "topic_catalog", "topic_id"),
    "taken_segment": ForeignKey("taken_log", "segment_map", "user_id"),
}


def count_unmatched_values(
    load_table: Callable[[str], DataFrame], foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Count source rows, unmatched rows and distinct unmatched values for each foreign key.

    All source and target columns are stacked and grouped by value. Each table is scanned once and
    there is no join, so hot keys are reduced to counts by map-side aggregation.
    """
    stack_args_by_table = defaultdict(list)
    for check_name, foreign_key in foreign_keys.items():
        for table_name, n_rows in ((foreign_key.source, 1), (foreign_key.target, 0)):
            stack_args_by_table[table_name] += [
                F.lit(check_name),
                F.col(foreign_key.column).cast("string"),
                F.lit(n_rows),
            ]
    output_cols = ("check_name", "value", "n_rows")
    stacked = union_all(
        *(
            load_table(table_name).select(
                F.stack(F.lit(len(stack_args) // len(output_cols)), *stack_args).alias(
                    *output_cols
                )
            )
            for table_name, stack_args in stack_args_by_table.items()
        )
    )
    value_counts = (
        stacked.filter("value IS NOT NULL")
        .groupBy("check_name", "value")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("min(n_rows) > 0 AS is_missing"))
    )
    zero_counts = create_literal_df(
        stacked.sparkSession,
        [(check_name, 0) for check_name in foreign_keys],
        "check_name string, n_rows bigint",
    )
    return (
        union_all(value_counts, zero_counts)
        .groupBy("check_name")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(if(is_missing, n_rows, 0)) AS n_unmatched"),
            F.expr("count_if(is_missing) AS n_missing_values"),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, non-null values, distinct values and characters per column of string tables."""
    unpivoted = union_all(
        *(
            df.unpivot([], df.columns, "column_name", "value").withColumn(
                "table_name", F.lit(table_name)
            )
            for table_name, df in tables.items()
        )
    )
    zero_counts = create_literal_df(
        unpivoted.sparkSession,
        [
            (table_name, column, 0)
            for table_name, df in tables.items()
            for column in df.columns
        ],
        "table_name string, column_name string, count bigint",
    )
    return (
        union_all(
            unpivoted.groupBy("table_name", "column_name", "value").count(), zero_counts
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(value IS NULL, 0, count)) AS n_filled"),
            F.expr("count(value) AS n_distinct"),
            F.expr("sum(count * coalesce(length(value), 0)) AS n_chars"),
        )
    )


def classify_items(
    usage: DataFrame, item_topics: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the user count, catalog topic count and status of every used or mapped item.

    An item is 'unmapped' if it has no topic, 'retired' if none of its topics is in the catalog,
    'unused' if it has no users, and 'active' otherwise.
    """
    user_counts = usage.groupBy("item_id").agg(
        F.expr("count(DISTINCT user_id) AS n_users")
    )
    catalog_topics = catalog.selectExpr(
        "topic_id", "topic_id AS listed_topic"
    ).distinct()
    topic_counts = (
        item_topics.join(catalog_topics, "topic_id", "left")
        .groupBy("item_id")
        .agg(
            F.expr("count(topic_id) AS n_links"),
            F.expr("count(DISTINCT listed_topic) AS n_topics"),
        )
    )
    status = (
        F.when(F.col("n_links") == 0, "unmapped")
        .when(F.col("n_topics") == 0, "retired")
        .when(F.col("n_users") == 0, "unused")
        .otherwise("active")
    )
    return (
        user_counts.join(topic_counts, "item_id", "full")
        .fillna(0, ["n_users", "n_links", "n_topics"])
        .select("item_id", "n_users", "n_topics", status.alias("status"))
    )


def classify_vectors(stored_vectors: DataFrame, width: int) -> DataFrame:
    """Replace ``features`` with its width, its norm and its validation status for serving."""
    status = (
        F.when(F.col("width") != width, "wrong_width")
        .when(F.col("norm").isNull(), "not_finite")
        .when(F.col("norm") == 0, "zero")
        .otherwise("ok")
    )
    vector_stats = stored_vectors.withColumns(
        {"width": F.size("features"), "norm": norm("features")}
    )
    return vector_stats.withColumn("status", status).drop("features")


def estimate_item_audiences(usage: DataFrame) -> DataFrame:
    """Count rows and approximate distinct users per item and ``log_month``, plus an 'all' total.

    The total is the union of the monthly sketches, so the log is read and shuffled only once.
    """
    monthly_sketches = usage.groupBy(
        "item_id", F.expr("year(logged_at) * 100 + month(logged_at)").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(lpad(month, 6, '0'), 'all')) AS log_month"
        )
        .groupBy("item_id", "log_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )
