"""Implicit ratings: the more topics a user has used in a group, the higher its items are rated.

Usage is first deduplicated to (user, item) pairs, so each account contributes at most one row per
item regardless of its usage volume.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinlist.functions.columns import breadth_rating
from kinlist.operators.catalog import with_topics
from kinlist.settings import RATINGS

MEMBER = ["segment_id", "user_id"]
PAIR = [*MEMBER, "item_id"]

# Target number of raw usage rows (before deduplication) per rating task.
TASK_USES = 1_000_000


def get_used_items(usage: DataFrame) -> DataFrame:
    """Return distinct (user_id, item_id) pairs."""
    return usage.select("user_id", "item_id").distinct()


def count_topics_per_group(
    usage: DataFrame, item_topics: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count distinct topics per user and topic group, treating null as its own group."""
    return (
        with_topics(usage, item_topics, catalog)
        .groupBy("user_id", "topic_group")
        .agg(F.count_distinct("topic_id").alias("n_topics"))
    )


def implicit_ratings(
    usage: DataFrame, members: DataFrame, item_topics: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one (segment_id, user_id, item_id, rating) row per member, used item and topic group.

    An item in several groups is rated once per group. A topic without a group, or an item
    without a catalogued topic, gets the lowest rating.

    Eagerly counts the usage rows to choose the number of partitions.
    """
    used_items = _used_items_by_user(usage).join(members, "user_id")
    used_topics = with_topics(used_items, item_topics, catalog, "left")
    # A user's row count within a group is bounded by the catalog. The number of ungrouped items
    # is not, so each of those gets its own window partition.
    group_window = Window.partitionBy(
        "user_id", "topic_group", "segment_id", "ungrouped_item"
    )
    topic_rank = F.dense_rank().over(group_window.orderBy("topic_id"))
    return (
        used_topics.withColumn(
            "ungrouped_item", F.expr("if(topic_group IS NULL, item_id, NULL)")
        )
        .withColumn("topic_no", F.when(F.isnotnull("topic_group"), topic_rank))
        .withColumn("n_topics", F.max("topic_no").over(group_window))
        .drop("topic_id", "topic_no")
        .distinct()
        .select(*PAIR, breadth_rating("n_topics").alias("rating"))
    )


def get_max_ratings(ratings: DataFrame) -> DataFrame:
    """Return the maximum rating for each member and item."""
    return ratings.groupBy(*PAIR).agg(F.max("rating").alias("rating"))


def profile_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Compute the size, density and rating histogram of each segment's rating matrix in one pass."""
    histogram_cols = [f"n_rated_{rating}" for rating in RATINGS]
    count_cols = ["n_ratings", "n_conflicts", *histogram_cols]
    pair_counts = ratings.groupBy(*PAIR).agg(
        F.expr("count(*) AS n_ratings"),
        F.expr("bigint(min(rating) < max(rating)) AS n_conflicts"),
        *(
            F.expr(f"count_if(rating = {rating}) AS n_rated_{rating}")
            for rating in RATINGS
        ),
    )
    marginal_counts = pair_counts.groupingSets(
        [MEMBER, ["segment_id", "item_id"]], *PAIR
    ).agg(
        F.expr("count(*) AS n_pairs"), *(F.sum(name).alias(name) for name in count_cols)
    )
    user_filter = "FILTER (WHERE user_id IS NOT NULL)"
    totals = marginal_counts.groupBy("segment_id").agg(
        F.expr("count(user_id) AS n_users"),
        F.expr("count(item_id) AS n_items"),
        F.expr(f"max(n_pairs) {user_filter} AS max_user_items"),
        *(
            F.expr(f"sum({name}) {user_filter} AS {name}")
            for name in ["n_pairs", *count_cols]
        ),
    )
    return totals.selectExpr(
        "segment_id",
        "n_ratings",
        "n_users",
        "n_items",
        "n_pairs",
        "n_conflicts",
        "n_pairs / (double(n_users) * n_items) AS density",
        "max_user_items",
        *histogram_cols,
    )


def _used_items_by_user(usage: DataFrame) -> DataFrame:
    """Repartition ``get_used_items`` by user, scaling the partition count with the usage volume.

    The rating sort and all downstream per-user aggregations reuse these partitions, and together
    need about 100 times the pairs' shuffle size. Adaptive query execution sees only the shuffle
    size, so the partition count is set explicitly.
    """
    n_cores = usage.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(usage.count() / TASK_USES), n_cores)
    return get_used_items(usage).repartition(n_partitions, "user_id")
