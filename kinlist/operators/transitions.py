"""Item-to-item transitions in users' usage histories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinlist.operators.numbering import top_n_per_group

_SOURCE_ITEM_KEY = ["segment_id", "item_id"]


def rank_next_items(usage: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` next items per segment and item, ranked by number of members.

    A history contains only each item's first use, ordered by period, log time and item id. Usage
    is deduplicated before the window, so even a shared account contributes one row per item.
    ``share`` is the fraction of all transitions from the source item, including those outside
    the top ``count``.
    """
    history_window = Window.partitionBy("user_id").orderBy("first_use", "item_id")
    transitions = (
        usage.groupBy("user_id", "item_id")
        .agg(F.min(F.struct("period", "logged_at")).alias("first_use"))
        .withColumn("next_item", F.lead("item_id").over(history_window))
        .filter("next_item IS NOT NULL")
        .join(members, "user_id")
        .groupBy(*_SOURCE_ITEM_KEY, "next_item")
        .agg(F.count("*").alias("n_users"))
        .withColumn(
            "share",
            F.col("n_users")
            / F.sum("n_users").over(Window.partitionBy(*_SOURCE_ITEM_KEY)),
        )
    )
    ranked = top_n_per_group(
        transitions,
        _SOURCE_ITEM_KEY,
        [F.desc("n_users"), "next_item"],
        count,
        "next_rank",
    )
    return ranked.select(
        *_SOURCE_ITEM_KEY, "next_rank", "next_item", "n_users", "share"
    )
