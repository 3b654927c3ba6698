"""Queries on each user's latest item and on next-item transitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinlist.operators import recency
from kinlist.operators.transitions import rank_next_items
from kinlist.plans.inputs import Inputs
from kinlist.queries.common import MEMBERS_SQL, USAGE_SQL
from kinlist.settings import ITEM_NEIGHBOURS

MONTHLY_RUNS = (
    *(date(2024, month, 1) for month in range(8, 13)),
    *(date(2025, month, 1) for month in range(1, 8)),
)


def _first_row_sql(order_by: str) -> str:
    return f"""
    SELECT user_id, item_id, period, score, passed FROM ({USAGE_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY {order_by}, item_id, score DESC NULLS LAST) = 1
    """


def most_recent_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's latest item, preferring passed items only within the latest period."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return recency.get_latest_items_per_member(inputs.usage, inputs.members)


LATEST_ITEMS_SQL = _first_row_sql("period DESC NULLS LAST, passed DESC")
MOST_RECENT_ITEM_SQL = (
    f"SELECT * FROM ({MEMBERS_SQL}) JOIN ({LATEST_ITEMS_SQL}) USING (user_id)"
)


def most_recent_passed_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's latest passed item, or their latest item if they have passed none."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return recency.get_latest_items_per_member(
        inputs.usage, inputs.members, passed_first=True
    )


MOST_RECENT_PASSED_ITEM_SQL = f"""
SELECT * FROM ({MEMBERS_SQL})
JOIN ({_first_row_sql("passed DESC, period DESC NULLS LAST")}) USING (user_id)
"""


def recent_item_backfill(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MONTHLY_RUNS
) -> DataFrame:
    """Backfill each user's latest item as of each run date (twelve monthly runs by default)."""
    usage = Inputs.from_parquet(spark, data_dir).usage
    return recency.get_latest_items_as_of(usage, run_dates).drop("score")


RECENT_ITEM_BACKFILL_SQL = f"""
SELECT run::DATE AS run_date, user_id, item_id, period, passed
FROM generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) runs(run)
JOIN ({USAGE_SQL}) ON logged_at < run
QUALIFY row_number() OVER (
    PARTITION BY run, user_id ORDER BY period DESC NULLS LAST, passed DESC, item_id) = 1
"""


def next_item_transitions(
    spark: SparkSession, data_dir: str, count: int = ITEM_NEIGHBOURS
) -> DataFrame:
    """Return the most frequent next items for each item in each segment."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return rank_next_items(inputs.usage, inputs.members, count)


NEXT_ITEM_TRANSITIONS_SQL = f"""
WITH first_uses AS (
    SELECT * FROM ({USAGE_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY period NULLS FIRST, logged_at) = 1
), steps AS (
    SELECT user_id, item_id, lead(item_id) OVER (
        PARTITION BY user_id ORDER BY period NULLS FIRST, logged_at, item_id) AS next_item
    FROM first_uses
), counted AS (
    SELECT segment_id, item_id, next_item, count(DISTINCT user_id) AS n_users
    FROM steps JOIN ({MEMBERS_SQL}) USING (user_id) WHERE next_item IS NOT NULL GROUP BY ALL
)
SELECT segment_id, item_id,
       (row_number() OVER (same_start ORDER BY n_users DESC, next_item))::INTEGER AS next_rank,
       next_item, n_users, n_users / sum(n_users) OVER same_start AS share
FROM counted WINDOW same_start AS (PARTITION BY segment_id, item_id) QUALIFY next_rank <= 20
"""
