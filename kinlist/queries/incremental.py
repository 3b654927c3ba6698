"""Queries that store an earlier snapshot of a table and incrementally merge in newer data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinlist.operators.usage import USAGE_KEY
from kinlist.plans import incremental
from kinlist.plans.inputs import Inputs
from kinlist.plans.serving import Serving
from kinlist.queries.common import (
    LAST_DAY,
    LAST_MONTH,
    TAKEN_SQL,
    USAGE_SQL,
    as_of_sql,
    valid_id_sql,
)
from kinlist.queries.intake import PARSE_USAGE_LINES_SQL
from kinlist.queries.lists import STORED_VECTOR_LISTS_SQL
from kinlist.queries.ratings import IMPLICIT_RATINGS_SQL
from kinlist.queries.recency import MOST_RECENT_ITEM_SQL
from kinlist.runtime import new_scratch_path
from kinlist.sources.tables import read_table


def _active_on_last_day_sql(log_sql: str) -> str:
    return f"user_id IN (SELECT user_id FROM ({log_sql}) WHERE logged_at >= TIMESTAMP '{LAST_DAY}')"


def usage_files_merge(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Upsert the nightly usage files into the usage log, keyed by user, item and period."""
    store = incremental.StoredUsage(spark, base or new_scratch_path(spark, "usage"))
    store.rebuild(read_table(spark, data_dir, "usage_log"))
    store.merge(read_table(spark, data_dir, "usage_lines"))
    return store.table.read().selectExpr(
        *USAGE_KEY, "score_rate", "file_name AS source_file"
    )


USAGE_FILES_MERGE_SQL = f"""
SELECT user_id, item_id, period, score_rate, file_name AS source_file FROM (
    SELECT user_id, item_id, period, score_text AS score_rate, logged_at FROM ({USAGE_SQL})
    UNION ALL BY NAME
    SELECT try_cast(user_id AS BIGINT) AS user_id, try_cast(item_id AS BIGINT) AS item_id,
           period, score_rate, file_name, line_no
    FROM ({PARSE_USAGE_LINES_SQL})
    WHERE status = 'ok' AND {valid_id_sql("user_id")} AND {valid_id_sql("item_id")}
)
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id, period
    ORDER BY file_name DESC NULLS LAST, line_no DESC, logged_at DESC, score_rate DESC NULLS LAST
) = 1
"""


def ratings_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    last_run: date = LAST_DAY,
) -> DataFrame:
    """Store the ratings as of ``last_run``, then recompute them for users active since."""
    inputs = Inputs.from_parquet(spark, data_dir)
    store = incremental.StoredRatings(spark, base or new_scratch_path(spark, "ratings"))
    store.rebuild(inputs.before(last_run))
    store.catch_up(inputs, last_run)
    return store.table.read()


RATINGS_INCREMENTAL_MERGE_SQL = f"""
SELECT *, {_active_on_last_day_sql(USAGE_SQL)} AS refreshed FROM ({IMPLICIT_RATINGS_SQL})
"""


def recent_item_upsert(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    last_run: date = LAST_MONTH,
) -> DataFrame:
    """Store each member's latest item as of ``last_run``, then upsert from newer usage."""
    inputs = Inputs.from_parquet(spark, data_dir)
    store = incremental.StoredLatestItems(
        spark, base or new_scratch_path(spark, "latest-items")
    )
    store.rebuild(inputs.before(last_run))
    store.catch_up(inputs, last_run)
    return store.table.read()


RECENT_ITEM_UPSERT_SQL = f"""
SELECT latest.*, CASE
    WHEN earlier.item_id IS NULL THEN 'inserted'
    WHEN earlier.item_id = latest.item_id AND earlier.period IS NOT DISTINCT FROM latest.period
         AND earlier.score IS NOT DISTINCT FROM latest.score THEN 'kept'
    ELSE 'updated' END AS outcome
FROM ({MOST_RECENT_ITEM_SQL}) latest
LEFT JOIN ({as_of_sql(MOST_RECENT_ITEM_SQL, LAST_MONTH)}) earlier USING (segment_id, user_id)
"""


def lists_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    last_run: date = LAST_DAY,
) -> DataFrame:
    """Store the lists as of ``last_run``, then refresh users with new usage or taken topics."""
    inputs = Inputs.from_parquet(spark, data_dir)
    store = incremental.StoredLists(
        spark, base or new_scratch_path(spark, "lists"), Serving(inputs)
    )
    store.rebuild(inputs.before(last_run))
    store.catch_up(inputs, last_run)
    return store.read()


LISTS_INCREMENTAL_REFRESH_SQL = f"""
SELECT *, {_active_on_last_day_sql(USAGE_SQL)} OR {_active_on_last_day_sql(TAKEN_SQL)} AS refreshed
FROM ({STORED_VECTOR_LISTS_SQL})
"""
