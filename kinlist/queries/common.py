"""Shared query defaults and reference SQL for the cleaned input tables."""

from datetime import date

from pyspark.sql import SparkSession

from kinlist.runtime import new_scratch_path
from kinlist.sources.layout import RunFolders, run_date_after

# Default processing dates for the queries.
LAST_DAY = date(2025, 6, 30)
LAST_MONTH = LAST_DAY.replace(day=1)
RUN_DATE = run_date_after(LAST_DAY)


def resolve_run_folders(
    spark: SparkSession, base: str | None, run_date: str
) -> RunFolders:
    """Return a run date's folders under ``base``, defaulting to a new scratch folder."""
    return RunFolders(base or new_scratch_path(spark, "run"), run_date)


def valid_id_sql(column: str) -> str:
    """Return a SQL predicate that checks whether ``column`` is a valid id."""
    return f"coalesce(regexp_full_match({column}, '[1-9][0-9]{{0,17}}'), false)"


def as_of_sql(query: str, cutoff: date) -> str:
    """Rewrite ``query`` to read only the log rows that arrived before ``cutoff``."""
    for log_table in ("usage_log", "taken_log"):
        subquery = f"(SELECT * FROM {log_table} WHERE logged_at < TIMESTAMP '{cutoff}')"
        query = query.replace(f"FROM {log_table}", f"FROM {subquery}")
    return query


USAGE_SQL = f"""
SELECT try_cast(user_id AS BIGINT) AS user_id, try_cast(item_id AS BIGINT) AS item_id,
       nullif(period, '') AS period, nullif(score_rate, '') AS score_text, logged_at,
       CASE WHEN regexp_full_match(trim(score_rate, ' '), '-?[0-9]+([.][0-9]+)?')
            THEN try_cast(trim(score_rate, ' ') AS DOUBLE) END AS score,
       CASE WHEN score >= 70 THEN 'Y' ELSE 'N' END AS passed
FROM usage_log WHERE {valid_id_sql("user_id")} AND {valid_id_sql("item_id")}
"""

TAKEN_SQL = f"""
SELECT try_cast(user_id AS BIGINT) AS user_id, nullif(topic_id, '') AS topic_id, logged_at
FROM taken_log WHERE {valid_id_sql("user_id")}
"""

MEMBERSHIPS_SQL = f"""
SELECT DISTINCT nullif(segment_id, '') AS segment_id, try_cast(user_id AS BIGINT) AS user_id
FROM segment_map WHERE {valid_id_sql("user_id")}
"""

MEMBERS_SQL = f"SELECT * FROM ({MEMBERSHIPS_SQL}) WHERE segment_id IS NOT NULL"

GRADES_SQL = f"""
SELECT DISTINCT try_cast(user_id AS BIGINT) AS user_id,
       CASE grade WHEN '1' THEN 1 WHEN '2' THEN 2 ELSE 3 END AS grade
FROM user_profile WHERE {valid_id_sql("user_id")}
"""

CATALOG_SQL = """
SELECT nullif(topic_id, '') AS topic_id, nullif(topic_group, '') AS topic_group,
       nullif(topic_attr, '') AS topic_attr, grade_code
FROM topic_catalog
"""

ITEM_TOPICS_SQL = f"""
SELECT try_cast(item_id AS BIGINT) AS item_id, nullif(topic_id, '') AS topic_id
FROM item_topic WHERE {valid_id_sql("item_id")}
"""


def finite_sql(column: str) -> str:
    """Return a SQL predicate that checks a vector has no null, NaN or infinite elements."""
    return f"len(list_filter({column}, lambda x: isfinite(x))) = len({column})"


def _vectors_sql(side: str) -> str:
    return f"""
    SELECT segment_id, try_cast({side}_id AS BIGINT) AS {side}_id, features::DOUBLE[] AS features
    FROM {side}_vectors
    WHERE {valid_id_sql(f"{side}_id")} AND len(features) = 10 AND {finite_sql("features")}
    """


ITEM_VECTORS_SQL = _vectors_sql("item")
USER_VECTORS_SQL = _vectors_sql("user")
