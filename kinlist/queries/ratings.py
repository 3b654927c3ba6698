"""Queries on implicit ratings and the user-item rating matrix."""

from pyspark.sql import DataFrame, SparkSession

from kinlist.operators import ratings
from kinlist.plans.inputs import Inputs
from kinlist.queries.catalog import CATALOGUED_SQL
from kinlist.queries.common import MEMBERS_SQL, RUN_DATE, USAGE_SQL, resolve_run_folders
from kinlist.queries.segments import SEGMENT_GRADE_WORKLIST_SQL
from kinlist.sources import stores


def user_group_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct topics each member has used in each topic group."""
    inputs = Inputs.from_parquet(spark, data_dir)
    topic_counts = ratings.count_topics_per_group(
        inputs.usage, inputs.item_topics, inputs.catalog
    )
    return topic_counts.join(inputs.members, "user_id").select(
        "segment_id", *topic_counts.columns
    )


GROUP_RATINGS_SQL = f"""
SELECT user_id, topic_group, count(DISTINCT topic_id) AS n_topics,
       CASE WHEN n_topics > 6 THEN 5 WHEN n_topics > 4 THEN 4 WHEN n_topics > 2 THEN 3
            ELSE n_topics END::INTEGER AS rating
FROM ({USAGE_SQL}) JOIN ({CATALOGUED_SQL}) USING (item_id) GROUP BY user_id, topic_group
"""

USER_GROUP_BREADTH_SQL = f"""
SELECT segment_id, user_id, topic_group, n_topics
FROM ({GROUP_RATINGS_SQL}) JOIN ({MEMBERS_SQL}) USING (user_id)
"""


def implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a rating from 1 to 5 for each item a member has used, once per topic group."""
    return Inputs.from_parquet(spark, data_dir).ratings()


IMPLICIT_RATINGS_SQL = f"""
SELECT segment_id, user_id, item_id, coalesce(rating, 1) AS rating
FROM (SELECT DISTINCT user_id, item_id, topic_group
      FROM ({USAGE_SQL}) LEFT JOIN ({CATALOGUED_SQL}) USING (item_id))
LEFT JOIN ({GROUP_RATINGS_SQL}) USING (user_id, topic_group)
JOIN ({MEMBERS_SQL}) USING (user_id)
"""

SERVED_RATINGS_SQL = f"""
SELECT * FROM ({IMPLICIT_RATINGS_SQL}) SEMI JOIN ({SEGMENT_GRADE_WORKLIST_SQL}) USING (segment_id)
"""


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each segment's rating matrix: size, density, conflicting pairs and histogram."""
    return ratings.profile_rating_matrix(implicit_ratings(spark, data_dir))


_HISTOGRAM_SQL = ", ".join(
    f"count(*) FILTER (rating = {r}) AS n_rated_{r}" for r in range(1, 6)
)
RATING_MATRIX_PROFILE_SQL = f"""
WITH rated AS (
    SELECT *, count(DISTINCT rating) OVER (PARTITION BY segment_id, user_id, item_id) AS n_values,
           count(DISTINCT item_id) OVER (PARTITION BY segment_id, user_id) AS user_items
    FROM ({IMPLICIT_RATINGS_SQL})
)
SELECT segment_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, count(DISTINCT (user_id, item_id)) AS n_pairs,
       count(DISTINCT (user_id, item_id)) FILTER (n_values > 1) AS n_conflicts,
       n_pairs / (n_users * n_items) AS density, max(user_items) AS max_user_items, {_HISTOGRAM_SQL}
FROM rated GROUP BY segment_id
"""


def ratings_sorted_export(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    run_date: str = RUN_DATE,
) -> DataFrame:
    """Write each segment's ratings sorted by user with row numbers, and read them back."""
    folders = resolve_run_folders(spark, base, run_date)
    stores.save_ratings(implicit_ratings(spark, data_dir), folders)
    return stores.load_ratings(spark, folders)


RATINGS_SORTED_EXPORT_SQL = f"""
SELECT segment_id,
       row_number() OVER (PARTITION BY segment_id ORDER BY user_id, item_id, rating) AS row_no,
       user_id, item_id, rating
FROM ({IMPLICIT_RATINGS_SQL})
"""
