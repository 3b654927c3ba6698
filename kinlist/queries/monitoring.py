"""Queries that monitor list staleness, list composition, model drift and segment turnover."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinlist.operators import cleaning, monitoring
from kinlist.plans.inputs import Inputs
from kinlist.plans.reports import audit_lists
from kinlist.plans.serving import Serving
from kinlist.plans.training import measure_model_drift
from kinlist.queries.catalog import CATALOGUED_SQL, GRADE_CATALOG_SQL
from kinlist.queries.common import (
    LAST_MONTH,
    MEMBERS_SQL,
    TAKEN_SQL,
    USAGE_SQL,
    as_of_sql,
    valid_id_sql,
)
from kinlist.queries.lists import STORED_VECTOR_LISTS_SQL
from kinlist.queries.recency import LATEST_ITEMS_SQL


def stale_list_audit(
    spark: SparkSession, data_dir: str, last_run: date = LAST_MONTH
) -> DataFrame:
    """Count stale lists and recommendations now taken or disallowed, per segment and grade.

    The lists are rebuilt from the logs as of ``last_run`` and from ``earlier_topic_catalog``.
    """
    inputs = Inputs.from_parquet(spark, data_dir)
    previous_inputs = inputs.before(last_run).replace(
        catalog=inputs.typed("earlier_topic_catalog")
    )
    return audit_lists(Serving(previous_inputs).lists(), Serving(inputs))


_EARLIER_LISTS_SQL = as_of_sql(STORED_VECTOR_LISTS_SQL, LAST_MONTH).replace(
    "FROM topic_catalog", "FROM earlier_topic_catalog"
)
STALE_LIST_AUDIT_SQL = f"""
WITH places AS (
    SELECT segment_id, grade, user_id, reco_rank, recent_item <> latest.item_id AS is_outdated,
           count(topic_id) AS n_offers, count(is_taken) AS n_taken_offers
    FROM ({_EARLIER_LISTS_SQL})
    JOIN ({LATEST_ITEMS_SQL}) latest USING (user_id)
    LEFT JOIN (SELECT DISTINCT grade, item_id AS reco_item, topic_id FROM ({GRADE_CATALOG_SQL}))
        USING (grade, reco_item)
    LEFT JOIN (SELECT DISTINCT user_id, topic_id, true AS is_taken FROM ({TAKEN_SQL}))
        USING (user_id, topic_id)
    GROUP BY ALL
)
SELECT segment_id, grade, count(DISTINCT user_id) AS n_lists,
       count(DISTINCT user_id) FILTER (is_outdated) AS n_outdated, count(*) AS n_rows,
       count(*) FILTER (n_offers > 0 AND n_taken_offers = n_offers) AS n_taken,
       count(*) FILTER (n_offers = 0) AS n_not_allowed
FROM places GROUP BY segment_id, grade
"""


def list_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate items, previously used items and list diversity per segment and grade."""
    inputs = Inputs.from_parquet(spark, data_dir)
    lists = Serving(inputs).lists()
    return monitoring.list_composition(
        lists, inputs.usage, inputs.item_topics, inputs.catalog
    )


LIST_COMPOSITION_SQL = f"""
WITH per_list AS (
    SELECT segment_id, grade, user_id, max(reco_rank) AS places, count(DISTINCT item_id) AS items,
           count(DISTINCT item_id) FILTER (is_used) AS used,
           count(DISTINCT topic_group) FILTER (reco_rank <= 10) AS first_page_groups
    FROM (SELECT *, reco_item AS item_id FROM ({STORED_VECTOR_LISTS_SQL}))
    JOIN (SELECT DISTINCT item_id, topic_group FROM ({CATALOGUED_SQL})) USING (item_id)
    LEFT JOIN (SELECT DISTINCT user_id, item_id, true AS is_used FROM ({USAGE_SQL}))
        USING (user_id, item_id)
    GROUP BY segment_id, grade, user_id
)
SELECT segment_id, grade, count(*) AS n_lists, sum(places)::BIGINT AS n_rows,
       sum(places - items)::BIGINT AS n_repeated, sum(used)::BIGINT AS n_used_before,
       avg(first_page_groups) AS mean_first_page_groups
FROM per_list GROUP BY segment_id, grade
"""


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each served segment's fraction of stored item neighbours retained after retraining."""
    return measure_model_drift(Serving(Inputs.from_parquet(spark, data_dir)))


def segment_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each segment's retained, departed, moved-in and new users since its model was saved."""
    inputs = Inputs.from_parquet(spark, data_dir)
    previous_members = cleaning.cast_vectors(inputs.raw("user_vectors"))
    return monitoring.compute_membership_turnover(previous_members, inputs.members)


SEGMENT_TURNOVER_SQL = f"""
WITH members AS ({MEMBERS_SQL}), former AS (
    SELECT segment_id, try_cast(user_id AS BIGINT) AS user_id
    FROM user_vectors WHERE {valid_id_sql("user_id")}
), changes AS (
    SELECT segment_id, 'stayed' AS change FROM (FROM former INTERSECT FROM members)
    UNION ALL SELECT segment_id, 'left' FROM (FROM former EXCEPT FROM members)
    UNION ALL SELECT segment_id, if(user_id IN (SELECT user_id FROM former), 'moved', 'new')
    FROM (FROM members EXCEPT FROM former)
)
SELECT segment_id, count(*) FILTER (change = 'stayed') AS n_stayed,
       count(*) FILTER (change = 'left') AS n_left,
       count(*) FILTER (change = 'moved') AS n_moved_in, count(*) FILTER (change = 'new') AS n_new
FROM changes GROUP BY segment_id
"""
