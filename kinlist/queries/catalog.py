"""Catalog queries: active topics, allowed items per grade, and item status."""

from pyspark.sql import DataFrame, SparkSession

from kinlist.operators import audits, catalog
from kinlist.plans.inputs import Inputs
from kinlist.queries.common import CATALOG_SQL, ITEM_TOPICS_SQL, USAGE_SQL
from kinlist.settings import GRADE_CODES

CATALOGUED_SQL = (
    f"SELECT * FROM ({ITEM_TOPICS_SQL}) JOIN ({CATALOG_SQL}) USING (topic_id)"
)


def active_item_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-topic links whose topic is in the catalog. ``n_matches`` > 1 means duplicates."""
    inputs = Inputs.from_parquet(spark, data_dir)
    links = catalog.get_catalog_links(inputs.item_topics, inputs.catalog)
    return links.withColumnRenamed("copies", "n_matches")


ACTIVE_ITEM_TOPICS_SQL = f"""
SELECT item_id, topic_id, count(*) AS n_matches FROM ({CATALOGUED_SQL}) GROUP BY ALL
"""


def grade_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items and topics allowed for each grade, preserving source duplicates."""
    inputs = Inputs.from_parquet(spark, data_dir)
    offers = catalog.offers(
        inputs.item_topics, inputs.catalog, GRADE_CODES, "topic_attr"
    )
    return catalog.explode_copies(offers).select(
        "grade", "item_id", "topic_id", "topic_attr"
    )


GRADE_CATALOG_SQL = f"""
SELECT CASE WHEN grade_code IN ('0002', '0006', '0010', '0014') THEN 1
            WHEN grade_code IN ('0003', '0007', '0011', '0015') THEN 2
            WHEN grade_code IN ('0000', '0004', '0008', '0012') THEN 3 END AS grade,
       item_id, topic_id, topic_attr
FROM ({CATALOGUED_SQL}) WHERE grade IS NOT NULL
"""


def item_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every used or mapped item as 'active', 'unused', 'retired' or 'unmapped'."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return audits.classify_items(inputs.usage, inputs.item_topics, inputs.catalog)


ITEM_STATUS_AUDIT_SQL = f"""
WITH uses AS ({USAGE_SQL}), links AS ({ITEM_TOPICS_SQL}), live AS ({CATALOGUED_SQL}),
counted AS (
    SELECT item_id,
           (SELECT count(DISTINCT user_id) FROM uses WHERE item_id = items.item_id) AS n_users,
           (SELECT count(DISTINCT topic_id) FROM live WHERE item_id = items.item_id) AS n_topics,
           (SELECT count(topic_id) FROM links WHERE item_id = items.item_id) AS n_links
    FROM (SELECT item_id FROM uses UNION SELECT item_id FROM links) items
)
SELECT item_id, n_users, n_topics,
       CASE WHEN n_links = 0 THEN 'unmapped' WHEN n_topics = 0 THEN 'retired'
            WHEN n_users = 0 THEN 'unused' ELSE 'active' END AS status
FROM counted
"""
