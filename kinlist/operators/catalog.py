"""Catalog lookups for items: active topics, topic groups and eligible grades."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_catalog_links(
    item_topics: DataFrame, catalog: DataFrame, *details: str
) -> DataFrame:
    """Return distinct (item_id, topic_id) links to catalog topics, with the ``details`` columns.

    ``copies`` is the number of rows a plain join would produce. Pre-aggregating duplicates on
    both sides avoids join fan-out on heavily duplicated topics.
    """
    link_counts = item_topics.groupBy("item_id", "topic_id").agg(
        F.count("*").alias("n_links")
    )
    entry_counts = catalog.groupBy("topic_id", *details).agg(
        F.count("*").alias("n_entries")
    )
    return link_counts.join(entry_counts, "topic_id").selectExpr(
        "item_id", "topic_id", *details, "n_links * n_entries AS copies"
    )


def offers(
    item_topics: DataFrame,
    catalog: DataFrame,
    grade_codes: Mapping[int, Sequence[str]],
    *details: str,
) -> DataFrame:
    """Return eligible offers as distinct (item_id, topic_id, grade) rows with ``copies``."""
    eligible_grades = (
        F.when(F.col("grade_code").isin(*codes), grade)
        for grade, codes in grade_codes.items()
    )
    catalog_by_grade = catalog.withColumn(
        "grade", F.explode(F.array(*eligible_grades))
    ).filter("grade IS NOT NULL")
    return get_catalog_links(item_topics, catalog_by_grade, "grade", *details)


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column."""
    return df.withColumn("copies", F.explode(F.expr("sequence(1L, copies)"))).drop(
        "copies"
    )


def with_topics(
    df: DataFrame, item_topics: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to its item's distinct (topic_id, topic_group) pairs from the catalog.

    The two lookup tables are joined one at a time because Spark knows the size of each and can
    broadcast it, but has no useful size estimate for the result of joining them together.
    """
    topic_groups = catalog.select("topic_id", "topic_group").distinct()
    links = item_topics.join(catalog, "topic_id", "left_semi").select(
        "item_id", "topic_id"
    )
    return df.join(links.distinct(), "item_id", how).join(topic_groups, "topic_id", how)
