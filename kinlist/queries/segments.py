"""Queries on segment sizes, serving eligibility and user clustering."""

from pyspark.sql import DataFrame, SparkSession

from kinlist.operators import segments
from kinlist.plans.inputs import Inputs
from kinlist.plans.training import write_segment_extract
from kinlist.queries.common import (
    GRADES_SQL,
    MEMBERSHIPS_SQL,
    RUN_DATE,
    resolve_run_folders,
)
from kinlist.settings import ServingRules


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per segment, including the null segment, and flag the largest."""
    return segments.segment_sizes(Inputs.from_parquet(spark, data_dir).memberships)


SEGMENT_SIZES_SQL = f"""
SELECT segment_id, count(*) AS n_users, count(*) = max(count(*)) OVER () AS is_largest
FROM ({MEMBERSHIPS_SQL}) GROUP BY segment_id
"""


def eligible_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members of segments whose ID sorts before '2000', excluding the largest segment."""
    memberships = Inputs.from_parquet(spark, data_dir).memberships
    return segments.eligible_members(memberships, ServingRules())


ELIGIBLE_MEMBERS_SQL = f"""
SELECT segment_id, user_id
FROM ({MEMBERSHIPS_SQL}) JOIN ({SEGMENT_SIZES_SQL}) USING (segment_id)
WHERE NOT is_largest AND segment_id < '2000'
"""


def eligible_segments_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments eligible by numeric ID comparison, flagging those that pass as strings."""
    return (
        segment_sizes(spark, data_dir)
        .filter(segments.is_eligible(ServingRules(numeric_bound=True)))
        .select(
            "segment_id",
            segments.segment_number().cast("int").alias("segment_number"),
            "n_users",
            segments.is_below_bound(ServingRules()).alias("passes_as_text"),
        )
    )


ELIGIBLE_SEGMENTS_NUMERIC_SQL = f"""
SELECT segment_id, try_cast(segment_id AS INTEGER) AS segment_number, n_users,
       segment_id < '2000' AS passes_as_text
FROM ({SEGMENT_SIZES_SQL})
WHERE NOT is_largest AND regexp_full_match(segment_id, '[0-9]{{1,18}}')
  AND try_cast(segment_id AS BIGINT) < 2000
"""


def segment_grade_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly job's work items: eligible (segment, grade) pairs with user counts."""
    inputs = Inputs.from_parquet(spark, data_dir)
    is_eligible = segments.is_eligible(ServingRules())
    return segments.work_items(inputs.memberships, inputs.grades, is_eligible)


SEGMENT_GRADE_WORKLIST_SQL = f"""
SELECT segment_id, grade, count(*) AS n_users
FROM ({ELIGIBLE_MEMBERS_SQL}) JOIN ({GRADES_SQL}) USING (user_id) GROUP BY ALL
"""


def learn_user_segments(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    run_date: str = RUN_DATE,
) -> DataFrame:
    """Cluster users by topic group usage and write the assignments as the segment extract."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return write_segment_extract(inputs, resolve_run_folders(spark, base, run_date))
