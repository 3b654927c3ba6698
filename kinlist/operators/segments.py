"""Selection of the segments and grades to serve.

``memberships`` are distinct (segment_id, user_id) pairs. A null segment id counts as a separate
segment: it is never served, but can be the largest. ``grades`` are distinct (user_id, grade) pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlist.runtime import (
    is_within_broadcast_limit,
    materialize_lookup,
    checkpoint_with_metrics,
    table_size_aggregates,
)
from kinlist.settings import GRADES, ServingRules

WORK_ITEM_KEY = ["segment_id", "grade"]


def segment_number() -> Column:
    """Cast the segment id to bigint, returning null unless it consists of 1 to 18 digits."""
    segment = F.col("segment_id")
    return F.when(segment.rlike(r"\A[0-9]{1,18}\z"), segment.try_cast("bigint"))


def is_below_bound(rules: ServingRules) -> Column:
    """Check whether the segment id is below the bound, numerically or in code point order."""
    if rules.numeric_bound:
        return segment_number() < rules.segment_bound
    return F.col("segment_id") < str(rules.segment_bound)


def is_eligible(rules: ServingRules) -> Column:
    """Return a predicate on ``segment_sizes`` that selects the segments the nightly job serves."""
    return ~F.col("is_largest") & is_below_bound(rules)


def segment_sizes(memberships: DataFrame) -> DataFrame:
    """Count users per segment and flag the largest segment, including ties."""
    sizes = memberships.groupBy("segment_id").agg(F.expr("count(*) AS n_users"))
    max_users = sizes.select("n_users").orderBy(F.desc("n_users")).limit(1).scalar()
    return sizes.withColumn("is_largest", F.col("n_users") == max_users)


def eligible_members(memberships: DataFrame, rules: ServingRules) -> DataFrame:
    """Return the memberships of segments below the bound, excluding the largest segments."""
    largest = materialize_lookup(
        segment_sizes(memberships).filter("is_largest").select("segment_id")
    )
    return memberships.filter(is_below_bound(rules)).join(
        largest, "segment_id", "left_anti"
    )


def work_items(
    memberships: DataFrame, grades: DataFrame, segment_filter: Column
) -> DataFrame:
    """Return one (segment_id, grade, n_users) row per grade present in each selected segment.

    ``segment_filter`` is a predicate on ``segment_id`` and ``is_largest``, such as ``is_eligible``.
    The result reads from checkpointed counts and has a broadcast hint if it is small enough.
    """
    grade_flags = grades.groupBy("user_id").agg(
        *(F.expr(f"any(grade = {grade}) AS in_grade_{grade}") for grade in GRADES)
    )
    sizes = (
        memberships.join(grade_flags, "user_id", "left")
        .groupBy("segment_id")
        .agg(
            F.expr("count(*) AS n_users"),
            *(
                F.expr(f"count_if(in_grade_{grade}) AS in_grade_{grade}")
                for grade in GRADES
            ),
        )
    )
    metrics = F.max("n_users"), *table_size_aggregates(sizes)
    sizes, (max_users, n_segments, n_bytes) = checkpoint_with_metrics(sizes, *metrics)
    stack_args = ", ".join(f"{grade}, in_grade_{grade}" for grade in GRADES)
    segment_grades = (
        sizes.withColumn("is_largest", F.col("n_users") == max_users)
        .filter(F.col("segment_id").isNotNull() & segment_filter)
        .selectExpr(
            "segment_id", f"stack({len(GRADES)}, {stack_args}) AS (grade, n_users)"
        )
        .filter("n_users > 0")
    )
    max_rows = n_segments * len(GRADES)
    max_bytes = n_bytes * len(GRADES)
    return (
        F.broadcast(segment_grades)
        if is_within_broadcast_limit(max_rows, max_bytes)
        else segment_grades
    )
