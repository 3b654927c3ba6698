"""Find each user's latest item, which is the seed for their recommendations.

The latest item is computed as the maximum of a struct, so it is aggregated on the map side, avoids
skew from shared accounts, and can be merged across nightly runs and streaming micro-batches.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlist.functions.columns import logged_before, pass_flag
from kinlist.operators.ratings import MEMBER


def recency_key(passed_first: bool = False) -> Column:
    """Return a struct sort key for usage rows whose maximum identifies the seed item.

    Precedence is latest period (compared as text, nulls last), passed before failed, lowest item
    id, then highest score. With ``passed_first``, all passed rows rank above all failed rows.
    """
    leading_fields = ["period", pass_flag("score").alias("passed")]
    if passed_first:
        leading_fields.reverse()
    return F.struct(*leading_fields, F.expr("-item_id AS negated_item"), "score")


def unpack_recency_key(key_col: str) -> list[Column | str]:
    """Unpack a ``recency_key`` column into item_id, period, score and passed."""
    item_id = F.expr(f"-{key_col}.negated_item AS item_id")
    return [item_id, *(f"{key_col}.{field}" for field in ("period", "score", "passed"))]


def latest_items(usage: DataFrame, passed_first: bool = False) -> DataFrame:
    """Return the latest (user_id, item_id, period, score, passed) row for each user with usage."""
    latest = usage.groupBy("user_id").agg(
        F.max(recency_key(passed_first)).alias("latest")
    )
    return latest.select("user_id", *unpack_recency_key("latest"))


def get_latest_items_per_member(
    usage: DataFrame, members: DataFrame, passed_first: bool = False
) -> DataFrame:
    """Return each user's ``latest_items`` row once for every segment they belong to."""
    latest = members.join(latest_items(usage, passed_first), "user_id")
    return latest.select(*MEMBER, "item_id", "period", "score", "passed")


def find_latest_item_upserts(
    stored: DataFrame, incoming: DataFrame, passed_first: bool = False
) -> DataFrame:
    """Return the ``incoming`` rows that supersede their member's stored row or have no stored row.

    Both inputs come from ``get_latest_items_per_member``. ``outcome`` is 'updated' or 'inserted'.
    """
    stored_keys = stored.select(*MEMBER, recency_key(passed_first).alias("stored"))
    return (
        incoming.join(stored_keys, MEMBER, "left")
        .filter(
            F.col("stored").isNull() | (recency_key(passed_first) > F.col("stored"))
        )
        .withColumn("outcome", F.expr("if(stored IS NULL, 'inserted', 'updated')"))
        .drop("stored")
    )


def get_latest_items_as_of(
    usage: DataFrame, run_dates: Sequence[date], passed_first: bool = False
) -> DataFrame:
    """Return ``latest_items`` as of 00:00 on each run date, in a single pass over the log.

    Each row is assigned to the first run after it was logged. A running maximum over each user's
    runs then carries the latest row forward, which avoids replicating the log for every date.
    """
    run_dates = sorted(set(run_dates))
    first_run = F.coalesce(
        *(F.when(logged_before(run_date), i) for i, run_date in enumerate(run_dates))
    )
    run_window = Window.partitionBy("user_id").orderBy("run_no")
    intervals = (
        usage.filter(logged_before(run_dates[-1]))
        .groupBy("user_id", first_run.alias("run_no"))
        .agg(F.max(recency_key(passed_first)).alias("arrived"))
        .withColumn("latest", F.max("arrived").over(run_window))
        .withColumn("next_run_no", F.lead("run_no", 1, len(run_dates)).over(run_window))
    )
    effective_dates = F.slice(
        F.lit(run_dates), F.col("run_no") + 1, F.col("next_run_no") - F.col("run_no")
    )
    return intervals.select(
        F.explode(effective_dates).alias("run_date"),
        "user_id",
        *unpack_recency_key("latest"),
    )
