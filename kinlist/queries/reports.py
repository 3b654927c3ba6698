"""Queries that evaluate recommendations: coverage, exposure, run-to-run changes and backtests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinlist.operators import evaluation
from kinlist.plans import reports
from kinlist.plans.inputs import Inputs
from kinlist.plans.serving import Serving
from kinlist.queries.catalog import GRADE_CATALOG_SQL
from kinlist.queries.common import (
    GRADES_SQL,
    LAST_DAY,
    LAST_MONTH,
    MEMBERS_SQL,
    MEMBERSHIPS_SQL,
    USAGE_SQL,
    as_of_sql,
)
from kinlist.queries.lists import (
    RECENT_ITEM_CANDIDATES_SQL,
    STORED_VECTOR_LISTS_SQL,
    UNTAKEN_CANDIDATES_SQL,
)
from kinlist.queries.recency import MOST_RECENT_ITEM_SQL
from kinlist.queries.segments import ELIGIBLE_MEMBERS_SQL, SEGMENT_GRADE_WORKLIST_SQL

_AUDIENCE_SQL = f"""
SELECT segment_id, grade, user_id
FROM ({ELIGIBLE_MEMBERS_SQL}) JOIN ({SEGMENT_GRADE_WORKLIST_SQL}) USING (segment_id)
"""


def serving_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and candidates at each stage of the nightly job, per segment and grade."""
    return reports.serving_funnel(Serving(Inputs.from_parquet(spark, data_dir)))


SERVING_FUNNEL_SQL = f"""
SELECT segment_id, grade, count(*) AS n_members, count(item_id) AS n_with_usage,
       sum(coalesce(found, 0))::BIGINT AS n_candidates, sum(coalesce(kept, 0))::BIGINT AS n_untaken,
       count(kept) AS n_served, count(*) FILTER (kept > 150) AS n_cut,
       sum(least(coalesce(kept, 0), 150))::BIGINT AS n_published
FROM ({_AUDIENCE_SQL})
LEFT JOIN ({MOST_RECENT_ITEM_SQL}) USING (segment_id, user_id)
LEFT JOIN (SELECT segment_id, grade, user_id, count(*) AS found
           FROM ({RECENT_ITEM_CANDIDATES_SQL}) GROUP BY ALL) USING (segment_id, grade, user_id)
LEFT JOIN (SELECT segment_id, grade, user_id, count(*) AS kept
           FROM ({UNTAKEN_CANDIDATES_SQL}) GROUP BY ALL) USING (segment_id, grade, user_id)
GROUP BY segment_id, grade
"""


def unserved_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user who gets no recommendations in the current run, with the reason."""
    return reports.unserved_users(Serving(Inputs.from_parquet(spark, data_dir)))


UNSERVED_USERS_SQL = f"""
SELECT user_id, CASE
    WHEN user_id NOT IN (SELECT user_id FROM ({MEMBERS_SQL})) THEN 'no_segment'
    WHEN user_id NOT IN (SELECT user_id FROM ({ELIGIBLE_MEMBERS_SQL})) THEN 'not_eligible'
    WHEN user_id NOT IN (SELECT user_id FROM ({_AUDIENCE_SQL})) THEN 'no_work_item'
    WHEN user_id NOT IN (SELECT user_id FROM ({MOST_RECENT_ITEM_SQL})) THEN 'no_usage'
    WHEN user_id NOT IN (SELECT user_id FROM ({RECENT_ITEM_CANDIDATES_SQL})) THEN 'no_candidates'
    ELSE 'all_taken' END AS reason
FROM (SELECT user_id FROM ({USAGE_SQL}) UNION SELECT user_id FROM ({MEMBERSHIPS_SQL})
      UNION SELECT user_id FROM ({GRADES_SQL}))
ANTI JOIN ({STORED_VECTOR_LISTS_SQL}) USING (user_id)
"""


def item_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exposure of each allowed item per grade, including items never recommended."""
    serving = Serving(Inputs.from_parquet(spark, data_dir))
    return evaluation.compute_item_exposure(serving.lists(), serving.offers)


ITEM_EXPOSURE_SQL = f"""
SELECT grade, item_id, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       min(reco_rank) AS best_rank, avg(reco_value) AS mean_value
FROM (SELECT DISTINCT grade, item_id FROM ({GRADE_CATALOG_SQL}))
LEFT JOIN (SELECT *, reco_item AS item_id FROM ({STORED_VECTOR_LISTS_SQL})) USING (grade, item_id)
GROUP BY grade, item_id
"""


def list_changes_between_runs(
    spark: SparkSession, data_dir: str, last_run: date = LAST_DAY
) -> DataFrame:
    """Return the items added, dropped or reranked in each list since ``last_run``."""
    return reports.diff_lists(Serving(Inputs.from_parquet(spark, data_dir)), last_run)


LIST_CHANGES_BETWEEN_RUNS_SQL = f"""
SELECT segment_id, grade, user_id, reco_item, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'dropped'
            ELSE 'moved' END AS change_kind
FROM (SELECT segment_id, grade, user_id, reco_item, min(reco_rank) AS old_rank
      FROM ({as_of_sql(STORED_VECTOR_LISTS_SQL, LAST_DAY)}) GROUP BY ALL)
FULL JOIN (SELECT segment_id, grade, user_id, reco_item, min(reco_rank) AS new_rank
           FROM ({STORED_VECTOR_LISTS_SQL}) GROUP BY ALL)
USING (segment_id, grade, user_id, reco_item)
WHERE old_rank IS DISTINCT FROM new_rank
"""


def next_item_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH
) -> DataFrame:
    """Backtest the stored models' lists as of ``cutoff`` against items first used since then."""
    return reports.backtest_stored_model(Inputs.from_parquet(spark, data_dir), cutoff)


NEXT_ITEM_BACKTEST_SQL = f"""
WITH taken_up AS (
    SELECT user_id, item_id AS reco_item, true AS is_hit FROM ({USAGE_SQL})
    GROUP BY user_id, item_id HAVING min(logged_at) >= TIMESTAMP '{LAST_MONTH}'
), judged AS (
    SELECT segment_id, grade, user_id, min(reco_rank) FILTER (is_hit) AS first_hit
    FROM ({as_of_sql(STORED_VECTOR_LISTS_SQL, LAST_MONTH)})
    LEFT JOIN taken_up USING (user_id, reco_item)
    WHERE user_id IN (SELECT user_id FROM taken_up) GROUP BY ALL
)
SELECT segment_id, grade, count(*) AS n_lists, count(*) FILTER (first_hit <= 10) AS n_hit_10,
       count(first_hit) AS n_hit_150, avg(coalesce(1 / first_hit, 0)) AS mean_reciprocal_rank
FROM judged GROUP BY segment_id, grade
"""


def learned_lists_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH
) -> DataFrame:
    """Backtest item-similarity, predicted-rating and popularity lists against later usage."""
    return reports.backtest_methods(Inputs.from_parquet(spark, data_dir), cutoff)
