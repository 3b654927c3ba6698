"""Check audience estimates, learned segments and the backtest against brute-force results."""

import numpy as np
import pytest

from kinlist import ServingRules
from kinlist.plans.serving import Serving
from kinlist.queries import intake, lists, reports, scoring, segments
from kinlist.queries.catalog import GRADE_CATALOG_SQL
from kinlist.queries.common import (
    GRADES_SQL,
    LAST_MONTH,
    TAKEN_SQL,
    USAGE_SQL,
    as_of_sql,
)
from kinlist.queries.ratings import GROUP_RATINGS_SQL
from kinlist.queries.recency import MOST_RECENT_ITEM_SQL
from kinlist.sources.extracts import read_extracts
from kinlist.sources.layout import RunFolders
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql
from tests.stored import as_stored_vectors


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_audience_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(intake.EXACT_ITEM_AUDIENCE_SQL, data_dir).to_pandas()
    estimated = intake.approx_item_audience(spark, data_dir).toPandas()
    joined = exact.merge(estimated, on=["item_id", "log_month", "n_rows"])
    assert len(joined) == len(exact) == len(estimated)
    assert (
        (joined.approx_users - joined.n_users).abs()
        <= np.maximum(0.05 * joined.n_users, 2)
    ).all()


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_learned_segments_are_compact_and_written_as_extract(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    result_df = segments.learn_user_segments(spark, data_dir, str(tmp_path))
    users = result_df.toPandas().set_index("user_id").sort_index()
    counts = run_sql(GROUP_RATINGS_SQL, data_dir).to_pandas().dropna()
    counts = counts.pivot(
        index="user_id", columns="topic_group", values="n_topics"
    ).fillna(0)
    assert list(users.index) == list(counts.index)
    assert (users.n_groups == (counts > 0).sum(axis=1)).all()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(users.segment_no).mean()
    assert set(centroids.index) <= set(range(12)) and len(centroids) >= 10
    assigned_distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[users.segment_no].to_numpy(), axis=1
    )
    np.testing.assert_allclose(users.distance, assigned_distances, atol=1e-9)
    distance_matrix = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.mean(assigned_distances <= distance_matrix.min(axis=1) + 1e-9) >= 0.95

    folders = RunFolders(str(tmp_path), "20250701")
    [extract_df] = read_extracts(spark, folders, "segment_map").values()
    assignments = [
        (str(user), f"{segment_no:03}") for user, segment_no in users.segment_no.items()
    ]
    assert collect_sorted_rows(extract_df) == sorted(assignments)


def test_empty_usage_produces_no_segments(spark, empty_dir):
    assert segments.learn_user_segments(spark, empty_dir).isEmpty()


def test_backtest_matches_reference_sql(spark, odd_dir, odd_inputs):
    list_length = ServingRules().list_length
    recommendations_sql = f"""
    WITH asked AS (
        SELECT segment_id, grade, user_id FROM ({MOST_RECENT_ITEM_SQL})
        JOIN ({GRADES_SQL}) USING (user_id)
        JOIN ({segments.SEGMENT_GRADE_WORKLIST_SQL}) USING (segment_id, grade)
    ), open_items AS (
        SELECT DISTINCT segment_id, grade, user_id, item_id
        FROM asked JOIN ({GRADE_CATALOG_SQL}) USING (grade)
        ANTI JOIN ({TAKEN_SQL}) USING (user_id, topic_id)
    ), ordered AS (
        SELECT 'similar_items' AS method, segment_id, grade, user_id, reco_item AS item_id,
               reco_rank AS position FROM ({lists.OWN_GRADE_DISTINCT_LISTS_SQL})
        UNION ALL
        SELECT 'predicted_rating', segment_id, grade, user_id, item_id, -round(prediction, 9)
        FROM open_items JOIN ({scoring.UNSEEN_SCORES_SQL}) USING (segment_id, user_id, item_id)
        UNION ALL
        SELECT 'popular_items', segment_id, grade, user_id, item_id, popularity_rank
        FROM open_items JOIN ({lists.SEGMENT_POPULAR_ITEMS_SQL}) USING (segment_id, grade, item_id)
    )
    SELECT *
    FROM (SELECT *, unnest(['similar_items', 'predicted_rating', 'popular_items']) AS method
          FROM asked)
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY method, segment_id, grade, user_id
                                            ORDER BY position, item_id) AS rank
               FROM ordered QUALIFY rank <= {list_length}) USING (method, segment_id, grade, user_id)
    """
    metrics_sql = f"""
    WITH taken_up AS (
        SELECT user_id, item_id, true AS is_hit FROM ({USAGE_SQL})
        GROUP BY user_id, item_id HAVING min(logged_at) >= TIMESTAMP '{LAST_MONTH}'
    ), judged AS (
        SELECT segment_id, method, grade, user_id, count(rank) AS length,
               count(is_hit) / n_new AS recall, min(rank) FILTER (is_hit) AS first_hit
        FROM ({as_of_sql(recommendations_sql, LAST_MONTH)}) LEFT JOIN taken_up USING (user_id, item_id)
        JOIN (SELECT user_id, count(*) AS n_new FROM taken_up GROUP BY ALL) USING (user_id)
        GROUP BY segment_id, method, grade, user_id, n_new
    )
    SELECT segment_id, method, count(*) AS n_lists, count(*) FILTER (first_hit <= 10) AS n_hit_10,
           count(first_hit) AS n_hit_150, avg(coalesce(1 / first_hit, 0)) AS mean_reciprocal_rank,
           count(*) FILTER (length > 0) AS n_served, avg(recall) AS mean_recall
    FROM judged GROUP BY ALL
    """
    vectors = as_stored_vectors(Serving(odd_inputs.before(LAST_MONTH)).train())
    result_df = reports.learned_lists_backtest(spark, odd_dir)
    assert_matches_sql(result_df, metrics_sql, odd_dir, **vectors)
