"""Test that incremental merges are idempotent and match a full rebuild."""

from datetime import datetime

from kinlist import ServingRules
from kinlist.plans import incremental
from kinlist.plans.serving import Serving
from kinlist.queries.common import LAST_DAY, LAST_MONTH
from kinlist.queries.incremental import (
    RATINGS_INCREMENTAL_MERGE_SQL,
    RECENT_ITEM_UPSERT_SQL,
    USAGE_FILES_MERGE_SQL,
)
from kinlist.queries.recency import MOST_RECENT_PASSED_ITEM_SQL
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import make_inputs


def test_ratings_merge_is_idempotent(spark, odd_dir, odd_inputs, tmp_path):
    store = incremental.StoredRatings(spark, str(tmp_path))
    store.rebuild(odd_inputs.before(LAST_DAY))
    affected_users = incremental.get_affected_users(odd_inputs.since(LAST_DAY).usage)
    for _ in range(2):
        store.merge(odd_inputs, affected_users)
    assert_matches_sql(store.table.read(), RATINGS_INCREMENTAL_MERGE_SQL, odd_dir)


def test_replaying_new_or_old_usage_preserves_latest_items(
    spark, odd_dir, odd_inputs, tmp_path
):
    store = incremental.StoredLatestItems(spark, str(tmp_path))
    old_batch = odd_inputs.before(LAST_MONTH)
    new_batch = odd_inputs.since(LAST_MONTH)
    store.rebuild(old_batch)
    for batch in (new_batch, new_batch, old_batch):
        store.merge(batch.usage, odd_inputs.members)
    assert_matches_sql(store.table.read(), RECENT_ITEM_UPSERT_SQL, odd_dir)


def test_newer_failed_item_does_not_overwrite_passed_item(
    spark, odd_dir, odd_inputs, tmp_path
):
    store = incremental.StoredLatestItems(spark, str(tmp_path), passed_first=True)
    store.rebuild(odd_inputs.before(LAST_MONTH))
    store.catch_up(odd_inputs, LAST_MONTH)
    assert_matches_sql(
        store.table.read().drop("outcome"), MOST_RECENT_PASSED_ITEM_SQL, odd_dir
    )


def test_usage_merge_handles_late_and_redelivered_files(
    spark, odd_dir, odd_inputs, tmp_path
):
    store = incremental.StoredUsage(spark, str(tmp_path))
    store.rebuild(odd_inputs.raw("usage_log"))
    lines_df = odd_inputs.raw("usage_lines")
    store.merge(lines_df.filter("file_name >= '20250702'"))
    store.merge(lines_df)
    usage_df = (
        store.table.read().withColumnRenamed("file_name", "source_file").drop("line_no")
    )
    assert_matches_sql(usage_df, USAGE_FILES_MERGE_SQL, odd_dir)
    quarantine_df = store.quarantine.read()
    assert (
        quarantine_df.count()
        == quarantine_df.select("file_name", "line_no").distinct().count()
    )
    verdicts = {verdict for (verdict,) in collect_sorted_rows(quarantine_df, "verdict")}
    assert verdicts == {"bad_quote", "short", "long", "bad_user", "bad_item"}


def test_refresh_inserts_and_deletes_lists(spark, tmp_path):
    earlier = datetime(2025, 1, 1)
    later = datetime(2025, 6, 30)
    inputs = make_inputs(
        spark,
        usage_log=[
            *((user, "1", "20250101", None, earlier) for user in "123"),
            ("3", "99", "20250630", None, later),
            ("4", "1", "20250630", None, later),
        ],
        taken_log=[("2", "A", later)],
        segment_map=[
            *((user, "10") for user in "1234"),
            *((user, "big") for user in "56789"),
        ],
        user_profile=[("1", "1")],
        topic_catalog=[("A", "g", None, "0002")],
        item_topic=[("2", "A")],
        item_vectors=[("10", "1", [1.0]), ("10", "2", [1.0])],
    )
    serving = Serving(inputs, ServingRules(vector_width=1))
    store = incremental.StoredLists(spark, str(tmp_path), serving)
    store.rebuild(inputs.before(LAST_DAY))
    assert collect_sorted_rows(store.read(), "user_id") == [(1,), (2,), (3,)]
    new_batch = inputs.since(LAST_DAY)
    store.merge(
        inputs, incremental.get_affected_users(new_batch.usage, new_batch.taken)
    )
    assert collect_sorted_rows(store.read(), "user_id", "refreshed") == [
        (1, False),
        (4, True),
    ]
