"""Check that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kinlist.plans.serving import Serving
from kinlist.queries.lists import STORED_VECTOR_LISTS_SQL
from kinlist.queries.recency import LATEST_ITEMS_SQL
from kinlist.sources.tables import LOG_TABLES, stream_table
from kinlist.streaming import jobs, statements
from tests.comparing import assert_matches_sql, executed_plans


@pytest.fixture
def deliver(spark, odd_inputs, tmp_path):
    """Return a function that appends half of a log to a source directory and returns its stream.

    The halves are split by hash, so many rows arrive late.
    """

    def append_half(table_name: str, half: int):
        df = odd_inputs.raw(table_name).filter(
            F.pmod(F.xxhash64("logged_at"), 2) == half
        )
        df.coalesce(1).write.parquet(str(tmp_path / table_name), mode="append")
        return stream_table(
            spark, str(tmp_path / table_name), table_name, files_per_batch=1
        )

    return append_half


@pytest.mark.parametrize(
    "kind, statement",
    [
        (jobs.DistinctUsage, statements.DISTINCT_USAGE_SQL),
        (jobs.GroupRatings, statements.NAMED_GROUP_RATINGS_SQL),
        (jobs.SegmentActivity, statements.SEGMENT_ACTIVITY_SQL),
    ],
    ids=["distinct_usage", "group_ratings", "segment_activity"],
)
def test_job_resumes_after_restart(
    spark, odd_dir, odd_inputs, deliver, tmp_path, kind, statement
):
    for half in (0, 1):
        job = kind(spark, str(tmp_path / "job"))
        job.start(deliver("usage_log", half), odd_inputs).awaitTermination()
    assert_matches_sql(job.read(), statement, odd_dir)


def test_handles_members_table_too_large_to_broadcast(
    spark, odd_dir, odd_inputs, deliver, tmp_path, no_broadcasts
):
    deliver("usage_log", 0)
    job = jobs.DistinctUsage(spark, str(tmp_path / "job"))
    job.start(deliver("usage_log", 1), odd_inputs).awaitTermination()
    assert_matches_sql(job.read(), statements.DISTINCT_USAGE_SQL, odd_dir)


def test_replaying_batch_that_failed_after_upsert_is_idempotent(
    spark, odd_dir, odd_inputs, deliver, tmp_path
):
    deliver("usage_log", 0)
    usage_stream = deliver("usage_log", 1)
    failing_job = jobs.DistinctUsage(spark, str(tmp_path / "job"))
    original_upsert = failing_job.table.upsert

    def upsert_and_fail(batch_df):
        original_upsert(batch_df)
        raise OSError("stopped before the batch was recorded")

    failing_job.table.upsert = upsert_and_fail
    with pytest.raises(StreamingQueryException):
        failing_job.start(usage_stream, odd_inputs).awaitTermination()
    job = jobs.DistinctUsage(spark, str(tmp_path / "job"))
    job.start(usage_stream, odd_inputs).awaitTermination()
    assert_matches_sql(job.read(), statements.DISTINCT_USAGE_SQL, odd_dir)


def test_running_job_picks_up_new_files(spark, odd_dir, deliver, tmp_path):
    job = jobs.LatestItems(spark, str(tmp_path / "job"), interval="1 second")
    query = job.start(deliver("usage_log", 1))
    try:
        query.processAllAvailable()
        deliver("usage_log", 0)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read(), LATEST_ITEMS_SQL, odd_dir)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_live_lists_update_from_both_log_streams(
    spark, odd_dir, odd_inputs, deliver, tmp_path
):
    serving = Serving(odd_inputs)
    with executed_plans(spark) as plans:
        for halves in ((0, 1), (1, 0)):
            job = jobs.LiveLists(spark, str(tmp_path / "job"))
            job.start(*map(deliver, LOG_TABLES, halves), serving).awaitTermination()
    assert sum("item_vectors.parquet" in plan for plan in plans) == 1
    assert_matches_sql(job.read(), STORED_VECTOR_LISTS_SQL, odd_dir)
