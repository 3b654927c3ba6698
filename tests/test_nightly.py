"""End-to-end tests for the nightly job: run markers, reruns and resuming interrupted runs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kinlist import ServingRules
from kinlist.operators.als import Model
from kinlist.operators.lists import explode_lists
from kinlist.plans import nightly
from kinlist.plans.serving import Serving
from kinlist.queries.lists import STORED_VECTOR_LISTS_SQL
from kinlist.queries.publishing import largest_segment_recommendations
from kinlist.sources import published
from kinlist.sources.extracts import ExtractError, write_extract
from kinlist.sources.layout import RunFolders
from kinlist.sources.run_log import RunLog
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    collect_sorted_rows,
)
from tests.made_up import BAD_IDS
from tests.stored import as_stored_vectors, write_csv_extracts, read_data_files


@pytest.fixture
def folders(tmp_path) -> RunFolders:
    return RunFolders(str(tmp_path), "20250701")


@pytest.fixture
def stored(odd_inputs) -> dict:
    """Return keyword arguments for a run that uses the Parquet tables and precomputed vectors."""
    return {"inputs": odd_inputs, "item_vectors": odd_inputs.raw("item_vectors")}


def test_nightly_run_with_training_then_rerun_with_stored_vectors(
    spark, odd_dir, odd_inputs, folders
):
    write_csv_extracts(spark, odd_dir, folders)
    output_df = nightly.run_nightly(spark, folders.base, folders.run_date)
    trained_vectors = as_stored_vectors(Serving(odd_inputs).train())
    assert_matches_sql(output_df, STORED_VECTOR_LISTS_SQL, odd_dir, **trained_vectors)

    vectors_df = odd_inputs.raw("item_vectors")
    output_df = nightly.run_nightly(
        spark, folders.base, folders.run_date, item_vectors=vectors_df
    )
    assert_matches_sql(output_df, STORED_VECTOR_LISTS_SQL, odd_dir)
    headers = {
        content.split(b"\n")[0] for content in read_data_files(folders.lists).values()
    }
    assert headers == {b"user_id\trecent_item\treco_item\treco_value\treco_rank"}

    log = RunLog(spark, folders)
    [started], [finished] = (
        log.entries("started").collect(),
        log.entries("finished").collect(),
    )
    assert started.run_date == finished.run_date == "20250701"
    assert started.logged_at < finished.logged_at
    rejection_stats = {row.table_name: row for row in log.entries("rejected").collect()}
    usage_stats = rejection_stats["usage_log"]
    assert usage_stats.n_rows == odd_inputs.raw("usage_log").count()
    assert usage_stats.n_rows - usage_stats.n_rejected == odd_inputs.usage.count()
    assert rejection_stats["segment_map"].n_rejected == len(BAD_IDS)


def test_rejects_only_malformed_line_and_scans_usage_once(
    spark, odd_dir, folders, stored
):
    write_csv_extracts(spark, odd_dir, folders)
    inputs = stored["inputs"]
    write_extract(inputs.typed("usage_log"), folders, "usage_log")
    write_extract(inputs.taken.limit(0), folders, "taken_log")
    # Inject a synthetic record with an unclosed quote.
    valid_lines = [
        f"{row.user_id},{row.topic_id or ''}" for row in inputs.taken.collect()
    ]
    lines = ["user_id,topic_id", '1,"T01', *valid_lines]
    Path(folders.extract("taken_log"), "damaged.csv").write_text("\n".join(lines))

    with executed_plans(spark) as plans:
        output_df = nightly.run_nightly(spark, folders.base, folders.run_date)
    assert sum(Path(folders.extract("usage_log")).name in plan for plan in plans) == 1
    trained_vectors = as_stored_vectors(Serving(inputs).train())
    assert_matches_sql(output_df, STORED_VECTOR_LISTS_SQL, odd_dir, **trained_vectors)
    counts_df = (
        RunLog(spark, folders).entries("rejected").where("table_name = 'taken_log'")
    )
    assert collect_sorted_rows(counts_df, "n_rows", "n_rejected") == [
        (len(valid_lines) + 1, 1)
    ]
    assert collect_sorted_rows(spark.read.parquet(folders.damaged_lines)) == [
        ('1,"T01', 1, "taken_log")
    ]


def test_failed_run_has_start_marker_but_no_finish_marker(spark, folders):
    RunLog(spark, folders).finish(attempt=1)
    with pytest.raises(ExtractError):
        nightly.run_nightly(spark, folders.base, folders.run_date)
    log = RunLog(spark, folders)
    assert log.has("started") and not log.has("finished")


def test_resume_keeps_completed_partitions_and_discards_partial_output(
    spark, odd_dir, folders, stored
):
    interrupted_run = nightly.NightlyRun(spark, folders, **stored)
    n_work_items = interrupted_run.pending().count()
    interrupted_run.publish(interrupted_run.next_wave(2))
    completed_files = read_data_files(folders.lists)
    n_completed_rows = published.read_lists(spark, folders).count()

    # Simulate truncated files. Segment '1950' has no usage, so it produces no rows.
    for segment, grade, _ in (
        interrupted_run.pending().where("segment_id IN ('1101', '1950')").collect()
    ):
        partition_dir = Path(folders.lists, f"segment_id={segment}", f"grade={grade}")
        partition_dir.mkdir(parents=True)
        (partition_dir / "part-torn.csv").write_text("user_id\trecent_item\n1\t")
    assert nightly.read_completed_lists(spark, folders).count() == n_completed_rows
    assert not interrupted_run.log.has("finished")

    output_df = nightly.run_nightly(
        spark, folders.base, folders.run_date, n_work_items - 4, resume=True, **stored
    )
    assert_matches_sql(output_df, STORED_VECTOR_LISTS_SQL, odd_dir)
    assert (
        completed_files
        and completed_files.items() <= read_data_files(folders.lists).items()
    )
    attempts = collect_sorted_rows(
        nightly.summarize_output(spark, folders), "segment_id", "grade", "attempt"
    )
    assert [attempt for *_, attempt in attempts] == [1] * 2 + [2] * (n_work_items - 2)
    assert interrupted_run.log.has("finished")


def test_rerun_with_empty_result_clears_only_target_segment(spark, folders, stored):
    before_pdf = nightly.run_nightly(
        spark, folders.base, folders.run_date, **stored
    ).toPandas()
    segment = "1 a/b=%"
    assert (before_pdf.segment_id == segment).any()
    wrong_width_rules = ServingRules(vector_width=3)
    nightly.rerun_segment(
        spark, folders.base, folders.run_date, segment, 20, wrong_width_rules, **stored
    )
    expected_df = spark.createDataFrame(
        before_pdf[before_pdf.segment_id != segment], published.LIST_SCHEMA
    )
    assert_same_rows(published.read_lists(spark, folders), expected_df)


def test_rerun_without_run_log_preserves_other_segments(spark, folders, stored):
    # Simulate output from a run that wrote no log.
    unlogged_file = Path(
        folders.lists, "segment_id=1101", "grade=1", "part-unlogged.csv"
    )
    unlogged_file.parent.mkdir(parents=True)
    unlogged_file.write_text(
        "user_id\trecent_item\treco_item\treco_value\treco_rank\n1\t2\t3\t0.5\t1\n"
    )
    nightly.rerun_segment(spark, folders.base, folders.run_date, "007", 2, **stored)
    max_rank_df = (
        published.read_lists(spark, folders).groupBy("segment_id").max("reco_rank")
    )
    assert collect_sorted_rows(max_rank_df) == [("007", 2), ("1101", 1)]


def test_largest_segment_recommendations_are_empty_without_members(spark, empty_dir):
    assert largest_segment_recommendations(spark, empty_dir).isEmpty()


def test_largest_segment_is_served_on_demand(spark, odd_dir, odd_inputs, folders):
    output_df = largest_segment_recommendations(spark, odd_dir, folders.base)
    serving = Serving(odd_inputs, chosen=F.col("segment_id") == "1000")
    ranking = serving.similarity(Model.from_factors(serving.train()).items)
    assert_same_rows(output_df, explode_lists(serving.lists(ranking=ranking)))
    assert collect_sorted_rows(output_df.select("segment_id", "grade").distinct()) == [
        ("1000", grade) for grade in (1, 2, 3)
    ]


def test_publishing_largest_segment_preserves_nightly_output(
    spark, odd_dir, folders, stored, small_blocks
):
    nightly.run_nightly(spark, folders.base, folders.run_date, **stored)
    nightly_files = read_data_files(folders.lists)
    assert len(read_data_files(Path(folders.lists, "segment_id=1101", "grade=1"))) > 1

    largest_segment_df = nightly.publish_largest_segments(
        spark, folders.base, folders.run_date, **stored
    )
    assert collect_sorted_rows(largest_segment_df.select("segment_id").distinct()) == [
        ("1000",)
    ]
    assert nightly_files.items() < read_data_files(folders.lists).items()
    other_segments_df = nightly.read_completed_lists(spark, folders).where(
        "segment_id != '1000'"
    )
    assert_matches_sql(other_segments_df, STORED_VECTOR_LISTS_SQL, odd_dir)
    history_df = (
        RunLog(spark, folders)
        .history()
        .selectExpr("attempt", "finished_at IS NOT NULL")
    )
    assert collect_sorted_rows(history_df) == [(1, True), (2, False)]
