"""Test the CLI commands using the shared test SparkSession."""

import pytest

from kinlist.cli import main
from kinlist.operators.segments import segment_sizes
from kinlist.plans.incremental import StoredRatings, StoredUsage
from kinlist.plans.inputs import Inputs
from kinlist.queries.incremental import (
    RATINGS_INCREMENTAL_MERGE_SQL,
    USAGE_FILES_MERGE_SQL,
)
from kinlist.queries.recency import LATEST_ITEMS_SQL
from kinlist.queries.segments import SEGMENT_SIZES_SQL
from kinlist.sources.extracts import write_extract
from kinlist.sources.layout import RunFolders
from kinlist.sources.published import read_lists
from kinlist.sources.tables import EXTRACT_COLUMNS, read_table
from kinlist.streaming.jobs import LatestItems
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.stored import write_csv_extracts


def run_failing_command(args: list[str], capsys) -> str:
    """Run a command, assert that it exits with code 1, and return its stderr."""
    with pytest.raises(SystemExit) as exc_info:
        main(args)
    assert exc_info.value.code == 1
    return capsys.readouterr().err


def test_validate_train_serve_rerun_and_audit(
    spark, odd_dir, odd_inputs, tmp_path, capsys
):
    folders = RunFolders(str(tmp_path), "20250701")
    write_csv_extracts(spark, odd_dir, folders)
    run_args = [folders.base, "--run-date", folders.run_date]
    model_args = ["--models-of", folders.run_date, "--width", "4"]

    main(["validate", *run_args])
    assert "bad_user" in capsys.readouterr().out
    main(["train", *run_args, "--width", "4"])
    assert "no_ratings" in capsys.readouterr().out
    assert "has not finished" in run_failing_command(["status", *run_args], capsys)
    main(["nightly", *run_args, *model_args, "--list-length", "5"])
    main(["rerun", *run_args, "007", *model_args, "--list-length", "2"])
    max_ranks_df = read_lists(spark, folders).groupBy("segment_id").max("reco_rank")
    assert collect_sorted_rows(max_ranks_df) == [
        ("007", 2),
        ("1 a/b=%", 5),
        ("1101", 5),
    ]

    main(["status", *run_args])
    main(["audit", *run_args])
    assert "break the rules" in run_failing_command(
        ["audit", *run_args, "--grade-1-codes", "0002"], capsys
    )
    shifted_taken_df = odd_inputs.taken.selectExpr("user_id + 1 AS user_id", "topic_id")
    write_extract(shifted_taken_df, folders, "taken_log")
    assert "break the rules" in run_failing_command(["audit", *run_args], capsys)


def test_nightly_serves_all_learned_segments_except_largest(
    spark, sample_dir, tmp_path
):
    folders = RunFolders(str(tmp_path), "20250701")
    for table in EXTRACT_COLUMNS.keys() - {"segment_map"}:
        write_extract(read_table(spark, sample_dir, table), folders, table)
    for command in ("segment", "nightly"):
        main([command, folders.base, "--run-date", folders.run_date])
    sizes_df = segment_sizes(
        Inputs.from_extracts(spark, folders, "segment_map").memberships
    )
    served = collect_sorted_rows(
        read_lists(spark, folders).select("segment_id").distinct()
    )
    assert len(served) >= 9 and served == collect_sorted_rows(
        sizes_df.filter("NOT is_largest"), "segment_id"
    )


def test_merge_builds_table_then_updates_incrementally(
    spark, odd_dir, tmp_path, capsys
):
    merge_args = ["merge", "ratings", odd_dir, str(tmp_path)]
    assert "build it first" in run_failing_command(
        [*merge_args, "--since", "2025-06-30"], capsys
    )
    main(merge_args)
    main([*merge_args, "--since", "2025-06-30"])
    ratings_df = StoredRatings(spark, str(tmp_path)).table.read()
    assert_matches_sql(ratings_df, RATINGS_INCREMENTAL_MERGE_SQL, odd_dir)


def test_merge_usage_bootstraps_from_usage_log(spark, odd_dir, tmp_path):
    main(["merge-usage", odd_dir, str(tmp_path)])
    main(["compact", "usage", str(tmp_path)])
    assert StoredUsage(spark, str(tmp_path)).table.superseded_folders()
    usage_df = StoredUsage(spark, str(tmp_path)).table.read().drop("line_no")
    usage_df = usage_df.withColumnRenamed("file_name", "source_file")
    assert_matches_sql(usage_df, USAGE_FILES_MERGE_SQL, odd_dir)


def test_query_writes_result(spark, odd_dir, tmp_path):
    main(["query", "segment_sizes", odd_dir, "--output", str(tmp_path / "sizes")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "sizes")), SEGMENT_SIZES_SQL, odd_dir
    )


def test_query_accepts_only_supported_date_options(spark, odd_dir, capsys):
    main(["query", "recent_item_backfill", odd_dir, "--run-dates", "2025-02-03"])
    assert "2025-02-03" in capsys.readouterr().out
    invalid_args = ["query", "segment_sizes", odd_dir, "--cutoff", "2025-02-03"]
    assert "takes no cutoff" in run_failing_command(invalid_args, capsys)


def test_stream_processes_available_data_and_stops(
    spark, odd_dir, odd_inputs, tmp_path
):
    odd_inputs.raw("usage_log").write.parquet(str(tmp_path / "usage_log"))
    main(["stream", "latest-items", odd_dir, str(tmp_path), str(tmp_path / "job")])
    assert_matches_sql(
        LatestItems(spark, str(tmp_path / "job")).read(), LATEST_ITEMS_SQL, odd_dir
    )


def test_missing_extract_exits_with_error_message(spark, tmp_path, capsys):
    message = run_failing_command(
        ["nightly", str(tmp_path), "--run-date", "20250701"], capsys
    )
    assert "has no extract of usage_log" in message
