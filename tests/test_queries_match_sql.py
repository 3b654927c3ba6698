"""Check that every query with a reference SQL statement returns the same result as that SQL."""

import sys

import pytest

from kinlist.cli import get_named_queries
from tests.comparing import (
    assert_matches_sql,
    assert_same_tables,
    get_physical_plan,
    run_sql,
)

QUERIES = get_named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    expected = run_sql(STATEMENTS[name], odd_dir)
    assert expected.num_rows > 0
    assert_same_tables(result_df.toArrow(), expected)
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "BroadcastNestedLoopJoin" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "name", ["implicit_ratings", "most_recent_item", "stored_vector_lists"]
)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), STATEMENTS[name], sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "unseen_scores",
        "top_unseen_items",
        "untaken_candidates",
        "serving_funnel",
        "stored_vector_lists",
    ],
)
def test_matches_sql_with_groups_split_into_blocks(spark, odd_dir, small_blocks, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", ["ratings_sorted_export", "lists_with_fallback"])
def test_matches_sql_with_broadcast_disabled(
    spark, odd_dir, small_blocks, no_broadcasts, name
):
    result_df = QUERIES[name](spark, odd_dir)
    assert_matches_sql(result_df, STATEMENTS[name], odd_dir)
    assert "Broadcast" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "name",
    [
        "broken_references",
        "quarantine_bad_rows",
        "dense_id_index",
        "top_unseen_items",
        "segment_rerun_overwrite",
        "usage_files_merge",
        "stale_list_audit",
        "list_composition",
        "serving_funnel",
        "cold_item_vectors",
        "next_item_transitions",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), STATEMENTS[name], empty_dir)
