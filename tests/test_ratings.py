"""Tests for implicit ratings and latest-item selection, using hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from kinlist.operators import ratings, recency
from tests.comparing import collect_sorted_rows
from tests.made_up import make_inputs


def test_topic_counts_map_to_ratings(spark):
    inputs = make_inputs(
        spark,
        usage_log=[
            (str(user), str(item))
            for user in range(1, 9)
            for item in range(1, user + 1)
        ],
        segment_map=[(str(user), "1") for user in range(1, 9)],
        item_topic=[(str(item), f"T{item}") for item in range(1, 9)],
        topic_catalog=[(f"T{item}", "algebra") for item in range(1, 9)],
    )
    user_ratings = collect_sorted_rows(
        inputs.ratings().where("item_id = 1"), "user_id", "rating"
    )
    assert [rating for _, rating in user_ratings] == [1, 2, 3, 3, 4, 4, 5, 5]


def test_item_is_rated_once_per_topic_group(spark):
    inputs = make_inputs(
        spark,
        usage_log=[("1", item) for item in "112345"],
        segment_map=[("1", "a"), ("1", "a"), ("1", None)],
        item_topic=[
            ("1", "A"),
            ("1", "B"),
            ("1", "C"),
            ("2", "N"),
            ("2", "M"),
            ("3", "retired"),
        ]
        + [("4", "A"), ("4", "retired")],
        topic_catalog=[
            ("A", "x"),
            ("A", "x"),
            ("B", "x"),
            ("C", "y"),
            ("N", None),
            ("M", ""),
        ],
    )
    assert collect_sorted_rows(inputs.ratings(), "item_id", "rating") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 1),
    ]


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_large_ratings_table_is_distributed_across_partitions(
    spark, request, monkeypatch, is_broadcast
):
    if not is_broadcast:
        request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr(ratings, "TASK_USES", 1_000)
    usage_df = spark.range(40_000).selectExpr(
        "id div 10 AS user_id", "id % 10 AS item_id"
    )
    members_df = spark.range(4_000).selectExpr("'a' AS segment_id", "id AS user_id")
    ratings_df = (
        make_inputs(spark).replace(usage=usage_df, members=members_df).ratings()
    )
    partition_sizes = (
        ratings_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.max() < 2_000
    assert collect_sorted_rows(ratings.profile_rating_matrix(ratings_df)) == [
        ("a", 40_000, 4_000, 10, 40_000, 0, 1.0, 10, 40_000, 0, 0, 0, 0)
    ]


def test_latest_item_ordering(spark):
    usage_df = make_inputs(
        spark,
        usage_log=[
            *(("1", "5", "20250101", "90"), ("1", "6", "20250102", "10")),
            *(("2", "3", "20250101", "69.99"), ("2", "9", "20250101", "70")),
            *(("3", "10", "20250101", "80"), ("3", "9", "20250101", "75")),
            *(
                ("4", "1", None, "99"),
                ("4", "2", "00000000", None),
                ("4", "2", "00000000", "-1"),
            ),
            ("5", "1", "", "N/A"),
        ],
    ).usage
    assert collect_sorted_rows(recency.latest_items(usage_df)) == [
        (1, 6, "20250102", 10.0, "N"),
        (2, 9, "20250101", 70.0, "Y"),
        (3, 9, "20250101", 75.0, "Y"),
        (4, 2, "00000000", -1.0, "N"),
        (5, 1, None, None, "N"),
    ]
    passed_first = collect_sorted_rows(
        recency.latest_items(usage_df, passed_first=True), "user_id", "item_id"
    )
    assert passed_first == [(1, 5), (2, 9), (3, 9), (4, 1), (5, 1)]


def test_late_arriving_row_is_visible_only_after_arrival(spark):
    usage_log = [
        ("1", "5", "20250105", "90", datetime(2025, 1, 5)),
        ("1", "6", "20250120", "90", datetime(2025, 3, 1)),
        ("1", "7", "20250102", "90", datetime(2025, 4, 2)),
    ]
    run_dates = [date(2025, month, 1) for month in range(1, 6)]
    snapshots_df = recency.get_latest_items_as_of(
        make_inputs(spark, usage_log=usage_log).usage, run_dates
    )
    assert collect_sorted_rows(snapshots_df, "run_date", "item_id") == list(
        zip(run_dates[1:], [5, 5, 6, 6])
    )
