"""Test cluster conditions: tables too large to broadcast, skewed keys and executor loss."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from kinlist import runtime
from kinlist.operators.als import Model
from kinlist.operators.evaluation import compute_model_errors
from kinlist.operators.history import build_history_lists
from kinlist.operators.lists import explode_lists
from kinlist.operators.ratings import MEMBER
from kinlist.operators.usage import segment_usage
from kinlist.operators.user_sets import UserSet
from kinlist.plans.serving import Serving
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    assert_same_tables,
    executed_plans,
    get_physical_plan,
)
from tests.made_up import make_inputs
from tests.test_queries_match_sql import QUERIES, STATEMENTS

# AQE thresholds for splitting skewed partitions, scaled down for test data.
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def small_partitions(spark) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in SMALL_PARTITIONS}
    for key, value in SMALL_PARTITIONS.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks from the local session's only executor."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_hot_user_join_is_spread_across_tasks(spark, no_broadcasts, small_partitions):
    usage = spark.range(0, 120_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS user_id",
        "xxhash64(id) AS item_id",
        "'20250101' AS period",
        "80D AS score",
        "TIMESTAMP_NTZ '2025-01-01' AS logged_at",
    )
    members = spark.range(1_000).selectExpr(
        "string(id % 7) AS segment_id", "id AS user_id"
    )
    joined = segment_usage(usage, members.distinct())
    rows_per_task = (
        joined.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
    )
    assert rows_per_task.sum() == 120_000
    assert rows_per_task.max() < 120_000 / 10


@pytest.mark.parametrize("join", ["errors", "history", "audience", "served"])
def test_hot_item_or_large_segment_uses_skew_join(
    spark, no_broadcasts, small_partitions, join
):
    ratings = spark.range(0, 120_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, '0', string(id % 100)) AS segment_id",
        "xxhash64(id) AS user_id",
        "if(id % 3 = 0, 0, id % 1000) AS item_id",
        "1 AS rating",
        "array(float(hash(id % 30000))) AS features",
    )
    items = ratings.dropDuplicates(["segment_id", "item_id"]).drop("user_id", "rating")
    items = runtime.checkpoint(items)
    serving = Serving(
        make_inputs(spark).replace(members=ratings.select(*MEMBER).distinct())
    )
    serving.work_items = spark.range(100).selectExpr(
        "string(id) AS segment_id", "1 AS grade"
    )
    neighbours = items.selectExpr(
        "*", "array(struct(-1L AS other_id, 1D AS score)) AS matches"
    )
    joined, hot_key = {
        "errors": lambda: (
            compute_model_errors(ratings, Model(ratings, items), 1),
            "item_id",
        ),
        "history": lambda: (build_history_lists(ratings, neighbours, 1), "item_id"),
        "audience": lambda: (serving.audience, "segment_id"),
        "served": lambda: (serving.served(ratings), "segment_id"),
    }[join]()
    joined.toArrow()
    assert re.search(
        rf"SortMergeJoin\(skew=true\) \[[^]]*{hot_key}", get_physical_plan(joined)
    )


@pytest.mark.parametrize("most_rows", [1_000, 1])
def test_logs_are_prefiltered_below_and_above_broadcast_limit(
    odd_inputs, monkeypatch, most_rows
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", most_rows)
    segment_inputs = odd_inputs.for_members(
        odd_inputs.members.where("segment_id = '007'")
    )
    assert segment_inputs.usage.count() < odd_inputs.usage.count() / 2
    assert_same_rows(
        segment_inputs.ratings(), odd_inputs.ratings().where("segment_id = '007'")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcasts
):
    all_users = spark.range(50_000).toDF("user_id")
    user_set = UserSet(all_users.where("user_id % 10 = 0"))
    candidates = user_set.narrow(all_users)
    assert user_set.confirm(candidates).count() == 5_000 <= candidates.count() < 5_900
    assert "Exchange" not in get_physical_plan(candidates)


@pytest.mark.parametrize(
    "name",
    [
        "ratings_incremental_merge",
        "lists_incremental_refresh",
        "list_changes_between_runs",
    ],
)
def test_unaffected_users_are_filtered_before_any_shuffle(
    spark, odd_dir, no_broadcasts, name
):
    with executed_plans(spark) as plans:
        assert_matches_sql(QUERIES[name](spark, odd_dir), STATEMENTS[name], odd_dir)
    scan_re = r"Location: [^\n]*usage_log.parquet(?:[^\n]+\n)+\n"
    filter_re = (
        r"(?:\(\d+\) ColumnarToRow(?:[^\n]+\n)+\n)?\(\d+\) Filter[^\n]*\n[^\n]+\n"
    )
    assert re.search(
        rf"{scan_re}{filter_re}Condition[^\n]*ubquery[^\n]*xxhash64", "".join(plans)
    )


def test_trained_model_lists_are_unchanged_after_executor_loss(spark, odd_inputs):
    serving = Serving(odd_inputs)
    item_factors = serving.train_items()
    recommendations = explode_lists(
        serving.lists(ranking=serving.similarity(item_factors))
    )
    expected = recommendations.toArrow()
    simulate_executor_loss(spark)
    assert expected.num_rows > 0
    assert_same_tables(recommendations.toArrow(), expected, tolerance=0)
