"""Tests for shared scratch storage, broadcast size limits and splitting skewed groups."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kinlist import runtime
from kinlist.operators.blocks import Blocks
from kinlist.operators.numbering import number_rows
from tests.comparing import get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    return spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 50)) AS key", "id"
    )


def test_scratch_paths_use_configured_directory(spark):
    shared_dir = runtime.get_shared_folder(spark)
    assert shared_dir == (
        spark.conf.get("spark.checkpoint.dir", None) or shared_dir
    ).rstrip("/")
    assert runtime.new_scratch_path(spark, "x").startswith(f"{shared_dir}/x-")
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    runtime.checkpoint(spark.range(3))
    assert set(checkpoint_dir.iterdir()) > existing_paths


def test_local_session_falls_back_to_warehouse_directory(monkeypatch):
    monkeypatch.delenv("KINLIST_SCRATCH_DIR", raising=False)
    context = SimpleNamespace(
        master="local", getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "/tables"}
    )
    assert runtime.get_shared_folder(session) == "/tables/kinlist-scratch"


def test_cluster_without_shared_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("n_rows, is_broadcast", [(5, True), (6, False)])
def test_broadcast_respects_row_limit(
    spark, no_broadcasts, monkeypatch, n_rows, is_broadcast
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 5)
    joined_df = spark.range(100).join(
        runtime.materialize_lookup(spark.range(n_rows)), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == n_rows


@pytest.mark.parametrize("value", ["repeat('x', 2000)", "array_repeat(1D, 250)"])
def test_broadcast_respects_byte_limit(spark, no_broadcasts, monkeypatch, value):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 5_000)
    wide_df = runtime.materialize_lookup(
        spark.range(3).withColumn("value", F.expr(value))
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        spark.range(100).join(wide_df, "id")
    )


def test_splits_only_hot_key_and_preserves_row_counts(skewed):
    block_sizes_df = (
        Blocks(skewed, ["key"], 100)
        .assign(skewed, "id")
        .groupBy("key", "block")
        .count()
    )
    stats_df = block_sizes_df.groupBy("key").agg(
        F.count("*"), F.sum("count"), F.max("count")
    )
    stats_by_key = {key: counts for key, *counts in stats_df.collect()}
    n_blocks, n_rows, max_block_size = stats_by_key.pop("hot")
    assert (n_blocks, n_rows) == (10, 1_000) and max_block_size < 140
    assert set(map(tuple, stats_by_key.values())) == {(1, 40, 40)}


def test_group_row_numbers_are_consecutive_across_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = number_rows(skewed, "key", ["id"], "row_no").filter("key = 'hot'")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert collect_sorted_rows(numbered_df, "id", "row_no") == [
        (3 * i, i + 1) for i in range(1_000)
    ]
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
