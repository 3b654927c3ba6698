"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kinlist import runtime
from kinlist.functions import arrays
from kinlist.operators import als, blocks, clusters, corating, lists, similarity, tiles
from kinlist.plans.inputs import Inputs
from kinlist.sources import published
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=runtime.SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Directory of the sample tables at ten times the scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small synthetic tables with edge-case values, ties and hot keys."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory containing an empty version of every table."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def odd_inputs(spark, odd_dir) -> Inputs:
    return Inputs.from_parquet(spark, odd_dir)


@pytest.fixture
def small_blocks(monkeypatch) -> None:
    """Reduce all block sizes so that small tables exercise the code paths for oversized groups."""
    monkeypatch.setattr(arrays, "STRIP_ROWS", 16)
    monkeypatch.setattr(tiles, "TILE_ROWS", 100)
    monkeypatch.setattr(tiles, "HEAVY_TILE_ROWS", 20)
    monkeypatch.setattr(tiles, "TILE_COLUMNS", 150)
    monkeypatch.setattr(lists, "BLOCK_LISTS", 3)
    monkeypatch.setattr(published, "FILE_LISTS", 5)
    monkeypatch.setattr(als, "BLOCK_RATINGS", 500)
    monkeypatch.setattr(similarity, "PAIR_BLOCK_ROWS", 100)
    monkeypatch.setattr(clusters, "LINK_BLOCK_ROWS", 100)
    monkeypatch.setattr(clusters, "TASK_EDGES", 150)
    monkeypatch.setattr(corating, "USER_BLOCK_RATINGS", 500)
    monkeypatch.setattr(corating, "BATCH_PRODUCTS", 200)


@pytest.fixture
def no_broadcasts(spark, monkeypatch) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(blocks, "BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
