"""Tests that shards are balanced, have contiguous slots and are split on the widest dimension."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from kinlist.llm.queries import balanced_shards
from kinlist.llm.sharding import shard_documents, write_shards
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import corpus


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def assert_balanced(shards, n_shards, tolerance):
    assert sorted(shards) == list(range(n_shards))
    sizes = [sum(row.size for row in shard_rows) for shard_rows in shards.values()]
    assert sizes == pytest.approx([sum(sizes) / n_shards] * n_shards, rel=tolerance)


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    manifest_df = balanced_shards(spark, sample_dir)
    rows = manifest_df.collect()
    assert_balanced(group_by_shard(rows), 8, 0.05)
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {r.text_crc32 for r in rows}
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = [
        (doc_id, len(t.encode()) + 1, zlib.crc32(t.encode()))
        for doc_id, t in docs_df.collect()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert "Python" not in get_physical_plan(manifest_df)


def test_splits_hot_key_and_derives_shard_count_from_target_bytes(spark):
    rng = random.Random(14)
    texts = [corpus.random_text(rng, rng.randrange(40)) for _ in range(6_000)]
    texts[::3] = ["hot " * 30] * 2_000
    docs_df = corpus.documents(spark, enumerate(texts))
    target_bytes = math.ceil(sum(len(text) + 1 for text in texts) / 5)
    assert_balanced(
        group_by_shard(shard_documents(docs_df, target_bytes=target_bytes).collect()),
        5,
        0.04,
    )


def test_splits_each_node_on_widest_dimension(spark):
    rows = [
        (20 * x + y, f"{x:02}{y:02}", x, 1_000 * y)
        for x in range(20)
        for y in range(20)
    ]
    docs_df = corpus.documents(spark, rows, "doc_id long, text string, x long, y long")
    sharded_df = shard_documents(docs_df, n_shards=4, dimensions=["x", "y"])
    assert all(
        row.shard == 2 * (row.x >= 10) + (row.y >= 10_000)
        for row in sharded_df.collect()
    )


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    values = cycle([None, math.nan, math.inf, 1.0, -1e300])
    rows = list(
        zip(
            cycle([None, 1, 2]),
            corpus.EDGE_CASE_TEXTS,
            values,
            cycle([None, "a", "ab"]),
        )
    )
    docs_df = corpus.documents(
        spark, rows * 2, "doc_id long, text string, x double, source string"
    )
    docs_df = corpus.with_conflicting_columns(docs_df).selectExpr(
        "*", "'old' AS shard", "'old' AS size"
    )
    sharded_df = shard_documents(docs_df, n_shards=3, dimensions=["x", "source"])
    actual = sharded_df.collect()
    assert group_by_shard(actual).keys() <= {0, 1, 2}
    corpus.assert_conflicting_columns_preserved(actual)
    assert Counter((row.text, row.size) for row in actual) == {
        (text, len((text or "").encode()) + 1): 2 for text in corpus.EDGE_CASE_TEXTS
    }
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df, "shard", "slot", "text"
    ) == collect_sorted_rows(sharded_df, "shard", "slot", "text")


def test_empty_table(spark):
    assert shard_documents(corpus.documents(spark, []), target_bytes=10).collect() == []
