"""Partition similar documents into equal-size shards with a k-d tree, using only built-in SQL.

Each tree node represents a range of shards. Nodes are split at the byte-weighted median of their
widest dimension until each leaf is one shard; an odd shard count shifts the cut proportionally.

Medians are found without sorting or shuffling rows. Each row has an integer key that orders it by
coordinate, then text hash, then id hash. Byte histograms resolve the key of the cut one digit at a
time (radix select), for all nodes of a level at once, and only one row per node is collected.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from kinlist.llm.columns import quoted, unique_column_name, text_or_empty
from kinlist.llm.scratch import discard, store
from kinlist.operators.numbering import number_rows

# The nodes of each level are broadcast; this limit caps the broadcast at a few tens of megabytes.
MAX_SHARDS = 1_000_000
# Maximum distance of a cut from the median, as a fraction of a shard's bytes. The looser group
# tolerance applies when it keeps duplicates of a text in the same shard.
CUT_TOLERANCE = 0.001
GROUP_TOLERANCE = 0.02

_DIGIT_BITS = 8
_COORDINATE_BITS = 3 * _DIGIT_BITS
_TEXT_BITS = 3 * _DIGIT_BITS
_ID_BITS = _DIGIT_BITS


@dataclass
class _Split:
    """A node split: rows of ``shard`` with key >= ``cut`` are reassigned to ``upper_shard``.

    The low ``open_bits`` of the cut are unresolved, and ``missing`` more bytes must fall below it.
    """

    shard: int
    upper_shard: int
    dimension: int
    low: float
    width: float
    missing: float
    cut: int = 0
    open_bits: int = _COORDINATE_BITS + _TEXT_BITS + _ID_BITS


_SPLIT_SCHEMA = (
    "shard int, upper_shard int, dimension int, low double, width double, "
    "missing double, cut long, open_bits int"
)


def text_dimensions() -> list[Column]:
    """Return dimensions that depend only on the text: log size, log line count, bytes per char."""
    size = F.octet_length(text_or_empty()) + 1
    n_chars = F.length(text_or_empty()) + 1
    n_lines = size - F.octet_length(F.replace(text_or_empty(), F.lit("\n")))
    return [F.log(size), F.log(n_lines), size / n_chars]


def shard_documents(
    docs: DataFrame,
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    dimensions: Sequence[Column | str] | None = None,
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Assign rows to shards; return the ``carry`` columns plus ``size``, ``shard`` and ``slot``.

    Pass either ``target_bytes`` per shard or ``n_shards``. A row's size is its text's UTF-8 bytes
    plus 1, so null or empty text has size 1. ``slot`` numbers each shard's rows from 0 in id order.

    ``dimensions`` defaults to ``text_dimensions``. Each dimension is scaled by its range over the
    whole table; non-numeric dimensions are hashed, and null or non-finite values sort lowest.
    Duplicate texts with equal dimension values share a shard unless that would skew shard sizes,
    in which case they are split by id. Rows with null or duplicate ids are assigned slots like any
    other row. Documents are never split, so balance is limited by the longest ones, and some
    shards stay empty if there are too few documents.
    """
    if (target_bytes is None) == (n_shards is None):
        raise ValueError("Give either target_bytes or n_shards")
    coordinates = [
        _coordinate(docs, dimension) for dimension in dimensions or text_dimensions()
    ]
    points = stored = store(
        docs.select(
            F.struct(*carry).alias("carried"),
            "doc_id",
            (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            F.xxhash64(text_or_empty()).alias("text_hash"),
            F.array(*coordinates).alias("point"),
            F.lit(0).alias("shard"),
        )
    )
    if root := _compute_node_stats(points, len(coordinates)).get(0):
        n_shards = math.ceil(root.size / target_bytes) if n_shards is None else n_shards
        points = _build_tree(points, root, n_shards)
    points = points.select("carried", "doc_id", "size", "text_hash", "shard")
    numbered = number_rows(points, "shard", ["doc_id", "text_hash"], "number")
    discard(stored)
    passthrough = docs.select(*carry)
    temp_col = unique_column_name(passthrough, "place")
    assigned = numbered.select(
        "carried.*", F.struct("size", "shard", "number").alias(temp_col)
    )
    size, shard, row_number = (
        F.col(temp_col)[name] for name in ("size", "shard", "number")
    )
    return assigned.withColumns(
        {"size": size, "shard": shard, "slot": row_number - 1}
    ).drop(temp_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``shard_documents`` to a new directory, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _build_tree(points: DataFrame, root: Row, n_shards: int) -> DataFrame:
    """Assign every point to a leaf. Each node is identified by the first shard in its range."""
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(
            f"The number of shards must be from 1 to {MAX_SHARDS}, got {n_shards}"
        )
    shard_counts, nodes = {0: n_shards}, {0: root}
    for depth in range((n_shards - 1).bit_length()):
        if depth:
            nodes = _compute_node_stats(points, len(root.lows))
        splits = []
        for shard, node in nodes.items():
            if (count := shard_counts[shard]) > 1:
                upper_shard = shard + count // 2
                shard_counts |= {shard: count // 2, upper_shard: count - count // 2}
                lower_bytes = node.size * (count // 2) / count
                splits.append(
                    _Split(
                        shard, upper_shard, *_widest_dimension(node, root), lower_bytes
                    )
                )
        while unresolved := {split.shard: split for split in splits if split.open_bits}:
            for median_bin in _find_median_bins(
                _with_split_keys(points, list(unresolved.values()), depth)
            ):
                _refine_split(
                    unresolved[median_bin.shard], median_bin, root.size / n_shards
                )
        in_upper_child = F.col("key") >= F.col("cut")
        shard = F.when(in_upper_child, F.col("upper_shard")).otherwise(F.col("shard"))
        points = (
            _with_split_keys(points, splits, depth)
            .withColumn("shard", shard)
            .select(*points.columns)
        )
    return points


def _coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    value = F.col(quoted(dimension)) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        value = F.when(value.isNotNull(), F.hash(value))
    value = value.cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _compute_node_stats(points: DataFrame, n_dimensions: int) -> dict[int, Row]:
    """Return each node's total ``size`` and the ``lows`` and ``widths`` of its bounding box."""
    values = [F.col("point")[index] for index in range(n_dimensions)]
    zero = F.lit(0.0)
    nodes = points.groupBy("shard").agg(
        F.sum("size").alias("size"),
        F.array(*(F.coalesce(F.min(v), zero) for v in values)).alias("lows"),
        F.array(*(F.coalesce(F.max(v) - F.min(v), zero) for v in values)).alias(
            "widths"
        ),
    )
    return {node.shard: node for node in nodes.collect()}


def _widest_dimension(node: Row, root: Row) -> tuple[int, float, float]:
    ratios = [
        width / root_width if root_width else 0.0
        for width, root_width in zip(node.widths, root.widths)
    ]
    widest = ratios.index(max(ratios))
    return widest, node.lows[widest], node.widths[widest]


def _with_split_keys(points: DataFrame, splits: list[_Split], depth: int) -> DataFrame:
    """Left-join each point to its node's split (null for other nodes) and add its sort ``key``."""
    rows = F.from_json(
        F.lit(json.dumps(list(map(vars, splits)))), f"array<struct<{_SPLIT_SCHEMA}>>"
    )
    splits_df = points.sparkSession.range(1, numPartitions=1).select(F.inline(rows))
    scaled_coord = F.coalesce(
        F.expr("try_divide(point[dimension] - low, width)"), F.lit(0.0)
    )
    key = F.floor(scaled_coord * (2**_COORDINATE_BITS - 1))
    for name, bits in (("text_hash", _TEXT_BITS), ("doc_id", _ID_BITS)):
        key = key * 2**bits + F.pmod(F.xxhash64(name, F.lit(depth)), F.lit(2**bits))
    return points.join(F.broadcast(splits_df), "shard", "left").withColumn("key", key)


def _find_median_bins(keyed_points: DataFrame) -> list[Row]:
    """Return each node's next-digit bin that contains the median, with the bytes ``below`` it."""
    digit = F.expr(
        f"shiftright(key, open_bits - {_DIGIT_BITS}) % {2**_DIGIT_BITS} AS digit"
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("shard").orderBy("digit"))
    return (
        keyed_points.filter("shiftright(key, open_bits) = shiftright(cut, open_bits)")
        .groupBy("shard", "missing", digit)
        .agg(
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            (F.min("text_hash") == F.max("text_hash")).alias("is_one_text"),
        )
        .withColumn("below", cumulative_size - F.col("size"))
        .filter("below <= missing AND missing < below + size")
        .collect()
    )


def _refine_split(split: _Split, median_bin: Row, shard_bytes: float) -> None:
    """Resolve the cut's next digit, and stop at the nearer bin edge if it is within tolerance."""
    split.open_bits -= _DIGIT_BITS
    split.cut += median_bin.digit << split.open_bits
    split.missing -= median_bin.below
    tolerance = CUT_TOLERANCE * shard_bytes
    if median_bin.is_one_text:
        tolerance = max(GROUP_TOLERANCE * shard_bytes, median_bin.largest)
    surplus = median_bin.size - split.missing
    if min(split.missing, surplus) <= tolerance or not split.open_bits:
        split.cut += (surplus < split.missing) << split.open_bits
        split.open_bits = 0
