"""Group near-duplicate documents using LSH banding over HyperMinHash registers.

1. Documents with identical shingle sets are collapsed to one representative.
2. Sets that match on a full band of registers share a bucket. The smallest id is the bucket's
   leader and the rest are its followers. Leader-follower pairs are deduplicated across buckets.
3. Each follower is compared with its leader. This takes linear time and connects almost all of a
   near-duplicate group, regardless of its size.
4. Followers of the same leader that are still in different components are compared pairwise, so no
   edge within a bucket is missed. Followers that share too few shingles with other components to
   have an edge are pruned first, which eliminates buckets caused by shared boilerplate.

Comparisons run in tiles of bounded size. Each pair is prefiltered by the collision-corrected
estimate, then verified on its full sets. A tile emits only the edges that merge components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlist.functions.arrays import to_lists
from kinlist.llm import hyperminhash
from kinlist.llm.batches import (
    map_texts,
    counts_to_offsets,
    segmented_sum,
    to_binaries,
    to_bytes,
    to_struct,
)
from kinlist.llm.columns import quoted, unique_column_name
from kinlist.llm.hyperminhash import N_BUCKETS, REGISTER
from kinlist.llm.scratch import discard, store
from kinlist.llm.words import mix64
from kinlist.operators.blocks import assign_block, map_blocks
from kinlist.operators.clusters import contract_to_stars
from kinlist.runtime import materialize_lookup, union_all

# Target shingle count per tile side. Each document adds 512, which also bounds the pair count.
TILE_SHINGLES = 150_000
# Skip exact verification when the estimate is this many standard deviations below the threshold.
SCREEN_DEVIATIONS = 6

_DOCUMENT_WEIGHT = 512
_TILE = ["leader", "row", "col"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near duplicates.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms one shingle. ASCII case is ignored.
        min_percent: Minimum Jaccard similarity of two shingle sets for a match, as a percentage.
        miss_rate: Probability that a pair exactly at the threshold shares no band. It drops sharply
            for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(f"Not a usable similarity: {self}")

    @cached_property
    def band_width(self) -> int:
        return hyperminhash.band_width(self.min_percent / 100, self.miss_rate)

    @cached_property
    def n_bands(self) -> int:
        return N_BUCKETS // self.band_width

    @cached_property
    def min_estimate(self) -> float:
        threshold = self.min_percent / 100
        stddev = math.sqrt(max(threshold * (1 - threshold), 0.01) / N_BUCKETS)
        return threshold - SCREEN_DEVIATIONS * stddev


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row, dropping other columns.

    Each connected component is labelled with its smallest id, and that document is ``kept``. Null,
    empty or blank texts have no shingles or edges. Rows with the same id count as one document,
    which can match on any of its texts. Rows with a null id have no edges or component and are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = store(_compute_signatures(texts, similarity, with_sets=False))
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    grouped_sketches = valid_sketches.groupBy("digest", "n_shingles", "sketch")
    distinct_sketches = store(grouped_sketches.agg(F.min("id").alias("id")))
    candidates = store(_find_lsh_candidates(distinct_sketches, similarity))
    candidate_ids = candidates.selectExpr("stack(2, leader, id) AS id").distinct()
    candidate_texts = texts.join(materialize_lookup(candidate_ids), "id", "semi")
    shingle_sets = store(
        _compute_signatures(
            candidate_texts.distinct(), similarity, with_sets=True
        ).drop("digest")
    )

    representatives = distinct_sketches.selectExpr("digest", "id AS parent").hint(
        "rebalance"
    )
    exact_edges = (
        valid_sketches.join(representatives, "digest")
        .filter("id > parent")
        .select("id", "parent")
    )
    edges = store(
        exact_edges,
        _find_edges(_build_leader_entries(candidates), shingle_sets, similarity),
    )
    components = contract_to_stars(edges, [])
    cross_entries = store(_build_cross_component_entries(candidates, components))
    filtered_entries = store(
        _filter_by_overlap(cross_entries, shingle_sets, similarity)
    )
    cross_edges = store(_find_edges(filtered_entries, shingle_sets, similarity))
    if not cross_edges.isEmpty():
        components = contract_to_stars(components.union(cross_edges), [])
    discard(
        distinct_sketches,
        candidates,
        shingle_sets,
        edges,
        cross_entries,
        filtered_entries,
        cross_edges,
    )

    with_id, without_id = (
        sketches.filter(f"id IS {null_check}") for null_check in ("NOT NULL", "NULL")
    )
    return union_all(with_id.join(components, "id", "left"), without_id).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(parent, id) AS component_id",
        "parent IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties on id are broken by text in ascending order. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    rank_col = unique_column_name(docs, "rank")
    window = Window.partitionBy("doc_id").orderBy(F.col("text").asc_nulls_last())
    deduplicated = (
        docs.filter("doc_id IS NOT NULL")
        .join(materialize_lookup(duplicate_ids), "doc_id", "anti")
        .withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
    )
    return deduplicated.select(*map(quoted, docs.columns)).union(
        docs.filter("doc_id IS NULL")
    )


def _compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, with_sets: bool
) -> DataFrame:
    """Compute each text's shingle count, 128-bit digest and sketch, and optionally its full set."""

    def compute_batch(batch: pa.Array) -> pa.Array:
        hashes, sizes = hyperminhash.compute_shingle_sets(
            batch, similarity.shingle_words
        )
        offsets = counts_to_offsets(sizes)
        row_offsets = np.arange(len(sizes) + 1)
        digests = np.column_stack(
            [segmented_sum(h, offsets) for h in (hashes, mix64(hashes))]
        )
        return to_struct(
            n_shingles=sizes,
            digest=to_binaries(digests.ravel(), 2 * row_offsets),
            sketch=to_binaries(
                hyperminhash.sketch(hashes, sizes).ravel(), N_BUCKETS * row_offsets
            ),
            **(
                {"shingles": to_lists(hashes.view(np.int64), sizes)}
                if with_sets
                else {}
            ),
        )

    schema = (
        "n_shingles long, digest binary, sketch binary"
        + ", shingles array<long>" * with_sets
    )
    return texts.select("id", map_texts(compute_batch, schema).alias("set")).select(
        "id", "set.*"
    )


def _find_lsh_candidates(
    distinct_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct (leader, id, n_shingles) candidate pairs, at most one per set and band."""
    band_bytes = similarity.band_width * REGISTER.itemsize
    bucket_cols = ["band", "key"]
    band_starts = range(1, similarity.n_bands * band_bytes, band_bytes)
    band_hashes = (
        F.xxhash64(F.substring("sketch", start, band_bytes)) for start in band_starts
    )
    banded = distinct_sketches.select(
        "id", "n_shingles", F.posexplode(F.array(*band_hashes)).alias(*bucket_cols)
    )
    buckets = banded.groupBy(*bucket_cols).agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    # The rebalance adds a separate exchange so AQE can split the join on a skewed bucket.
    members = banded.join(buckets.filter("size > 1").hint("rebalance"), bucket_cols)
    return members.filter("id > leader").select("leader", "id", "n_shingles").distinct()


def _build_leader_entries(candidates: DataFrame) -> DataFrame:
    """Build entries that pair each leader with its followers, but not followers with each other."""
    # A leader is the only entry on its side of a tile, so its size does not affect tiling.
    leaders = candidates.selectExpr("leader", "leader", "0L", "false").distinct()
    entries = candidates.withColumn("settled", F.lit(True)).union(leaders)
    return entries.withColumn("component", F.col("id"))


def _build_cross_component_entries(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Build entries for leaders whose followers span components, marking the largest ``settled``."""
    labelled = candidates.join(components, "id", "left").selectExpr(
        *candidates.columns, "coalesce(parent, id) AS component"
    )
    multi_component_leaders = (
        labelled.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return labelled.join(
        multi_component_leaders.hint("rebalance"), "leader"
    ).selectExpr(*labelled.columns, "component = largest.component AS settled")


def _filter_by_overlap(
    entries: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep only the entries that could have an edge to another component.

    Such an edge requires at least ``min_percent`` of a set's shingles to occur in other components.
    The check is exact and explodes each set only once, regardless of how many leaders it has.
    """
    shingles = shingle_sets.join(
        entries.select("id", "component").distinct(), "id"
    ).select("id", "component", "n_shingles", F.explode("shingles").alias("shingle"))
    spans_components = (F.min("component") < F.max("component")).alias("crosses")
    shared_shingles = (
        shingles.groupBy("shingle").agg(spans_components).filter("crosses")
    )
    overlap = (
        shingles.join(shared_shingles.hint("rebalance"), "shingle", "semi")
        .groupBy("id")
        .agg(
            F.expr(
                f"100 * count(*) >= {similarity.min_percent} * min(n_shingles) AS has_enough"
            )
        )
    )
    return entries.join(overlap.filter("has_enough"), "id", "semi")


def _find_edges(
    entries: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find (id, parent) edges between the components of each leader's entries.

    Unsettled entries form the rows of a comparison matrix and all entries form its columns, so
    settled entries are never compared with each other. Both axes are blocked by shingle count.
    """
    weight = F.col("n_shingles") + _DOCUMENT_WEIGHT

    def count_blocks(weights: Column) -> Column:
        return F.least(F.ceil(F.sum(weights) / TILE_SHINGLES), F.count(weights)).cast(
            "int"
        )

    grid_shapes = entries.groupBy("leader").agg(
        count_blocks(F.when(~F.col("settled"), weight)).alias("n_rows"),
        count_blocks(weight).alias("n_columns"),
    )
    # Replicate each entry to every tile in its column block and, if unsettled, in its row block.
    column_tiles = (
        "transform(sequence(0, n_rows - 1), at -> struct(at AS row, own_column AS col))"
    )
    row_tiles = (
        "transform(sequence(0, n_columns - 1), at -> struct(own_row AS row, at AS col))"
    )
    tiled_entries = (
        entries.join(grid_shapes.filter("n_rows > 0").hint("rebalance"), "leader")
        .withColumn("own_row", assign_block("n_rows", "id"))
        .withColumn("own_column", assign_block("n_columns", "id"))
        .join(shingle_sets.drop("n_shingles"), "id")
        .selectExpr(
            "*",
            f"inline(if(settled, {column_tiles}, array_union({column_tiles}, {row_tiles})))",
        )
        .withColumn("is_row", F.expr("NOT settled AND row = own_row"))
        .withColumn("is_column", F.expr("col = own_column"))
        .select(
            *_TILE, "is_row", "is_column", "settled", "component", "sketch", "shingles"
        )
    )
    kernel = partial(_find_tile_edges, similarity)
    return map_blocks(tiled_entries, [], _TILE, kernel, "id long, parent long")


def _find_tile_edges(similarity: SimilarityConfig, tile: pa.Table) -> Iterator[list]:
    components = tile["component"].to_numpy()
    is_settled = tile["settled"].to_numpy()
    sketches = (
        to_bytes(tile["sketch"].combine_chunks())[0]
        .view(REGISTER)
        .reshape(-1, N_BUCKETS)
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    shingle_sets = np.split(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes.cumsum()[:-1]
    )
    columns = np.flatnonzero(tile["is_column"].to_numpy())
    labels, edges = components.copy(), []
    for row in np.flatnonzero(tile["is_row"].to_numpy()):
        # Compare each unsettled pair only once, from the entry with the higher component id.
        candidates = columns[
            is_settled[columns] | (components[columns] < components[row])
        ]
        candidates = candidates[labels[candidates] != labels[row]]
        if not len(candidates):
            continue
        estimates = hyperminhash.estimate_jaccard(
            sketches[row], sizes[row], sketches[candidates], sizes[candidates]
        )
        n_to_verify = np.count_nonzero(estimates >= similarity.min_estimate)
        for candidate in candidates[np.argsort(-estimates)[:n_to_verify]]:
            low, high = sorted((labels[row], labels[candidate]))
            if low != high and _meets_jaccard_threshold(
                similarity, shingle_sets[row], shingle_sets[candidate]
            ):
                edges.append((high, low))
                labels[labels == high] = low
    yield list(np.array(edges, np.int64).reshape(-1, 2).T)


def _meets_jaccard_threshold(
    similarity: SimilarityConfig, left: np.ndarray, right: np.ndarray
) -> bool:
    combined = np.sort(np.concatenate([left, right]), kind="stable")
    n_shared = np.count_nonzero(combined[1:] == combined[:-1])
    return 100 * n_shared >= similarity.min_percent * (len(combined) - n_shared)
