"""Count the candidates for each recommendation list without ranking or materializing them.

Candidates are counted once per seed item, both in total and for each topic taken by any of its
users. Each list then subtracts the counts for its own taken topics from the total.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.functions.arrays import find_indices, iter_row_slices, to_matrix
from kinlist.operators.lists import closed_topics, with_closed_gates
from kinlist.operators.segments import WORK_ITEM_KEY
from kinlist.operators.similarity import select_nonzero_vectors
from kinlist.operators.tiles import Grid
from kinlist.runtime import checkpoint, run_concurrently

_SEGMENT_KEYS = ["segment_id"]
_START_KEYS = [*WORK_ITEM_KEY, "recent_item"]
# Sentinel for the total over all topics. No real topic is empty: empty strings are read as null.
_ALL_TOPICS = ""


def count_candidates(
    seed_items: DataFrame,
    item_vectors: DataFrame,
    offers: DataFrame,
    taken_topics: DataFrame,
) -> DataFrame:
    """Return ``n_candidates`` and ``n_untaken`` per list whose ``recent_item`` has a vector."""
    count_requests = with_closed_gates(
        seed_items, closed_topics(offers, taken_topics)
    ).select(
        *seed_items.columns,
        F.explode(F.array_append("closed_gates", _ALL_TOPICS)).alias("topic_id")
    )
    count_requests, vectors = run_concurrently(
        seed_items.sparkSession,
        lambda: checkpoint(count_requests),
        lambda: checkpoint(
            select_nonzero_vectors(item_vectors, "item_id", _SEGMENT_KEYS)
        ),
    )
    queries = (
        count_requests.groupBy(*WORK_ITEM_KEY, F.col("recent_item").alias("id"))
        .agg(F.collect_set("topic_id").alias("topics"))
        .join(vectors, [*_SEGMENT_KEYS, "id"])
    )
    targets = vectors.join(offers.withColumnRenamed("item_id", "id"), "id")
    output_schema = "recent_item bigint, topic_id string, n_places bigint"
    counts = Grid.within(vectors, _SEGMENT_KEYS).map(
        queries, targets, WORK_ITEM_KEY, _count_tile, output_schema
    )
    is_total = F.col("topic_id") == _ALL_TOPICS
    n_places = F.col("n_places")
    return (
        count_requests.join(counts, [*_START_KEYS, "topic_id"])
        .groupBy(*seed_items.columns)
        .agg(
            F.sum(F.when(is_total, n_places)).alias("n_candidates"),
            F.sum(F.when(is_total, n_places).otherwise(-n_places)).alias("n_untaken"),
        )
    )


def _count_tile(queries: pa.Table, offers: pa.Table, _: pa.Table) -> Iterator[Sequence]:
    """Count the offers with positive cosine similarity for each query and requested topic."""
    offers = offers.sort_by("topic_id")
    topics = pc.unique(offers["topic_id"])
    topic_offsets = find_indices(topics, offers["topic_id"])
    topics = pa.concat_arrays([topics, pa.array([_ALL_TOPICS], topics.type)])
    offer_vectors = to_matrix(offers["features"])
    copies = offers["copies"].to_numpy()
    for row_slice in iter_row_slices(queries.num_rows):
        query_ids = queries["id"][row_slice].to_numpy()
        requested_topics = queries["topics"][row_slice]
        is_candidate = to_matrix(queries["features"][row_slice]) @ offer_vectors.T > 0
        is_candidate &= query_ids[:, None] != offers["id"].to_numpy()
        counts = np.add.reduceat(is_candidate * copies, topic_offsets, axis=1)
        counts = np.column_stack([counts, counts.sum(axis=1)])
        query_idx = np.arange(len(query_ids)).repeat(
            pc.list_value_length(requested_topics).to_numpy()
        )
        topic_idx = find_indices(pc.list_flatten(requested_topics), topics)
        query_idx = query_idx[topic_idx >= 0]
        topic_idx = topic_idx[topic_idx >= 0]
        yield query_ids[query_idx], topics.take(topic_idx), counts[query_idx, topic_idx]
