"""Production monitoring: serving rule violations, list composition and model drift.

``lists`` inputs have one row per list, with the arrays ``reco_items`` and ``reco_values``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.operators.catalog import with_topics
from kinlist.operators.lists import LIST, closed_items, explode_lists, with_closed_gates
from kinlist.operators.ratings import MEMBER, get_used_items
from kinlist.operators.segments import WORK_ITEM_KEY
from kinlist.operators.similarity import select_nonzero_vectors, find_nearest_matches
from kinlist.runtime import checkpoint, repartition_for_compute, union_all
from kinlist.settings import FIRST_PAGE_SIZE, ITEM_NEIGHBOURS

_SEGMENT_KEYS = ["segment_id"]


def count_list_violations(
    lists: DataFrame, seeds: DataFrame, offers: DataFrame, taken: DataFrame
) -> DataFrame:
    """Count the lists and rows per work item that violate serving rules given the current inputs.

    A list is outdated if its seed item has changed or it would no longer be generated. A row is
    taken if the user has taken every topic its item is offered under, and not allowed if the item
    is not offered to its grade.
    """
    current_seeds = seeds.withColumnRenamed("recent_item", "current_item")
    enriched_lists = with_closed_gates(
        lists.join(current_seeds, LIST, "left"), closed_items(offers, taken)
    )
    count_conditions = {
        "n_lists": "reco_rank = 1",
        "n_outdated": "reco_rank = 1 AND recent_item IS DISTINCT FROM current_item",
        "n_rows": "true",
        "n_taken": "array_contains(closed_gates, reco_item)",
    }
    allowed_items = offers.selectExpr(
        "grade", "item_id AS reco_item", "true AS is_allowed"
    ).distinct()
    # Pre-aggregate by item before joining to offers, so popular items do not skew the join.
    return (
        explode_lists(enriched_lists)
        .groupBy(*WORK_ITEM_KEY, "reco_item")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .join(allowed_items, ["grade", "reco_item"], "left")
        .groupBy(*WORK_ITEM_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.expr("sum(if(is_allowed, 0, n_rows)) AS n_not_allowed"),
        )
    )


def list_composition(
    lists: DataFrame, usage: DataFrame, item_topics: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute list novelty and first-page diversity metrics for each work item.

    ``n_repeated`` counts rows that duplicate a higher-ranked item in the same list, and
    ``n_used_before`` counts listed items the user has already used. ``mean_first_page_groups``
    is the mean number of distinct topic groups on the first page of a list.
    """
    lists = checkpoint(lists.select(*LIST, "reco_items")).filter("size(reco_items) > 0")
    list_counts = lists.selectExpr(
        *WORK_ITEM_KEY,
        "1 AS n_lists",
        "size(reco_items) AS n_rows",
        "size(reco_items) - size(array_distinct(reco_items)) AS n_repeated",
    )
    previously_used = (
        lists.join(get_used_items(usage), "user_id")
        .filter("array_contains(reco_items, item_id)")
        .selectExpr(*WORK_ITEM_KEY, "1 AS n_used_before")
    )
    first_pages = repartition_for_compute(
        lists.selectExpr(*LIST, f"slice(reco_items, 1, {FIRST_PAGE_SIZE}) page"), *LIST
    )
    group_counts = (
        with_topics(
            first_pages.withColumn("item_id", F.explode("page")), item_topics, catalog
        )
        .groupBy(*LIST)
        .agg(F.count_distinct("topic_group").alias("n_groups"))
    )
    count_cols = ("n_lists", "n_rows", "n_repeated", "n_used_before")
    return (
        union_all(list_counts, previously_used, group_counts)
        .groupBy(*WORK_ITEM_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.expr("sum(n_groups) / sum(n_lists) AS mean_first_page_groups"),
        )
        .fillna(0)
    )


def compute_neighbour_overlap(
    stored_vectors: DataFrame,
    retrained_vectors: DataFrame,
    count: int = ITEM_NEIGHBOURS,
) -> DataFrame:
    """Compute the nearest-neighbour overlap between two sets of item vectors for each segment.

    Vectors from separate fits may differ by a rotation, so their neighbours are compared instead.
    The search is limited to the ``n_common`` items present in both sets. ``kept_share`` is the
    fraction of stored neighbours that are still neighbours after retraining.
    """
    old_vectors, new_vectors = (
        select_nonzero_vectors(vectors, "item_id", _SEGMENT_KEYS).withColumnRenamed(
            "features", name
        )
        for vectors, name in (
            (stored_vectors, "stored"),
            (retrained_vectors, "learned"),
        )
    )
    items = checkpoint(old_vectors.join(new_vectors, [*_SEGMENT_KEYS, "id"], "full"))
    is_common = "stored IS NOT NULL AND learned IS NOT NULL"
    stacked_vectors = items.filter(is_common).selectExpr(
        *_SEGMENT_KEYS,
        "id",
        "stack(2, true, stored, false, learned) AS (is_stored, features)",
    )
    overlap = (
        find_nearest_matches(stacked_vectors, [*_SEGMENT_KEYS, "is_stored"], count)
        .groupBy(*_SEGMENT_KEYS, "id")
        .agg(
            F.expr("first(matches.other_id) FILTER (WHERE is_stored) AS old"),
            F.expr("first(matches.other_id) FILTER (WHERE NOT is_stored) AS new"),
        )
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            F.expr(
                "try_divide(sum(size(array_intersect(old, new))), sum(size(old))) kept_share"
            )
        )
    )
    item_counts = items.groupBy(*_SEGMENT_KEYS).agg(
        F.expr("count(stored) AS n_stored"),
        F.expr("count(learned) AS n_learned"),
        F.expr(f"count_if({is_common}) AS n_common"),
    )
    return item_counts.join(overlap, _SEGMENT_KEYS, "left")


def compute_membership_turnover(
    previous_members: DataFrame, members: DataFrame
) -> DataFrame:
    """Count changes per segment between two snapshots of distinct (segment_id, user_id) pairs.

    A user who joined a segment counts as moved in if they previously belonged to another segment,
    and as new otherwise.
    """
    known_users = previous_members.selectExpr("user_id", "true AS was_known").distinct()
    return (
        previous_members.selectExpr(*MEMBER, "true AS was_member")
        .join(members.selectExpr(*MEMBER, "true AS is_member"), MEMBER, "full")
        .join(known_users, "user_id", "left")
        .fillna(False)
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            F.expr("count_if(was_member AND is_member) AS n_stayed"),
            F.expr("count_if(NOT is_member) AS n_left"),
            F.expr("count_if(NOT was_member AND was_known) AS n_moved_in"),
            F.expr("count_if(NOT was_known) AS n_new"),
        )
    )
