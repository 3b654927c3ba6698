"""Personalized lists, built by filtering each user's taken topics out of a shared ranking.

Users with the same segment, grade and seed item share one ranking, so it is computed once. It can
also be truncated: if a user's taken topics exclude n slots, the top ``list_length + n`` slots are
guaranteed to contain their whole list.

Each slot has an exclusion key (``gate``) and is filtered out if that key is in the user's
``closed_gates``. By default, an item has one slot per offer and the key is the offer's topic. When
items are deduplicated, the key is the item id, which is excluded once all of its topics are taken.

A finished list is a single row with the parallel arrays ``reco_items`` and ``reco_values``. It is
joined, shuffled and stored in that form, and only exploded at the end by ``explode_lists``. Array
sizes do not grow with the logs: each is bounded by the catalog's offers for one grade.

Input tables:

* ``seeds``: one row per list, with segment_id, grade, user_id and the columns of ``Ranking.key``.
* ``offers``: the distinct (grade, item_id, topic_id) rows allowed for each grade, with ``copies``.
* ``taken``: (user_id, topic_id). Any extra column is a join key and must also be in ``seeds``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinlist.operators.blocks import Blocks, salted_join
from kinlist.operators.search import ALL_MATCHES
from kinlist.runtime import checkpoint, run_concurrently
from kinlist.settings import ServingRules

LIST = ["segment_id", "grade", "user_id"]
PACKED_SCHEMA = (
    "segment_id string, grade int, user_id bigint, recent_item bigint, "
    "reco_items array<bigint>, reco_values array<double>"
)

# Lists that share a ranking are salted into blocks of approximately this size.
BLOCK_LISTS = 2_000

_PACKED = ("reco_items", "reco_values")
_IS_OPEN = "(value, place) -> NOT array_contains(closed_gates, gates[place])"

# Takes one (key, depth) row per ranking. Returns (key, matches), the top ``depth`` items as an
# array of (other_id, score, gates) structs in rank order.
Search = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Ranking:
    """An item ranking strategy whose result is shared by all lists with the same ``key``.

    Attributes:
        key: Columns of ``seeds`` that determine the ranking; includes segment_id and grade.
        among: Takes the (grade, id, gates) rows of the allowed items, runs any setup that does
            not depend on the lists, and returns a ``Search`` over those items.
    """

    key: Sequence[str]
    among: Callable[[DataFrame], Search]


def build_personal_lists(
    seeds: DataFrame,
    ranking: Ranking,
    offers: DataFrame,
    taken: DataFrame,
    rules: ServingRules,
) -> DataFrame:
    """Add the ``reco_items`` and ``reco_values`` arrays, which may be empty, to ``seeds``.

    An item fills one slot per offer whose topic the user has not taken, or a single slot if
    ``rules.distinct_items`` is set. Seeds without a ranking are dropped.
    """
    list_length = rules.list_length
    exclusions = (closed_items if rules.distinct_items else closed_topics)(
        offers, taken
    )
    depth = F.expr(f"int(least(n_closed + {list_length}, {ALL_MATCHES}))")
    requests = with_closed_gates(seeds, exclusions).withColumn("depth", depth)
    top_slots_expr = f"slice(filter(arrays_zip(reco_items, reco_values), {_IS_OPEN}), 1, {list_length}) AS kept"
    return (
        _with_ranked_slots(requests, ranking, _get_allowed_slots(offers, rules))
        .withColumns({name: F.slice(name, 1, F.col("depth")) for name in _PACKED})
        .selectExpr(*seeds.columns, top_slots_expr)
        .select(*seeds.columns, "kept.reco_items", "kept.reco_values")
    )


def prepare_ranking(
    ranking: Ranking, offers: DataFrame, rules: ServingRules
) -> Ranking:
    """Run the setup for ``ranking`` once and return a reusable ranking for these offers and rules."""
    search = ranking.among(_get_allowed_slots(offers, rules))
    return Ranking(ranking.key, lambda _allowed_items: search)


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode lists to one row per slot: their other columns, reco_item, reco_value, reco_rank."""
    passthrough_cols = [name for name in lists.columns if name not in _PACKED]
    # With an inner explode, Spark would evaluate the array a second time to filter out empty ones.
    exploded = lists.selectExpr(
        "*", "posexplode_outer(reco_items) AS (position, reco_item)"
    )
    return exploded.filter("position IS NOT NULL").selectExpr(
        *passthrough_cols,
        "reco_item",
        "reco_values[position] AS reco_value",
        "position + 1 AS reco_rank",
    )


def candidates(
    seeds: DataFrame,
    ranking: Ranking,
    offers: DataFrame,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Return all offers of all ranked items for each list, numbered by ``candidate_rank``.

    If ``taken`` is given, candidates in taken topics are filtered out without renumbering the rest.
    """
    requests = (
        seeds
        if taken is None
        else with_closed_gates(seeds, closed_topics(offers, taken))
    )
    ranked = _with_ranked_slots(requests, ranking, _slot_per_offer(offers))
    exploded = explode_lists(ranked).withColumn(
        "topic_id", F.expr("gates[reco_rank - 1]")
    )
    if taken is not None:
        exploded = exploded.filter("NOT array_contains(closed_gates, topic_id)")
    candidate_cols = [
        "reco_rank AS candidate_rank",
        "reco_item",
        "reco_value",
        "topic_id",
    ]
    return exploded.selectExpr(*seeds.columns, *candidate_cols)


def closed_topics(offers: DataFrame, taken: DataFrame) -> DataFrame:
    """Return each taken topic (``gate``) and its slot count (``n_places``) per user and grade."""
    topic_slot_counts = offers.groupBy("grade", "topic_id").agg(
        F.expr("sum(copies) AS n_places")
    )
    return _get_taken_offers(topic_slot_counts, taken).withColumnRenamed(
        "topic_id", "gate"
    )


def closed_items(offers: DataFrame, taken: DataFrame) -> DataFrame:
    """Return items whose offered topics are all taken, with the columns of ``closed_topics``."""
    n_topics = (
        F.count("*").over(Window.partitionBy("grade", "item_id")).alias("n_topics")
    )
    taken_offers = _get_taken_offers(
        offers.select("grade", "item_id", "topic_id", n_topics), taken
    )
    key_cols = taken_offers.drop("item_id", "topic_id", "n_topics").columns
    return (
        taken_offers.groupBy(*key_cols, "item_id", "n_topics")
        .agg(F.expr("count(*) AS n_taken"))
        .filter("n_taken = n_topics")
        .selectExpr(*key_cols, "item_id AS gate", "1 AS n_places")
    )


def with_closed_gates(lists: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add the excluded keys (``closed_gates``) and slot count (``n_closed``) by user and grade."""
    join_keys = exclusions.drop("gate", "n_places").columns
    user_exclusions = exclusions.groupBy(*join_keys).agg(
        F.expr("collect_list(gate) AS closed_gates"),
        F.expr("sum(n_places) AS n_closed"),
    )
    return lists.join(user_exclusions, join_keys, "left").selectExpr(
        *lists.columns,
        "coalesce(closed_gates, array()) AS closed_gates",
        "coalesce(n_closed, 0) AS n_closed",
    )


def _get_taken_offers(offers: DataFrame, taken: DataFrame) -> DataFrame:
    """Join each user's distinct taken topics to offers, repartitioning once for downstream steps."""
    return taken.distinct().join(offers, "topic_id").repartition("user_id", "grade")


def _get_allowed_slots(offers: DataFrame, rules: ServingRules) -> DataFrame:
    if rules.distinct_items:
        return _slot_per_item(offers)
    return _slot_per_offer(offers, rules.list_length)


def _slot_per_item(offers: DataFrame) -> DataFrame:
    """Return (grade, id, gates) rows with one slot per item."""
    items = offers.selectExpr("grade", "item_id AS id").distinct()
    return items.withColumn("gates", F.array("id"))


def _slot_per_offer(offers: DataFrame, list_length: int = ALL_MATCHES) -> DataFrame:
    """Return (grade, id, gates) rows with ``copies`` slots per offer, capped at ``list_length``."""
    slots_expr = f"array_repeat(topic_id, int(least(copies, {list_length})))"
    offers_by_item = offers.groupBy("grade", F.col("item_id").alias("id"))
    return offers_by_item.agg(
        F.expr(f"sort_array(flatten(collect_list({slots_expr}))) AS gates")
    )


def _with_ranked_slots(
    requests: DataFrame, ranking: Ranking, allowed_items: DataFrame
) -> DataFrame:
    """Add each list's ranking as the per-slot arrays ``reco_items``, ``reco_values`` and ``gates``.

    The ranking is computed to at least the list's ``depth``, or in full if that column is absent.
    """
    requests, search = run_concurrently(
        requests.sparkSession,
        partial(checkpoint, requests),
        partial(ranking.among, allowed_items),
    )
    depth_expr = "max(depth)" if "depth" in requests.columns else ALL_MATCHES
    ranking_requests = requests.groupBy(*ranking.key).agg(
        F.expr(f"{depth_expr} AS depth")
    )
    blocks, ranked = run_concurrently(
        requests.sparkSession,
        partial(Blocks, requests, ranking.key, BLOCK_LISTS),
        partial(search, ranking_requests),
    )
    slot_exprs = (
        f"flatten(transform(matches, item -> array_repeat(item.{field}, size(item.gates)))) {name}"
        for field, name in zip(("other_id", "score"), _PACKED)
    )
    slots = ranked.selectExpr(
        *ranking.key, *slot_exprs, "flatten(matches.gates) AS gates"
    )
    return salted_join(requests, slots, blocks)
