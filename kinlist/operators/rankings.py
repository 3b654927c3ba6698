"""Item ranking strategies: similarity, predicted rating and popularity."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.operators.als import Model
from kinlist.operators.approximate import approximate_matches
from kinlist.operators.lists import LIST, Ranking, Search
from kinlist.operators.numbering import top_n_per_group
from kinlist.operators.ratings import MEMBER, get_used_items
from kinlist.operators.search import DOT_PRODUCT, best_matches
from kinlist.operators.segments import WORK_ITEM_KEY
from kinlist.operators.similarity import select_nonzero_vectors
from kinlist.operators.tiles import Grid
from kinlist.runtime import checkpoint, materialize_lookup

_SEGMENT_KEYS = ["segment_id"]


def by_similarity(
    item_vectors: DataFrame, approximate: bool = False, prune_segments: bool = False
) -> Ranking:
    """Rank other items by cosine similarity to the list's ``recent_item``, keeping positive scores.

    With ``prune_segments``, each search first filters the vectors to the requested segments.
    """

    def build_search(allowed_items: DataFrame) -> Search:
        vectors = checkpoint(
            select_nonzero_vectors(item_vectors, "item_id", _SEGMENT_KEYS)
        )
        search_inputs = vectors, checkpoint(vectors.join(allowed_items, "id"))
        find_matches = approximate_matches
        if not approximate:
            find_matches = partial(
                best_matches, grid=Grid.within(vectors, _SEGMENT_KEYS)
            )

        def search(requests: DataFrame) -> DataFrame:
            sources, targets = search_inputs
            if prune_segments:
                requested_segments = materialize_lookup(
                    requests.select(*_SEGMENT_KEYS).distinct()
                )
                sources, targets = (
                    df.join(requested_segments, _SEGMENT_KEYS, "left_semi")
                    for df in search_inputs
                )
            queries = requests.withColumnRenamed("recent_item", "id").join(
                sources, [*_SEGMENT_KEYS, "id"]
            )
            return find_matches(queries, targets, WORK_ITEM_KEY).withColumnRenamed(
                "id", "recent_item"
            )

        return search

    return Ranking([*WORK_ITEM_KEY, "recent_item"], build_search)


def by_prediction(model: Model, ratings: DataFrame) -> Ranking:
    """Rank each user's unrated items by the model's predicted rating."""
    user_factors = model.users.select(*MEMBER, "features")
    item_factors = model.items.selectExpr("segment_id", "item_id AS id", "features")

    def build_search(allowed_items: DataFrame) -> Search:
        targets = item_factors.join(allowed_items, "id")
        grid = Grid.between(user_factors, item_factors, _SEGMENT_KEYS, heavy_rows=True)

        def search(requests: DataFrame) -> DataFrame:
            queries = requests.join(user_factors, MEMBER).withColumnRenamed(
                "user_id", "id"
            )
            rated_pairs = requests.join(ratings, MEMBER).selectExpr(
                *WORK_ITEM_KEY, "user_id AS id", "item_id AS other_id"
            )
            matches = best_matches(
                queries, targets, WORK_ITEM_KEY, grid, DOT_PRODUCT, rated_pairs
            )
            return matches.withColumnRenamed("id", "user_id")

        return search

    return Ranking(LIST, build_search)


def by_popularity(item_popularity: DataFrame) -> Ranking:
    """Rank the output of ``popular_items`` by user count."""
    match_struct = "struct(id AS other_id, double(n_users) AS score, gates) AS match"
    matches_expr = f"sort_array(collect_list(struct(popularity_rank, {match_struct}))).match AS matches"

    def build_search(allowed_items: DataFrame) -> Search:
        items = item_popularity.withColumnRenamed("item_id", "id").join(
            allowed_items, ["grade", "id"]
        )
        return lambda _requests: items.groupBy(*WORK_ITEM_KEY).agg(F.expr(matches_expr))

    return Ranking(WORK_ITEM_KEY, build_search)


def popular_items(
    usage: DataFrame, members: DataFrame, offers: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` allowed items used by the most members, per segment and grade."""
    user_counts = (
        get_used_items(usage)
        .join(members, "user_id")
        .groupBy("segment_id", "item_id")
        .agg(F.count("*").alias("n_users"))
        .join(offers.select("grade", "item_id").distinct(), "item_id")
    )
    order_by = [F.desc("n_users"), "item_id"]
    ranked = top_n_per_group(
        user_counts, WORK_ITEM_KEY, order_by, limit, "popularity_rank"
    )
    return ranked.select(*WORK_ITEM_KEY, "popularity_rank", "item_id", "n_users")
