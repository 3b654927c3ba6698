"""Recommendation lists based on a user's full rating history rather than only their latest item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.functions.columns import descending_score_key
from kinlist.operators.numbering import top_n_per_group
from kinlist.operators.ratings import MEMBER, get_max_ratings
from kinlist.runtime import repartition_for_compute


def build_history_lists(
    ratings: DataFrame, neighbours: DataFrame, list_length: int
) -> DataFrame:
    """Return each member's top unrated items, scored by sum(rating * cosine) over their history.

    ``neighbours`` is the output of ``find_nearest_matches`` for each segment's items. Neighbours
    are shuffled as one short array per rated item and exploded only after the last shuffle.
    """
    neighbours = neighbours.withColumnRenamed("id", "item_id")
    rated_items = repartition_for_compute(
        get_max_ratings(ratings).join(neighbours, ["segment_id", "item_id"]), *MEMBER
    )
    # Flag each rated item with a null-cosine self-match to avoid an anti join. Items without a
    # vector are dropped by the join above, but they never appear as neighbours either.
    self_match = "struct(item_id AS other_id, double(NULL) AS score)"
    candidates_expr = (
        f"inline_outer(array_append(matches, {self_match})) AS (reco_item, cosine)"
    )
    scores = (
        rated_items.selectExpr(*MEMBER, "rating", candidates_expr)
        .groupBy(*MEMBER, "reco_item")
        .agg(
            F.expr("sum(rating * cosine) AS score"),
            F.expr("count(*) AS n_sources"),
            F.expr("any(cosine IS NULL) AS is_rated"),
        )
        .filter("NOT is_rated")
    )
    ranked = top_n_per_group(
        scores,
        MEMBER,
        [descending_score_key("score"), "reco_item"],
        list_length,
        "reco_rank",
    )
    return ranked.select(*MEMBER, "reco_rank", "reco_item", "score", "n_sources")
