"""Recommendations for all users with a profile: similar items, with a popularity fallback."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.operators import rankings
from kinlist.operators.lists import LIST, explode_lists
from kinlist.plans.inputs import Inputs
from kinlist.plans.serving import Serving
from kinlist.runtime import checkpoint, run_concurrently, union_all
from kinlist.settings import ServingRules


def lists_with_fallback(
    inputs: Inputs, rules: ServingRules = ServingRules()
) -> DataFrame:
    """Build one list of distinct items for every segment member in each of their own grades.

    ``source`` is 'similar' if the stored models produce at least one item. Otherwise it is
    'popular': the segment's most used items, excluding those whose topics the user has all taken.
    """
    serving = Serving(inputs, replace(rules, own_grade_only=True, distinct_items=True))
    serving.prepare()
    most_used = rankings.popular_items(
        inputs.usage, inputs.members, serving.offers, rules.list_length
    )
    similar_lists, popular_items = run_concurrently(
        serving.spark,
        lambda: checkpoint(serving.lists().drop("recent_item")).filter(
            "size(reco_items) > 0"
        ),
        lambda: checkpoint(most_used),
    )
    unserved = inputs.members.join(inputs.grades, "user_id").join(
        similar_lists, LIST, "left_anti"
    )
    popular_lists = serving.lists(
        unserved, ranking=rankings.by_popularity(popular_items)
    )
    lists = union_all(
        similar_lists.withColumn("source", F.lit("similar")),
        popular_lists.withColumn("source", F.lit("popular")),
    )
    return explode_lists(lists).select(*LIST, "reco_rank", "reco_item", "source")
