"""Nightly serving reports: funnel drop-off, list diffs, audits and backtests."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.operators import evaluation, lists, monitoring, rankings, segments
from kinlist.operators.als import Model
from kinlist.operators.candidate_counts import count_candidates
from kinlist.operators.segments import WORK_ITEM_KEY
from kinlist.plans.incremental import get_affected_users, build_list_inputs
from kinlist.plans.inputs import Inputs
from kinlist.plans.serving import Serving
from kinlist.runtime import checkpoint, run_concurrently, union_all
from kinlist.settings import FIRST_PAGE_SIZE, AlsParams, ServingRules


def serving_funnel(serving: Serving) -> DataFrame:
    """Count the users and candidates remaining after each serving stage, per work item."""
    list_length = serving.rules.list_length
    latest_items, candidate_counts = _get_latest_items_and_candidate_counts(serving)
    stages = union_all(
        serving.audience.join(latest_items, "user_id", "left").selectExpr(
            *WORK_ITEM_KEY, "1 AS n_members", "int(item_id IS NOT NULL) AS n_with_usage"
        ),
        candidate_counts.selectExpr(
            *WORK_ITEM_KEY,
            "n_candidates",
            "n_untaken",
            "int(n_untaken > 0) AS n_served",
            f"int(n_untaken > {list_length}) AS n_cut",
            f"least(n_untaken, {list_length}) AS n_published",
        ),
    )
    totals = (
        F.sum(name).alias(name) for name in stages.columns if name not in WORK_ITEM_KEY
    )
    return stages.groupBy(*WORK_ITEM_KEY).agg(*totals).fillna(0)


def unserved_users(serving: Serving) -> DataFrame:
    """Return every known user without a recommendation, with the stage that filtered them out.

    Each stage lists the users who reached it, and a user's furthest stage determines the reason.
    """
    inputs = serving.inputs
    latest_items, candidate_counts = _get_latest_items_and_candidate_counts(serving)
    user_dfs = (
        df.select("user_id") for df in (latest_items, inputs.memberships, inputs.grades)
    )
    users_by_stage = {
        "no_segment": union_all(*user_dfs),
        "not_eligible": inputs.members,
        "no_work_item": segments.eligible_members(inputs.memberships, serving.rules),
        "no_usage": serving.audience,
        "no_candidates": serving.starts(latest_items),
    }
    last_stage_expr = f"{len(users_by_stage) - 1} + int(n_candidates > 0) + int(n_untaken > 0) AS stage"
    stages = union_all(
        *(
            df.selectExpr("user_id", f"{i} AS stage")
            for i, df in enumerate(users_by_stage.values())
        ),
        candidate_counts.selectExpr("user_id", last_stage_expr),
    )
    reason = F.get(F.lit([*users_by_stage, "all_taken"]), F.max("stage"))
    return (
        stages.groupBy("user_id")
        .agg(reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def diff_lists(serving: Serving, last_run: date) -> DataFrame:
    """Compare the current lists with those built from the logs before ``last_run``.

    Only users with a newer log row can differ. Both versions of their lists are built together,
    so they share their rankings.
    """
    inputs = serving.inputs
    new_logs = inputs.since(last_run)
    users = get_affected_users(new_logs.usage, new_logs.taken)
    old, new = (
        build_list_inputs(serving, logs, users)
        for logs in (inputs.before(last_run), inputs)
    )
    seeds, taken = (
        union_all(
            old_df.selectExpr("*", "false AS is_new"),
            new_df.selectExpr("*", "true AS is_new"),
        )
        for old_df, new_df in zip(old, new)
    )
    return evaluation.find_rank_changes(serving.lists(seeds, taken))


def audit_lists(existing_lists: DataFrame, serving: Serving) -> DataFrame:
    """Validate ``existing_lists`` from any model against the inputs of ``serving``."""
    return monitoring.count_list_violations(
        existing_lists, serving.starts(), serving.offers, serving.taken
    )


def backtest_stored_model(
    inputs: Inputs, cutoff: date, rules: ServingRules = ServingRules()
) -> DataFrame:
    """Rebuild the lists as of ``cutoff`` and count those with a hit, per work item.

    A hit is an item first used on or after the cutoff. Lists are built only for users with new items.
    """
    serving = Serving(inputs.before(cutoff), rules)
    new_items, seeds = _build_backtest_inputs(serving, inputs.usage, cutoff)
    hits = evaluation.compute_list_hits(serving.lists(seeds), new_items).filter(
        "length > 0"
    )
    metrics = evaluation.hit_metrics(sorted({FIRST_PAGE_SIZE, rules.list_length}))
    return hits.groupBy(*WORK_ITEM_KEY).agg(*metrics)


def backtest_methods(
    inputs: Inputs,
    cutoff: date,
    rules: ServingRules = ServingRules(),
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Train on the logs before ``cutoff`` and compare three ranking methods on later usage.

    The methods are 'similar_items', 'predicted_rating' and 'popular_items'. All three get the same
    requests: one list of distinct, allowed, untaken items for each of a user's own grades, for
    every served user with usage before the cutoff and a new item after it. A list that a method
    cannot populate counts as a miss.

    Returns one row per segment and method: the lists requested and served (``n_served``), hits on
    the first page and in the full list, the mean reciprocal rank of the first hit, and the mean
    fraction of a user's new items found in their list (``mean_recall``).
    """
    rules = replace(rules, own_grade_only=True, distinct_items=True)
    train_inputs = inputs.before(cutoff)
    serving = Serving(train_inputs, rules)
    new_items, seeds = _build_backtest_inputs(serving, inputs.usage, cutoff)
    seeds, factors = run_concurrently(
        serving.spark, partial(checkpoint, seeds), partial(serving.train, params)
    )

    model = Model.from_factors(factors)
    members = serving.served(train_inputs.members)
    popular_items = rankings.popular_items(
        serving.ratings, members, serving.offers, rules.list_length
    )
    methods = {
        "similar_items": serving.similarity(model.items),
        "predicted_rating": rankings.by_prediction(model, serving.ratings),
        "popular_items": rankings.by_popularity(popular_items),
    }

    def compute_hits(method: str) -> DataFrame:
        hits = evaluation.compute_list_hits(
            serving.lists(seeds, ranking=methods[method]), new_items
        )
        return seeds.join(hits, lists.LIST, "left").withColumn("method", F.lit(method))

    hits = run_concurrently(
        serving.spark, *(partial(compute_hits, method) for method in methods)
    )
    return (
        union_all(*hits)
        .groupBy("segment_id", "method")
        .agg(
            *evaluation.hit_metrics(sorted({FIRST_PAGE_SIZE, rules.list_length})),
            F.expr("count_if(length > 0) AS n_served"),
            F.expr("avg(coalesce(n_hits / n_new, 0D)) AS mean_recall"),
        )
    )


def _get_latest_items_and_candidate_counts(
    serving: Serving,
) -> tuple[DataFrame, DataFrame]:
    """Return each user's latest item and each list's candidate counts before and after exclusion."""
    latest_items, _ = run_concurrently(
        serving.spark, partial(checkpoint, serving.latest), serving.prepare
    )
    vectors = serving.served(serving.inputs.item_vectors(serving.rules.vector_width))
    return latest_items, count_candidates(
        serving.starts(latest_items), vectors, serving.offers, serving.taken
    )


def _build_backtest_inputs(
    serving: Serving, usage: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return the items that users first used on or after ``cutoff``, and those users' seed items."""
    new_items, latest_items, _ = run_concurrently(
        serving.spark,
        partial(checkpoint, evaluation.find_new_items(usage, cutoff)),
        partial(checkpoint, serving.latest),
        serving.prepare,
    )
    return new_items, serving.starts(
        latest_items.join(new_items, "user_id", "left_semi")
    )
