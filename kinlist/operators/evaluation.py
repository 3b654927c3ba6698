"""Offline evaluation: rating prediction errors for models and ranking metrics for lists."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlist.functions.columns import logged_before
from kinlist.functions.vectors import dot
from kinlist.operators.als import Model
from kinlist.operators.lists import LIST, explode_lists
from kinlist.runtime import repartition_for_compute

HOLDOUT_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a rating is in the test fold. All ratings of a user-item pair share a fold."""
    return F.pmod(F.col("user_id") + F.col("item_id"), F.lit(HOLDOUT_FOLDS)) == 0


def with_errors(
    ratings: DataFrame,
    model: Model,
    max_width: int,
    keys: Sequence[str] = ("segment_id",),
) -> DataFrame:
    """Add ``error``, the rating minus its prediction; null if the model lacks either vector."""
    user_factors = model.users.selectExpr(*keys, "user_id", "features AS user_vector")
    item_factors = model.items.selectExpr(*keys, "item_id", "features AS item_vector")
    error = F.col("rating") - dot("user_vector", "item_vector", max_width)
    return (
        ratings.join(user_factors, [*keys, "user_id"], "left")
        .join(item_factors, [*keys, "item_id"], "left")
        .select(*ratings.columns, error.alias("error"))
    )


def compute_model_errors(ratings: DataFrame, model: Model, width: int) -> DataFrame:
    """Compute rating coverage, RMSE, MAE and the mean-rating baseline RMSE for each segment."""
    return (
        with_errors(ratings, model, width)
        .groupBy("segment_id")
        .agg(
            F.expr("count(*) AS n_ratings"),
            F.expr("count(error) AS n_scored"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("stddev_pop(rating) AS baseline_rmse"),
        )
    )


def compute_holdout_errors(
    ratings: DataFrame,
    model: Model,
    max_width: int,
    keys: Sequence[str] = ("segment_id",),
) -> DataFrame:
    """Compute train and test RMSE for models fitted on the training split.

    Held-out ratings whose user or item is unknown to the model are counted as cold-start and not
    scored. The baseline predicts the mean training rating. Its MSE is computed as the variance of
    the test ratings plus the squared difference between the two means, which avoids a second pass.
    """
    train_filter = "FILTER (WHERE NOT held_out)"
    test_filter = "FILTER (WHERE held_out AND error IS NOT NULL)"
    mean_diff = f"avg(rating) {test_filter} - avg(rating) {train_filter}"
    return (
        with_errors(
            ratings.withColumn("held_out", is_held_out()), model, max_width, keys
        )
        .groupBy(*keys)
        .agg(
            F.expr(f"count(*) {train_filter} AS n_train"),
            F.expr(f"count(*) {test_filter} AS n_test"),
            F.expr("count_if(held_out AND error IS NULL) AS n_cold"),
            F.expr(
                f"sqrt(var_pop(rating) {test_filter} + pow({mean_diff}, 2)) AS baseline_rmse"
            ),
            F.expr(f"sqrt(avg(error * error) {train_filter}) AS train_rmse"),
            F.expr(f"sqrt(avg(error * error) {test_filter}) AS test_rmse"),
        )
    )


def find_new_items(usage: DataFrame, cutoff: date) -> DataFrame:
    """Return the (user_id, item_id) pairs first logged on or after ``cutoff``."""
    first_usage = usage.groupBy("user_id", "item_id").agg(
        F.min("logged_at").alias("logged_at")
    )
    return first_usage.filter(~logged_before(cutoff)).drop("logged_at")


def compute_list_hits(lists: DataFrame, new_items: DataFrame) -> DataFrame:
    """Evaluate each list against its user's new items. Users with no new items are excluded.

    Returns the list's ``length``, the number of new items (``n_new``), how many of them appear in
    the list (``n_hits``), and the rank of the first hit (``first_hit``).
    """
    rank_expr = "nullif(array_position(reco_items, item_id), 0)"
    return (
        lists.join(new_items, "user_id")
        .selectExpr(*LIST, "size(reco_items) AS length", f"{rank_expr} AS rank")
        .groupBy(*LIST)
        .agg(
            F.expr("max(length) AS length"),
            F.expr("count(*) AS n_new"),
            F.expr("count(rank) AS n_hits"),
            F.expr("min(rank) AS first_hit"),
        )
    )


def hit_metrics(k_values: Sequence[int]) -> list[Column]:
    """Return aggregates for ``compute_list_hits`` rows: list count, hits@k, mean reciprocal rank."""
    return [
        F.expr("count(*) AS n_lists"),
        *(F.expr(f"count_if(first_hit <= {k}) AS n_hit_{k}") for k in k_values),
        F.expr("avg(coalesce(1 / first_hit, 0D)) AS mean_reciprocal_rank"),
    ]


def compute_item_exposure(lists: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute recommendation and user counts, best rank and mean score per grade and allowed item."""
    # Partitioning by grade and user lets the distinct user count run without an extra shuffle.
    recommendations = explode_lists(
        repartition_for_compute(lists, "grade", "user_id")
    ).withColumnRenamed("reco_item", "item_id")
    exposure = recommendations.groupBy("grade", "item_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT user_id) AS n_users"),
        F.expr("min(reco_rank) AS best_rank"),
        F.expr("avg(reco_value) AS mean_value"),
    )
    allowed_items = offers.select("grade", "item_id").distinct()
    return allowed_items.join(exposure, ["grade", "item_id"], "left").fillna(
        0, ["n_rows", "n_users"]
    )


def find_rank_changes(lists: DataFrame) -> DataFrame:
    """Return items whose best rank differs between a list's two versions, flagged by ``is_new``."""
    version_filters = {"old": "NOT is_new", "new": "is_new"}
    pivoted = lists.groupBy(*LIST).agg(
        *(
            F.expr(
                f"coalesce(first(reco_items) FILTER (WHERE {condition}), array()) AS {version}"
            )
            for version, condition in version_filters.items()
        )
    )
    rank_exprs = (
        f"int(nullif(array_position({version}, reco_item), 0)) AS {version}_rank"
        for version in version_filters
    )
    change_cases = (
        "CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'dropped'"
    )
    return (
        pivoted.filter("old != new")
        .selectExpr("*", "explode(array_union(old, new)) AS reco_item")
        .selectExpr(*LIST, "reco_item", *rank_exprs)
        .filter("old_rank IS DISTINCT FROM new_rank")
        .selectExpr("*", f"{change_cases} ELSE 'moved' END AS change_kind")
    )
