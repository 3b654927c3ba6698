"""Queries that train user and item vectors on the served segments' ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlist.operators import similarity, unseen
from kinlist.operators.als import Model
from kinlist.operators.catalog import get_catalog_links
from kinlist.operators.cold_start import impute_item_vectors
from kinlist.plans import training
from kinlist.plans.inputs import Inputs
from kinlist.plans.serving import Serving
from kinlist.queries.catalog import CATALOGUED_SQL
from kinlist.queries.common import ITEM_VECTORS_SQL, RUN_DATE, resolve_run_folders
from kinlist.queries.similarity import ITEM_PAIR_NAMES
from kinlist.settings import ITEM_NEIGHBOURS, LIST_LENGTH, VECTOR_WIDTH, AlsParams

SEARCH_GRID = tuple(
    AlsParams(width=rank, penalty=reg_param)
    for rank in (5, 10)
    for reg_param in (0.01, 0.1)
)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS factors for all users and items with ratings in each served segment."""
    return _serving(spark, data_dir).train()


def als_train_and_store(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    run_date: str = RUN_DATE,
) -> DataFrame:
    """Train and save the run date's models, then report each reloaded model's size and error."""
    return training.train_and_store(
        _serving(spark, data_dir), resolve_run_folders(spark, base, run_date)
    )


def als_item_neighbours(
    spark: SparkSession, data_dir: str, count: int = ITEM_NEIGHBOURS
) -> DataFrame:
    """Train ALS models and return each item's nearest neighbours."""
    item_vectors = similarity.select_nonzero_vectors(
        _serving(spark, data_dir).train_items(), "item_id", ["segment_id"]
    )
    neighbours = similarity.find_top_neighbours(item_vectors, ["segment_id"], count)
    return neighbours.withColumnsRenamed(ITEM_PAIR_NAMES)


def als_unseen_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS models and predict a rating for each unrated user-item pair."""
    serving = _serving(spark, data_dir)
    scores = unseen.unseen_scores(Model.from_factors(serving.train()), serving.ratings)
    return scores.withColumn("prediction", F.col("prediction").cast("float"))


def als_top_unseen(
    spark: SparkSession, data_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Train ALS models and return each user's top unseen items by predicted rating."""
    serving = _serving(spark, data_dir)
    model = Model.from_factors(serving.train())
    return unseen.rank_unseen_items(
        model, serving.ratings, list_length, single_precision=True
    )


def als_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each served segment's error on a 20% holdout set with a mean-rating baseline."""
    return training.evaluate_holdout(_serving(spark, data_dir).ratings)


def als_grid_search(
    spark: SparkSession, data_dir: str, grid: Sequence[AlsParams] = SEARCH_GRID
) -> DataFrame:
    """Compute holdout error for each rank and regularization pair; flag each segment's best."""
    return training.grid_search(_serving(spark, data_dir).ratings, grid).selectExpr(
        "segment_id",
        "width",
        "int(round(penalty * 100)) AS penalty_percent",
        "n_train",
        "n_test",
        "train_rmse",
        "test_rmse",
        "is_best",
    )


def als_solver_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout error of this library's solver with MLlib's for each served segment."""
    return training.compare_solvers(_serving(spark, data_dir).ratings)


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start stored item vectors on the current ratings, returning one row per element."""
    return _explode_vectors(training.warm_start(_serving(spark, data_dir)), "item_id")


def new_user_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in members missing from their segment's stored model, one row per vector element."""
    user_vectors = training.fold_in_new_users(Inputs.from_parquet(spark, data_dir))
    return _explode_vectors(user_vectors, "user_id")


def cold_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute vectors for catalog items missing from a stored model so they can be recommended.

    Each item gets the mean vector of known items that share a topic with it, one row per element.
    """
    inputs = Inputs.from_parquet(spark, data_dir)
    links = get_catalog_links(inputs.item_topics, inputs.catalog)
    imputed_vectors = impute_item_vectors(inputs.item_vectors(), links, VECTOR_WIDTH)
    return _explode_vectors(imputed_vectors, "item_id", "n_sources")


COLD_ITEM_VECTORS_SQL = f"""
WITH links AS ({CATALOGUED_SQL}), known AS (
    SELECT * FROM ({ITEM_VECTORS_SQL}) WHERE len(list_filter(features, lambda x: x <> 0)) > 0
), related AS (
    SELECT DISTINCT a.item_id, b.item_id AS source FROM links a JOIN links b USING (topic_id)
), sources AS (
    SELECT segment_id, related.item_id, features FROM related JOIN known ON source = known.item_id
)
SELECT segment_id, item_id, no::INTEGER AS factor_no, avg(features[no]) AS factor_value,
       count(*) AS n_sources
FROM (FROM sources ANTI JOIN known USING (segment_id, item_id)), generate_series(1, 10) numbers(no)
GROUP BY ALL
"""


def _serving(spark: SparkSession, data_dir: str) -> Serving:
    return Serving(Inputs.from_parquet(spark, data_dir))


def _explode_vectors(
    vectors: DataFrame, id_col: str, count: str = "n_ratings"
) -> DataFrame:
    return vectors.selectExpr(
        "*", "posexplode(features) AS (position, factor_value)"
    ).selectExpr(
        "segment_id", id_col, "position + 1 AS factor_no", "factor_value", count
    )
