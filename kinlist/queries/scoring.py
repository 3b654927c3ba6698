"""Queries that apply the stored models to the current ratings."""

from pyspark.sql import DataFrame, SparkSession

from kinlist.operators import evaluation, unseen
from kinlist.operators.als import Model
from kinlist.plans.inputs import Inputs
from kinlist.plans.serving import Serving
from kinlist.queries.common import ITEM_VECTORS_SQL, USER_VECTORS_SQL
from kinlist.queries.ratings import IMPLICIT_RATINGS_SQL, SERVED_RATINGS_SQL
from kinlist.settings import LIST_LENGTH, VECTOR_WIDTH


def _load_model_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[Model, DataFrame]:
    inputs = Inputs.from_parquet(spark, data_dir)
    ratings = Serving(inputs).ratings
    return unseen.filter_model_to_rated(inputs.stored_model(), ratings), ratings


def unseen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrated user-item pairs in each served segment's rating matrix."""
    return unseen.unseen_pairs(Serving(Inputs.from_parquet(spark, data_dir)).ratings)


UNSEEN_PAIRS_SQL = f"""
WITH rated AS ({SERVED_RATINGS_SQL})
SELECT segment_id, user_id, item_id
FROM (SELECT DISTINCT segment_id, user_id FROM rated)
JOIN (SELECT DISTINCT segment_id, item_id FROM rated) USING (segment_id)
EXCEPT SELECT segment_id, user_id, item_id FROM rated
"""


def unseen_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each unseen pair that has stored user and item vectors."""
    return unseen.unseen_scores(*_load_model_and_ratings(spark, data_dir))


UNSEEN_SCORES_SQL = f"""
SELECT segment_id, user_id, item_id, list_dot_product(u.features, i.features) AS prediction
FROM ({UNSEEN_PAIRS_SQL})
JOIN ({USER_VECTORS_SQL}) u USING (segment_id, user_id)
JOIN ({ITEM_VECTORS_SQL}) i USING (segment_id, item_id)
"""


def top_unseen_items(
    spark: SparkSession, data_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top unseen items, ranked by the stored models' predictions."""
    return unseen.rank_unseen_items(
        *_load_model_and_ratings(spark, data_dir), list_length
    )


TOP_UNSEEN_ITEMS_SQL = f"""
SELECT segment_id, user_id,
       (row_number() OVER (PARTITION BY segment_id, user_id
                           ORDER BY round(prediction, 9) DESC, item_id))::INTEGER AS reco_rank,
       item_id, prediction
FROM ({UNSEEN_SCORES_SQL}) QUALIFY reco_rank <= 150
"""


def stored_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating coverage, RMSE and MAE for each segment's stored model."""
    inputs = Inputs.from_parquet(spark, data_dir)
    metrics = evaluation.compute_model_errors(
        inputs.ratings(), inputs.stored_model(), VECTOR_WIDTH
    )
    return metrics.drop("baseline_rmse")


STORED_MODEL_ERROR_SQL = f"""
SELECT segment_id, count(*) AS n_ratings, count(miss) AS n_scored,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (
    SELECT segment_id, rating - list_dot_product(u.features, i.features) AS miss
    FROM ({IMPLICIT_RATINGS_SQL})
    LEFT JOIN ({USER_VECTORS_SQL}) u USING (segment_id, user_id)
    LEFT JOIN ({ITEM_VECTORS_SQL}) i USING (segment_id, item_id)
) GROUP BY segment_id
"""
