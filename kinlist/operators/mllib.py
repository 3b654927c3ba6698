"""Train the models for all segments with a single fit of ``pyspark.ml.recommendation.ALS``.

Each (segment, user) and (segment, item) is mapped to its own dense id. This makes the rating matrix
block-diagonal, so one fit learns an independent model per segment, and it supports 64-bit ids.

This is the baseline for ``kinlist.operators.als``, which the jobs use because MLlib collects all
ratings of a popular item in one task and cannot warm-start from a stored model.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from kinlist.operators.als import Model
from kinlist.operators.numbering import with_dense_id
from kinlist.operators.ratings import MEMBER
from kinlist.runtime import checkpoint, union_all
from kinlist.settings import AlsParams

_FACTOR_COLUMNS = ["segment_id", "side", "vector_id", "n_ratings"]


def train_mllib_factors(
    ratings: DataFrame, params: AlsParams, n_blocks: int = 10
) -> DataFrame:
    """Train MLlib ALS and return factors with the same schema as ``RatingMatrix.factorize``.

    The ratings are read several times, so they should come from a table or a checkpoint. Users
    and items are each partitioned into ``n_blocks`` blocks. MLlib seeds per block, so the block
    count affects the result and is not scaled with the data size.
    """
    unpivot_expr = "stack(2, 'user', user_id, 'item', item_id) AS (side, vector_id)"
    ids = (
        ratings.selectExpr("segment_id", unpivot_expr)
        .groupBy(*_FACTOR_COLUMNS[:-1])
        .count()
        .toDF(*_FACTOR_COLUMNS)
    )
    if ratings.isEmpty():
        return ids.selectExpr("*", "CAST(NULL AS array<float>) AS features")

    id_mapping = with_dense_id(ids, "side", ["segment_id", "vector_id"])
    indexed = Model.from_factors(id_mapping)
    users = indexed.users.selectExpr(*MEMBER, "dense_id AS user")
    items = indexed.items.selectExpr("segment_id", "item_id", "dense_id AS item")
    estimator = ALS(
        rank=params.width,
        maxIter=params.iterations,
        regParam=params.penalty,
        seed=params.seed,
    ).setNumBlocks(n_blocks)
    als_model = estimator.fit(
        ratings.join(users, MEMBER).join(items, ["segment_id", "item_id"])
    )
    factors = union_all(
        als_model.userFactors.selectExpr(
            "'user' AS side", "id AS dense_id", "features"
        ),
        als_model.itemFactors.selectExpr(
            "'item' AS side", "id AS dense_id", "features"
        ),
    )
    return checkpoint(
        id_mapping.join(factors, ["side", "dense_id"]).select(
            *_FACTOR_COLUMNS, "features"
        )
    )
