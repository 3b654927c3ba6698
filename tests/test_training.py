"""Tests for ALS training, validated against NumPy least squares, MLlib and reference SQL."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from kinlist import AlsParams
from kinlist.operators import als, evaluation
from kinlist.operators.als import Model, RatingMatrix
from kinlist.operators.mllib import train_mllib_factors
from kinlist.plans.inputs import Inputs
from kinlist.plans.serving import Serving
from kinlist.queries import scoring, training
from kinlist.queries.catalog import CATALOGUED_SQL
from kinlist.queries.common import ITEM_VECTORS_SQL, USER_VECTORS_SQL
from kinlist.queries.ratings import IMPLICIT_RATINGS_SQL, SERVED_RATINGS_SQL
from kinlist.runtime import checkpoint
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.stored import as_stored_vectors

Vectors = dict[tuple[str, int], np.ndarray]


@pytest.fixture(scope="module")
def ratings(odd_dir) -> pd.DataFrame:
    return run_sql(SERVED_RATINGS_SQL, odd_dir).to_pandas()


@pytest.fixture(scope="module")
def factors(spark, odd_dir):
    return training.als_factors(spark, odd_dir)


def index_vectors(vectors: pd.DataFrame, id_col: str) -> Vectors:
    features = (np.array(vector, dtype=float) for vector in vectors.features)
    return dict(zip(zip(vectors.segment_id, vectors[id_col]), features))


def has_vector(ratings: pd.DataFrame, id_col: str, vectors: Vectors) -> pd.Series:
    keys = zip(ratings.segment_id, ratings[id_col])
    return pd.Series([key in vectors for key in keys], ratings.index)


def solve_ridge_vectors(
    ratings: pd.DataFrame, id_col: str, fixed_id_col: str, fixed_vectors: Vectors
) -> Vectors:
    """Solve a ridge regression per segment and ID as an augmented least-squares problem."""
    solutions = {}
    for (segment, id_), rows in ratings.groupby(["segment_id", id_col]):
        design_matrix = [
            fixed_vectors[segment, fixed_id] for fixed_id in rows[fixed_id_col]
        ]
        design_matrix = np.vstack(
            [design_matrix, np.sqrt(0.01 * len(rows)) * np.eye(10)]
        )
        solutions[segment, id_] = np.linalg.lstsq(
            design_matrix, np.append(rows.rating, np.zeros(10))
        )[0]
    return solutions


def assert_factors_match(
    result_df, id_col: str, expected: Vectors, ratings: pd.DataFrame
) -> None:
    counts = ratings.groupby(["segment_id", id_col]).size()
    rows = result_df.collect()
    assert len(rows) == 10 * len(expected) > 0
    for segment, id_, factor_no, value, n_ratings in rows:
        assert value == pytest.approx(expected[segment, id_][factor_no - 1], abs=1e-7)
        assert n_ratings == counts[segment, id_]


def test_all_rated_ids_have_vectors_and_item_vectors_match_ridge_solution(
    factors, ratings
):
    model = Model.from_factors(factors)
    users = model.users.toPandas()
    items = model.items.toPandas()
    for vectors, id_col in ((users, "user_id"), (items, "item_id")):
        counts = vectors.set_index(["segment_id", id_col]).n_ratings
        assert (
            counts.to_dict() == ratings.groupby(["segment_id", id_col]).size().to_dict()
        )
    item_vectors = index_vectors(items, "item_id")
    for key, expected in solve_ridge_vectors(
        ratings, "item_id", "user_id", index_vectors(users, "user_id")
    ).items():
        assert np.linalg.norm(item_vectors[key] - expected) <= 1e-4 * np.linalg.norm(
            expected
        )


def test_model_is_independent_of_block_size_and_other_segments(
    odd_inputs, factors, small_blocks
):
    single_segment_df = Serving(
        odd_inputs, chosen=F.col("segment_id") == "1101"
    ).train()
    columns = ("segment_id", "side", "vector_id", "n_ratings", F.posexplode("features"))
    expected_df = factors.where("segment_id = '1101'").select(*columns)
    assert_same_rows(single_segment_df.select(*columns), expected_df, tolerance=1e-5)


def test_warm_start_matches_numpy_als_iterations(spark, odd_dir, ratings, small_blocks):
    stored_vectors = index_vectors(
        run_sql(ITEM_VECTORS_SQL, odd_dir).to_pandas(), "item_id"
    )
    items = {key: vector for key, vector in stored_vectors.items() if vector.any()}
    ratings = ratings[has_vector(ratings, "item_id", items)]
    for _ in range(5):
        users = solve_ridge_vectors(ratings, "user_id", "item_id", items)
        items = solve_ridge_vectors(ratings, "item_id", "user_id", users)
    assert_factors_match(
        training.als_warm_start(spark, odd_dir), "item_id", items, ratings
    )


def test_fold_in_solves_only_new_users(spark, odd_dir):
    items = index_vectors(run_sql(ITEM_VECTORS_SQL, odd_dir).to_pandas(), "item_id")
    known_users = index_vectors(
        run_sql(USER_VECTORS_SQL, odd_dir).to_pandas(), "user_id"
    )
    ratings_pdf = run_sql(IMPLICIT_RATINGS_SQL, odd_dir).to_pandas()
    ratings_pdf = ratings_pdf[
        has_vector(ratings_pdf, "item_id", items)
        & ~has_vector(ratings_pdf, "user_id", known_users)
    ]
    expected = solve_ridge_vectors(ratings_pdf, "user_id", "item_id", items)
    assert_factors_match(
        training.new_user_fold_in(spark, odd_dir), "user_id", expected, ratings_pdf
    )


def test_solves_user_whose_ratings_span_multiple_blocks(
    spark, factors, ratings, small_blocks
):
    assert ratings.groupby(["segment_id", "user_id"]).size().max() > als.BLOCK_RATINGS
    items = Model.from_factors(factors).items
    actual = (
        RatingMatrix(spark.createDataFrame(ratings))
        .solve_users(items, AlsParams())
        .toPandas()
    )
    expected = solve_ridge_vectors(
        ratings, "user_id", "item_id", index_vectors(items.toPandas(), "item_id")
    )
    assert len(actual) == len(expected)
    for key, vector in index_vectors(actual, "vector_id").items():
        np.testing.assert_allclose(vector, expected[key], atol=1e-7)


def test_single_mllib_fit_isolates_segments_and_avoids_long_id_collisions(
    spark, ratings
):
    model = Model.from_factors(
        train_mllib_factors(spark.createDataFrame(ratings), AlsParams())
    )
    users = index_vectors(model.users.toPandas(), "user_id")
    expected = solve_ridge_vectors(
        ratings, "user_id", "item_id", index_vectors(model.items.toPandas(), "item_id")
    )
    assert users.keys() == expected.keys()
    for key, expected_vector in expected.items():
        assert np.linalg.norm(users[key] - expected_vector) <= 1e-4 * np.linalg.norm(
            expected_vector
        )


def test_solvers_are_compared_on_the_same_split(spark, odd_dir):
    comparison_df = checkpoint(training.als_solver_comparison(spark, odd_dir))
    block_solver_df, mllib_df = (
        comparison_df.where(f"solver = '{name}'") for name in ("blocks", "mllib")
    )
    assert_same_rows(
        block_solver_df.drop("solver"), training.als_holdout_error(spark, odd_dir)
    )
    split_cols = ["segment_id", "n_train", "n_test", "n_cold", "baseline_rmse"]
    assert_same_rows(mllib_df.select(*split_cols), block_solver_df.select(*split_cols))
    largest_segment = mllib_df.orderBy(F.desc("n_train")).first()
    assert largest_segment.train_rmse < largest_segment.baseline_rmse


def test_training_rmse_is_comparable_to_mllib(spark):
    rating_expr = (
        "3 + sin(user_id) * cos(item_id) + cos(user_id * 2) * sin(item_id * 3)"
    )
    ratings_df = checkpoint(
        spark.range(200 * 80)
        .selectExpr("'a' AS segment_id", "id DIV 80 AS user_id", "id % 80 AS item_id")
        .where("pmod(xxhash64(user_id, item_id), 3) = 0")
        .withColumn("rating", F.expr(f"int(round({rating_expr}))"))
    )
    model = Model.from_factors(
        checkpoint(RatingMatrix(ratings_df).factorize(AlsParams()))
    )
    [metrics] = evaluation.compute_model_errors(ratings_df, model, 10).collect()
    mllib_als = ALS(
        maxIter=5, regParam=0.01, userCol="user_id", itemCol="item_id", seed=1
    )
    predictions_df = mllib_als.setNumBlocks(2).fit(ratings_df).transform(ratings_df)
    [(mllib_rmse,)] = predictions_df.selectExpr(
        "sqrt(avg(pow(rating - prediction, 2)))"
    ).collect()
    assert metrics.rmse < min(1.1 * mllib_rmse, metrics.baseline_rmse / 2)


def test_predictions_match_sql_over_trained_vectors(spark, odd_dir, factors):
    scores_sql = f"""
    SELECT * REPLACE (prediction::FLOAT AS prediction) FROM ({scoring.UNSEEN_SCORES_SQL})
    """
    top_k_sql = f"""
    SELECT segment_id, user_id, (row_number() OVER (PARTITION BY segment_id, user_id
           ORDER BY prediction DESC, item_id))::INTEGER AS reco_rank, item_id, prediction
    FROM ({scores_sql}) QUALIFY reco_rank <= 150
    """
    vectors = as_stored_vectors(factors)
    assert_matches_sql(
        training.als_unseen_scores(spark, odd_dir), scores_sql, odd_dir, 1e-6, **vectors
    )
    assert_matches_sql(
        training.als_top_unseen(spark, odd_dir), top_k_sql, odd_dir, 1e-6, **vectors
    )


def test_holdout_and_grid_search_exclude_test_rows_from_training(
    spark, odd_dir, ratings
):
    is_holdout = (ratings.user_id + ratings.item_id) % 5 == 0
    train_factors = RatingMatrix(spark.createDataFrame(ratings[~is_holdout])).factorize(
        AlsParams()
    )
    train_factors = train_factors.toPandas()
    users, items = (
        index_vectors(train_factors[train_factors.side == side], "vector_id")
        for side in ("user", "item")
    )
    is_scorable = has_vector(ratings, "user_id", users) & has_vector(
        ratings, "item_id", items
    )

    def compute_rmse(rows: pd.DataFrame) -> float:
        keys = zip(rows.segment_id, rows.user_id, rows.item_id)
        predictions = [
            users[segment, user] @ items[segment, item] for segment, user, item in keys
        ]
        return np.sqrt(np.mean((rows.rating - predictions) ** 2))

    report = training.als_holdout_error(spark, odd_dir).collect()
    grid = training.als_grid_search(spark, odd_dir).toPandas()
    assert {row.segment_id for row in report} == set(ratings.segment_id)
    assert set(grid.segment_id) == {row.segment_id for row in report if row.n_test}
    for row in report:
        in_segment = ratings.segment_id == row.segment_id
        train = ratings[in_segment & ~is_holdout]
        test = ratings[in_segment & is_holdout & is_scorable]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.n_cold == (in_segment & is_holdout & ~is_scorable).sum()
        assert row.train_rmse == pytest.approx(compute_rmse(train))
        if not row.n_test:
            assert row.test_rmse is None and row.baseline_rmse is None
            continue
        assert row.test_rmse == pytest.approx(compute_rmse(test))
        baseline_residuals = test.rating - train.rating.mean()
        assert row.baseline_rmse**2 == pytest.approx(np.mean(baseline_residuals**2))
        trials = grid[grid.segment_id == row.segment_id].set_index(
            ["width", "penalty_percent"]
        )
        assert sorted(trials.index) == [(5, 1), (5, 10), (10, 1), (10, 10)]
        assert trials.test_rmse[10, 1] == pytest.approx(row.test_rmse)
        assert list(trials.index[trials.is_best]) == [trials.test_rmse.idxmin()]


def test_report_describes_the_saved_models(spark, odd_dir, ratings, tmp_path):
    report = training.als_train_and_store(spark, odd_dir, str(tmp_path)).collect()
    by_segment = {row.segment_id: row for row in report}
    assert tuple(by_segment.pop("1950"))[1:] == ("no_ratings", 0, 0, 0, None, None)
    assert by_segment.keys() == set(ratings.segment_id)
    for segment, rows in ratings.groupby("segment_id"):
        row = by_segment[segment]
        assert row[1:5] == (
            "trained",
            len(rows),
            rows.user_id.nunique(),
            rows.item_id.nunique(),
        )
        assert (
            row.train_rmse < row.baseline_rmse == pytest.approx(rows.rating.std(ddof=0))
        )
    assert (tmp_path / "models" / "20250701" / "segment_id=007").is_dir()


def test_learned_neighbours_share_topic_groups_more_often_than_chance(
    spark, sample_dir
):
    [overlap_rates] = run_sql(
        f"""
        WITH grouped AS (SELECT item_id, list(topic_group) AS groups FROM ({CATALOGUED_SQL})
                         WHERE topic_group IS NOT NULL GROUP BY item_id),
        rated AS (SELECT DISTINCT segment_id, item_id, groups
                  FROM ({SERVED_RATINGS_SQL}) JOIN grouped USING (item_id))
        SELECT avg(list_has_any(a.groups, b.groups)::INTEGER) AS in_general,
               avg(list_has_any(a.groups, b.groups)::INTEGER) FILTER (cosine > 0) AS listed
        FROM rated a JOIN rated b ON a.segment_id = b.segment_id AND a.item_id <> b.item_id
        LEFT JOIN found f
          ON (f.segment_id, f.item_id, f.other_item) = (a.segment_id, a.item_id, b.item_id)
        """,
        sample_dir,
        found=training.als_item_neighbours(spark, sample_dir),
    ).to_pylist()
    assert overlap_rates["listed"] > 2 * overlap_rates["in_general"]


def test_empty_ratings_produce_no_model(spark, empty_dir):
    assert Serving(Inputs.from_parquet(spark, empty_dir)).train().isEmpty()
    assert training.als_solver_comparison(spark, empty_dir).isEmpty()
