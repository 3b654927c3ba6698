"""Model jobs outside the nightly run: persistence, evaluation, tuning, updates and segmentation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinlist.functions.vectors import is_nonzero
from kinlist.operators import evaluation, monitoring
from kinlist.operators.als import Model, RatingMatrix
from kinlist.operators.mllib import train_mllib_factors
from kinlist.operators.ratings import MEMBER, count_topics_per_group
from kinlist.operators.segmentation import N_SEGMENTS, cluster_users
from kinlist.plans.inputs import Inputs
from kinlist.plans.serving import Serving
from kinlist.runtime import checkpoint, run_concurrently, union_all
from kinlist.settings import AlsParams
from kinlist.sources import stores
from kinlist.sources.extracts import write_extract
from kinlist.sources.layout import RunFolders


def train_and_store(
    serving: Serving, folders: RunFolders, params: AlsParams = AlsParams()
) -> DataFrame:
    """Train and save each served segment's model, then reload the models and report metrics."""
    stores.save_factors(serving.train(params), folders)
    factors = stores.load_factors(serving.ratings.sparkSession, folders)
    model_sizes = factors.groupBy("segment_id").agg(
        F.expr("count_if(side = 'user') AS n_users"),
        F.expr("count_if(side = 'item') AS n_items"),
    )
    errors = evaluation.compute_model_errors(
        serving.ratings, Model.from_factors(factors), params.width
    )
    return (
        serving.work_items.select("segment_id")
        .distinct()
        .join(errors.join(model_sizes, "segment_id"), "segment_id", "left")
        .fillna(0, ["n_ratings", "n_users", "n_items"])
        .selectExpr(
            "segment_id",
            "if(n_ratings > 0, 'trained', 'no_ratings') AS status",
            "n_ratings",
            "n_users",
            "n_items",
            "baseline_rmse",
            "rmse AS train_rmse",
        )
    )


def evaluate_holdout(ratings: DataFrame, params: AlsParams = AlsParams()) -> DataFrame:
    """Train on 80% of each segment's ratings and compute errors on the holdout set."""
    factors = RatingMatrix(ratings.filter(~evaluation.is_held_out())).factorize(params)
    return evaluation.compute_holdout_errors(
        ratings, Model.from_factors(checkpoint(factors)), params.width
    )


def grid_search(ratings: DataFrame, grid: Sequence[AlsParams]) -> DataFrame:
    """Return ``evaluate_holdout`` metrics, ``width`` and ``penalty`` for each parameter set.

    ``is_best`` marks a segment's lowest test error; ties go to the simpler model. Segments with
    no test ratings are excluded. The ratings are split into blocks once and scored in a single pass.
    """
    trial_factors = RatingMatrix(
        ratings.filter(~evaluation.is_held_out())
    ).factorize_each(grid)
    errors = _evaluate_trials(
        ratings, trial_factors, max(params.width for params in grid)
    )
    tie_breakers = ["width", F.desc("penalty"), "trial"]
    window = Window.partitionBy("segment_id").orderBy("test_rmse", *tie_breakers)
    return (
        errors.filter("n_test > 0")
        .withColumn("width", F.get(F.lit([params.width for params in grid]), "trial"))
        .withColumn(
            "penalty", F.get(F.lit([params.penalty for params in grid]), "trial")
        )
        .withColumn("is_best", F.row_number().over(window) == 1)
    )


def compare_solvers(ratings: DataFrame, params: AlsParams = AlsParams()) -> DataFrame:
    """Return ``evaluate_holdout`` metrics per ``solver``: this library's 'blocks', and 'mllib'."""
    train_ratings = ratings.filter(~evaluation.is_held_out())
    solvers = {
        "blocks": lambda: RatingMatrix(train_ratings).factorize(params),
        "mllib": lambda: train_mllib_factors(train_ratings, params),
    }
    trial_factors = run_concurrently(ratings.sparkSession, *solvers.values())
    errors = _evaluate_trials(ratings, trial_factors, params.width).withColumnRenamed(
        "trial", "solver"
    )
    return errors.withColumn("solver", F.get(F.lit(list(solvers)), "solver"))


def measure_model_drift(serving: Serving, params: AlsParams = AlsParams()) -> DataFrame:
    """Retrain each segment's model and measure drift by neighbour overlap with the stored model."""
    stored_vectors = serving.served(serving.inputs.item_vectors(params.width))
    return monitoring.compute_neighbour_overlap(
        stored_vectors, serving.train_items(params)
    )


def warm_start(serving: Serving, params: AlsParams = AlsParams()) -> DataFrame:
    """Retrain the served segments' item vectors from stored rather than random initial values.

    Only items with a nonzero stored vector are included. This keeps the retrained vectors
    comparable with the stored ones.
    """
    initial_vectors = serving.inputs.item_vectors(params.width).filter(
        is_nonzero("features")
    )
    return RatingMatrix(serving.ratings).learn_items(params, initial_vectors)


def fold_in_new_users(inputs: Inputs, params: AlsParams = AlsParams()) -> DataFrame:
    """Compute vectors for members missing from their segment's stored model, with items fixed."""
    stored_model = inputs.stored_model(params.width)
    new_members = inputs.members.join(stored_model.users, MEMBER, "left_anti")
    ratings = checkpoint(inputs.for_members(new_members).ratings())
    return Model.from_factors(
        RatingMatrix(ratings).solve_users(stored_model.items, params)
    ).users


def write_segment_extract(
    inputs: Inputs, folders: RunFolders, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Recluster users, write the assignments as the run date's segment extract, and return them.

    The extract's ids are zero-padded so they also sort below the segment bound as strings.
    """
    topic_counts = count_topics_per_group(
        inputs.usage, inputs.item_topics, inputs.catalog
    )
    assignments = cluster_users(topic_counts, n_segments)
    segment_id = F.lpad(
        F.col("segment_no").cast("string"), len(str(n_segments)) + 1, "0"
    )
    write_extract(
        assignments.withColumn("segment_id", segment_id), folders, "segment_map"
    )
    return assignments


def _evaluate_trials(
    ratings: DataFrame, trial_factors: Sequence[DataFrame], max_width: int
) -> DataFrame:
    """Run ``compute_holdout_errors`` for several models in a single pass, indexed by ``trial``."""
    factors = union_all(
        *(df.withColumn("trial", F.lit(i)) for i, df in enumerate(trial_factors))
    )
    return evaluation.compute_holdout_errors(
        ratings.withColumn("trial", F.explode(F.lit(list(range(len(trial_factors)))))),
        Model.from_factors(checkpoint(factors)),
        max_width,
        ["segment_id", "trial"],
    )
