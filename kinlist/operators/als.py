"""Alternating least squares with one model per segment, for all segments at once.

The objective matches ``pyspark.ml.recommendation.ALS`` for explicit ratings. That estimator fits
one model per call, only accepts 32-bit ids, does not support warm starts, and holds all ratings
of a popular item in one task, so ALS is implemented here with DataFrame operations.

A segment's users are hashed into blocks of about ``BLOCK_RATINGS`` ratings. In each iteration:

1. the item vectors are joined to the blocks that use them;
2. each block solves for its user vectors and builds partial normal equations for its items;
3. Spark sums the partial equations per item and solves for the new item vectors.

Ratings and user vectors are never reshuffled. A segment that fits in one block runs all of its
iterations locally, with no shuffle between them. A user whose ratings exceed the block size is
split across all blocks and solved from partial equations, like an item. All code paths produce
the same model, and a segment's model is independent of the other segments trained with it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.functions.arrays import find_indices, to_matrix, to_vectors
from kinlist.functions.least_squares import (
    equation_size,
    build_normal_equations,
    generate_seeded_vectors,
    solve,
)
from kinlist.operators.blocks import Blocks, Kernel, map_blocks, cogroup_blocks
from kinlist.operators.ratings import MEMBER, PAIR
from kinlist.runtime import (
    checkpoint,
    run_concurrently,
    repartition_for_compute,
    union_all,
)
from kinlist.settings import AlsParams

BLOCK_RATINGS = 400_000

_SEGMENT = ["segment_id"]
_BLOCK = ["segment_id", "block"]
_VECTOR = ["segment_id", "vector_id"]
# A fixed sort order makes floating-point sums independent of input row order. Blocks that are
# read in every iteration are sorted once up front by Spark.
_ORDER = ["user_id", "item_id", "rating"]
_EQUATIONS = "vector_id bigint, equations array<double>"
_FACTORS = "side string, vector_id bigint, n_ratings bigint, features array<double>"


@dataclass(frozen=True)
class Model:
    """User and item vectors for any number of segments.

    Attributes:
        users: (segment_id, user_id, features) rows.
        items: (segment_id, item_id, features) rows.
    """

    users: DataFrame
    items: DataFrame

    @classmethod
    def from_factors(cls, factors: DataFrame) -> "Model":
        """Build a model from training output with ``side`` and ``vector_id`` columns."""
        users, items = (
            factors.filter(F.col("side") == side)
            .drop("side")
            .withColumnRenamed("vector_id", f"{side}_id")
            for side in ("user", "item")
        )
        return cls(users, items)


class RatingMatrix:
    """(segment_id, user_id, item_id, rating) rows, split into blocks once and reused across fits.

    Every row counts as one observation, including duplicates. The input is scanned several times,
    so it should come from a table or a checkpoint.
    """

    def __init__(self, ratings: DataFrame):
        ratings = ratings.select(*PAIR, "rating")
        multi_block_ratings = None
        segments = Blocks(ratings, _SEGMENT, BLOCK_RATINGS)
        if segments.any_split:
            ratings, multi_block_ratings = Blocks(
                ratings, MEMBER, BLOCK_RATINGS
            ).separate(ratings)
        self._any_split = segments.any_split
        self._ratings = segments.assign(ratings, "user_id")
        self._scattered = (
            None
            if multi_block_ratings is None
            else _MultiBlockUsers(multi_block_ratings, segments)
        )

    def factorize(self, params: AlsParams) -> DataFrame:
        """Train and return (segment_id, side, vector_id, n_ratings, features) rows."""
        [factors] = self.factorize_each([params])
        return factors

    def factorize_each(self, grid: Sequence[AlsParams]) -> list[DataFrame]:
        """Run ``factorize`` concurrently for each parameter set, reusing the same blocks."""
        return self._fit(grid, None, needs_users=True)

    def learn_items(
        self, params: AlsParams, initial_items: DataFrame | None = None
    ) -> DataFrame:
        """Train and return only the item vectors, skipping the final pass over the ratings.

        Args:
            initial_items: (segment_id, item_id, features) rows to warm-start from instead of
                seeded random vectors. Ratings of items without an initial vector are dropped.
        """
        if initial_items is not None:
            initial_items = initial_items.withColumnRenamed("item_id", "vector_id")
        [factors] = self._fit([params], initial_items, needs_users=False)
        return Model.from_factors(factors).items

    def solve_users(self, items: DataFrame, params: AlsParams) -> DataFrame:
        """Solve for user vectors with item vectors fixed. The schema matches ``factorize``."""
        items = items.withColumnRenamed("item_id", "vector_id")
        return self._users(_Routed(self._ratings), items, params)

    def _fit(
        self,
        grid: Sequence[AlsParams],
        initial_items: DataFrame | None,
        needs_users: bool,
    ) -> list[DataFrame]:
        unsplit_blocks = _Routed(self._ratings.filter("n_blocks = 1"))
        unsplit_factors = [
            unsplit_blocks.map(initial_items, _factorize_block, params, _FACTORS)
            for params in grid
        ]
        if not self._any_split:
            return unsplit_factors

        split_ratings = self._ratings.filter("n_blocks > 1").drop("n_blocks")
        blocks = (
            repartition_for_compute(split_ratings, *_BLOCK)
            .sortWithinPartitions(*_BLOCK, *_ORDER)
            .persist()
        )
        try:
            fit = partial(
                self._fit_across,
                _Routed(blocks, reused=True),
                initial_items,
                needs_users,
            )
            split_factors = run_concurrently(
                blocks.sparkSession, *(partial(fit, params) for params in grid)
            )
            return list(map(union_all, unsplit_factors, split_factors))
        finally:
            blocks.unpersist()

    def _fit_across(
        self,
        blocks: "_Routed",
        items: DataFrame | None,
        needs_users: bool,
        params: AlsParams,
    ) -> DataFrame:
        """Train the segments that span multiple blocks, shuffling vectors once per iteration."""
        for _ in range(params.iterations):
            partial_equations = blocks.map(
                items, _build_block_item_equations, params, _EQUATIONS
            )
            if self._scattered:
                partial_equations = union_all(
                    partial_equations, self._scattered.item_shares(items, params)
                )
            previous_items = items
            items = checkpoint(
                _solve_partial_equations(partial_equations, "item", params)
            )
        if not needs_users:
            return items
        return union_all(checkpoint(self._users(blocks, previous_items, params)), items)

    def _users(
        self, blocks: "_Routed", items: DataFrame | None, params: AlsParams
    ) -> DataFrame:
        users = blocks.map(items, _solve_block_users, params, _FACTORS)
        return (
            union_all(users, self._scattered.solve(items, params))
            if self._scattered
            else users
        )


class _Routed:
    """Rating blocks with a routing table that maps each block to the item vectors it needs."""

    def __init__(self, ratings: DataFrame, reused: bool = False):
        self._ratings = ratings.drop("n_blocks")
        routes = ratings.selectExpr(*_BLOCK, "item_id AS vector_id").distinct()
        self._routes = checkpoint(routes) if reused else routes

    def map(
        self, items: DataFrame | None, kernel: Kernel, params: AlsParams, output: str
    ) -> DataFrame:
        """Run ``kernel`` on each block's ratings and item vectors (seeded if ``items`` is None)."""
        kernel = partial(kernel, params=params)
        if items is None:
            return map_blocks(self._ratings, _SEGMENT, ["block"], kernel, output)
        routed_items = self._routes.join(items.select(*_VECTOR, "features"), _VECTOR)
        return cogroup_blocks(self._ratings, routed_items, _SEGMENT, kernel, output)


class _MultiBlockUsers:
    """Users whose ratings span multiple blocks and cannot be solved within a single block."""

    def __init__(self, ratings: DataFrame, segments: Blocks):
        ratings = checkpoint(segments.assign(ratings, "user_id", "item_id"))
        self._matrix = _Routed(ratings)
        self._transposed = _Routed(
            ratings.selectExpr(
                *_BLOCK, "item_id AS user_id", "user_id AS item_id", "rating"
            )
        )

    def solve(self, items: DataFrame | None, params: AlsParams) -> DataFrame:
        """Solve for these users' vectors with item vectors fixed."""
        partial_equations = self._matrix.map(
            items, _build_block_user_equations, params, _EQUATIONS
        )
        return _solve_partial_equations(partial_equations, "user", params)

    def item_shares(self, items: DataFrame | None, params: AlsParams) -> DataFrame:
        """Build these users' partial item equations by running the user kernel on the transpose."""
        users = self.solve(items, params)
        partial_equations = self._transposed.map(
            users, _build_block_user_equations, params, _EQUATIONS
        )
        return (
            partial_equations
            if items is None
            else partial_equations.join(items, _VECTOR, "left_semi")
        )


def _solve_partial_equations(
    partial_equations: DataFrame, side: str, params: AlsParams
) -> DataFrame:
    """Sum each vector's partial normal equations across blocks and solve them."""

    @F.arrow_udf("array<double>")
    def solve_udf(equations: pa.Array) -> pa.Array:
        return to_vectors(solve(to_matrix(equations), params.width, params.penalty))

    sums_sql = ", ".join(
        f"sum(equations[{index}])" for index in range(equation_size(params.width))
    )
    summed_equations = partial_equations.groupBy(*_VECTOR).agg(
        F.expr(f"array({sums_sql}) AS equations")
    )
    return summed_equations.select(
        *_VECTOR,
        F.lit(side).alias("side"),
        F.expr("bigint(element_at(equations, -1)) AS n_ratings"),
        solve_udf("equations").alias("features"),
    )


class _Block:
    """One block's ratings as index arrays, with the current vectors of its items."""

    def __init__(
        self, ratings: pa.Table, items: pa.Table | None = None, *, params: AlsParams
    ):
        if items is None:
            self.item_ids = pc.unique(ratings["item_id"])
            self.item_vectors = generate_seeded_vectors(
                self.item_ids.to_numpy(), params.width, params.seed
            )
        else:
            self.item_ids = items["vector_id"]
            self.item_vectors = to_matrix(items["features"])
            ratings = ratings.filter(pc.is_in(ratings["item_id"], self.item_ids))
        if not _is_sorted(ratings):
            ratings = ratings.sort_by([(name, "ascending") for name in _ORDER])
        user_ids = ratings["user_id"].to_numpy()
        is_user_start = np.diff(user_ids, prepend=user_ids[:1] - 1) != 0
        self.user_ids = user_ids[is_user_start]
        self._users = is_user_start.cumsum() - 1
        self._items = find_indices(ratings["item_id"], self.item_ids)
        downcast_indices = self._items.astype(np.min_scalar_type(len(self.item_ids)))
        self._by_item = np.argsort(downcast_indices, kind="stable")
        self._ratings = ratings["rating"].to_numpy()
        self.solve = partial(solve, width=params.width, penalty=params.penalty)

    def user_equations(self) -> np.ndarray:
        item_features = self.item_vectors.take(self._items, axis=0)
        return build_normal_equations(
            np.bincount(self._users), item_features, self._ratings
        )

    def item_equations(self, user_vectors: np.ndarray) -> np.ndarray:
        user_features = user_vectors.take(self._users[self._by_item], axis=0)
        return build_normal_equations(
            np.bincount(self._items), user_features, self._ratings[self._by_item]
        )

    def factor_rows(
        self, side: str, ids: Sequence[int], equations: np.ndarray
    ) -> Sequence:
        n_ratings = equations[:, -1].astype(np.int64)
        return (
            pa.repeat(side, len(ids)),
            ids,
            n_ratings,
            to_vectors(self.solve(equations)),
        )


def _is_sorted(ratings: pa.Table) -> bool:
    diff_signs = [np.sign(np.diff(ratings[name].to_numpy())) for name in _ORDER]
    return bool((4 * diff_signs[0] + 2 * diff_signs[1] + diff_signs[2] >= 0).all())


def _factorize_block(*tables: pa.Table, params: AlsParams) -> Iterator[Sequence]:
    block = _Block(*tables, params=params)
    for _ in range(params.iterations):
        user_equations = block.user_equations()
        item_equations = block.item_equations(block.solve(user_equations))
        block.item_vectors = block.solve(item_equations)
    yield block.factor_rows("user", block.user_ids, user_equations)
    yield block.factor_rows("item", block.item_ids, item_equations)


def _solve_block_users(*tables: pa.Table, params: AlsParams) -> Iterator[Sequence]:
    block = _Block(*tables, params=params)
    yield block.factor_rows("user", block.user_ids, block.user_equations())


def _build_block_user_equations(
    *tables: pa.Table, params: AlsParams
) -> Iterator[Sequence]:
    block = _Block(*tables, params=params)
    yield block.user_ids, to_vectors(block.user_equations())


def _build_block_item_equations(
    *tables: pa.Table, params: AlsParams
) -> Iterator[Sequence]:
    block = _Block(*tables, params=params)
    yield block.item_ids, to_vectors(
        block.item_equations(block.solve(block.user_equations()))
    )
