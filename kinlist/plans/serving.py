"""Build a nightly run's recommendation lists from its inputs, without publishing them."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlist.operators import catalog, lists, rankings, segments
from kinlist.operators.als import RatingMatrix
from kinlist.operators.recency import latest_items
from kinlist.operators.user_sets import UserSet
from kinlist.plans.inputs import Inputs
from kinlist.runtime import checkpoint, materialize_lookup, run_concurrently
from kinlist.settings import AlsParams, ServingRules


class Serving:
    """The serving pipeline for a set of work items. Shared intermediate results are cached.

    A work item is a (segment_id, grade) pair. By default these are the grades present in the
    eligible segments; ``chosen`` selects other segments by ``segment_id`` and ``is_largest``.
    """

    def __init__(
        self,
        inputs: Inputs,
        rules: ServingRules = ServingRules(),
        chosen: Column | None = None,
    ):
        self.inputs = inputs
        self.rules = rules
        self._chosen = segments.is_eligible(rules) if chosen is None else chosen

    def only(self, work_items: DataFrame) -> "Serving":
        """Return a copy of the pipeline restricted to the given work items."""
        subset = Serving(self.inputs, self.rules, self._chosen)
        subset.work_items, subset.offers = work_items, self.offers
        return subset

    def prepare(self) -> None:
        """Materialize ``work_items`` and ``offers`` concurrently, as all lists depend on them."""
        run_concurrently(self.spark, lambda: self.work_items, lambda: self.offers)

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the inputs."""
        return self.inputs.memberships.sparkSession

    @cached_property
    def work_items(self) -> DataFrame:
        """The work items to serve, as (segment_id, grade, n_users)."""
        return segments.work_items(
            self.inputs.memberships, self.inputs.grades, self._chosen
        )

    @cached_property
    def offers(self) -> DataFrame:
        """The items and topics allowed for each grade, as (item_id, topic_id, grade, copies)."""
        inputs = self.inputs
        grade_codes = self.rules.grade_codes
        return materialize_lookup(
            catalog.offers(inputs.item_topics, inputs.catalog, grade_codes)
        )

    @cached_property
    def audience(self) -> DataFrame:
        """The (segment_id, grade, user_id) key of every requested list."""
        self.prepare()
        members = self.inputs.members
        if self.rules.own_grade_only:
            member_grades = members.join(self.inputs.grades, "user_id")
            return member_grades.join(self.work_items, segments.WORK_ITEM_KEY).select(
                *lists.LIST
            )
        return members.join(self.work_items, "segment_id").select(*lists.LIST)

    @cached_property
    def ratings(self) -> DataFrame:
        """The implicit ratings of the served segments, checkpointed."""
        return checkpoint(
            self.inputs.replace(members=self.served(self.inputs.members)).ratings()
        )

    @property
    def latest(self) -> DataFrame:
        """Each user's latest item, as (user_id, item_id)."""
        return latest_items(self.inputs.usage, self.rules.passed_first).select(
            "user_id", "item_id"
        )

    @property
    def taken(self) -> DataFrame:
        """Topics already taken, as (user_id, topic_id), including duplicates."""
        return self.inputs.taken.select("user_id", "topic_id")

    def served(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the segments that have a work item."""
        return df.join(self.work_items, "segment_id", "left_semi")

    def starts(
        self, latest_df: DataFrame | None = None, users: UserSet | None = None
    ) -> DataFrame:
        """Join the audience to its seed items (``recent_item``) from ``latest_df`` or the usage log.

        If ``latest_df`` covers only some users, pass ``users`` to filter the audience before the join.
        """
        audience = self.audience if users is None else users.narrow(self.audience)
        seeds = audience.join(
            self.latest if latest_df is None else latest_df, "user_id"
        )
        return seeds.selectExpr(*lists.LIST, "item_id AS recent_item")

    def train(self, params: AlsParams = AlsParams()) -> DataFrame:
        """Train one model per served segment and return float32 factors, matching stored models."""
        return _checkpoint_as_float32(RatingMatrix(self.ratings).factorize(params))

    def train_items(self, params: AlsParams = AlsParams()) -> DataFrame:
        """Like ``train``, but return only the item vectors needed for similarity ranking."""
        return _checkpoint_as_float32(RatingMatrix(self.ratings).learn_items(params))

    def similarity(
        self, item_vectors: DataFrame | None = None, few_segments: bool = False
    ) -> lists.Ranking:
        """Build a similarity ranking from ``item_vectors``, defaulting to the stored vectors."""
        if item_vectors is None:
            item_vectors = self.inputs.item_vectors(self.rules.vector_width)
        item_vectors = self.served(item_vectors)
        return rankings.by_similarity(
            item_vectors, self.rules.approximate, few_segments
        )

    def lists(
        self,
        seeds: DataFrame | None = None,
        taken: DataFrame | None = None,
        ranking: lists.Ranking | None = None,
    ) -> DataFrame:
        """Build the final lists, one row per list. Arguments override defaults from the inputs."""
        return lists.build_personal_lists(
            self.starts() if seeds is None else seeds,
            ranking or self.similarity(),
            self.offers,
            self.taken if taken is None else taken,
            self.rules,
        )

    @cached_property
    def list_maker(self) -> Callable[[UserSet, DataFrame, DataFrame], DataFrame]:
        """A function that builds lists from a user set, their latest items and their taken topics.

        The audience and the stored vectors are prepared once and reused across calls.
        """
        self.audience = checkpoint(self.audience)
        ranking = lists.prepare_ranking(
            self.similarity(few_segments=True), self.offers, self.rules
        )
        return lambda users, latest_df, taken: self.lists(
            self.starts(latest_df, users), taken, ranking
        )

    def candidates(self, untaken_only: bool = False) -> DataFrame:
        """Return all candidates for each list before truncation, using the stored vectors."""
        taken = self.taken if untaken_only else None
        return lists.candidates(self.starts(), self.similarity(), self.offers, taken)


def _checkpoint_as_float32(vectors: DataFrame) -> DataFrame:
    return checkpoint(
        vectors.withColumn("features", F.col("features").cast("array<float>"))
    )
