"""Streaming jobs. Each stores its output table and streaming checkpoint in one shared directory.

``start`` takes the raw logs as streams, for example from ``stream_table``, and the other tables
as static ``Inputs``. ``read`` returns the result for the rows processed so far. The static tables
must not change for the lifetime of a job's directory.

Rows are aggregated before the join to segments. Map-side aggregation reduces skew from shared
accounts, whose rows a stream-static join would send to a single task. Static tables are prepared
once per start, and each micro-batch shuffles only the static rows for its own users.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinlist.functions.columns import breadth_rating, pass_flag
from kinlist.operators import cleaning
from kinlist.operators.catalog import get_catalog_links
from kinlist.operators.lists import PACKED_SCHEMA, explode_lists
from kinlist.operators.recency import latest_items, recency_key, unpack_recency_key
from kinlist.operators.usage import USAGE_KEY
from kinlist.operators.user_sets import UserSet
from kinlist.plans.inputs import Inputs
from kinlist.plans.serving import Serving
from kinlist.runtime import checkpoint, fits_broadcast, materialize_lookup, union_all
from kinlist.sources.keyed_table import KeyedTable
from kinlist.streaming.updates import publish_updates


class StreamJob:
    """Base class for jobs that maintain a stored table from a streaming aggregation.

    Args:
        interval: Trigger interval. If omitted, the job processes all available data and stops.
    """

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.keys)
        self._progress = {"progress_folder": f"{folder}/progress", "interval": interval}

    def read(self) -> DataFrame:
        """Return the result of all micro-batches committed so far."""
        return self.table.read()

    def _publish_per_member(
        self, aggregated_df: DataFrame, inputs: Inputs
    ) -> StreamingQuery:
        members_df = checkpoint(inputs.members)
        can_broadcast = fits_broadcast(members_df)

        def upsert_batch(batch_df: DataFrame) -> None:
            if can_broadcast:
                lookup_df = F.broadcast(members_df)
            else:
                lookup_df = UserSet(batch_df.select("user_id").distinct()).narrow(
                    members_df
                )
            self.table.upsert(batch_df.join(lookup_df, "user_id"))

        return publish_updates(aggregated_df, upsert_batch, **self._progress)


class DistinctUsage(StreamJob):
    """Tracks each member's distinct (item, period) pairs, with first arrival time and row count."""

    schema = (
        "segment_id string, user_id bigint, item_id bigint, period string, "
        "first_logged_at timestamp_ntz, n_rows bigint"
    )
    keys = tuple(USAGE_KEY)

    def start(self, usage_log: DataFrame, inputs: Inputs) -> StreamingQuery:
        aggregated_df = (
            cleaning.typed(usage_log)
            .groupBy(*USAGE_KEY)
            .agg(
                F.min("logged_at").alias("first_logged_at"),
                F.count("*").alias("n_rows"),
            )
        )
        return self._publish_per_member(aggregated_df, inputs)


class SegmentActivity(StreamJob):
    """Counts rows, users, passes and late arrivals per segment and arrival date.

    Distinct user counts are not additive across batches, so the table stores one row per member
    and day, and ``read`` rolls them up. A row is late if it arrives after its ``period`` date.
    """

    schema = (
        "segment_id string, log_day date, user_id bigint, "
        "n_rows bigint, n_passed bigint, n_late bigint"
    )
    keys = ("user_id", "log_day")

    def start(self, usage_log: DataFrame, inputs: Inputs) -> StreamingQuery:
        period = F.col("period")
        is_late = (period < F.expr("replace(string(log_day), '-')")) & period.rlike(
            r"\A[0-9]{8}\z"
        )
        aggregated_df = (
            cleaning.clean_usage(usage_log)
            .withColumn("log_day", F.col("logged_at").cast("date"))
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(pass_flag("score") == "Y").alias("n_passed"),
                F.count_if(is_late).alias("n_late"),
            )
        )
        return self._publish_per_member(aggregated_df, inputs)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("segment_id", "log_day")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.count("*").alias("n_users"),
                F.sum("n_passed").alias("n_passed"),
                F.sum("n_late").alias("n_late"),
            )
        )


class LatestItems(StreamJob):
    """Tracks the latest item for each user, with one state row per user."""

    schema = (
        "user_id bigint, item_id bigint, period string, score double, passed string"
    )
    keys = ("user_id",)

    def start(self, usage_log: DataFrame, passed_first: bool = False) -> StreamingQuery:
        latest_df = latest_items(cleaning.clean_usage(usage_log), passed_first)
        return publish_updates(latest_df, self.table.upsert, **self._progress)


class GroupRatings(StreamJob):
    """Tracks each user's distinct topic count and rating per topic group.

    The state for each user and group is the set of topics seen, so it is bounded by the catalog.
    """

    schema = "user_id bigint, topic_group string, n_topics bigint, rating int"
    keys = ("user_id", "topic_group")

    def start(self, usage_log: DataFrame, inputs: Inputs) -> StreamingQuery:
        catalog_df = inputs.catalog.filter("topic_group IS NOT NULL")
        topics_df = materialize_lookup(
            get_catalog_links(inputs.item_topics, catalog_df, "topic_group")
        )
        ratings_df = (
            cleaning.typed(usage_log)
            .join(topics_df, "item_id")
            .groupBy(*self.keys)
            .agg(F.size(F.collect_set("topic_id")).alias("n_topics"))
            .withColumn("rating", breadth_rating("n_topics"))
        )
        return publish_updates(ratings_df, self.table.upsert, **self._progress)


class LiveLists(StreamJob):
    """Recomputes recommendation lists from stored vectors for the users in each micro-batch.

    Both logs update one state row per user, holding their latest item and the offered topics they
    have taken. Lists need nothing else from the logs, so a batch never rereads their history.
    """

    schema = PACKED_SCHEMA
    keys = ("user_id",)

    def start(
        self, usage_log: DataFrame, taken_log: DataFrame, serving: Serving
    ) -> StreamingQuery:
        recency = recency_key(serving.rules.passed_first).alias("used")
        events_df = union_all(
            cleaning.clean_usage(usage_log).select("user_id", recency),
            cleaning.typed(taken_log).join(serving.offers, "topic_id", "left_semi"),
        )
        user_state_df = events_df.groupBy("user_id").agg(
            F.max("used").alias("latest"), F.collect_set("topic_id").alias("topics")
        )
        build_lists = serving.list_maker

        def upsert_lists(batch_df: DataFrame) -> None:
            users = UserSet(batch_df.select("user_id"))
            latest_df = batch_df.filter("latest IS NOT NULL").select(
                "user_id", *unpack_recency_key("latest")
            )
            taken_df = batch_df.selectExpr("user_id", "explode(topics) AS topic_id")
            self.table.upsert(build_lists(users, latest_df, taken_df), clear=batch_df)

        return publish_updates(user_state_df, upsert_lists, **self._progress)

    def read(self) -> DataFrame:
        return explode_lists(self.table.read())
