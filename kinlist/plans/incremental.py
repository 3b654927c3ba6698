"""Incremental updates of stored tables, recomputing only the rows affected by new data.

Every merge is one atomic, idempotent commit to a ``KeyedTable``: a failed or repeated merge
leaves the table unchanged. ``rebuild`` performs the initial full load. After that, ``catch_up``
applies the log rows that have arrived since the last run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlist.operators import cleaning, recency, usage
from kinlist.operators.lists import PACKED_SCHEMA, explode_lists
from kinlist.operators.ratings import MEMBER, get_used_items
from kinlist.operators.user_sets import UserSet
from kinlist.plans.inputs import Inputs
from kinlist.plans.serving import Serving
from kinlist.runtime import new_scratch_path, union_all
from kinlist.sources.keyed_table import KeyedTable


def get_affected_users(*new_logs: DataFrame) -> UserSet:
    """Return the distinct users in newly arrived log rows."""
    return UserSet(union_all(*(df.select("user_id") for df in new_logs)).distinct())


def build_list_inputs(
    serving: Serving, logs: Inputs, users: UserSet | None = None
) -> tuple[DataFrame, DataFrame]:
    """Derive seed items and taken topics from ``logs``, optionally restricted to ``users``.

    Other users' rows are filtered out at scan time, so shuffle cost scales with the changed data.
    """
    if users is not None:
        logs = logs.for_users(users)
    latest = recency.latest_items(logs.usage, serving.rules.passed_first)
    taken_topics = logs.taken.select("user_id", "topic_id").distinct()
    if users is None:
        return serving.starts(latest), taken_topics
    return serving.starts(users.confirm(latest), users), users.confirm(taken_topics)


class StoredRatings:
    """Table of implicit ratings. ``refreshed`` flags the rows written by a merge."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "segment_id string, user_id bigint, item_id bigint, rating int, refreshed boolean"
        self.table = KeyedTable(spark, path, schema, ["user_id"])

    def rebuild(self, inputs: Inputs) -> None:
        """Overwrite the table with the ratings of all members."""
        self.table.overwrite(inputs.ratings().withColumn("refreshed", F.lit(False)))

    def catch_up(self, inputs: Inputs, last_run: date) -> None:
        """Refresh the ratings of users with usage logged since ``last_run``."""
        self.merge(inputs, get_affected_users(inputs.since(last_run).usage))

    def merge(self, inputs: Inputs, users: UserSet) -> None:
        """Recompute ratings for ``users`` from full history, as new topics can raise old ratings."""
        history = users.confirm(get_used_items(inputs.for_users(users).usage))
        ratings = inputs.replace(
            usage=history, members=users.narrow(inputs.members)
        ).ratings()
        self.table.upsert(
            ratings.withColumn("refreshed", F.lit(True)), clear=users.rows
        )


class StoredLatestItems:
    """Table of each member's latest item. ``outcome`` is the row's change type since the rebuild."""

    def __init__(self, spark: SparkSession, path: str, passed_first: bool = False):
        schema = (
            "segment_id string, user_id bigint, item_id bigint, period string, score double, "
            "passed string, outcome string"
        )
        self.table = KeyedTable(spark, path, schema, MEMBER)
        self._passed_first = passed_first

    def rebuild(self, inputs: Inputs) -> None:
        """Overwrite the table with the latest item of every member."""
        latest = recency.get_latest_items_per_member(
            inputs.usage, inputs.members, self._passed_first
        )
        self.table.overwrite(latest.withColumn("outcome", F.lit("kept")))

    def catch_up(self, inputs: Inputs, last_run: date) -> None:
        """Merge the usage logged since ``last_run``."""
        self.merge(inputs.since(last_run).usage, inputs.members)

    def merge(self, new_usage: DataFrame, members: DataFrame) -> None:
        """Upsert new usage without reading older logs. Late-arriving rows never replace newer ones."""
        incoming = recency.get_latest_items_per_member(
            new_usage, members, self._passed_first
        )
        self.table.upsert(
            recency.find_latest_item_upserts(
                self.table.read(), incoming, self._passed_first
            )
        )


class StoredLists:
    """Recommendation lists from stored vectors. ``refreshed`` flags the rows written by a merge."""

    def __init__(self, spark: SparkSession, path: str, serving: Serving):
        self.table = KeyedTable(
            spark, path, f"{PACKED_SCHEMA}, refreshed boolean", ["user_id"]
        )
        self._serving = serving

    def read(self) -> DataFrame:
        """Return one row per recommended item. The table itself stores one row per list."""
        exploded = explode_lists(self.table.read())
        return exploded.select(*exploded.drop("refreshed").columns, "refreshed")

    def rebuild(self, inputs: Inputs) -> None:
        """Overwrite the table with lists computed from the logs in ``inputs``."""
        lists = self._serving.lists(*build_list_inputs(self._serving, inputs))
        self.table.overwrite(lists.withColumn("refreshed", F.lit(False)))

    def catch_up(self, inputs: Inputs, last_run: date) -> None:
        """Refresh the lists of users with new rows in either log since ``last_run``."""
        new_logs = inputs.since(last_run)
        self.merge(inputs, get_affected_users(new_logs.usage, new_logs.taken))

    def merge(self, inputs: Inputs, users: UserSet) -> None:
        """Replace all lists of ``users``, which may add, shorten or delete lists."""
        lists = self._serving.lists(*build_list_inputs(self._serving, inputs, users))
        self.table.upsert(lists.withColumn("refreshed", F.lit(True)), clear=users.rows)


class StoredUsage:
    """Usage keyed by user, item and period, with the file and line that last set each score."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            f"{path}/rows",
            "user_id bigint, item_id bigint, period string, score_rate string, "
            "file_name string, line_no bigint",
            usage.USAGE_KEY,
        )
        self.quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            "file_name string, line_no bigint, line_text string, verdict string",
            ["file_name", "line_no"],
        )

    def rebuild(self, usage_log: DataFrame) -> None:
        """Overwrite the table with the latest logged row for each key."""
        latest = usage.deduplicate_usage(cleaning.typed(usage_log), "logged_at")
        self.table.overwrite(
            latest.selectExpr("*", "NULL AS file_name", "NULL AS line_no")
        )

    def merge(self, lines: DataFrame) -> None:
        """Merge usage file lines with one commit per nightly batch, quarantining invalid lines.

        Files are assigned to batches by the run date prefix of their names.
        """
        spark = lines.sparkSession
        parsed = usage.parse_lines(lines)
        validated = parsed.withColumn(
            "verdict", usage.line_validation_status(parsed)
        ).withColumn(
            "night",
            F.expr("try_to_date(regexp_substr(file_name, '^[0-9]{8}'), 'yyyyMMdd')"),
        )
        # Parse once and partition by night, so that each commit reads only its own partition.
        staging_path = new_scratch_path(spark, "usage-lines")
        validated.write.partitionBy("night").parquet(staging_path)
        validated = spark.read.schema(validated.schema).parquet(staging_path)

        self.quarantine.upsert(validated.filter("verdict != 'ok'"))
        valid_df = cleaning.typed(validated.filter("verdict = 'ok'"))
        batches = validated.groupBy("night").agg(F.min("file_name")).orderBy("night")
        for run_date, first_file in batches.collect():
            self._merge_night(
                valid_df.filter(F.col("night").eqNullSafe(run_date)), first_file
            )

    def _merge_night(self, batch_df: DataFrame, first_file: str) -> None:
        """Upsert one nightly batch, skipping keys already set by the same or a later line.

        Only stored rows from ``first_file`` onwards can take precedence, so Parquet statistics
        let the scan skip all earlier batches.
        """
        incoming = usage.deduplicate_usage(batch_df, "file_name", "line_no").alias(
            "new"
        )
        existing = (
            self.table.written().filter(F.col("file_name") >= first_file).alias("old")
        )
        is_stale = F.expr(
            "new.user_id = old.user_id AND new.item_id = old.item_id AND new.period <=> old.period "
            "AND (new.file_name, new.line_no) <= (old.file_name, old.line_no)"
        )
        self.table.upsert(incoming.join(existing, is_stale, "left_anti"))
