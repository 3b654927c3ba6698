"""Persistent log of a run date's attempts, rejected row counts, completed work and finish marker.

Each event type is stored as a small CSV table in its own ``event=<type>`` partition. Downstream
consumers of the lists wait for ``event=finished``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlist.operators.segments import WORK_ITEM_KEY
from kinlist.runtime import create_literal_df, union_all
from kinlist.sources import files
from kinlist.sources.extracts import CSV_DIALECT
from kinlist.sources.layout import RunFolders

_BASE_EVENT_SCHEMA = "run_date string, attempt int, logged_at timestamp"
EVENT_SCHEMAS = {
    "started": _BASE_EVENT_SCHEMA,
    "rejected": f"{_BASE_EVENT_SCHEMA}, table_name string, n_rows bigint, n_rejected bigint",
    "completed": f"{_BASE_EVENT_SCHEMA}, segment_id string, grade int",
    "finished": _BASE_EVENT_SCHEMA,
}


class RunLog:
    """Reads and writes the event log for one run date. All state is stored in the log files."""

    def __init__(self, spark: SparkSession, folders: RunFolders):
        self.spark = spark
        self.folders = folders

    def start_over(self) -> int:
        """Reset the log to the start marker for attempt 1, removing any finish marker."""
        self._write("started", 1, mode="overwrite")
        return 1

    def start_next_attempt(self) -> int:
        """Append a start marker, preserving earlier entries, and return the new attempt number."""
        attempt = (self.entries("started").agg(F.max("attempt")).first()[0] or 0) + 1
        self._write("started", attempt)
        return attempt

    def record_rejected(self, attempt: int, counts: DataFrame) -> None:
        """Log (table_name, n_rows, n_rejected) counts."""
        self._write(
            "rejected", attempt, counts.select("table_name", "n_rows", "n_rejected")
        )

    def record_completed(self, attempt: int, work_items: DataFrame) -> None:
        """Mark ``work_items`` as completed. Call only after their output has been written."""
        self._write("completed", attempt, work_items.select(*WORK_ITEM_KEY))

    def finish(self, attempt: int) -> None:
        """Write the finish marker."""
        self._write("finished", attempt)

    def has(self, event: str) -> bool:
        """Return whether an entry of this event type has been committed."""
        return files.exists(self.spark, f"{self._folder(event)}/part-*")

    def entries(self, event: str) -> DataFrame:
        """Return all entries of the given event type."""
        schema = EVENT_SCHEMAS[event]
        if not self.has(event):
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.csv(
            self._folder(event), schema, multiLine=True, **CSV_DIALECT
        )

    def completed(self) -> DataFrame:
        """Return (segment_id, grade, attempt) for the latest completion of each work item."""
        return (
            self.entries("completed")
            .groupBy(*WORK_ITEM_KEY)
            .agg(F.max("attempt").alias("attempt"))
        )

    def history(self) -> DataFrame:
        """Summarize each attempt: start and end times, rows checked and rejected, work items."""
        events = (
            self.entries(event).withColumn("event", F.lit(event))
            for event in EVENT_SCHEMAS
        )
        return (
            union_all(*events)
            .groupBy("run_date", "attempt")
            .agg(
                F.expr("min(logged_at) FILTER (WHERE event = 'started') AS started_at"),
                F.expr("coalesce(sum(n_rows), 0) AS n_checked"),
                F.expr("coalesce(sum(n_rejected), 0) AS n_rejected"),
                F.expr("count_if(event = 'completed') AS n_work_items"),
                F.expr(
                    "max(logged_at) FILTER (WHERE event = 'finished') AS finished_at"
                ),
            )
        )

    def _folder(self, event: str) -> str:
        return f"{self.folders.run_log}/event={event}"

    def _write(
        self,
        event: str,
        attempt: int,
        details: DataFrame | None = None,
        mode: str = "append",
    ) -> None:
        details = (
            self.spark.range(1, numPartitions=1).drop("id")
            if details is None
            else details
        )
        entries_df = details.select(
            F.lit(self.folders.run_date).alias("run_date"),
            F.lit(attempt).alias("attempt"),
            F.current_timestamp().alias("logged_at"),
            "*",
            F.lit(event).alias("event"),
        )
        entries_df.write.option("partitionOverwriteMode", "static").partitionBy(
            "event"
        ).csv(
            self.folders.run_log,
            mode=mode,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **CSV_DIALECT,
        )
