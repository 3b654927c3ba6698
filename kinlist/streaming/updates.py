"""Run a streaming aggregation and publish the keys updated by each micro-batch.

The jobs set no watermark, because late data must always be counted. State grows with the size of
the result, so it is stored on disk in RocksDB rather than on the heap. Each micro-batch publishes
updated totals, never deltas, so replaying a micro-batch after a restart is idempotent.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinlist.runtime import checkpoint, create_literal_df, union_all

_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing makes frequent micro-batches cheaper, but a restart must replay the log.
CONTINUOUS_SETTINGS = {f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true"}


def publish_updates(
    aggregated_df: DataFrame,
    publish: Callable[[DataFrame], None],
    progress_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``publish`` with each micro-batch's updated rows.

    Args:
        progress_folder: Shared checkpoint location for offsets and state. A restart resumes from it.
        interval: Trigger interval, such as '5 minutes'. If omitted, the query processes all
            available data and stops.
    """
    spark = aggregated_df.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Checkpoint so that state is updated exactly once, however often the rows are read. The
        # union rebinds them from the streaming session, where AQE is disabled, to the caller's.
        publish(
            union_all(
                create_literal_df(spark, [], batch_df.schema), checkpoint(batch_df)
            )
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        aggregated_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _with_default_settings(
        spark, STATE_SETTINGS | (CONTINUOUS_SETTINGS if interval else {})
    ):
        return writer.option("checkpointLocation", progress_folder).start()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. A query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
