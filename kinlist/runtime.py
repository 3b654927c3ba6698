"""Spark session utilities: shared scratch storage, checkpointing and size-checked broadcasts."""

import os
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 16 * 2**20

# Spark configuration for these jobs. Neither setting can be changed after the session starts.
SESSION_SETTINGS = {
    # Clean up unreferenced checkpoints, which would otherwise accumulate with each micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs generate more classes than the default cache size of 100 and reuse them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which all executors must be able to access.

    The setting is optional only in local mode, which falls back to the KINLIST_SCRATCH_DIR
    environment variable and then to a subdirectory of the warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        shared_dir = (
            os.environ.get("KINLIST_SCRATCH_DIR") or f"{warehouse_dir}/kinlist-scratch"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with exact size statistics for the optimizer."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = [[row[index] for row in rows] for index in range(len(schema))]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def table_size_aggregates(rows: DataFrame) -> list[Column]:
    """Build row count and byte size aggregates for string, numeric and numeric array columns."""
    size_exprs = [f"8L * {len(rows.columns)}"]
    for name, dtype in rows.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8L * coalesce(array_size({name}), 0)")
    return [F.expr("count(*)"), F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")]


def checkpoint_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Checkpoint ``rows`` and return it with aggregate metrics collected in the same job."""
    observation_name = f"totals-{uuid.uuid4().hex}"
    observed_df = rows.observe(observation_name, *metrics)
    checkpointed_df = checkpoint(observed_df)
    values = observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    return checkpointed_df, [values.get(index) for index in range(len(metrics))]


def is_within_broadcast_limit(n_rows: int, n_bytes: int) -> bool:
    """Return whether the row count and byte size are both within the broadcast limits."""
    return n_rows <= BROADCAST_ROWS and n_bytes <= BROADCAST_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    This scans the data, so ``df`` should be cheap to reread, such as a checkpoint.
    """
    [size] = df.agg(*table_size_aggregates(df)).collect()
    return is_within_broadcast_limit(*size)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a lookup table for joins to large tables, with a broadcast hint if it is small.

    Broadcasting avoids shuffling the other side on a potentially skewed join key. Larger lookups
    use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    lookup_df, size = checkpoint_with_metrics(rows, *table_size_aggregates(rows))
    # Coalesce a small table to one partition so later aggregations need no shuffle.
    return (
        F.broadcast(lookup_df.coalesce(1))
        if is_within_broadcast_limit(*size)
        else lookup_df
    )


def task_count(spark: SparkSession) -> int:
    """Return the task count for a heavy stage: the shuffle partitions, at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a stage that is compute-heavy relative to its input size.

    AQE sizes partitions by input bytes and would give such a stage too few tasks.
    An explicit partition count prevents it from coalescing them.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first
