"""Materialize intermediate tables in shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from kinlist.runtime import new_scratch_path

_STORE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since an executor holds several off-heap copies of each.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_stored_by_step: ContextVar[list[DataFrame]] = ContextVar("stored_by_step")


def store(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Write DataFrames with the same schema sequentially to one Parquet table and read it back.

    This truncates their lineage, so each one's shuffle files are released as soon as it is written.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    with _temporary_conf(spark, _STORE_CONF):
        df.write.parquet(path, mode="errorifexists")
        for other_df in other_dfs:
            other_df.write.parquet(path, mode="append")
    stored_df = spark.read.schema(df.schema).parquet(path)
    _folders[stored_df] = path
    _stored_by_step.get([]).append(stored_df)
    return stored_df


def store_step(step: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Store the result of ``step``, then delete the intermediate tables that it stored."""
    token = _stored_by_step.set(intermediates := [])
    try:
        result = step(*args)
    finally:
        _stored_by_step.reset(token)
    result = store(result)
    discard(*(df for df in intermediates if df in _folders))
    return result


def discard(*stored_dfs: DataFrame) -> None:
    """Delete the files of tables written by ``store`` in this run. They must not be read again."""
    for df in stored_dfs:
        spark = df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(df))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _temporary_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
