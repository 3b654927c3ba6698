"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinlist.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str, **views: DataFrame) -> pa.Table:
    """Run ``statement`` in DuckDB over the tables in ``data_dir`` and the named ``views``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS.keys() - views.keys():
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        for name, df in views.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    actual_df: DataFrame,
    statement: str,
    data_dir: str,
    tolerance: float = 1e-9,
    **views: DataFrame,
) -> None:
    """Assert that columns, types and rows match the DuckDB result, including duplicates."""
    assert_same_tables(
        actual_df.toArrow(), run_sql(statement, data_dir, **views), tolerance
    )


def assert_same_rows(
    actual_df: DataFrame, expected_df: DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert_same_tables(actual_df.toArrow(), expected_df.toArrow(), tolerance)


def assert_same_tables(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two Arrow tables match, ignoring row order, with floats within ``tolerance``."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in [*exact_cols, *float_cols]]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), f"column {name} differs"
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=tolerance, atol=tolerance
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final plan of each action in the block."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions)
        )

    plans = []
    last_id = max((e.executionId() for e in list_executions()), default=-1)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        yield plans
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    plans += [
        e.physicalPlanDescription()
        for e in list_executions()
        if e.executionId() > last_id
    ]
