"""Helpers for converting test inputs and results to the storage formats that jobs read."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kinlist.sources.extracts import write_extract
from kinlist.sources.layout import RunFolders
from kinlist.sources.tables import EXTRACT_COLUMNS, read_table


def as_stored_vectors(factors: DataFrame) -> dict[str, DataFrame]:
    """Split trained factors into the user and item vector tables read by the serving SQL."""
    return {
        f"{side}_vectors": factors.filter(f"side = '{side}'").selectExpr(
            "segment_id", f"string(vector_id) AS {side}_id", "features"
        )
        for side in ("user", "item")
    }


def write_csv_extracts(spark: SparkSession, data_dir: str, folders: RunFolders) -> None:
    """Write the Parquet tables in ``data_dir`` as the CSV extracts for a run date."""
    for table in EXTRACT_COLUMNS:
        write_extract(read_table(spark, data_dir, table), folders, table)


def read_data_files(directory: str | Path) -> dict[Path, bytes]:
    """Return the contents of all part files under ``directory``, keyed by path.

    Every write generates new file names.
    """
    return {path: path.read_bytes() for path in Path(directory).rglob("part-*")}
