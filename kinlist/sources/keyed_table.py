"""A merge-on-read Parquet table that supports upserts by key, for merges and streaming sinks.

Each write goes to a new version directory and is committed by creating a marker file. A failed
write therefore leaves the table unchanged, and write cost scales with the size of the change,
not of the table. Reads drop rows whose key appears in a later version.

Only one writer is supported at a time. ``compact`` is a separate job that may run concurrently
with that writer. Files are never deleted; see ``superseded_folders``.
"""

import itertools
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinlist.runtime import create_literal_df, union_all
from kinlist.sources import files

# Version increment per write. The gaps leave version numbers free for compactions.
_VERSION_STEP = 1_000
_SNAPSHOT = "_DONE_SNAPSHOT"
_CHANGE = "_DONE_CHANGE"


class KeyedTable:
    """A versioned table at ``path``. Keys need not be unique, and key matching is null-safe."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return the current rows. The result remains valid during subsequent writes."""
        return self._current(self._live_versions())

    def written(self) -> DataFrame:
        """Return an unmerged scan that supports filter pushdown but may include superseded rows."""
        return (
            self._read_versions(self._live_versions())
            .filter("NOT is_removal")
            .drop("is_removal")
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the contents of the table with ``df``."""
        self._commit(df.withColumn("is_removal", F.lit(False)), _SNAPSHOT)

    def upsert(self, df: DataFrame, clear: DataFrame | None = None) -> None:
        """Insert or replace all rows for the keys in ``df``. This operation is idempotent.

        Args:
            clear: Additional keys whose existing rows are deleted, even without replacement rows.
        """
        changes_df = df.withColumn("is_removal", F.lit(False))
        if clear is not None:
            changes_df = union_all(
                changes_df, clear.select(*self.keys, F.lit(True).alias("is_removal"))
            )
        self._commit(changes_df, _CHANGE if self.exists() else _SNAPSHOT)

    def compact(self) -> None:
        """Merge the committed changes into a new snapshot, range-partitioned by key.

        The snapshot takes the first free version after the last merged change, so concurrent
        writes still take precedence over it.
        """
        versions = self._live_versions()
        if len(versions) > 1:
            used_versions = set(map(_parse_version, self._folders()))
            version = next(
                v for v in itertools.count(versions[-1]) if v not in used_versions
            )
            snapshot_df = self._current(versions).orderBy(*self.keys)
            self._commit(
                snapshot_df.withColumn("is_removal", F.lit(False)), _SNAPSHOT, version
            )

    def superseded_folders(self) -> list[str]:
        """List directories older than the current snapshot, which a retention job may delete."""
        min_live_version = min(self._live_versions(), default=0)
        return [
            folder
            for folder in self._folders()
            if _parse_version(folder) < min_live_version
        ]

    def _current(self, versions: Sequence[int]) -> DataFrame:
        df = self._read_versions(versions).filter("NOT is_removal")
        if change_versions := versions[1:]:
            latest_df = (
                self._read_versions(change_versions)
                .groupBy(*self.keys)
                .agg(F.max("version"))
            )
            latest_df = latest_df.toDF(
                *(f"newest_{name}" for name in [*self.keys, "version"])
            )
            keys_match = [
                F.col(name).eqNullSafe(F.col(f"newest_{name}")) for name in self.keys
            ]
            df = df.join(
                latest_df,
                [*keys_match, F.expr("newest_version > version")],
                "left_anti",
            )
        return df.drop("is_removal", "version")

    def _commit(self, df: DataFrame, marker: str, version: int | None = None) -> None:
        if version is None:
            last_version = max(map(_parse_version, self._folders()), default=0)
            version = last_version - last_version % _VERSION_STEP + _VERSION_STEP
        version_dir = f"{self.path}/version={version}"
        fields = StructType.fromDDL(self.schema)
        columns = [F.col(field.name).cast(field.dataType) for field in fields]
        df.select(*columns, "is_removal").write.parquet(version_dir)
        files.touch(self.spark, f"{version_dir}/{marker}")

    def _folders(self) -> list[str]:
        return files.glob(self.spark, f"{self.path}/version=*")

    def _live_versions(self) -> list[int]:
        """Return the versions of the latest committed snapshot and all later committed changes."""
        markers = files.glob(
            self.spark, f"{self.path}/version=*/{{{_SNAPSHOT},{_CHANGE}}}"
        )
        snapshots = [
            _parse_version(marker) for marker in markers if marker.endswith(_SNAPSHOT)
        ]
        return sorted(
            v for v in map(_parse_version, markers) if v >= max(snapshots, default=0)
        )

    def _read_versions(self, versions: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, is_removal boolean, version bigint"
        if not versions:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*(f"{self.path}/version={version}" for version in versions))
        )


def _parse_version(path: str) -> int:
    return int(re.findall(r"/version=([0-9]+)", path)[-1])
