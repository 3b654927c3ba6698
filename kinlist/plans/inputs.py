"""Lazily cleaned input tables for a job, independent of the data source."""

import copy
from collections.abc import Callable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from kinlist.functions.columns import logged_before
from kinlist.operators import cleaning
from kinlist.operators.als import Model
from kinlist.operators.ratings import implicit_ratings
from kinlist.operators.user_sets import UserSet
from kinlist.settings import VECTOR_WIDTH
from kinlist.sources.extracts import read_extracts
from kinlist.sources.layout import RunFolders
from kinlist.sources.tables import LOG_TABLES, read_table


class Inputs:
    """Typed views of the tables that ``raw`` loads by name.

    Tables are loaded lazily, so a job only requires the tables it uses.
    """

    def __init__(self, raw: Callable[[str], DataFrame]):
        self.raw = raw

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        """Create inputs from tables stored as ``<data_dir>/<table>.parquet``."""
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def from_extracts(
        cls, spark: SparkSession, folders: RunFolders, *tables: str
    ) -> "Inputs":
        """Create inputs from the named CSV extracts of a run date (all six by default)."""
        return cls(read_extracts(spark, folders, *tables).__getitem__)

    def typed(self, table: str) -> DataFrame:
        """Return a table's rows with valid ids, casting ids to numbers and empty strings to null."""
        return cleaning.typed(self.raw(table))

    @cached_property
    def usage(self) -> DataFrame:
        """(user_id, item_id, period, score), one row per usage event."""
        return cleaning.clean_usage(self.raw("usage_log"))

    @cached_property
    def taken(self) -> DataFrame:
        """(user_id, topic_id) of topics to exclude from recommendations, including duplicates."""
        return self.typed("taken_log")

    @cached_property
    def memberships(self) -> DataFrame:
        """Distinct (segment_id, user_id) pairs, including those with a null segment."""
        return cleaning.clean_memberships(self.raw("segment_map"))

    @cached_property
    def members(self) -> DataFrame:
        """Distinct (segment_id, user_id) pairs with a non-null segment."""
        return self.memberships.filter("segment_id IS NOT NULL")

    @cached_property
    def grades(self) -> DataFrame:
        """Distinct (user_id, grade) pairs."""
        return cleaning.clean_grades(self.raw("user_profile"))

    @cached_property
    def catalog(self) -> DataFrame:
        """(topic_id, topic_group, topic_attr, grade_code), including duplicates."""
        return self.typed("topic_catalog")

    @cached_property
    def item_topics(self) -> DataFrame:
        """(item_id, topic_id), including duplicates."""
        return self.typed("item_topic")

    def item_vectors(self, width: int = VECTOR_WIDTH) -> DataFrame:
        """Return the stored item vectors that consist of exactly ``width`` finite values."""
        return cleaning.clean_vectors(self.raw("item_vectors"), width)

    def user_vectors(self, width: int = VECTOR_WIDTH) -> DataFrame:
        """Return the stored user vectors that consist of exactly ``width`` finite values."""
        return cleaning.clean_vectors(self.raw("user_vectors"), width)

    def stored_model(self, width: int = VECTOR_WIDTH) -> Model:
        """Return the stored user and item vectors as a ``Model``."""
        return Model(self.user_vectors(width), self.item_vectors(width))

    def ratings(self) -> DataFrame:
        """Compute the implicit ratings of all segment members."""
        return implicit_ratings(
            self.usage, self.members, self.item_topics, self.catalog
        )

    def replace(self, **views: DataFrame) -> "Inputs":
        """Return a copy with the given typed views overridden."""
        updated = copy.copy(self)
        for name, df in views.items():
            if not isinstance(getattr(Inputs, name, None), cached_property):
                raise TypeError(f"Inputs have no view named {name!r}")
            setattr(updated, name, df)
        return updated

    def for_members(self, members: DataFrame) -> "Inputs":
        """Return inputs restricted to the given (segment_id, user_id) pairs."""
        users = UserSet(members)
        return self.for_users(users).replace(members=users.rows)

    def for_users(self, users: UserSet) -> "Inputs":
        """Return inputs with a best-effort scan filter for ``users`` applied to both logs."""
        return self._with_logs(lambda log_df: users.narrow(cleaning.typed(log_df)))

    def before(self, cutoff: date) -> "Inputs":
        """Return inputs with only the log rows that arrived before 00:00 on ``cutoff``."""
        return self._with_logs(lambda log_df: log_df.filter(logged_before(cutoff)))

    def since(self, cutoff: date) -> "Inputs":
        """Return inputs with only the log rows that arrived at or after 00:00 on ``cutoff``."""
        return self._with_logs(lambda log_df: log_df.filter(~logged_before(cutoff)))

    def _with_logs(self, filter_log: Callable[[DataFrame], DataFrame]) -> "Inputs":
        def load_table(table: str) -> DataFrame:
            df = self.raw(table)
            return filter_log(df) if table in LOG_TABLES else df

        return Inputs(load_table)
