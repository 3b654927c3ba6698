"""Validate and cast raw string inputs to the typed tables that the other operators expect.

Rows with an invalid user or item id are dropped and empty strings become null. No other cleaning
is applied: strings keep their case and whitespace and are compared exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlist.functions import columns, vectors

ID_COLUMNS = ("user_id", "item_id")

# Required columns, in validation order, mapped to their reject reasons.
REJECT_REASONS = {
    "user_id": "bad_user",
    "item_id": "bad_item",
    "topic_id": "no_topic",
    "segment_id": "no_segment",
}


def id_columns(df: DataFrame) -> list[str]:
    """Return the names of the string-typed id columns. Numeric ids have already been validated."""
    return [
        name for name, dtype in df.dtypes if name in ID_COLUMNS and dtype == "string"
    ]


def has_valid_ids(df: DataFrame) -> Column:
    """Return a predicate that is true if all of a row's ids are valid, otherwise false or null."""
    return columns.are_valid_ids(*id_columns(df))


def typed(df: DataFrame) -> DataFrame:
    """Drop rows with invalid ids, cast ids to bigint and convert empty strings to null."""
    parsed_cols = {
        name: (
            columns.parse_id(name) if name in ID_COLUMNS else columns.text_or_null(name)
        )
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    return df.filter(has_valid_ids(df)).withColumns(parsed_cols)


def verdict(df: DataFrame) -> Column:
    """Return each row's first reject reason, or 'ok'. Only columns in ``df`` are checked."""

    def is_invalid(name: str) -> Column:
        if name in ID_COLUMNS:
            return ~columns.are_valid_ids(name).eqNullSafe(True)
        return F.isnull(columns.text_or_null(name))

    required_cols = [name for name in REJECT_REASONS if name in df.columns]
    return F.coalesce(
        *(F.when(is_invalid(name), REJECT_REASONS[name]) for name in required_cols),
        F.lit("ok"),
    )


def clean_usage(usage_log: DataFrame) -> DataFrame:
    """Return typed usage rows, with ``score_rate`` parsed into ``score``."""
    return typed(usage_log).withColumn("score", columns.parse_score("score_rate"))


def clean_memberships(segment_map: DataFrame) -> DataFrame:
    """Return distinct (segment_id, user_id) pairs. ``segment_id`` may be null."""
    return typed(segment_map).select("segment_id", "user_id").distinct()


def clean_grades(user_profile: DataFrame) -> DataFrame:
    """Return distinct (user_id, grade) pairs, with the grade mapped to its label 1, 2 or 3."""
    profiles = typed(user_profile.select("user_id", "grade"))
    return profiles.withColumn("grade", columns.grade_label("grade")).distinct()


def cast_vectors(stored_vectors: DataFrame) -> DataFrame:
    """Cast user or item vector ids and drop rows with invalid ids. Features are not validated."""
    parsed_ids = {name: columns.parse_id(name) for name in id_columns(stored_vectors)}
    return stored_vectors.filter(has_valid_ids(stored_vectors)).withColumns(parsed_ids)


def clean_vectors(stored_vectors: DataFrame, width: int) -> DataFrame:
    """Return the stored vectors that have a valid id and exactly ``width`` finite values."""
    valid_width_vectors = cast_vectors(stored_vectors).filter(
        f"size(features) = {width}"
    )
    return valid_width_vectors.filter(vectors.is_finite("features"))
