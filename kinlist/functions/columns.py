"""Expressions that parse raw extract strings into typed values. Columns are passed by name."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinlist.settings import PASS_MARK, MIN_TOPICS_BY_RATING

# A valid id is a positive integer with at most this many digits and no padding of any kind.
ID_DIGITS = 18
# A valid score is a plain decimal number, optionally padded with spaces.
SCORE_PATTERN = r"\A *-?[0-9]+(?:[.][0-9]+)? *\z"

# Rank values at nine decimal places so that floating-point error does not break ties.
RANK_SCALE = 1e9


def are_valid_ids(*col_names: str) -> Column:
    """Return true if every given string column holds a valid id, otherwise false or null.

    This runs on every log row and is much cheaper than the regex ``[1-9][0-9]{0,17}``. The string
    must start with a digit from 1 to 9 and parse to a number with as many digits as its length.
    """
    min_values_by_length = ", ".join(
        f"{10**exponent}L" for exponent in range(ID_DIGITS)
    )
    checks = (
        f"{col_name} >= '1' AND {col_name} < ':' AND "
        f"get(array({min_values_by_length}), octet_length({col_name}) - 1) <= try_cast({col_name} AS bigint)"
        for col_name in col_names
    )
    return F.expr(" AND ".join(checks) or "true")


def parse_id(col_name: str) -> Column:
    """Cast an id to bigint. Invalid input never raises, even if Spark reorders the id filter."""
    return F.expr(f"try_cast({col_name} AS bigint)")


def text_or_null(col_name: str) -> Column:
    """Replace empty strings with null."""
    return F.expr(f"nullif({col_name}, '')")


def parse_score(col_name: str) -> Column:
    """Parse a score as a double, returning null if it is malformed."""
    return F.expr(
        f"if({col_name} RLIKE r'{SCORE_PATTERN}', try_cast({col_name} AS double), NULL)"
    )


def pass_flag(col_name: str) -> Column:
    """Return 'Y' if a parsed score is at least the pass mark, or 'N' if it is lower or null."""
    return F.expr(f"if({col_name} >= {PASS_MARK}D, 'Y', 'N')")


def grade_label(col_name: str) -> Column:
    """Map exactly '1' to 1, exactly '2' to 2, and all other grades, including unknown ones, to 3."""
    return F.expr(f"CASE {col_name} WHEN '1' THEN 1 WHEN '2' THEN 2 ELSE 3 END")


def breadth_rating(col_name: str) -> Column:
    """Map the number of topics studied in a group to a rating. A null count maps to 1."""
    when_clauses = (
        f"WHEN {col_name} >= {min_topics} THEN {rating}"
        for rating, min_topics in sorted(MIN_TOPICS_BY_RATING.items(), reverse=True)
    )
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE 1 END")


def descending_score_key(col_name: str) -> Column:
    """Return an ascending sort key that puts high values first, compared at nine decimal places."""
    return F.expr(f"-rint({col_name} * {RANK_SCALE}D)")


def logged_before(day: date) -> Column:
    """Check whether a row was logged before 00:00 on ``day``, regardless of session time zone."""
    return F.expr(f"logged_at < TIMESTAMP_NTZ '{day.isoformat()}'")
