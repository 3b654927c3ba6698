"""Strict parsing of individual CSV lines.

``from_csv`` silently repairs stray quotes and does not expose the field count, so it cannot detect
malformed lines. The patterns use possessive quantifiers to match in linear time on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'


def is_well_quoted(line: Column) -> Column:
    """Check whether the entire line is a comma-separated sequence of valid fields."""
    return ~line.contains('"') | line.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones, returning null if it is empty."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )
