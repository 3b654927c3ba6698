"""Usage ingestion: parsing raw lines, deduplicating by merge key and joining to segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlist.functions import csv_fields
from kinlist.functions.columns import pass_flag
from kinlist.operators.cleaning import verdict
from kinlist.operators.numbering import with_dense_id
from kinlist.operators.ratings import PAIR
from kinlist.sources.tables import EXTRACT_COLUMNS

USAGE_KEY = ["user_id", "item_id", "period"]
_USAGE_COLUMNS = EXTRACT_COLUMNS["usage_log"]


def segment_usage(usage: DataFrame, members: DataFrame) -> DataFrame:
    """Join each usage row to its user's segments and add the ``passed`` flag.

    Nothing downstream depends on the join's partitioning, so adaptive query execution can split
    the skewed partitions caused by shared accounts across many tasks.
    """
    passed = pass_flag("score").alias("passed")
    return usage.join(members, "user_id").select(
        *PAIR, "period", "score", passed, "logged_at"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split the lines of usage files into their four fields, skipping headers and empty lines.

    ``status`` is 'ok', 'short' or 'long' depending on the field count. Lines with malformed
    quoting get the status 'bad_quote' and null in every field.
    """
    line = F.col("line_text")
    split_lines = lines.filter("line_no != 1 AND line_text != ''").withColumn(
        "fields", F.when(csv_fields.is_well_quoted(line), csv_fields.split_fields(line))
    )
    status = (
        F.when(F.col("fields").isNull(), "bad_quote")
        .when(F.size("fields") < len(_USAGE_COLUMNS), "short")
        .when(F.size("fields") > len(_USAGE_COLUMNS), "long")
        .otherwise("ok")
    )
    field_cols = (
        csv_fields.unquote_field(F.get("fields", index)).alias(name)
        for index, name in enumerate(_USAGE_COLUMNS)
    )
    return split_lines.select(*lines.columns, *field_cols, status.alias("status"))


def line_validation_status(parsed: DataFrame) -> Column:
    """Return a line's rejection reason, or 'ok'. Parse errors take precedence over invalid ids."""
    return F.when(F.col("status") != "ok", F.col("status")).otherwise(verdict(parsed))


def deduplicate_usage(df: DataFrame, *order_by: str) -> DataFrame:
    """Keep the last row per user, item and period, ordered by ``order_by`` then ``score_rate``."""
    latest = F.max(F.struct(*order_by, "score_rate")).alias("last")
    return df.groupBy(*USAGE_KEY).agg(latest).select(*USAGE_KEY, "last.*")


def dense_ids(usage: DataFrame) -> DataFrame:
    """Index users and items from 0 in ascending id order, for libraries that require 32-bit ids."""
    ids = (
        usage.selectExpr(
            "stack(2, 'user', user_id, 'item', item_id) AS (side, source_id)"
        )
        .groupBy("side", "source_id")
        .agg(F.count("*").alias("n_rows"))
    )
    indexed = with_dense_id(ids, "side", ["source_id"])
    return indexed.select("side", "source_id", "dense_id", "n_rows")
