"""Nightly extract ingestion: reject and count invalid rows, or quarantine them for review."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlist.functions.columns import parse_id, parse_score
from kinlist.operators import audits, cleaning
from kinlist.operators.recency import recency_key, unpack_recency_key
from kinlist.runtime import checkpoint, run_concurrently, union_all
from kinlist.sources.extracts import Extract, open_extracts
from kinlist.sources.layout import RunFolders
from kinlist.sources.stores import overwrite_writer
from kinlist.sources.tables import EXTRACT_COLUMNS

_VALIDATION_COLUMNS = ["is_valid", "header_of", "damaged_line"]


def profile_extracts(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """Count rows, populated values, distinct values and characters per extract column."""
    profile = audits.profile_columns(
        {
            table: extract.records.select(*EXTRACT_COLUMNS[table])
            for table, extract in open_extracts(spark, folders).items()
        }
    )
    table_name, column_name, *count_columns = profile.columns
    run_date = F.lit(folders.run_date).alias("run_date")
    return profile.select(table_name, column_name, run_date, *count_columns)


class UsageIngestion:
    """Single-pass ingestion of the usage extract, which is by far the largest nightly input.

    Args:
        per_item: Keep the latest usage record per user and item instead of per user, so that
            ratings can also be derived from the result.

    Attributes:
        usage: The latest usage records, as (user_id, item_id, period, score, passed).
    """

    def __init__(
        self, extracts: Mapping[str, Extract], passed_first: bool, per_item: bool
    ):
        self._extracts = extracts
        ids = {
            name: F.when(F.col("is_valid"), parse_id(name))
            for name in cleaning.ID_COLUMNS
        }
        self._reduced = checkpoint(
            _with_validation_columns(extracts["usage_log"])
            .withColumns({**ids, "score": parse_score("score_rate")})
            .groupBy(*(ids if per_item else ["user_id"]), *_VALIDATION_COLUMNS)
            .agg(
                F.max(recency_key(passed_first)).alias("latest"),
                F.count("*").alias("n_rows"),
            )
        )
        self.usage = self._reduced.filter("is_valid").select(
            "user_id", *unpack_recency_key("latest")
        )

    def account(self, folders: RunFolders) -> DataFrame:
        """Write out all malformed lines and return (table_name, n_rows, n_rejected).

        A row is rejected if it is malformed or has an invalid id. A table without id columns is
        included only if it has a malformed line.
        """
        table_counts = {
            table: _with_validation_columns(extract).selectExpr(
                *_VALIDATION_COLUMNS, "1L AS n_rows"
            )
            for table, extract in self._extracts.items()
        }
        table_counts["usage_log"] = self._reduced.select(*_VALIDATION_COLUMNS, "n_rows")
        tagged_dfs = (
            df.withColumn("table_name", F.lit(table))
            for table, df in table_counts.items()
        )
        counts_df = checkpoint(
            union_all(*tagged_dfs)
            .groupBy("table_name", *_VALIDATION_COLUMNS)
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        malformed_df = counts_df.filter("damaged_line IS NOT NULL").drop(
            "is_valid", "header_of"
        )
        overwrite_writer(malformed_df, "table_name").parquet(folders.damaged_lines)
        tables_with_ids = [
            name
            for name in table_counts
            if cleaning.id_columns(self._extracts[name].rows)
        ]
        return (
            counts_df.withColumn(
                "n_rows", F.expr("n_rows - int(header_of IS NOT NULL)")
            )
            .groupBy("table_name")
            .agg(
                F.expr("sum(n_rows) AS n_rows"),
                F.expr("sum(if(is_valid, 0, n_rows)) n_rejected"),
            )
            .filter(
                F.col("table_name").isin(tables_with_ids) | (F.col("n_rejected") > 0)
            )
        )


def ingest_extract(spark: SparkSession, folders: RunFolders, table: str) -> DataFrame:
    """Write every record of one extract with its ``verdict`` and return the stored rows.

    The ``outcome=accepted`` partition holds the values, with 64-bit ids. ``outcome=quarantined``
    holds the raw ``line_text``, or the values as JSON for a multiline record.
    """
    records = open_extracts(spark, folders, table)[table].records
    columns = EXTRACT_COLUMNS[table]
    is_valid = F.col("verdict") == "ok"
    parsed_ids = {name: parse_id(name) for name in cleaning.id_columns(records)}
    classified_df = records.withColumn("verdict", _validation_status(records)).select(
        *(
            F.when(is_valid, parsed_ids.get(name, F.col(name))).alias(name)
            for name in columns
        ),
        F.when(~is_valid, F.coalesce("line_text", F.to_json(F.struct(*columns)))).alias(
            "line_text"
        ),
        "verdict",
        F.when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
    )
    overwrite_writer(classified_df, "outcome").parquet(folders.intake(table))
    return spark.read.schema(classified_df.schema).parquet(folders.intake(table))


def ingest_and_profile_usage(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """Ingest the usage extract and count the stored lines, users, items and scores."""
    return (
        ingest_extract(spark, folders, "usage_log")
        .groupBy("verdict", "period")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"),
            F.count("score_rate").alias("n_scores"),
        )
    )


def validate_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folders: RunFolders
) -> DataFrame:
    """Write each table's valid rows with typed ids, and quarantine invalid rows unchanged.

    Returns (table_name, verdict, n_rows), counted from the written output.
    """
    classified_dfs = {
        table: df.withColumns(
            {"table_name": F.lit(table), "verdict": _validation_status(df)}
        )
        for table, df in tables.items()
    }

    def write_valid_rows(table: str) -> DataFrame:
        valid_df = cleaning.typed(
            classified_dfs[table]
            .filter("verdict = 'ok'")
            .select(*EXTRACT_COLUMNS[table])
        )
        path = f"{folders.validated}/{table}"
        valid_df.write.parquet(path, mode="overwrite")
        stored_df = spark.read.schema(valid_df.schema).parquet(path)
        return stored_df.select(
            F.lit(table).alias("table_name"), F.lit("ok").alias("verdict")
        )

    def quarantine_invalid_rows() -> DataFrame:
        invalid_df = union_all(*classified_dfs.values()).filter("verdict != 'ok'")
        overwrite_writer(invalid_df, "table_name").parquet(folders.quarantine)
        return spark.read.schema("table_name string, verdict string").parquet(
            folders.quarantine
        )

    writers = (partial(write_valid_rows, table) for table in tables)
    written_df = union_all(*run_concurrently(spark, quarantine_invalid_rows, *writers))
    return written_df.groupBy("table_name", "verdict").agg(F.count("*").alias("n_rows"))


def _validation_status(df: DataFrame) -> Column:
    """Return 'bad_quote' for malformed extract records, otherwise ``cleaning.verdict``."""
    if "is_damaged" not in df.columns:
        return cleaning.verdict(df)
    return F.when(F.col("is_damaged"), "bad_quote").otherwise(cleaning.verdict(df))


def _with_validation_columns(extract: Extract) -> DataFrame:
    is_well_formed_row = F.expr("header_of IS NULL AND NOT is_damaged")
    return extract.lines.withColumns(
        {
            "is_valid": is_well_formed_row
            & cleaning.has_valid_ids(extract.rows).eqNullSafe(True),
            "damaged_line": F.expr("if(is_damaged, line_text, NULL)"),
        }
    )
