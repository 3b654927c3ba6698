"""Schemas and Parquet readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

# Columns of the six nightly extracts. All values are unvalidated strings.
EXTRACT_COLUMNS = {
    "usage_log": ("user_id", "item_id", "period", "score_rate"),
    "taken_log": ("user_id", "topic_id"),
    "segment_map": ("user_id", "segment_id"),
    "user_profile": ("user_id", "grade", "memo"),
    "topic_catalog": ("topic_id", "topic_group", "topic_attr", "grade_code"),
    "item_topic": ("item_id", "topic_id"),
}

# These tables also have an arrival timestamp, logged_at, which the CSV extracts omit.
LOG_TABLES = ("usage_log", "taken_log")

SCHEMAS = {
    **{
        table: ", ".join(f"{column} string" for column in columns)
        + (", logged_at timestamp_ntz" if table in LOG_TABLES else "")
        for table, columns in EXTRACT_COLUMNS.items()
    },
    "usage_lines": "file_name string, line_no bigint, line_text string",
    "item_vectors": "segment_id string, item_id string, features array<float>",
    "user_vectors": "segment_id string, user_id string, features array<float>",
    "embeddings": "vec_id bigint, embedding array<float>",
}
SCHEMAS["earlier_topic_catalog"] = SCHEMAS["topic_catalog"]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``table`` as they arrive in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)
