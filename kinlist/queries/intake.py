"""Ingestion queries: parsing, validation, referential integrity checks and ID mappings."""

from pyspark.sql import DataFrame, SparkSession

from kinlist.operators import audits, usage
from kinlist.plans.inputs import Inputs
from kinlist.plans.intake import validate_tables
from kinlist.queries.common import (
    CATALOG_SQL,
    GRADES_SQL,
    ITEM_TOPICS_SQL,
    MEMBERS_SQL,
    MEMBERSHIPS_SQL,
    RUN_DATE,
    TAKEN_SQL,
    USAGE_SQL,
    resolve_run_folders,
    valid_id_sql,
)
from kinlist.sources import stores
from kinlist.sources.tables import EXTRACT_COLUMNS, read_table


def parse_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw usage line into four fields and a ``status`` that flags malformed lines."""
    return usage.parse_lines(read_table(spark, data_dir, "usage_lines")).drop(
        "line_text"
    )


_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
PARSE_USAGE_LINES_SQL = f"""
WITH split AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
               regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
               lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
           ) END AS fields
    FROM usage_lines WHERE line_no <> 1 AND line_text <> ''
)
SELECT file_name, line_no,
       fields[1] AS user_id, fields[2] AS item_id, fields[3] AS period, fields[4] AS score_rate,
       CASE WHEN fields IS NULL THEN 'bad_quote' WHEN len(fields) < 4 THEN 'short'
            WHEN len(fields) > 4 THEN 'long' ELSE 'ok' END AS status
FROM split
"""


def quarantine_bad_rows(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    run_date: str = RUN_DATE,
) -> DataFrame:
    """Write the six tables' valid rows, quarantine the rest and count rows by validation result."""
    tables = {table: read_table(spark, data_dir, table) for table in EXTRACT_COLUMNS}
    return validate_tables(spark, tables, resolve_run_folders(spark, base, run_date))


_BAD_USER = f"WHEN NOT {valid_id_sql('user_id')} THEN 'bad_user'"
_BAD_ITEM = f"WHEN NOT {valid_id_sql('item_id')} THEN 'bad_item'"
_NO_TOPIC = "WHEN coalesce(topic_id, '') = '' THEN 'no_topic'"
_NO_SEGMENT = "WHEN coalesce(segment_id, '') = '' THEN 'no_segment'"
QUARANTINE_BAD_ROWS_SQL = f"""
SELECT table_name, coalesce(fault, 'ok') AS verdict, count(*) AS n_rows FROM (
    SELECT 'usage_log' AS table_name, CASE {_BAD_USER} {_BAD_ITEM} END AS fault FROM usage_log
    UNION ALL SELECT 'taken_log', CASE {_BAD_USER} {_NO_TOPIC} END FROM taken_log
    UNION ALL SELECT 'segment_map', CASE {_BAD_USER} {_NO_SEGMENT} END FROM segment_map
    UNION ALL SELECT 'user_profile', CASE {_BAD_USER} END FROM user_profile
    UNION ALL SELECT 'topic_catalog', CASE {_NO_TOPIC} END FROM topic_catalog
    UNION ALL SELECT 'item_topic', CASE {_BAD_ITEM} {_NO_TOPIC} END FROM item_topic
) GROUP BY ALL
"""


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of six foreign keys, count the unmatched rows an inner join would silently drop."""
    return audits.count_unmatched_values(
        Inputs.from_parquet(spark, data_dir).typed, audits.EXTRACT_FOREIGN_KEYS
    )


_SEGMENT_MAP_USERS_SQL = f"""
SELECT try_cast(user_id AS BIGINT) AS user_id FROM segment_map WHERE {valid_id_sql("user_id")}
"""
BROKEN_REFERENCES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(s.{column}) AS n_rows,
           count(s.{column}) FILTER (t.{column} IS NULL) AS n_unmatched,
           count(DISTINCT s.{column}) FILTER (t.{column} IS NULL) AS n_missing_values
    FROM ({source}) s LEFT JOIN (SELECT DISTINCT {column} FROM ({target})) t
      ON s.{column} = t.{column}
    """
    for name, source, target, column in (
        ("usage_segment", USAGE_SQL, MEMBERSHIPS_SQL, "user_id"),
        ("usage_item", USAGE_SQL, ITEM_TOPICS_SQL, "item_id"),
        ("member_profile", _SEGMENT_MAP_USERS_SQL, GRADES_SQL, "user_id"),
        ("map_topic", ITEM_TOPICS_SQL, CATALOG_SQL, "topic_id"),
        ("taken_topic", TAKEN_SQL, CATALOG_SQL, "topic_id"),
        ("taken_segment", TAKEN_SQL, MEMBERSHIPS_SQL, "user_id"),
    )
)


def dense_id_index(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    run_date: str = RUN_DATE,
) -> DataFrame:
    """Write and return contiguous 32-bit IDs for the users and items in the usage log."""
    folders = resolve_run_folders(spark, base, run_date)
    stores.save_dense_ids(
        usage.dense_ids(Inputs.from_parquet(spark, data_dir).usage), folders
    )
    return stores.load_dense_ids(spark, folders)


DENSE_ID_INDEX_SQL = f"""
WITH uses AS ({USAGE_SQL})
SELECT side, source_id,
       (row_number() OVER (PARTITION BY side ORDER BY source_id) - 1)::INTEGER AS dense_id,
       count(*) AS n_rows
FROM (SELECT 'user' AS side, user_id AS source_id FROM uses
      UNION ALL SELECT 'item', item_id FROM uses)
GROUP BY side, source_id
"""


def segment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each usage row, with its parsed score and pass flag, to all of its user's segments."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return usage.segment_usage(inputs.usage, inputs.members)


SEGMENT_USAGE_SQL = f"""
SELECT segment_id, user_id, item_id, period, score, passed, logged_at
FROM ({USAGE_SQL}) JOIN ({MEMBERS_SQL}) USING (user_id)
"""


def approx_item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and approximate distinct users for each item, per month and overall."""
    return audits.estimate_item_audiences(Inputs.from_parquet(spark, data_dir).usage)


EXACT_ITEM_AUDIENCE_SQL = f"""
SELECT item_id, coalesce(month, 'all') AS log_month, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users
FROM (SELECT *, strftime(logged_at, '%Y%m') AS month FROM ({USAGE_SQL}))
GROUP BY item_id, ROLLUP (month)
"""
