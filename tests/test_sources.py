"""Tests for reading and writing extracts, per-run-date stores and keyed tables."""

import gzip
from collections.abc import Iterator
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kinlist.operators.usage import parse_lines
from kinlist.plans import intake
from kinlist.runtime import create_literal_df
from kinlist.sources import stores
from kinlist.sources.extracts import ExtractError, open_extracts, read_extracts
from kinlist.sources.keyed_table import KeyedTable
from kinlist.sources.layout import RunFolders, run_date_after
from kinlist.sources.tables import EXTRACT_COLUMNS, read_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.stored import write_csv_extracts


@pytest.fixture
def folders(tmp_path) -> RunFolders:
    return RunFolders(str(tmp_path), "20250701")


@pytest.fixture
def small_splits(spark) -> Iterator[None]:
    """Split small files into many partitions to simulate reading large files."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def write_raw_extract(folders: RunFolders, table: str, text: str) -> None:
    path = Path(folders.extract(table))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_run_date_is_next_day():
    assert run_date_after(date(2024, 12, 31)) == "20250101"
    assert RunFolders("base/", "20250101").extract("usage_log") == (
        "base/input/20250101/FCS_20250101.csv"
    )


@pytest.mark.parametrize(
    "base, run_date", [("", "20250701"), ("b", "2025071"), ("b", "../x")]
)
def test_invalid_base_path_or_run_date_raises(base, run_date):
    with pytest.raises(ValueError):
        RunFolders(base, run_date)


def test_csv_round_trip_preserves_values(spark, odd_dir, folders):
    write_csv_extracts(spark, odd_dir, folders)
    for table, df in read_extracts(spark, folders).items():
        columns = (
            F.nullif(name, F.lit("")).alias(name) for name in EXTRACT_COLUMNS[table]
        )
        assert_same_rows(df, read_table(spark, odd_dir, table).select(*columns))


@pytest.mark.parametrize("start, newline", [("", "\n"), ("\ufeff", "\r\n")])
def test_columns_are_resolved_by_name(spark, folders, start, newline):
    lines = ["topic_id,note,user_id", "#T1,x,1", '"T,2",,2', '"",y,3', ""]
    write_raw_extract(folders, "taken_log", start + newline.join(lines))
    [df] = read_extracts(spark, folders, "taken_log").values()
    assert collect_sorted_rows(df) == [("1", "#T1"), ("2", "T,2"), ("3", None)]


@pytest.mark.parametrize("n_files", [1, 2])
def test_repeated_headers_are_distributed_across_partitions(
    spark, folders, small_splits, n_files
):
    # Simulate a writer that emits the header before every record.
    extract_dir = Path(folders.extract("taken_log"))
    extract_dir.mkdir(parents=True)
    for file_index in range(n_files):
        (extract_dir / f"{file_index}.csv").write_text(
            "user_id,topic_id\n1,T1\n" * 3_000
        )
    records_df = open_extracts(spark, folders, "taken_log")["taken_log"].records
    assert records_df.columns == ["user_id", "topic_id", "is_damaged", "line_text"]
    assert collect_sorted_rows(records_df.groupBy("line_text").count()) == [
        ("1,T1", 3_000 * n_files),
        ("user_id,topic_id", 2_999 * n_files),
    ]
    header_counts_df = (
        records_df.where("user_id = 'user_id'").groupBy(F.spark_partition_id()).count()
    )
    assert (
        max(n_repeats for _, n_repeats in collect_sorted_rows(header_counts_df)) < 2_000
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_every_line_of_malformed_files_is_parsed_or_rejected(
    spark, request, tables, folders
):
    lines_df = read_table(spark, request.getfixturevalue(tables), "usage_lines")
    extract_dir = Path(folders.extract("usage_log"))
    extract_dir.mkdir(parents=True)
    for file_name, rows in lines_df.orderBy("line_no").toPandas().groupby("file_name"):
        (extract_dir / Path(file_name).name).write_text("\n".join(rows.line_text))
    parsed_df = parse_lines(lines_df)
    records_df = open_extracts(spark, folders, "usage_log")["usage_log"].records.drop(
        "is_damaged"
    )
    assert_same_rows(records_df, parsed_df.select(*records_df.columns))
    ingested_df = intake.ingest_extract(spark, folders, "usage_log")
    assert ingested_df.count() == parsed_df.count()
    malformed = collect_sorted_rows(
        ingested_df.where("verdict = 'bad_quote'"), "line_text"
    )
    assert malformed and malformed == collect_sorted_rows(
        parsed_df.where("status = 'bad_quote'"), "line_text"
    )


def test_large_malformed_file_is_read_in_parallel(spark, folders):
    # Inject a synthetic record with an unclosed quote.
    lines = ["user_id,topic_id", '1,"T1', *(f"{user},T2" for user in range(2, 20_000))]
    write_raw_extract(folders, "taken_log", "\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        [df] = read_extracts(spark, folders, "taken_log").values()
        partition_sizes = dict(df.groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(partition_sizes) > 5 and sum(partition_sizes.values()) == len(lines) - 2


# Synthetic records with malformed quoting.
@pytest.mark.parametrize(
    "damage", ['2,1,"open', '2,1,a"b\n3,1,c"', '2,1,"a\n3,1,"b', '2,1,"a"b']
)
def test_malformed_quote_in_multiline_extract_raises(spark, folders, damage):
    write_raw_extract(
        folders, "user_profile", f'user_id,grade,memo\n1,1,"a\n""b"\n{damage}\n4,1,\n'
    )
    with pytest.raises(ExtractError, match="stray or unclosed quote"):
        open_extracts(spark, folders, "user_profile")


def test_extract_files_require_matching_headers(spark, folders):
    extract_dir = Path(folders.extract("taken_log"))
    extract_dir.mkdir(parents=True)
    (extract_dir / "a b.csv.gz").write_bytes(gzip.compress(b"user_id,topic_id\n1,T1\n"))
    (extract_dir / "empty.csv").touch()
    assert collect_sorted_rows(
        read_extracts(spark, folders, "taken_log")["taken_log"]
    ) == [("1", "T1")]
    (extract_dir / "swapped.csv").write_text("topic_id,user_id\nT2,2\n")
    with pytest.raises(ExtractError, match="different headers"):
        read_extracts(spark, folders, "taken_log")


def test_error_identifies_missing_extract_or_column(spark, folders):
    write_raw_extract(folders, "taken_log", "user_id,subject\n1,T1\n")
    with pytest.raises(ExtractError, match="no extract of usage_log at .*FCS_20250701"):
        read_extracts(spark, folders)
    with pytest.raises(ExtractError, match="has no column topic_id"):
        read_extracts(spark, folders, "taken_log")


def test_extract_profile_counts_code_points(spark, folders):
    for table, columns in EXTRACT_COLUMNS.items():
        write_raw_extract(folders, table, ",".join(columns) + "\n")
    write_raw_extract(
        folders, "user_profile", 'user_id,grade,memo\n1,,"한\n😀"\n1,2,"한\n😀"\n'
    )
    profile_df = intake.profile_extracts(spark, folders).drop("table_name", "run_date")
    assert profile_df.count() == 17
    assert collect_sorted_rows(profile_df.where("n_rows > 0")) == [
        ("grade", 2, 1, 1, 1),
        ("memo", 2, 2, 1, 6),
        ("user_id", 2, 2, 1, 2),
    ]


def test_quarantine_keeps_invalid_rows_unchanged(spark, folders):
    rows = [("1", "T1"), (" 1", "T1"), ("2", "")]
    df = create_literal_df(spark, rows, "user_id string, topic_id string")
    intake.validate_tables(spark, {"taken_log": df}, folders)
    assert collect_sorted_rows(
        spark.read.parquet(f"{folders.validated}/taken_log")
    ) == [(1, "T1")]
    assert collect_sorted_rows(spark.read.parquet(folders.quarantine)) == [
        (" 1", "T1", "bad_user", "taken_log"),
        ("2", "", "no_topic", "taken_log"),
    ]


def test_saved_ratings_are_sorted_and_overwritten_on_rerun(spark, odd_inputs, folders):
    stores.save_ratings(
        odd_inputs.ratings().withColumn("segment_id", F.lit("old")), folders
    )
    stores.save_ratings(odd_inputs.ratings(), folders)
    assert not Path(folders.ratings, "segment_id=old").exists()
    part_files = sorted(Path(folders.ratings, "segment_id=1101").glob("part-*"))
    row_numbers = [
        n
        for path in part_files
        for n in pq.ParquetFile(path).read()["row_no"].to_pylist()
    ]
    assert row_numbers == list(range(1, len(row_numbers) + 1))
    segment_df = stores.load_ratings(spark, folders).where("segment_id = '007'")
    assert "PartitionFilters: [isnotnull(segment_id" in get_physical_plan(segment_df)
    assert 0 < segment_df.count() < len(row_numbers)


class TestKeyedTable:
    SCHEMA = "key string, value int"

    @pytest.fixture
    def table(self, spark, tmp_path) -> KeyedTable:
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["key"])
        assert table.read().isEmpty()
        table.overwrite(self.rows(table, ("a", 1), ("a", 2), ("b", 3), (None, 4)))
        return table

    def rows(self, table: KeyedTable, *rows: tuple):
        return create_literal_df(table.spark, rows, self.SCHEMA)

    def test_upsert_replaces_all_rows_for_key_and_is_idempotent(self, table):
        for _ in range(2):
            table.upsert(
                self.rows(table, ("a", 5), (None, 6)), clear=self.rows(table, ("b", 0))
            )
            assert collect_sorted_rows(table.read()) == [(None, 6), ("a", 5)]

    def test_failed_write_leaves_table_unchanged(self, table):
        original_rows = collect_sorted_rows(table.read())
        failing_df = table.spark.range(8).selectExpr(
            "'a' AS key", "int(10 / (id - 5)) AS value"
        )
        with pytest.raises(PySparkException):
            table.upsert(failing_df)
        assert collect_sorted_rows(table.read()) == original_rows
        table.upsert(self.rows(table, ("c", 7)))
        assert collect_sorted_rows(table.read()) == [*original_rows, ("c", 7)]

    def test_only_compaction_rewrites_table(self, table):
        for value in range(3):
            table.upsert(self.rows(table, ("a", value)))
        assert not table.superseded_folders()
        table.compact()
        assert collect_sorted_rows(table.read()) == [(None, 4), ("a", 2), ("b", 3)]
        assert len(table.superseded_folders()) == 4

    def test_compaction_preserves_concurrent_upsert(self, table, monkeypatch):
        table.upsert(self.rows(table, ("a", 5)))
        compactor = KeyedTable(table.spark, table.path, table.schema, table.keys)
        original_commit = compactor._commit

        def upsert_then_commit(*args):
            table.upsert(self.rows(table, ("b", 6)))
            original_commit(*args)

        monkeypatch.setattr(compactor, "_commit", upsert_then_commit)
        compactor.compact()
        assert collect_sorted_rows(table.read()) == [(None, 4), ("a", 5), ("b", 6)]
