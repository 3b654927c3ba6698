"""Read and write the six dated CSV extracts: UTF-8, with a header and all values as raw strings.

Multiline parsing is configured explicitly, never inferred:

* By default, each line is one record. Files of any size can be split across tasks, and a stray
  or unclosed quote invalidates only its own line.
* Extracts listed in ``RunFolders.multi_line``, or whose directory contains a ``_MULTI_LINE``
  marker file, may have line breaks inside quoted values. A malformed quote would corrupt the
  records after it, so it fails the read. Each multiline file is read by a single task.
"""

import csv
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kinlist.functions.csv_fields import unquote_field, is_well_quoted, split_fields
from kinlist.runtime import run_concurrently
from kinlist.sources import files
from kinlist.sources.layout import RunFolders
from kinlist.sources.tables import EXTRACT_COLUMNS

# RFC 4180: a quote inside a quoted value is doubled, and a backslash is an ordinary character.
CSV_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"'}
MULTI_LINE_MARKER = "_MULTI_LINE"


class ExtractError(Exception):
    """Raised when an extract is missing, lacks a column, or cannot be read without data loss."""


class Extract:
    """Reader for one CSV extract. Selects the declared columns by name and ignores the rest.

    Attributes:
        lines: All records from a single scan, with the raw ``line_text`` in single-line mode.
            Malformed records have ``is_damaged`` set and null values. A task cannot distinguish
            a file's header from a later duplicate, so all header lines are included, with their
            file path in ``header_of``. ``split_start`` is the offset of the record's input split.
    """

    def __init__(self, spark: SparkSession, folders: RunFolders, table: str):
        path = folders.extract(table)
        self._columns = EXTRACT_COLUMNS[table]
        self._name = f"The {table} extract at {path}"
        text_df = spark.read.text(path)
        header = self._header(files.read_first_lines(spark, text_df.inputFiles()))
        if table in folders.multi_line or files.exists(
            spark, f"{path}/{MULTI_LINE_MARKER}"
        ):
            self._require_sound_quotes(text_df)
            self.lines = self._read_records(spark, path, header)
        else:
            self.lines = self._split_lines(text_df, header)

    @property
    def rows(self) -> DataFrame:
        """The declared columns of all well-formed records, excluding headers."""
        return self.lines.filter("header_of IS NULL AND NOT is_damaged").select(
            *self._columns
        )

    @property
    def records(self) -> DataFrame:
        """All records to validate: ``lines`` without the first header of each file."""
        # Partitioning by file alone would send all of a large file's repeated headers to one task.
        split_window = Window.partitionBy("header_of", "split_start").orderBy(
            "header_of"
        )
        row_number = F.row_number().over(split_window)
        headers_df = self.lines.filter("header_of IS NOT NULL").withColumn(
            "place", row_number
        )
        duplicates_df = headers_df.filter("split_start > 0 OR place > 1").drop("place")
        return (
            self.lines.filter("header_of IS NULL")
            .union(duplicates_df)
            .drop("header_of", "split_start")
        )

    def _header(self, first_lines: set[str]) -> str:
        if len(first_lines) > 1:
            raise ExtractError(f"{self._name} has files with different headers")
        header = next(iter(first_lines), "")
        if missing := [
            column for column in self._columns if column not in _parse_header(header)
        ]:
            raise ExtractError(f"{self._name} has no column {', '.join(missing)}")
        return header

    def _split_lines(self, text_df: DataFrame, header: str) -> DataFrame:
        line = F.col("value")
        fields_df = text_df.filter(line != "").select(
            line.alias("line_text"),
            F.when(line == header, F.col("_metadata.file_path")).alias("header_of"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.when(is_well_quoted(line), split_fields(line)).alias("fields"),
        )
        values = [
            unquote_field(F.get("fields", _parse_header(header).index(name)))
            for name in self._columns
        ]
        # A generator blocks predicate pushdown. Otherwise each filter would split the line again.
        parsed = F.stack(F.lit(1), *values, F.isnull("fields")).alias(
            *self._columns, "is_damaged"
        )
        return fields_df.select(parsed, "line_text", "header_of", "split_start")

    def _read_records(self, spark: SparkSession, path: str, header: str) -> DataFrame:
        schema = StructType(
            [StructField(name, StringType()) for name in _parse_header(header)]
        )
        return spark.read.csv(path, schema, multiLine=True, **CSV_DIALECT).selectExpr(
            *self._columns,
            "false AS is_damaged",
            "string(NULL) AS line_text",
            "string(NULL) AS header_of",
            "0L AS split_start",
        )

    def _require_sound_quotes(self, text_df: DataFrame) -> None:
        """Track quote state across each file's lines and raise on a stray or unclosed quote.

        Each line's text is reduced to three flags before the shuffle.
        """
        line = F.col("value")
        has_odd_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
        quote, empty = F.lit('"'), F.lit("")
        balanced_if_outside = F.concat(
            line, F.when(has_odd_quotes, quote).otherwise(empty)
        )
        balanced_if_inside = F.concat(
            quote, line, F.when(has_odd_quotes, empty).otherwise(quote)
        )
        file_window = Window.partitionBy("file_path").orderBy(
            "file_block_start", "position"
        )
        bad_row = (
            text_df.filter(line.contains('"'))
            .select(
                "_metadata.file_path",
                "_metadata.file_block_start",
                F.monotonically_increasing_id().alias("position"),
                has_odd_quotes.alias("is_odd"),
                is_well_quoted(balanced_if_outside).alias("fits_outside"),
                is_well_quoted(balanced_if_inside).alias("fits_inside"),
            )
            .withColumn("ends_inside", F.count_if("is_odd").over(file_window) % 2 == 1)
            .withColumn("is_last", F.lead("position").over(file_window).isNull())
            .withColumn(
                "fits", F.expr("if(ends_inside != is_odd, fits_inside, fits_outside)")
            )
            .filter("NOT fits OR (is_last AND ends_inside)")
            .first()
        )
        if bad_row:
            raise ExtractError(
                f"{self._name} has a stray or unclosed quote in {bad_row.file_path}"
            )


def open_extracts(
    spark: SparkSession, folders: RunFolders, *tables: str
) -> dict[str, Extract]:
    """Open the given extracts for a run date (all six by default), validating them up front."""
    paths = {table: folders.extract(table) for table in tables or EXTRACT_COLUMNS}
    if missing := [
        table for table, path in paths.items() if not files.exists(spark, path)
    ]:
        missing_locations = ", ".join(f"{table} at {paths[table]}" for table in missing)
        raise ExtractError(
            f"Run date {folders.run_date} has no extract of {missing_locations}"
        )
    readers = (partial(Extract, spark, folders, table) for table in paths)
    return dict(zip(paths, run_concurrently(spark, *readers)))


def read_extracts(
    spark: SparkSession, folders: RunFolders, *tables: str
) -> dict[str, DataFrame]:
    """Return the well-formed rows of each extract from ``open_extracts``."""
    return {
        table: extract.rows
        for table, extract in open_extracts(spark, folders, *tables).items()
    }


def write_extract(df: DataFrame, folders: RunFolders, table: str) -> None:
    """Overwrite a run date's extract, adding the multiline marker if any value has a line break."""
    spark = df.sparkSession
    path = folders.extract(table)
    df = df.select(*EXTRACT_COLUMNS[table])
    row_text = F.concat_ws("", *df.columns)
    observation = Observation()
    line_breaks = F.count_if(row_text.contains("\n") | row_text.contains("\r")).alias(
        "line_breaks"
    )
    df.observe(observation, line_breaks).write.csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        **CSV_DIALECT,
    )
    if observation.get["line_breaks"]:
        files.touch(spark, f"{path}/{MULTI_LINE_MARKER}")


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header]))
