"""Synthetic documents for testing the corpus operators. All text is meaningless filler."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from kinlist.runtime import create_literal_df

# Column names that collide with the operators' internal columns or require escaping.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "record",
    "spans",
    "rank",
    "place",
    "row_id",
    "number",
    "a.b `c`",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  two\tthree\n",
    "no break here \x1c \x85 \0 nul",
    "한글 😀😀 é ΣΊΣΥΦΟΣ it's they're we'll 'r 'l",
    "a <|endoftext|><|endoftext|> b <|startoftext|>",
    "x" * 70_000,
    "la " * 5_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_literal_df(spark, list(rows), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    escaped_names = (name.replace("`", "``") for name in CONFLICTING_COLUMNS)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in escaped_names))


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
