"""Format normalized turns for training and parse them back, using only built-in SQL functions.

A turn is rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Within roles and
texts, backslashes are doubled and a backslash is inserted after the first character of each control
string. This prevents text from injecting a turn, and unescaping restores the original exactly.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlist.llm.columns import bind

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# This template's delimiters, plus those reserved by other common chat templates.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
TRAINED_ROLE = "assistant"


def format_conversations(
    turns: DataFrame, turns_per_part: int | None = None
) -> DataFrame:
    """Render the output of ``normalize_turns`` as (conv_id, formatted, loss_spans) rows.

    The loss mask is an array of zero-based (start, length) spans in UTF-8 bytes of ``formatted``,
    covering exactly the assistant's texts. ``turns_per_part`` splits a conversation into one row per
    ``part`` of that many turn numbers, so no row or task has to hold all of a very long one.

    Null turn numbers sort last, and ties are broken by role and then text. Duplicate turns are
    preserved. Rows with a null ``conv_id`` are grouped into one conversation.
    """
    turns = turns.select("conv_id", "turn", "position", "role", "text")
    group_keys = ["conv_id"]
    if turns_per_part:
        turns = turns.withColumn("part", F.floor(F.col("turn") / turns_per_part))
        group_keys.append("part")
    sort_keys = [F.col("turn").asc_nulls_last(), "position", "role", "text"]
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header = F.concat(F.lit(ROLE_START), escape(F.col("role")), F.lit(ROLE_END))
    rendered_turns = (
        turns.withColumn("body", escape(F.col("text")))
        .withColumn("written", F.concat(header, "body", F.lit(TURN_END)))
        .withColumn("end", F.sum(F.octet_length("written")).over(running_window))
    )
    length = F.octet_length("body").cast("long")
    span = F.struct(
        (F.col("end") - len(TURN_END) - length).alias("start"), length.alias("length")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "written")))["written"]
    spans = F.sort_array(F.collect_list(F.when(F.col("role") == TRAINED_ROLE, span)))
    return rendered_turns.groupBy(*group_keys).agg(
        F.array_join(sorted_turns, "").alias("formatted"), spans.alias("loss_spans")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse_turn(parts: Column) -> Column:
        role = F.substr(parts[0], F.lit(len(ROLE_START) + 1))
        return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    rendered_turns = F.array_remove(F.split(formatted, re.escape(TURN_END)), "")
    return F.transform(
        rendered_turns,
        lambda turn: bind(F.split(turn, re.escape(ROLE_END), 2), parse_turn),
    )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""

    def extract_spans(data: Column) -> Column:
        parts = F.transform(
            loss_spans,
            lambda span: F.substring(data, span["start"] + 1, span["length"]),
        )
        return F.transform(parts, lambda part: unescape(part.cast("string")))

    return bind(formatted.cast("binary"), extract_spans)


def escape(text: Column) -> Column:
    """Escape backslashes and control strings so the result contains no control string."""
    patterns = (
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in CONTROL_STRINGS
    )
    first_chars = re.escape("".join(sorted({token[0] for token in CONTROL_STRINGS})))
    escaped = F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")
    return F.when(text.rlike(rf"[\\{first_chars}]"), escaped).otherwise(text)


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")
