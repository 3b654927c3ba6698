"""Tests for chat turn normalization and template round trips, using synthetic conversations."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from kinlist.llm.chat import normalize_turns
from kinlist.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    format_conversations,
    unescape,
)
from kinlist.llm.queries import formatted_chat_digests
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import corpus

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def random_adversarial_text(rng):
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "<",
        "|",
        ">",
        "\n",
        "|>\n",
        "</s>\n",
        "é😀",
        "$1",
        " ok",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(8)))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_mask_round_trip(spark):
    rng = random.Random(5)
    roles = ["user", "assistant", "assistant", "system", None, "", "|>\n", "<|", "a\\"]
    conversations = {
        conv_id: [
            (rng.choice(roles), random_adversarial_text(rng)) for _ in range(n_turns)
        ]
        for conv_id, n_turns in [
            *((n, 1 + n % 7) for n in range(80)),
            (None, 3),
            (-1, 3_000),
        ]
    }
    conversations[100] = [("assistant", text) for text in corpus.EDGE_CASE_TEXTS]
    rows = [
        (key, n, *message)
        for key, turns in conversations.items()
        for n, message in enumerate(turns)
    ]
    # Cover tied turn numbers, duplicate turns and a null turn number.
    conversations[101] = [
        ("assistant", "a"),
        ("assistant", "a"),
        ("user", "b"),
        ("assistant", ""),
    ]
    rows += [
        (101, turn, *message)
        for turn, message in zip([4, 4, 4, None], conversations[101])
    ]
    rng.shuffle(rows)
    records_df = corpus.with_conflicting_columns(
        corpus.documents(spark, rows, TURNS_SCHEMA)
    )
    result_df = formatted_chat_digests(
        records_df.withColumns({"prompt": F.lit(1), "part": F.lit("x")})
    )
    actual = {row.conv_id: tuple(row[1:5]) for row in result_df.collect()}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        assert actual.pop(conv_id) == (
            len(turns),
            digest(full_text),
            len(loss_text),
            digest(loss_text),
        )
    assert not actual and "Python" not in get_physical_plan(result_df)


def test_escaped_text_round_trips_and_has_no_control_strings(spark):
    rng = random.Random(6)
    docs_df = corpus.documents(
        spark, [(n, random_adversarial_text(rng)) for n in range(500)]
    )
    escaped_col = escape(F.col("text"))
    for text, escaped, unescaped in docs_df.select(
        "text", escaped_col, unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_mixed_layouts_normalize_to_same_turns(spark, tmp_path):
    role_messages = [{"role": "user", "content": "Q"}, {"role": "bot", "content": "A"}]
    sharegpt_messages = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    records = {
        "messages": {"messages": role_messages},
        "from_value": {"conversations": sharegpt_messages},
        "prompt_completion": {"prompt": "Q", "completion": "A", "messages": []},
        "instruction_output": {"instruction": "Q", "input": "", "output": "A"},
        "question_answer": {"question": "Q", "answer": "A", "note": {"by": "nobody"}},
        "request_response": {"request": {"prompt": "Q"}, "response": {"text": "A"}},
    }
    json_rows = [{"conv_id": layout, **record} for layout, record in records.items()]
    json_rows.append(
        {"conv_id": "partial", "system": "S", "instruction": "Q", "input": "more"}
    )
    (tmp_path / "chats.json").write_text("\n".join(map(json.dumps, json_rows)))
    turns_df = normalize_turns(spark.read.json(str(tmp_path)))
    expected_turns = [(0, "user", "Q"), (1, "assistant", "A")]
    expected_partial_turns = [
        (0, "system", "S"),
        (1, "user", "Q\n\nmore"),
        (2, "assistant", ""),
    ]
    assert collect_sorted_rows(
        turns_df, "conv_id", "layout", "position", "role", "text"
    ) == sorted(
        [(layout, layout, *turn) for layout in records for turn in expected_turns]
        + [("partial", "instruction_output", *turn) for turn in expected_partial_turns]
    )


def test_concatenates_message_content_parts(spark):
    schema = "conv_id long, messages array<struct<role string, content array<struct<text string>>>>"
    message = {
        "role": "user",
        "content": [{"text": "a"}, {"text": None}, {"text": "b"}],
    }
    records_df = corpus.documents(spark, [(1, [message, None]), (2, None)], schema)
    turns_df = normalize_turns(records_df)
    assert collect_sorted_rows(turns_df, "conv_id", "role", "text") == [
        (1, "", ""),
        (1, "user", "ab"),
    ]


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "assistant", f"é{turn}") for turn in range(5)]
    parts_df = format_conversations(
        normalize_turns(corpus.documents(spark, rows, TURNS_SCHEMA)), 2
    )
    last_part = parts_df.orderBy("part").collect()[2]
    assert (last_part.formatted, last_part.loss_spans) == (
        "<|assistant|>\né4</s>\n",
        [(14, 3)],
    )


def test_empty_input_and_unsupported_layout(spark):
    assert (
        formatted_chat_digests(corpus.documents(spark, [], TURNS_SCHEMA)).collect()
        == []
    )
    with pytest.raises(ValueError, match="No layout fits"):
        normalize_turns(corpus.documents(spark, [], "conv_id long, body string"))
