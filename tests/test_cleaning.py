"""Test the rules that validate raw strings and parse them into typed values."""

import re
from random import Random

from kinlist.functions import columns
from kinlist.operators import cleaning
from kinlist.operators.usage import parse_lines
from kinlist.runtime import create_literal_df
from kinlist.sources.tables import SCHEMAS
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.made_up import BAD_IDS, make_inputs


def test_id_validation_matches_regex(spark):
    rng = Random(1)
    alphabet = "0123456789" * 4 + " +-.eL\t\n\x00:٣"
    texts = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 20))) for _ in range(20_000)
    }
    texts |= {*BAD_IDS, "1", "9" * 18, "1" + "0" * 17, str(2**63 - 1), str(2**63)}
    valid_df = cleaning.typed(
        create_literal_df(spark, [(text,) for text in texts], "user_id string")
    )
    expected_ids = [
        text for text in texts if text and re.fullmatch("[1-9][0-9]{0,17}", text)
    ]
    assert collect_sorted_rows(valid_df) == sorted(
        (int(text),) for text in expected_ids
    )


def test_parse_score_accepts_only_plain_decimals(spark):
    malformed = [None, "", "85%", "72,5", "1e2", "NaN", "80.", "\t80", "80\n"]
    expected = {
        "70": (70.0, "Y"),
        " 85 ": (85.0, "Y"),
        "69.99": (69.99, "N"),
        "-1": (-1.0, "N"),
    }
    expected |= dict.fromkeys(malformed, (None, "N"))
    scores_df = (
        create_literal_df(spark, [(text,) for text in expected], "text string")
        .withColumn("score", columns.parse_score("text"))
        .withColumn("passed", columns.pass_flag("score"))
    )
    assert {
        text: (score, passed) for text, score, passed in scores_df.collect()
    } == expected


def test_unknown_grades_default_to_last_label(spark):
    grades = ["1", "2", "3", "7", "01", " 1", "", None]
    inputs = make_inputs(
        spark, user_profile=[(str(i), grade) for i, grade in enumerate(grades, 1)]
    )
    assert [label for _, label in collect_sorted_rows(inputs.grades)] == [
        1,
        2,
        3,
        3,
        3,
        3,
        3,
        3,
    ]


def test_verdict_reports_first_validation_failure(spark):
    rows = [("1", "T"), (None, None), ("x", "T"), ("1", ""), ("1", " ")]
    df = create_literal_df(spark, rows, "user_id string, topic_id string")
    verdicts = [verdict for (verdict,) in df.select(cleaning.verdict(df)).collect()]
    assert verdicts == ["ok", "bad_user", "bad_user", "no_topic", "ok"]


def test_csv_lines_are_parsed_strictly(spark):
    # Synthetic edge-case and malformed CSV lines.
    expected = {
        '1,2,"","7,5"': ("1", "2", None, "7,5", "ok"),
        '"a""b", 2,x\\,': ('a"b', " 2", "x\\", None, "ok"),
        "1,2": ("1", "2", None, None, "short"),
        "1,2,3,4,": ("1", "2", "3", "4", "long"),
        '1,2,3,4,"open': (None, None, None, None, "bad_quote"),
        '1,"2"x,3,4': (None, None, None, None, "bad_quote"),
    }
    rows = [
        ("f", line_no, line)
        for line_no, line in enumerate(["header", "", *expected], 1)
    ]
    parsed_df = parse_lines(create_literal_df(spark, rows, SCHEMAS["usage_lines"]))
    assert {row.line_text: tuple(row)[3:] for row in parsed_df.collect()} == expected


def test_ratings_scan_uses_column_pruning_and_predicate_pushdown(odd_inputs):
    plan = get_physical_plan(odd_inputs.ratings())
    assert "ReadSchema: struct<user_id:string,item_id:string>" in plan
    assert "GreaterThanOrEqual(user_id,1)" in plan
    assert "Python" not in plan and "Arrow" not in plan
