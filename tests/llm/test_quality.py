"""Tests for the quality rules against a pure-Python reference, and for rule ordering."""

import random
from collections import Counter

from pyspark.sql import functions as F

from kinlist.llm import quality
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import corpus


def compute_expected_metrics(text):
    words, text = corpus.words(text), text or ""
    lines = [line for line in text.split("\n") if corpus.words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_positions),
        "base_failed": len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words),
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        corpus.random_text(rng, 60_000, 12),
        corpus.random_text(rng, 10),
    ]
    rows = [*enumerate(texts), (None, texts[0]), (3, texts[3])]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    evaluated_rows = quality.evaluate_quality(
        docs_df.withColumn("n_words", F.lit("old"))
    ).collect()
    assert len(evaluated_rows) == len(rows)
    corpus.assert_conflicting_columns_preserved(evaluated_rows)
    for row in evaluated_rows:
        expected = compute_expected_metrics(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.kept == (not row.base_failed and row.rejected_by is None)
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(filtered_df, "doc_id")) == Counter(
        (r.doc_id,) for r in evaluated_rows if r.kept
    )


def test_rules_reject_violations_and_accept_prose(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = {
        None: prose + " costs 5$ & more, said NASA",
        "symbol_heavy": prose.replace(" ", " | "),
        "shouting": prose.upper(),
        "odd_word_length": prose.replace("word", "w" * 30),
        "repeated_lines": prose + "\nyes" * 4,
    }
    docs_df = corpus.documents(spark, enumerate(texts.values()))
    assert collect_sorted_rows(
        quality.evaluate_quality(docs_df), "doc_id", "rejected_by"
    ) == list(enumerate(texts))


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rng = random.Random(2)
    docs_df = corpus.documents(
        spark, [(n, corpus.random_text(rng, 20_000, 4)) for n in range(16)]
    )
    rules = {
        "idle": lambda text: F.octet_length(text) < 0,
        "dear": quality.repetitive,
        "cheap": lambda text: F.octet_length(text) > 0,
    }
    estimates = quality.estimate_rules(docs_df, rules)
    assert [(rule.name, rule.selectivity) for rule in estimates] == [
        ("cheap", 1.0),
        ("dear", 1.0),
        ("idle", 0.0),
    ]


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        quality.evaluate_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_empty_table(spark):
    empty_df = corpus.documents(spark, [])
    assert quality.evaluate_quality(empty_df).collect() == []
    assert quality.filter_by_quality(empty_df).collect() == []
