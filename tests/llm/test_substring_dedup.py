"""Tests for substring deduplication against a brute-force set of all word n-grams."""

import random
import zlib
from collections import Counter
from itertools import batched

import pytest

from kinlist.llm import substring_dedup
from tests.comparing import collect_sorted_rows
from tests.llm import corpus


def brute_force(rows, window):
    seen, deduped_words = set(), {}
    sort_keys = {row: (row[0], zlib.crc32((row[1] or "").encode())) for row in rows}
    for doc_id, text in sorted(
        (row for row in sort_keys if row[0] is not None), key=sort_keys.get
    ):
        words, removed_positions = corpus.words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduped_words[doc_id, text] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    results = (
        (row[0], corpus.words(row[1]), deduped_words.get(row, corpus.words(row[1])))
        for row in rows
    )
    return Counter(
        (key, len(words), len(words) - len(remaining), *remaining)
        for key, words, remaining in results
    )


@pytest.mark.parametrize("window, odd_ids", [(20, False), (7, True)])
def test_removal_matches_brute_force(
    spark, no_broadcasts, monkeypatch, window, odd_ids
):
    # Force every bucket over its window limit so that it has to evict duplicates.
    monkeypatch.setattr(substring_dedup._RepeatSearch, "_buckets_for", lambda *_: 5)
    monkeypatch.setattr(substring_dedup, "BUCKET_WINDOWS", 1_000)
    rng = random.Random(16)
    passages = [
        corpus.random_text(rng, n) for n in (4, 5, 6, 7, 10, 19, 20, 21, 39, 60)
    ]
    lines = (
        f"{rng.choice(passages)}\t{corpus.random_text(rng, n % 3)}" for n in range(800)
    )
    texts = list(map("\n".join, batched(lines, 4)))
    texts += [
        *corpus.EDGE_CASE_TEXTS * 2,
        corpus.random_text(rng, 400_000, 2),
        *[passages[-1]] * 100,
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    if odd_ids:
        unrelated_text = corpus.random_text(rng, 50)
        rows += [(None, texts[0]), rows[1], (rows[2][0], texts[3])]
        rows += [(None, unrelated_text), (0, unrelated_text), (0, unrelated_text)]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    deduped_rows = substring_dedup.remove_repeats(docs_df, window).collect()
    corpus.assert_conflicting_columns_preserved(deduped_rows)
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, *corpus.words(r.text)) for r in deduped_rows
    )
    assert actual == brute_force(rows, window)


def test_cleaning_preserves_schema_and_whitespace_and_drops_emptied_rows(spark):
    texts = ["a b c", " é\n\na  b c\td\n", "a b c ", None, " "]
    rows = [(doc_id, text, -1, "mine") for doc_id, text in enumerate(texts)]
    docs_df = corpus.documents(
        spark, rows, "doc_id long, text string, n_chars long, n_words string"
    )
    cleaned_df = substring_dedup.strip_repeated_passages(docs_df, window=3)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(cleaned_df) == [
        rows[0],
        (1, " é\n\nd\n", 6, "mine"),
        rows[3],
        rows[4],
    ]


def test_window_length_doubles_until_no_candidates_remain(spark):
    rng = random.Random(17)
    passage = corpus.random_text(rng, 45)
    docs_df = corpus.documents(
        spark, [(n, f"{corpus.random_text(rng, 30)} {passage}") for n in range(2)]
    )
    assert substring_dedup.longest_repeat_level(docs_df, first_length=10) == 40


def test_empty_table(spark):
    assert substring_dedup.remove_repeats(corpus.documents(spark, [])).collect() == []
