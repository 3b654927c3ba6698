"""Tests for near-duplicate grouping against an all-pairs reference, and for HyperMinHash."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kinlist.llm import hyperminhash, near_dedup
from kinlist.llm.near_dedup import SimilarityConfig
from tests.comparing import collect_sorted_rows
from tests.llm import corpus


def shingles(text, width):
    words = corpus.words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(rows, config):
    shingle_sets = [
        (doc_id, shingles(text, config.shingle_words)) for doc_id, text in rows
    ]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingle_sets
        if ngrams and doc_id is not None
    ]
    for (left_id, left_set), (right_id, right_set) in combinations(candidates, 2):
        if 100 * len(left_set & right_set) >= config.min_percent * len(
            left_set | right_set
        ):
            min_id, max_id = sorted((components[left_id], components[right_id]))
            components = {
                key: min_id if value == max_id else value
                for key, value in components.items()
            }
    return Counter(
        (key, len(ngrams), components[key], components[key] == key)
        for key, ngrams in shingle_sets
    )


def make_near_duplicate_rows():
    """Build near-duplicates around the threshold, a long transitive chain and a shared passage."""
    rng = random.Random(3)
    base_text = corpus.random_text(rng, 150)
    passage = corpus.random_text(rng, 80)
    texts = [
        corpus.apply_random_edits(rng, base_text, rng.randrange(1, 6))
        for _ in range(120)
    ]
    texts += [
        f"{passage} {corpus.random_text(rng, rng.randrange(3, 25))}" for _ in range(60)
    ]
    chain = [corpus.random_text(rng, 100)]
    for _ in range(30):
        chain.append(corpus.apply_random_edits(rng, chain[-1], 2))
    texts += [
        *chain,
        *[corpus.random_text(rng, 40)] * 50,
        texts[0].upper(),
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    texts += ["É a", "é a", *(corpus.random_text(rng, 30) for _ in range(20))]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        rows[9],
        (None, base_text),
        (None, base_text),
        (2**62, chain[0]),
        (2**62, passage),
    ]


@pytest.mark.parametrize(
    "similarity, tile_shingles",
    [
        (SimilarityConfig(3, 85), near_dedup.TILE_SHINGLES),
        (SimilarityConfig(5, 80), 9_000),
    ],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, tile_shingles):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", tile_shingles)
    rows = make_near_duplicate_rows()
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    groups_df = near_dedup.find_near_duplicate_groups(docs_df, similarity)
    assert Counter(collect_sorted_rows(groups_df)) == brute_force(rows, similarity)


def test_deduplication_keeps_one_row_per_group(spark):
    # The second text has exactly 80% of the first's shingles; the third is too dissimilar to either.
    words = [f"w{i}" for i in range(24)]
    rows = [
        (doc_id, " ".join(words[:n]))
        for doc_id, n in [(5, 24), (3, 20), (3, 20), (9, 16)]
    ]
    rows += [(None, "twice"), (None, "twice"), (7, None), (8, None)]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (None,),
        (3,),
        (7,),
        (8,),
        (9,),
    ]
    corpus.assert_conflicting_columns_preserved(deduped_df.collect())


def test_empty_table(spark):
    assert near_dedup.drop_near_duplicates(corpus.documents(spark, [])).collect() == []


@pytest.mark.parametrize("n_words", [12, 200, 5_000])
def test_jaccard_estimates_are_unbiased(n_words):
    rng, errors = random.Random(n_words), []
    for _ in range(60):
        text = corpus.random_text(rng, n_words)
        pair = [text, corpus.apply_random_edits(rng, text, 1 + n_words // 30)]
        hashes, sizes = hyperminhash.compute_shingle_sets(pa.array(pair), 3)
        sketches = hyperminhash.sketch(hashes, sizes)
        left_set, right_set = (shingles(text, 3) for text in pair)
        [estimate] = hyperminhash.estimate_jaccard(
            sketches[0], sizes[0], sketches[1:], sizes[1:]
        )
        errors.append(estimate - len(left_set & right_set) / len(left_set | right_set))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.04


def test_expected_collisions_match_observed_for_disjoint_sets():
    rng = random.Random(4)
    texts = pa.array([corpus.random_text(rng, 1_002, 10**6) for _ in range(200)])
    sketches = hyperminhash.sketch(*hyperminhash.compute_shingle_sets(texts, 3))
    is_occupied = sketches < 2**15
    collisions = ((sketches[:, None] == sketches) & is_occupied).sum(axis=2)[
        np.triu_indices(200, 1)
    ]
    assert collisions.mean() == pytest.approx(
        hyperminhash.expected_collisions(1_000, 1_000), rel=0.15
    )
