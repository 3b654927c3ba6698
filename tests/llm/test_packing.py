"""Tests that chunks match the reference tokenizer and that packing is valid and near-optimal."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinlist.llm import pieces
from kinlist.llm.packing import assemble_sequences, pack_pieces
from kinlist.llm.packing_plan import pack_best_fit, build_linear_groups, plan_sequences
from kinlist.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    packed_sequences,
    get_tokenizer_path,
)
from tests.llm import corpus


def collect_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def count_sequences(runs):
    return sum(run.count for run in runs)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_packing_preserves_all_tokens(spark, monkeypatch, name):
    monkeypatch.setattr(pieces, "MEMO_SLOTS", 64)
    monkeypatch.setattr(pieces, "MEMO_IDS", 100)
    rng = random.Random(15)
    path = get_tokenizer_path(name)
    texts = [*corpus.EDGE_CASE_TEXTS, "a " * 62, "a " * 63, "a " * 64, "a " * 127]
    texts += [corpus.random_text(rng, rng.randrange(40)) for _ in range(150)]
    rows = [*enumerate(texts), (None, texts[20]), (21, texts[21])]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    chunks_df = pieces.chunk_documents(docs_df, path, 0, 64)
    packed_df = pack_pieces(corpus.with_conflicting_columns(chunks_df), 64)
    actual = packed_df.collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 64)):
            chunk = ids[start : start + 64]
            expected[doc_id, chunk_index, start, len(chunk), chunk.tobytes()] += 1
    assert Counter(tuple(row[:5]) for row in actual) == expected
    corpus.assert_conflicting_columns_preserved(actual)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(row.ids for row in sequence_rows)
        for sequence_id, sequence_rows in collect_sequences(actual, 64).items()
    }


def test_sample_table_sequence_count_is_near_lower_bound(spark, sample_dir):
    rows = packed_sequences(spark, sample_dir).collect()
    assert (
        len(collect_sequences(rows, 2_048))
        <= math.ceil(sum(row.length for row in rows) / 2_048) + 1
    )


def test_empty_table_and_invalid_lengths(spark):
    empty_df = pieces.chunk_documents(
        corpus.documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER), 0
    )
    assert pack_pieces(empty_df).collect() == []
    for length in (None, 11):
        invalid_df = corpus.documents(
            spark, [(1, 0, length)], "doc_id long, piece int, length long"
        )
        with pytest.raises(ValueError, match="Lengths must be"):
            pack_pieces(invalid_df, 10)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 10**11)), st.integers(1, 20))
def test_plan_assigns_each_chunk_exactly_once(histogram, n_groups):
    assigned_counts = Counter()
    for run in plan_sequences(histogram, 60, n_groups):
        assert (
            run.count > 0
            and 0 < sum(length * copies for length, copies in run.contents) <= 60
        )
        for length, copies in run.contents:
            assigned_counts[length] += run.count * copies
    assert assigned_counts == histogram


def test_groups_have_equal_cardinality():
    groups = build_linear_groups({9: 1, 7: 4, 5: 1}, 3)
    assert list(map(list, groups)) == [[(9, 1), (7, 1)], [(7, 2)], [(7, 1), (5, 1)]]


def test_plan_is_near_optimal_on_best_fit_worst_case():
    histogram = {510: 6_000, 270: 6_000, 260: 6_000, 230: 12_000}
    assert count_sequences(pack_best_fit([], histogram, 1_000)) == 11_000
    assert count_sequences(plan_sequences(histogram, 1_000)) <= 9_000 * 1.01
