"""Tests for the predefined queries on sample tables against brute force and reference tokenizers."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from kinlist.llm import queries
from kinlist.llm.near_dedup import SimilarityConfig
from kinlist.llm.scratch import store, store_step
from kinlist.llm.splitter import SPLIT_PATTERN
from kinlist.llm.transducer import Vocabulary
from kinlist.runtime import get_shared_folder
from tests.comparing import collect_sorted_rows
from tests.llm import test_near_dedup, test_quality, test_substring_dedup
from tests.llm.test_tokenizers import make_encoding
from tests.test_cluster_conditions import simulate_executor_loss


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> list[tuple[int, str]]:
    return collect_sorted_rows(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_verdicts_match_labels(spark, sample_dir, texts):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    expected = [
        (doc_id, *test_quality.compute_expected_metrics(text).values())
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(verdicts_df.drop("kept")) == expected
    labelled_df = verdicts_df.join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    outcomes = collect_sorted_rows(
        labelled_df.filter("NOT base_failed"), "kept", "quality"
    )
    assert (
        np.mean([prediction == bool(label) for prediction, label in outcomes]) >= 0.97
    )


def test_near_duplicates_tolerates_executor_loss(spark, sample_dir, texts):
    groups_df = queries.near_duplicates(spark, sample_dir)
    simulate_executor_loss(spark)
    assert Counter(collect_sorted_rows(groups_df)) == test_near_dedup.brute_force(
        texts, SimilarityConfig(3, 85)
    )


def test_repeated_passages_tolerates_executor_loss(spark, sample_dir, texts):
    result_df = queries.repeated_passages(spark, sample_dir)
    simulate_executor_loss(spark)
    expected = test_substring_dedup.brute_force(texts, 20)
    assert collect_sorted_rows(result_df) == sorted(
        (*row[:3], digest(" ".join(row[3:]))) for row in expected
    )


def test_token_counts(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            queries.token_counts(spark, sample_dir), "doc_id", "n_tokens"
        )
        == expected
    )


def test_bpe_digests(spark, sample_dir, texts):
    vocabulary = Vocabulary.from_ranks(
        queries.get_tokenizer_path(queries.ENCODING_RANKS)
    )
    encoding = make_encoding(vocabulary.ids, SPLIT_PATTERN)
    actual = collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir))
    for (doc_id, text), row in zip(texts, actual, strict=True):
        ids = encoding.encode_ordinary(text or "")
        assert row == (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(text or ""),
        )


def test_packed_chunk_checksums(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    expected = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = range(0, len(ids), 2_048)
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2_048])) for start in starts
        ]
    packed_df = queries.packed_sequences(spark, sample_dir)
    assert collect_sorted_rows(packed_df, "doc_id", "start", "ids_crc32") == expected


def test_toxicity_f1_score_on_held_out_documents(spark, large_sample_dir):
    labels_df = queries.read_corpus_table(spark, large_sample_dir, "labels")
    held_out_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    confusion = Counter(
        collect_sorted_rows(held_out_df.join(labels_df, "doc_id"), "predicted", "toxic")
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.85
    )


def test_store_step_cleans_up_intermediate_results(spark):
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    result_df = store_step(lambda n: store(store(spark.range(n)).filter("id > 0")), 3)
    assert collect_sorted_rows(result_df) == [(1,), (2,)]
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1
