"""Test held-out accuracy and calibration. The "insults" are synthetic nonsense words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from kinlist.llm import toxicity
from kinlist.llm.text_cnn import TextCnn
from tests.comparing import collect_sorted_rows
from tests.llm import corpus

DOCS = "doc_id long, lang string, text string"
LABELS = "doc_id long, toxic int"
INSULTS = ["grobnik", "snarfle", "Blörp!!", "zuzzle,"]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(11), []
    for doc_id in range(1_500):
        parts = [corpus.random_text(rng, rng.randrange(5, 80)) for _ in range(2)]
        insult = rng.choice(INSULTS) if doc_id % 7 == 0 else ""
        rows.append((doc_id, rng.choice(["en", "de", None]), f" {insult} ".join(parts)))
    return corpus.documents(spark, rows, DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    """Return labels with the held-out ones flipped, to expose any leakage into training."""
    rows = [(n, int((n % 7 == 0) != is_held_out(n))) for n in range(1_500)]
    return corpus.documents(spark, [*rows, rows[1], (None, 1), (2, None)], LABELS)


@pytest.fixture(scope="module")
def classifier(docs, labels):
    return toxicity.train_classifier(docs, labels)


def test_classifies_held_out_documents_accurately(docs, labels, classifier):
    flagged_df = toxicity.flag_toxic(toxicity.score_toxicity(docs, classifier), labels)
    held_out = flagged_df.filter(toxicity.is_held_out()).collect()
    assert {row.doc_id for row in held_out} == set(filter(is_held_out, range(1_500)))
    assert np.mean([row.flagged == (row.doc_id % 7 == 0) for row in held_out]) >= 0.99


def test_training_is_independent_of_held_out_labels_and_row_order(
    docs, labels, classifier
):
    retrained = toxicity.train_classifier(
        docs.repartition(3), labels.filter(~toxicity.is_held_out())
    )
    np.testing.assert_array_equal(retrained.table, classifier.table)


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_insult(
    spark, labels, classifier
):
    long_text = corpus.random_text(random.Random(12), 30_000)
    rows = [(None, "en", text) for text in corpus.EDGE_CASE_TEXTS * 2] + [
        (-1, "xx", f"{long_text} SNARFLE")
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows, DOCS))
    docs = docs.selectExpr("*", "7 AS score", "7 AS flagged")
    filtered_df = toxicity.drop_toxic(docs, classifier, labels)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("doc_id IS NULL")
    )


def test_score_is_independent_of_other_texts_in_batch(classifier):
    texts = ["grobnik", "", "w1 w2", "w3 snarfle", "w4"]
    individual_scores = [classifier.score(pa.array([text]))[0] for text in texts]
    np.testing.assert_allclose(
        classifier.score(pa.array(texts)), individual_scores, rtol=1e-4
    )
    assert all(0 <= score <= 1 for score in individual_scores)


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    rng = random.Random(13)
    labels = np.arange(1_200) % 2 == 0
    texts = [
        f"{corpus.random_text(rng, 6, 30)} {'sour grape' if is_toxic else 'grape sour'} w1"
        for is_toxic in labels
    ]
    model = TextCnn().fit(
        pa.chunked_array([texts[:1_000]]), labels[:1_000], 0.5, np.arange(1_000)
    )
    assert (
        np.mean((model.score(pa.array(texts[1_000:])) >= 0.5) == labels[1_000:]) >= 0.95
    )


def test_calibrates_threshold_per_language(spark):
    # (clean score, toxic score) for each language.
    scores = {"shy": (0.105, 0.305), "loud": (0.705, 0.905), "plain": (0.1, 0.9)}
    rows = [(n, lang, scores[lang][n % 2]) for n, lang in enumerate([*scores] * 80)]
    rows += [(9_000 + n, "rare", 0.1 * (n % 2)) for n in range(10)]
    scored_df = corpus.documents(spark, rows, "doc_id long, lang string, score double")
    labels = corpus.documents(spark, [(row[0], row[0] % 2) for row in rows], LABELS)
    thresholds = dict(toxicity.calibrate_thresholds(scored_df, labels).collect())
    assert thresholds == {"shy": 0.3, "loud": 0.71, "plain": 0.5}


def test_handles_empty_tables(spark, docs):
    no_labels = corpus.documents(spark, [], LABELS)
    untrained = toxicity.train_classifier(docs, no_labels)
    assert set(
        collect_sorted_rows(toxicity.score_toxicity(docs, untrained), "score")
    ) == {(0.0,)}
    assert (
        toxicity.drop_toxic(
            corpus.documents(spark, [], DOCS), untrained, no_labels
        ).count()
        == 0
    )
