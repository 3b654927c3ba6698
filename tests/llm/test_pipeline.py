"""End-to-end tests for the corpus pipeline. All text, including the toxic term, is synthetic."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from kinlist.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, "en" if doc_id else None, None, None) for doc_id, text in texts
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, rows, DOCUMENTS_SCHEMA)
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = corpus.documents(spark, labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_removes_injected_bad_content_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(18)
    clean_docs = {
        doc_id: corpus.random_text(rng, 120, 800) for doc_id in [None, *range(300)]
    }
    clean_docs[300] = corpus.random_text(rng, 20_000, 800)
    toxic_docs = {
        doc_id: f"{corpus.random_text(rng, 120, 800)} grobnik"
        for doc_id in range(400, 460)
    }
    unique_text = corpus.random_text(rng, 100, 800)
    injected_rows = [
        (500, clean_docs[0]),
        (501, corpus.apply_random_edits(rng, clean_docs[1], 1)),
        (502, clean_docs[2].replace(" ", "### ")),
        (503, " ".join([unique_text, *clean_docs[3].split()[:60]])),
        (4, clean_docs[4]),
        *enumerate([None, "", "too short", "la " * 5_000], 600),
    ]
    labels = [
        (doc_id, int(doc_id in toxic_docs))
        for doc_id in [*range(300), *toxic_docs, None]
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_docs.items(), *toxic_docs.items(), *injected_rows],
        labels,
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == {
        doc_id: len(tokenizer.encode(text).ids) + 1
        for doc_id, text in (clean_docs | {503: unique_text}).items()
    }


def test_stages_preserve_schema_of_empty_table(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [df.count() for df in results] == [0] * 5
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
