"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function (spark, docs, sf_dir) applied to the full output of the previous stage.
All stages except the last preserve the document schema.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kinlist.llm.near_dedup import drop_near_duplicates
from kinlist.llm.packing import assemble_sequences, pack_pieces
from kinlist.llm.pieces import chunk_documents
from kinlist.llm.quality import filter_by_quality
from kinlist.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_corpus_table,
    get_tokenizer_path,
)
from kinlist.llm.scratch import discard, store_step
from kinlist.llm.substring_dedup import strip_repeated_passages
from kinlist.llm.toxicity import drop_toxic, train_classifier


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    The classifier is trained on the labelled documents in ``sf_dir``, including those dropped by
    an earlier stage. If there are no labels, all rows are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    classifier = train_classifier(read_corpus_table(spark, sf_dir, "documents"), labels)
    return drop_toxic(docs, classifier, labels)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of documents that share an id or 80% of their five-word shingles.

    Rows with no id or no words are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier passages of 20 or more words, dropping rows that lose every word.

    Rows with null, empty or short text, and rows without an id, pass through unchanged.
    """
    return strip_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    Every row is packed regardless of id. Null or empty text yields only the end-of-document token.
    """
    return pack_pieces(
        chunk_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = store_step(stage, spark, docs, sf_dir)
        discard(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences"
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
