"""Predefined queries, each applying one corpus operator to a full table in a data directory.

Large outputs are reported as digests so that they can be compared between runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlist.llm.bpe import encode_texts
from kinlist.llm.chat import normalize_turns
from kinlist.llm.chat_template import (
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from kinlist.llm.columns import text_or_empty, split_words
from kinlist.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from kinlist.llm.neighbours import find_nearest_neighbours
from kinlist.llm.packing import pack_pieces
from kinlist.llm.pieces import chunk_documents
from kinlist.llm.quality import evaluate_quality
from kinlist.llm.sharding import shard_documents
from kinlist.llm.substring_dedup import remove_repeats
from kinlist.llm.token_counts import count_tokens
from kinlist.llm.toxicity import (
    DEFAULT_THRESHOLD,
    flag_toxic,
    is_held_out,
    score_toxicity,
    train_classifier,
)
from kinlist.llm.transducer import Vocabulary

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
N_SHARDS = 8
# Vectors whose id is a multiple of this value are the queries of the nearest-neighbour search.
QUERY_SPACING = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules."""
    return evaluate_quality(_read_texts(spark, data_dir)).drop("text", "rejected_by")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity on three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, min_percent=85)
    return find_near_duplicate_groups(_read_texts(spark, data_dir), similarity)


def formatted_chat_digests(records: DataFrame) -> DataFrame:
    """Format conversations and return digests of the re-parsed turns and the loss-span text."""
    formatted = format_conversations(normalize_turns(records))
    parsed = formatted.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_masked_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _sha256(F.col("loss")).alias("loss_sha256"),
        "formatted_chars",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    vocabulary = Vocabulary.from_json(get_tokenizer_path(COUNTING_TOKENIZER))
    return count_tokens(_read_texts(spark, data_dir), vocabulary).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    vocabulary = Vocabulary.from_ranks(get_tokenizer_path(ENCODING_RANKS))
    return encode_texts(
        _read_texts(spark, data_dir), vocabulary, decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours found by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, F.col("vec_id") % QUERY_SPACING == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, train_classifier(docs, labels)).drop("text")
    return flag_toxic(scored, labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for eight shards of nearly equal byte size."""
    passthrough_cols = ["doc_id", F.crc32(text_or_empty()).alias("text_crc32")]
    return shard_documents(
        _read_texts(spark, data_dir), n_shards=N_SHARDS, carry=passthrough_cols
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = chunk_documents(
        _read_texts(spark, data_dir),
        get_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans; return removed word counts and digests of the remaining text."""
    remaining_text = F.array_join(split_words(text_or_empty()), " ")
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_text).alias("kept_sha256")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
