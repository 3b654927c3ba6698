"""Tokenize documents and chunk them into pieces that fit a training sequence."""

from itertools import chain
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinlist.llm.batches import (
    WorkerSingleton,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    segmented_sum,
    to_binaries,
)
from kinlist.llm.columns import bind
from kinlist.llm.words import Words

SEQUENCE_TOKENS = 2_048
# Token ids are stored as contiguous little-endian uint32, the layout that trainers memory-map.
ID_TYPE = np.dtype("<u4")
# Per-worker cache capacity, in words and in token ids. Eviction does not affect results.
MEMO_SLOTS = 2**21
MEMO_IDS = 2**23


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Chunk documents into (doc_id, piece, start, length, ids) rows, without a shuffle.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields
    one piece of length 1. Only documents longer than ``max_tokens`` are split, and every piece but
    the last is full. Rows are chunked independently, even if their ids are null or duplicated.
    Other columns are dropped.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerSingleton(
        docs.sparkSession, DocumentEncoder, tokenizer_json, end_id
    )
    bytes_per_id = ID_TYPE.itemsize

    def split_into_pieces(ids: Column) -> Column:
        def build_piece(index: Column) -> Column:
            start = index * max_tokens
            return F.struct(
                index.alias("piece"),
                start.cast("long").alias("start"),
                F.least(n_ids - start, F.lit(max_tokens)).cast("long").alias("length"),
                F.substring(
                    ids, start * bytes_per_id + 1, max_tokens * bytes_per_id
                ).alias("ids"),
            )

        n_ids = (F.octet_length(ids) / bytes_per_id).cast("int")
        return F.transform(
            F.sequence(F.lit(0), ((n_ids - 1) / max_tokens).cast("int")), build_piece
        )

    ids = map_texts(lambda texts: encoder.get().encode(texts), "binary")
    encoded = docs.select("doc_id", ids.alias("all_ids"))
    return encoded.select(
        "doc_id", F.inline_outer(bind(F.col("all_ids"), split_into_pieces))
    )


class DocumentEncoder:
    """Wraps a ``tokenizers`` tokenizer with a per-word cache of token ids.

    The cache is used only for tokenizers that drop whitespace and encode each word independently.
    Lowercase ASCII words skip normalisation and pre-tokenization if those leave them unchanged.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end_id = end_id
        self._skips_steps = False
        probe = " One  word,\tthen\n\nanother 's 12 3 "
        self._by_word = np.array_equal(
            self._ids([probe])[0], self._ids(probe.split())[0]
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._skips_steps = not any(
            map(_is_lowercase_ascii_word, added_tokens)
        ) and all(
            self._merged(word) == self._encoded(word)
            for word in ("a", "the", ascii_lowercase)
        )
        max_id = max(self._tokenizer.get_vocab().values())
        self._keys = np.zeros(MEMO_SLOTS, np.uint64)
        self._spans = np.zeros((MEMO_SLOTS, 2), np.int32)
        self._memo = np.zeros(MEMO_IDS, np.min_scalar_type(max_id))
        self._n_used = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as its token ids followed by the end-of-document id."""
        ids, counts = (
            self._ids_by_word(texts) if self._by_word else self._ids(texts.to_pylist())
        )
        return to_binaries(
            np.insert(ids, counts.cumsum(), self._end_id), counts_to_offsets(counts + 1)
        )

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        id_lists = list(map(self._encoded, texts))
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), np.fromiter(
            map(len, id_lists), int
        )

    def _encoded(self, text: str) -> list[int]:
        if self._skips_steps and _is_lowercase_ascii_word(text):
            return self._merged(text)
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _merged(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word)]

    def _ids_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._n_used > MEMO_IDS:
            self._keys[:], self._n_used = 0, 0
        words = Words(texts)
        keys = words.hashes()
        slots = (keys % MEMO_SLOTS).astype(np.intp)
        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero(self._keys[slots] != keys)
        _, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_idx]
        new_spans = self._remember(words, unique_misses)
        spans[misses] = new_spans[inverse]
        _, first_per_slot = np.unique(slots[unique_misses], return_index=True)
        self._keys[slots[unique_misses[first_per_slot]]] = keys[
            unique_misses[first_per_slot]
        ]
        self._spans[slots[unique_misses[first_per_slot]]] = new_spans[first_per_slot]
        starts, counts = spans.T
        ids = self._memo[concat_ranges(starts, counts)].astype(ID_TYPE)
        return ids, segmented_sum(counts, words.offsets)

    def _remember(self, words: Words, indices: np.ndarray) -> np.ndarray:
        """Tokenize and cache the words at ``indices``; return their (offset, count) cache spans."""
        data = words.data.tobytes()
        bounds = zip(words.starts[indices].tolist(), words.ends[indices].tolist())
        ids, counts = self._ids([data[start:end].decode() for start, end in bounds])
        offsets = self._n_used + counts_to_offsets(counts)
        self._n_used = offsets[-1]
        if self._n_used > len(self._memo):
            self._memo = np.resize(self._memo, self._n_used)
        self._memo[offsets[0] : offsets[-1]] = ids
        return np.column_stack([offsets[:-1], counts])


def _is_lowercase_ascii_word(word: str) -> bool:
    return word.isascii() and word.isalpha() and word.islower()
