"""Byte-level BPE encoding with the merge transducer, and streaming decoding.

Neither operation shuffles. Each row is processed independently and in full, regardless of id or
length, so duplicate rows produce identical results. Special tokens are treated as plain text.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.functions.arrays import to_lists
from kinlist.llm.batches import (
    WorkerSingleton,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    segmented_sum,
    to_struct,
)
from kinlist.llm.columns import with_struct_fields
from kinlist.llm.splitter import Splitter, character_classes
from kinlist.llm.transducer import MergeTransducer, Vocabulary

# Number of token ids passed to the decoder per call.
STREAM_IDS = 1_024

# Well-formed UTF-8 per the Unicode standard: lead bytes and their expected continuation bytes.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_FORMS = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: expected for lead_bytes, expected in _UTF8_FORMS for byte in lead_bytes
}
_REPLACEMENT = "�".encode()


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize each text into an ``ids`` column. Null or empty text yields an empty array.

    If ``decode_again`` is set, also decode the ids into a ``decoded`` column in the same pass.
    """
    codec = WorkerSingleton(docs.sparkSession, Codec, vocabulary, character_classes())
    if not decode_again:
        return docs.withColumn(
            "ids", map_texts(lambda texts: codec.get().encode(texts), "array<int>")
        )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode(texts)
        return to_struct(ids=ids, decoded=codec.get().decode(ids))

    return with_struct_fields(
        docs, map_texts(round_trip, "ids array<int>, decoded string")
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    A null or empty array decodes to an empty string. Null ids, unknown ids and invalid UTF-8
    sequences decode to U+FFFD.
    """
    codec = WorkerSingleton(df.sparkSession, Codec, vocabulary, character_classes())

    def decode(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    return df.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))


class StreamDecoder:
    """Incremental token decoder. A character that spans tokens is buffered until it is complete."""

    def __init__(self, tokens: Mapping[int, bytes]):
        self._tokens = tokens
        self._unfinished = b""

    def feed(self, ids: Iterable[int]) -> str:
        """Consume token ids and return the characters they complete."""
        get_token = self._tokens.get
        data = self._unfinished + b"".join(
            [get_token(token_id, _REPLACEMENT) for token_id in ids]
        )
        # Track the continuation bytes still expected. An incomplete UTF-8 sequence is at most
        # three bytes long, so only the last three need to be scanned.
        expected, n_read = (), 0
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected, n_read = expected[1:], n_read + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                n_read = 1
        end = len(data) - n_read if expected else len(data)
        self._unfinished = data[end:]
        return data[:end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD for an incomplete character or else an empty string."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")


class Codec:
    """Per-worker BPE encoder and decoder compiled from a vocabulary."""

    def __init__(self, vocabulary: Vocabulary, char_classes: np.ndarray):
        self._splitter = Splitter(char_classes)
        self._merges = MergeTransducer(vocabulary)
        self._decoder = StreamDecoder(
            {token_id: token for token, token_id in vocabulary.ids.items()}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids, running the transducer once per distinct pre-token in a batch."""
        pretokens, offsets = self._splitter.split(texts)
        dict_encoded = pretokens.dictionary_encode()
        outputs = list(
            map(
                self._merges.run, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        ids = np.fromiter(chain.from_iterable(outputs), np.int32)
        counts = np.fromiter(map(len, outputs), np.int64)
        dict_indices = dict_encoded.indices.to_numpy()
        token_indices = concat_ranges(
            counts_to_offsets(counts)[dict_indices], counts[dict_indices]
        )
        return to_lists(
            ids[token_indices], segmented_sum(counts[dict_indices], offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        values = ids.flatten().fill_null(-1).to_numpy()
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = [
            "".join(self._stream(values[start:stop]))
            for start, stop in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())

    def _stream(self, ids: np.ndarray) -> Iterator[str]:
        for start in range(0, len(ids), STREAM_IDS):
            yield self._decoder.feed(ids[start : start + STREAM_IDS].tolist())
        yield self._decoder.finish()
