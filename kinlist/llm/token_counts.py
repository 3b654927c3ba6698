"""Token counting with a tokenizer compiled to two deterministic transducers.

The first pre-tokenizes a text into pieces using a prefix scan over per-chunk state maps
(``splitter``). The second applies the BPE merges, and its transitions output only token counts
(``transducer``). The tokens themselves are never materialised.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.llm.batches import WorkerSingleton, map_texts, segmented_sum
from kinlist.llm.columns import text_or_empty
from kinlist.llm.splitter import Splitter, character_classes
from kinlist.llm.transducer import MergeTransducer, Vocabulary

TOKEN_LIMIT = 512


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag, without a shuffle.

    BOS and EOS tokens are not counted, and a special string inside a text counts as one token.
    Each row is counted independently and without truncation, so duplicate rows get identical
    counts. A null or empty text has zero bytes and zero tokens.
    """
    counter = WorkerSingleton(
        docs.sparkSession, TokenCounter, vocabulary, character_classes()
    )
    count_cols = {
        "n_bytes": F.octet_length(text_or_empty()).cast("long"),
        "n_tokens": map_texts(lambda texts: counter.get().count(texts), "long"),
    }
    return docs.withColumns(count_cols).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


class TokenCounter:
    """Compiled tokenizer for counting tokens, instantiated once per worker."""

    def __init__(self, vocabulary: Vocabulary, char_classes: np.ndarray):
        self._splitter = Splitter(char_classes)
        self._merges = MergeTransducer(vocabulary, counting=True)
        special_tokens = sorted(vocabulary.special_strings, key=len, reverse=True)
        self._special = "|".join(map(re.escape, special_tokens))

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count for each text."""
        if not self._special:
            return pa.array(self._count_ordinary(texts))
        segments = pc.split_pattern_regex(texts, self._special)
        counts = self._count_ordinary(segments.flatten())
        return pa.array(segmented_sum(counts + 1, segments.offsets.to_numpy()) - 1)

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pieces, offsets = self._splitter.split(texts)
        encoded = pieces.dictionary_encode()
        distinct_pieces = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(self._merges.run, distinct_pieces), np.int64)
        return segmented_sum(counts[encoded.indices.to_numpy()], offsets)
