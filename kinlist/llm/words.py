"""Vectorised whitespace tokenization of text batches into byte ranges and 64-bit word hashes."""

import numpy as np
import pyarrow as pa

from kinlist.llm.batches import (
    counts_to_offsets,
    concat_ranges,
    segmented_sum,
    to_bytes,
)

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise into a single order-dependent hash."""
    combined = first.copy()
    for other in others:
        combined *= _HASH_MULTIPLIER
        combined += other
    return mix64(combined)


class Words:
    """A batch of texts split into words on ASCII whitespace.

    Attributes:
        data, text_offsets: The concatenated bytes of all texts, and each text's byte offsets.
        starts, ends: Each word's start and end offsets in ``data``.
        offsets, counts: Each text's offsets into the word arrays, and its word count.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = to_bytes(texts)
        in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(self.data) + 1, dtype=bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes, in 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            return combine_hashes(
                remaining, blocks[offsets] << (64 - 8 * np.minimum(remaining, 8))
            )

        lengths = (self.ends - self.starts).clip(max=prefix_bytes)
        hashes = hash_blocks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_idx] = combine_hashes(
            hashes[long_idx],
            segmented_sum(tail_hashes, counts_to_offsets(n_tail_blocks)),
        )
        return hashes

    def windows(self, length: int, pad: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ``length``-word sliding window, and the window count per text.

        If ``pad`` is true, a shorter text with at least one word yields one zero-padded window.
        """
        counts = np.maximum(self.counts - length + 1, pad & (self.counts > 0))
        text_starts = self.offsets[:-1] + length * np.arange(len(counts))
        padded_hashes = np.zeros(
            len(self.starts) + length * (len(counts) + 1), np.uint64
        )
        padded_hashes[concat_ranges(text_starts, self.counts)] = self.hashes()
        shifted = (padded_hashes[shift : shift - length] for shift in range(length))
        return combine_hashes(*shifted)[concat_ranges(text_starts, counts)], counts
