"""HyperMinHash sketches of shingle sets (Yu and Weber, "MinHash in LogLog space").

The high bits of a shingle's hash select a bucket. Each bucket's minimum hash is compressed into a
16-bit register holding the leading-zero count and the ten mantissa bits after the leading one.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinlist.llm.batches import counts_to_offsets, segmented_sum
from kinlist.llm.words import Words

BUCKET_BITS = 8
N_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
REGISTER = np.dtype("<u2")

_MAX_ZEROS = 30
# Marks a register that was copied into an empty bucket during densification.
_DENSIFIED_FLAG = 2**15
_PROBE_ORDER = (
    np.random.RandomState(0).rand(N_BUCKETS, N_BUCKETS).argsort(axis=0).astype(np.uint8)
)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in a flat array, and the count per text."""
    hashes, counts = Words(pc.ascii_lower(texts)).windows(width, pad=True)
    offsets = counts_to_offsets(counts)
    for shingles in np.split(hashes, offsets[1:-1]):
        shingles.sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], segmented_sum(is_first, offsets)


def sketch(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of registers per set from the output of ``compute_shingle_sets``."""
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    register_indices = np.repeat(np.arange(len(sizes)) * N_BUCKETS, sizes) + buckets
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    fractions, exponents = np.frexp(
        (hashes[min_indices] << BUCKET_BITS >> 11 | 1) / 2.0**53
    )
    n_zeros = np.minimum(-exponents, _MAX_ZEROS)
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(sizes) * N_BUCKETS, REGISTER)
    registers[register_indices[min_indices]] = (
        n_zeros + 1
    ) << MANTISSA_BITS | mantissas
    return _densify(registers.reshape(-1, N_BUCKETS), sizes > 0)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate a set's Jaccard similarity to each other set, corrected for rounding collisions."""
    is_filled = registers < _DENSIFIED_FLAG
    n_matches = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    n_filled = np.count_nonzero((other_registers < _DENSIFIED_FLAG) | is_filled, axis=1)
    n_collisions = expected_collisions(size, other_sizes)
    return (n_matches - n_collisions) / (n_filled - n_collisions)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is exponentially distributed, and a register quantizes it to a bin whose width
    is proportional to the minimum. This integrates the probability that both minima share a bin.
    """
    total_sizes = size + other_sizes
    load = total_sizes / N_BUCKETS
    both_filled = size * other_sizes / total_sizes**2 * (1 - np.exp(-load) * (1 + load))
    return N_BUCKETS * both_filled / (2 ** (MANTISSA_BITS + 1) * math.log(2))


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the most registers per LSH band that meets ``miss_rate`` at this similarity, else 1."""
    miss_rates = {
        n: (1 - similarity**n) ** (N_BUCKETS // n) for n in range(1, N_BUCKETS + 1)
    }
    return max(
        (width for width, rate in miss_rates.items() if rate <= miss_rate), default=1
    )


def _densify(registers: np.ndarray, has_shingles: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its fixed random probe order.

    Short texts would otherwise share bands just because they leave the same buckets empty.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & has_shingles[:, None])
    for source_buckets in _PROBE_ORDER:
        if not len(rows):
            break
        source_values = registers[rows, source_buckets[buckets]]
        densified[rows, buckets] = source_values | _DENSIFIED_FLAG
        rows = rows[source_values == 0]
        buckets = buckets[source_values == 0]
    return densified
