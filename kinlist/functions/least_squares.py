"""Batched ridge regression for many small problems.

Each problem's normal equations are stored as a flat array: the upper triangle of the Gram matrix,
the right-hand side, and the observation count. Equations built from different observations of
the same problem are additive, so Spark can aggregate them with a plain sum.
"""

import numpy as np

# Shifts and multipliers of the SplitMix64 hash.
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def equation_size(width: int) -> int:
    """Return the length of the flattened normal equations for vectors of dimension ``width``."""
    return width * (width + 1) // 2 + width + 1


def build_normal_equations(
    counts: np.ndarray, vectors: np.ndarray, ratings: np.ndarray
) -> np.ndarray:
    """Build one row of flattened normal equations per problem.

    Observations must be grouped by problem, with group sizes in ``counts``. Each group is
    zero-padded to the next power of two, and groups of the same padded size are processed in one
    batched matrix multiplication.
    """
    width = vectors.shape[1]
    augmented = np.zeros((len(vectors) + 1, width + 1))
    augmented[:-1, :width], augmented[:-1, width] = vectors, ratings
    products = np.empty((len(counts), width, width + 1))
    starts = counts.cumsum() - counts
    exponents = np.frexp(counts - 1)[1]
    for exponent in np.unique(exponents):
        problems = np.flatnonzero(exponents == exponent)
        offsets = np.arange(2**exponent)
        indices = np.where(
            offsets < counts[problems, None], starts[problems, None] + offsets, -1
        )
        batch = augmented.take(indices, axis=0)
        products[problems] = batch[:, :, :width].mT @ batch
    rows, columns = np.triu_indices(width)
    return np.column_stack([products[:, rows, columns], products[:, :, width], counts])


def solve(equations: np.ndarray, width: int, penalty: float) -> np.ndarray:
    """Return the vectors minimising squared error + penalty * observation count * squared norm."""
    rows, columns = np.triu_indices(width)
    gram = np.empty((len(equations), width, width))
    gram[:, rows, columns] = gram[:, columns, rows] = equations[:, : len(rows)]
    gram[:, range(width), range(width)] += penalty * equations[:, -1:]
    return np.linalg.solve(gram, equations[:, len(rows) : -1, None])[:, :, 0]


def generate_seeded_vectors(ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate pseudorandom vectors in (0, 1] that depend only on each id and the seed.

    Unlike sequential RNG draws, they are deterministic across partitionings and task retries.
    """
    offsets = np.random.default_rng(seed).integers(2**64, size=width, dtype=np.uint64)
    bits = ids.astype(np.uint64)[:, None] + offsets
    for shift, multiplier in _SPLITMIX_STEPS:
        bits = (bits ^ (bits >> shift)) * multiplier
    return ((bits >> 11) + 1) / 2**53
