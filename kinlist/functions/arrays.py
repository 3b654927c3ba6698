"""Conversions between Arrow columns and NumPy arrays, and index arithmetic for the kernels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinlist.functions.columns import RANK_SCALE

# Number of score matrix rows held in memory at once.
STRIP_ROWS = 128
# Top-k search first splits each row into this many times k groups and takes each group's maximum.
MAXIMA_PER_MATCH = 8


def to_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of vectors."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into a column of lists with the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )


def iter_row_slices(n_rows: int, most: int | None = None) -> Iterator[slice]:
    """Yield consecutive slices of up to ``most`` rows (default: ``STRIP_ROWS``)."""
    most = most or STRIP_ROWS
    for start in range(0, n_rows, most):
        yield slice(start, min(start + most, n_rows))


def find_indices(values: pa.ChunkedArray, ids: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each value in ``ids``, or -1 if it is not found."""
    return pc.index_in(values, value_set=ids).fill_null(-1).to_numpy()


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of true cells in row-major order, faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def first_occurrences_mask(matrix: np.ndarray, most: int) -> np.ndarray:
    """Return a mask that selects the first ``most`` occurrences of each distinct row."""
    order = np.lexsort(matrix.T)
    is_group_start = np.append(
        True, (matrix[order[1:]] != matrix[order[:-1]]).any(axis=1)
    )
    positions = np.arange(len(matrix))
    mask = np.empty(len(matrix), dtype=bool)
    mask[order] = positions - np.maximum.accumulate(positions * is_group_start) < most
    return mask


def find_top_k_candidates(
    scores: np.ndarray, depth: int, floor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of scores above ``floor`` that may rank in their row's top ``depth``.

    Near ties are included. The ``depth``-th highest score in any subset of a row is a lower bound
    on that of the full row. Using group maxima as the subset gives a tight bound and is far
    cheaper than running ``np.partition`` on the full row.
    """
    n_rows, n_columns = scores.shape
    if depth < n_columns:
        group_size = max(1, n_columns // (MAXIMA_PER_MATCH * depth))
        grouped = scores[:, : n_columns - n_columns % group_size].reshape(
            n_rows, group_size, -1
        )
        lower_bound = np.partition(grouped.max(axis=1), -depth, axis=1)[:, -depth, None]
        floor = np.maximum(lower_bound - (2 + np.abs(lower_bound)) / RANK_SCALE, floor)
    return nonzero_indices(scores > floor)


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Scale and round scores so that those equal to nine decimal places compare as equal."""
    return np.rint(scores * RANK_SCALE)


def top_k_per_row(
    row_indices: np.ndarray, values: np.ndarray, k_per_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the ``k_per_row`` highest-valued entries in each row, breaking ties by input order.

    Returns the indices of the selected entries, ordered by row and then by descending value, and
    the number selected for each row.
    """
    order = np.lexsort(
        (-values, row_indices.astype(np.min_scalar_type(len(k_per_row))))
    )
    row_indices = row_indices[order]
    counts = np.bincount(row_indices, minlength=len(k_per_row))
    ranks = np.arange(len(row_indices)) - (counts.cumsum() - counts)[row_indices]
    return order[ranks < k_per_row[row_indices]], np.minimum(counts, k_per_row)
