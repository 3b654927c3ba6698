"""Helpers for running NumPy kernels over text in Arrow batches of bounded size."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kinlist.llm.columns import text_or_empty

# Target bytes of text per kernel call. This is a soft limit: a slice's last text is never split.
SLICE_BYTES = 2**21
READ_AHEAD_BYTES = 48 * 2**20


class WorkerSingleton:
    """An object built lazily from broadcast arguments and cached once per Python worker."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Any], *args: Any):
        # Unlike a plain broadcast, cloudpickle serializes this package's classes by value.
        pickled_factory = cloudpickle.dumps(partial(factory, *args))
        self._slot = spark.sparkContext.broadcast({"recipe": pickled_factory})

    def get(self) -> Any:
        cache = self._slot.value
        if "built" not in cache:
            # The worker may still hold memory from the tasks of an earlier job.
            pa.default_memory_pool().release_unused()
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]


def map_texts(
    kernel: Callable[..., pa.Array], result_type: str, *extra_cols: Column
) -> Column:
    """Apply ``kernel(texts, *extra_cols)`` as an Arrow UDF, passing it non-null, valid UTF-8 text."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in read_ahead(batches):
            columns = batch.flatten()
            for row_slice in iter_text_slices(columns[0]):
                yield kernel(*(column[row_slice] for column in columns))

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and run it twice.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()(
        F.struct(sanitized_text(), *extra_cols)
    )


def read_ahead[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    """Yield the batches unchanged, prefetching about ``READ_AHEAD_BYTES`` at a time.

    The worker then alternates between reading and writing, so it rarely writes large results
    while input is waiting to be read.
    """
    buffer, n_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= READ_AHEAD_BYTES:
            n_bytes = 0
            while buffer:
                yield buffer.popleft()
    while buffer:
        yield buffer.popleft()


def sanitized_text() -> Column:
    """Prepare ``text`` for kernels: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive, non-empty slices with about ``slice_bytes`` of text each."""
    slice_ids = (
        counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(texts)]):
        yield slice(start, stop)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of the values between consecutive offsets."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into one struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])
