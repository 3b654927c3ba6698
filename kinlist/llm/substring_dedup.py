"""Exact substring deduplication using prefix doubling.

A window (word n-gram) can only be a duplicate if both of its halves are. The first level checks all
short windows. Each later level joins two duplicate windows into a candidate of twice the length,
identified by their combined hashes (Karp-Miller-Rosenberg). Only the first level reads the text.

Windows are shuffled as cells: one row holds the packed fields of all windows that a batch sends to
one bucket. Bucket size is bounded, so the bucket count scales with the corpus. To avoid skew, a
batch sends only the first occurrence of each window to its hash bucket. The rest are known
duplicates and are salted across all buckets. Each bucket also flushes known duplicates as it reads,
so even a passage that appears in every document cannot overload it.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinlist.functions.arrays import to_lists
from kinlist.llm.batches import (
    sanitized_text,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    read_ahead,
    segmented_sum,
    iter_text_slices,
    to_binaries,
    to_bytes,
    to_struct,
)
from kinlist.llm.columns import (
    quoted,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from kinlist.llm.scratch import discard, store
from kinlist.llm.words import Words, combine_hashes
from kinlist.runtime import fits_broadcast

WINDOW_WORDS = 20
FIRST_LENGTH = 5
BUCKET_WINDOWS = 1_000_000
# The first level processes every window, so it runs in multiple passes to reduce scratch disk use.
FIRST_LEVEL_PASSES = 2

_BYTES_PER_WORD = 6
_ALONE, _FIRST_COPY, _LATER_COPY = range(3)
_FIELD_TYPES = (np.uint64, np.int64, np.uint32, np.uint32, np.uint8)
_CELL = (
    "bucket int, n_windows long, "
    "name binary, doc_id binary, version binary, start binary, state binary"
)
_SPANS = "doc_id long, version long, starts array<long>, ends array<long>"


class _Windows(NamedTuple):
    """Columnar windows. ``name`` is the hash; ``version`` distinguishes texts that share an id."""

    name: np.ndarray
    doc_id: np.ndarray
    version: np.ndarray
    start: np.ndarray
    state: np.ndarray

    @classmethod
    def from_cells(cls, cells: pa.RecordBatch) -> "_Windows":
        packed = (to_bytes(cells[field])[0] for field in cls._fields)
        return cls(*map(np.ndarray.view, packed, _FIELD_TYPES))

    @classmethod
    def joined(cls, parts: Iterable["_Windows"]) -> "_Windows":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, index: np.ndarray) -> "_Windows":
        return _Windows(*(field[index] for field in self))

    def to_cells(self, partition_hashes: np.ndarray, n_buckets: int) -> list:
        buckets = ((partition_hashes >> 16) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        offsets = np.append(np.flatnonzero(_change_mask(buckets[order])), len(order))
        packed = (to_binaries(field[order], offsets) for field in self)
        return [
            buckets[order[offsets[:-1]]].astype(np.int32),
            np.diff(offsets),
            *packed,
        ]

    def in_text_order(self) -> tuple["_Windows", np.ndarray]:
        """Return the distinct windows sorted by document and start, with their global positions."""
        doc_keys = np.unique(self.doc_id, return_inverse=True)[1] << 32 | self.version
        if self.version.any():
            doc_keys = np.unique(doc_keys, return_inverse=True)[1] << 32
        order = np.argsort(positions := doc_keys | self.start)
        order = order[_change_mask(positions[order])]
        return self.take(order), positions[order]


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, first_length: int = FIRST_LENGTH
) -> DataFrame:
    """Remove from each ``text`` the words of every window that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or starts earlier in the same
    document. Duplicates are detected on the original input. Each word is removed together with its
    trailing whitespace, and the remaining text is preserved. Adds ``n_words`` (counted before
    removal) and ``n_removed``.

    All rows are returned. Texts that are null, empty or shorter than a window are unchanged. Rows
    with a null id cannot be ordered, so they are unchanged and cause no removals elsewhere. Rows
    with the same id and text count as one document and get identical results; different texts with
    the same id are ordered by checksum.
    """
    if min(window, first_length) < 1:
        raise ValueError("A window needs at least one word")
    search = _RepeatSearch(docs, min(first_length, window))
    while search.length < window and search.extend(
        min(search.length, window - search.length)
    ):
        pass
    spans = search.later_spans()
    if fits_broadcast(spans):
        spans = F.broadcast(spans)
    spans_alias = unique_column_name(docs, "spans")
    spans_col = F.col(spans_alias)
    join_cond = (spans_col["doc_id"] == F.col("doc_id")) & (
        spans_col["version"] == search.version
    )
    joined = docs.join(
        spans.select(F.struct("*").alias(spans_alias)), join_cond, "left"
    )
    schema = "text string, n_words long, n_removed long"
    is_null = F.col("text").isNull().alias("is_null")
    result_col = map_texts(
        _remove_spans, schema, spans_col["starts"], spans_col["ends"], is_null
    )
    return with_struct_fields(joined, result_col).drop(spans_alias)


def strip_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Apply ``remove_repeats`` as a cleaning step, returning only the input columns.

    Rows that have all their words removed are dropped, and ``n_chars`` is updated if present.
    """
    other_cols = [quoted(name) for name in docs.columns if name != "text"]
    deduped = remove_repeats(
        docs.select("doc_id", "text", F.struct(*other_cols).alias("row")), window
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    filtered = deduped.where("n_removed < n_words OR n_words = 0")
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def longest_repeat_level(docs: DataFrame, first_length: int = FIRST_LENGTH) -> int:
    """Keep doubling the window length and return the last one with a duplicate, or 0 if none.

    The longest duplicate passage has at least that many words and fewer than twice as many.
    """
    search = _RepeatSearch(docs, first_length)
    max_length = 0
    while not search.repeated.isEmpty():
        max_length = search.length
        search.extend(search.length)
    discard(search.repeated)
    return max_length


class _RepeatSearch:
    """Prefix-doubling search for duplicate windows.

    ``repeated`` holds those of the current ``length`` as materialised cells bucketed by document.
    """

    def __init__(self, docs: DataFrame, length: int):
        self._n_cores = docs.sparkSession.sparkContext.defaultParallelism
        docs = docs.where(F.col("doc_id").isNotNull())
        n_bytes, has_duplicate_ids = docs.agg(
            F.sum(F.octet_length("text")), F.count("*") > F.count_distinct("doc_id")
        ).first()
        self.version = (
            F.crc32(text_or_empty()) if has_duplicate_ids else F.lit(0).cast("long")
        )
        self.length = length
        texts = docs.select(
            F.col("doc_id").cast("long"),
            self.version.alias("version"),
            sanitized_text(),
        )
        if has_duplicate_ids:
            texts = texts.distinct()
        # A retried task must produce the same batches, or it would salt duplicates differently.
        texts = texts.sortWithinPartitions("doc_id", "version")
        n_windows = (n_bytes or 0) / _BYTES_PER_WORD
        self._n_buckets = self._buckets_for(n_windows)
        n_pass_buckets = self._buckets_for(n_windows / FIRST_LEVEL_PASSES)
        shards = (
            texts.mapInArrow(
                partial(_build_initial_windows, length, shard, n_pass_buckets), _CELL
            )
            for shard in range(FIRST_LEVEL_PASSES)
        )
        kernel = partial(_find_repeated_windows, self._n_buckets)
        self.repeated = store(
            *(_map_buckets(cells, n_pass_buckets, kernel) for cells in shards)
        )

    def extend(self, step: int) -> bool:
        """Extend the windows by ``step`` words and return whether there were any candidates."""
        n_buckets = self._buckets_for(
            self.repeated.agg(F.sum("n_windows")).first()[0] or 0
        )
        kernel = partial(_extend_windows, step, n_buckets)
        candidates = store(_map_buckets(self.repeated, self._n_buckets, kernel))
        discard(self.repeated)
        self.length, self._n_buckets = self.length + step, n_buckets
        self.repeated = store(
            _map_buckets(
                candidates, n_buckets, partial(_find_repeated_windows, n_buckets)
            )
        )
        has_candidates = not candidates.isEmpty()
        discard(candidates)
        return has_candidates

    def later_spans(self) -> DataFrame:
        """End the search and return each document's word spans covered by non-first occurrences."""
        kernel = partial(_find_duplicate_spans, self.length)
        spans = store(_map_buckets(self.repeated, self._n_buckets, kernel, _SPANS))
        discard(self.repeated)
        return spans

    def _buckets_for(self, n_windows: float) -> int:
        """Return the smallest bucket count that respects the memory bound and uses all cores.

        Fewer buckets mean larger cells, which have less overhead per window.
        """
        return max(math.ceil(n_windows / BUCKET_WINDOWS), self._n_cores)


def _map_buckets(
    cells: DataFrame, n_buckets: int, kernel: Callable, output: str = _CELL
) -> DataFrame:
    """Repartition by bucket and stream each partition through a kernel that yields column lists."""
    schema = to_arrow_schema(StructType.fromDDL(output))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = map(_Windows.from_cells, batches)
        if first := next(parts, None):
            for columns in kernel(chain([first], parts)):
                yield pa.record_batch(columns, schema=schema)

    return cells.repartitionById(n_buckets, "bucket").mapInArrow(
        process_partition, output
    )


def _build_initial_windows(
    length: int, share: int, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = read_ahead(batches)
    for docs in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        hashes, counts = Words(docs["text"]).windows(length)
        windows = _Windows(
            hashes,
            np.repeat(docs["doc_id"].to_numpy(), counts),
            np.repeat(docs["version"].to_numpy().astype(np.uint32), counts),
            concat_ranges(np.zeros_like(counts), counts).astype(np.uint32),
            np.zeros(len(hashes), np.uint8),
        ).take(np.flatnonzero(hashes % FIRST_LEVEL_PASSES == share))
        cells = _partition_by_hash(windows, windows.name, n_buckets)
        yield pa.record_batch(cells, names=["bucket", "n_windows", *_Windows._fields])


def _extend_windows(
    step: int, n_buckets: int, parts: Iterable[_Windows]
) -> Iterator[list]:
    """Join each duplicate window to the duplicate window starting ``step`` words later, if any."""
    windows, positions = _Windows.joined(parts).in_text_order()
    right_indices = np.searchsorted(positions, positions + step).clip(
        max=len(positions) - 1
    )
    matched = np.flatnonzero(positions[right_indices] == positions + step)
    left = windows.name[matched]
    right = windows.name[right_indices[matched]]
    candidates = windows.take(matched)._replace(
        name=combine_hashes(left, right), state=np.zeros(len(matched), np.uint8)
    )
    # Partition by a second hash, so window hashes only need to be unique within a bucket.
    yield _partition_by_hash(candidates, combine_hashes(right, left), n_buckets)


def _find_repeated_windows(n_buckets: int, parts: Iterable[_Windows]) -> Iterator[list]:
    """Yield the windows in a bucket that occur more than once, rebucketed by document."""

    def bucket_by_document(windows: _Windows) -> list:
        return windows.to_cells(
            combine_hashes(windows.doc_id.view(np.uint64)), n_buckets
        )

    buffer, n_since_flush = [], 0
    for part in parts:
        buffer.append(part)
        if (n_since_flush := n_since_flush + len(part.name)) > 2 * BUCKET_WINDOWS:
            windows = _mark_duplicates(_Windows.joined(buffer))
            yield bucket_by_document(windows.take(windows.state == _LATER_COPY))
            buffer = [windows.take(windows.state != _LATER_COPY)]
            n_since_flush = 0
    windows = _mark_duplicates(_Windows.joined(buffer))
    yield bucket_by_document(windows.take(np.flatnonzero(windows.state != _ALONE)))


def _partition_by_hash(
    windows: _Windows, partition_hashes: np.ndarray, n_buckets: int
) -> list:
    windows = _mark_duplicates(windows)
    salts = np.arange(len(partition_hashes), dtype=np.uint64) * (
        windows.state == _LATER_COPY
    )
    return windows.to_cells(combine_hashes(partition_hashes, salts), n_buckets)


def _mark_duplicates(windows: _Windows) -> _Windows:
    """Mark windows that share a hash as first or later occurrences, within a batch or a bucket.

    An existing state is never downgraded.
    """
    order = np.argsort(windows.name)
    is_group_start = _change_mask(windows.name[order])
    shares_hash = ~(is_group_start & np.append(is_group_start[1:], True))
    order = order[shares_hash]
    is_group_start = is_group_start[shares_hash]
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_first = np.ones(len(order), dtype=bool)
    for field in (windows.doc_id, windows.version, windows.start):
        values = np.where(is_first, field[order], np.iinfo(field.dtype).max)
        is_first &= values == np.minimum.reduceat(values, group_starts)[group_ids]
    has_dups = np.logical_or.reduceat(~is_first, group_starts)[group_ids]
    state = windows.state.copy()
    state[order] = np.maximum(
        state[order], np.where(is_first, has_dups * _FIRST_COPY, _LATER_COPY)
    )
    return windows._replace(state=state)


def _find_duplicate_spans(length: int, parts: Iterable[_Windows]) -> Iterator[list]:
    windows = _Windows.joined(parts)
    duplicate_indices = np.flatnonzero(windows.state == _LATER_COPY)
    if not len(duplicate_indices):
        return
    windows, positions = windows.take(duplicate_indices).in_text_order()
    is_span_start = np.append(True, np.diff(positions) > length)
    ends = windows.start[np.append(is_span_start[1:], True)].astype(np.int64) + length
    spans = windows.take(is_span_start)
    doc_starts = np.flatnonzero(_change_mask(positions[is_span_start] >> 32))
    counts = np.diff(doc_starts, append=len(ends))
    starts = to_lists(spans.start.astype(np.int64), counts)
    yield [
        spans.doc_id[doc_starts],
        spans.version[doc_starts],
        starts,
        to_lists(ends, counts),
    ]


def _remove_spans(
    texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray, is_null: pa.Array
) -> pa.Array:
    words = Words(texts)
    n_spans = starts.value_lengths().fill_null(0).to_numpy()
    text_idx = np.repeat(np.arange(len(texts)), n_spans)
    span_offsets = counts_to_offsets(n_spans)
    start, end = (
        words.offsets[text_idx] + bound.flatten().to_numpy() for bound in (starts, ends)
    )
    next_word_start = np.append(words.starts, len(words.data))[end]
    sizes = (
        np.minimum(next_word_start, words.text_offsets[text_idx + 1])
        - words.starts[start]
    )
    data = np.delete(words.data, concat_ranges(words.starts[start], sizes))
    deduped = to_binaries(
        data, words.text_offsets - counts_to_offsets(sizes)[span_offsets]
    ).view(pa.string())
    row_indices = pa.array(
        np.arange(len(texts)), mask=is_null.to_numpy(zero_copy_only=False)
    )
    n_removed = segmented_sum(end - start, span_offsets)
    return to_struct(
        text=deduped.take(row_indices), n_words=words.counts, n_removed=n_removed
    )


def _change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and any that differs from the previous one."""
    changed = np.ones(len(values), dtype=bool)
    changed[1:] = values[1:] != values[:-1]
    return changed
