"""Vectorised NumPy and Arrow helpers for batches of texts and ranges."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Target bytes of text per slice, small enough to keep temporary arrays in the CPU cache.
SLICE_BYTES = 1 << 19

# SplitMix64 generator constants (all odd).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a zero-copy view of each sliding 8-byte window as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def split_by_size(
    sizes: Sequence[int] | np.ndarray, target_size: int
) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``target_size`` by at most one item."""
    slice_starts = np.flatnonzero(
        mark_group_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(sizes)]))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into (range index, position) pairs, yielded in batches of about ``batch_size``."""
    sizes = ends - starts
    for batch in split_by_size(sizes, batch_size):
        range_indices = np.repeat(np.arange(batch.start, batch.stop), sizes[batch])
        shifts = np.repeat(
            starts[batch] - lengths_to_offsets(sizes[batch])[:-1], sizes[batch]
        )
        yield range_indices, np.arange(len(range_indices)) + shifts


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) batches of about ``SLICE_BYTES`` without splitting any text."""
    values = texts.to_pylist()
    for row_slice in split_by_size([len(value) + 1 for value in values], SLICE_BYTES):
        yield row_slice, values[row_slice]


def map_slices(func: Callable[[list[bytes]], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to each slice of texts and concatenate the results. It must return one value per text."""
    return pa.concat_arrays(
        [func(values) for _, values in iter_text_slices(texts)] or [func([])]
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that rows with the same key are in the same batch."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield buffer.slice(0, last_group_start)
            buffer = buffer.slice(last_group_start)
    if buffer is not None:
        yield buffer


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_array_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each window's minimum 64-bit hash by its upper 32 bits, taking the leftmost on ties."""
    position_mask = np.uint64(0xFFFFFFFF)
    keys = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & position_mask).view(np.int64)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each group. The result is sorted."""
    stride = int(ends.max(initial=0)) + 1
    base = group_ids.astype(np.int64) * stride
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts // stride, starts % stride, ends % stride


def group_into_lists(
    group_ids: np.ndarray, values: np.ndarray | pa.Array, n_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. The input must be sorted by group id."""
    return to_list_array(np.searchsorted(group_ids, np.arange(n_groups + 1)), values)


def merge_span_lists(spans: pa.ListArray) -> pa.ListArray:
    """Apply ``merge_spans`` to each list in a ``SPANS_TYPE`` column. Null lists become empty lists."""
    flat_spans = spans.flatten()
    row_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    row_indices, starts, ends = merge_spans(
        row_indices,
        flat_spans.field("start").to_numpy(),
        flat_spans.field("end").to_numpy(),
    )
    return group_into_lists(
        row_indices, to_struct_array(start=starts, end=ends), len(spans)
    )
