"""NumPy helpers for sorting, grouping and hashing arrays within a task.

A ragged array is a flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= HASH_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= HASH_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(left * GOLDEN_GAMMA + right)


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by combining overlapping subwindows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), np.int64 if values.dtype == bool else values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a stable argsort by non-negative integer columns, most significant column first.

    This radix sort packs each digit and its row index into one machine word, which is several
    times faster than an indirect sort.
    """
    num_rows = len(columns[0])
    row_bits = max(num_rows - 1, 1).bit_length()
    row_indices = np.arange(num_rows, dtype=np.uint64)
    order = None
    for column in reversed(columns):
        for shift in range(0, int(column.max(initial=0)).bit_length(), 64 - row_bits):
            packed = (column if order is None else column[order]).astype(np.uint64)
            packed >>= shift
            packed <<= row_bits
            packed |= row_indices
            packed.sort()
            packed &= (1 << row_bits) - 1
            order = (
                packed.view(np.int64) if order is None else order[packed.view(np.int64)]
            )
    return row_indices.view(np.int64) if order is None else order


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal rows in sorted order; return each group's first index and each row's group id."""
    order = argsort_rows(*columns)
    offsets = find_run_offsets(*(column[order] for column in columns))
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = offsets_to_row_indices(offsets)
    return order[offsets[:-1]], group_ids


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum integer ``values`` by group id, for ids in ``[0, num_groups)``."""
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


def lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Return each query key's value, or ``default``. ``keys`` must be sorted in ascending order."""
    if len(keys) == 0:
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions in any ``[start, end)`` span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def batches_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_weight``. Oversized rows get their own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column with one value per row."""
    buffers = [None, pa.py_buffer(offsets * flat.itemsize), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
    )
    flat = np.frombuffer(column.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize
