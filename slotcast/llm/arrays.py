"""NumPy helpers for ragged arrays, stored as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view whose element ``i`` is the eight bytes at offset ``i``, read as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths to the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    return np.append(np.flatnonzero(changes(values)), len(values))


def reduce_runs(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add, dtype=np.int64
) -> np.ndarray:
    """Reduce each run with ``ufunc`` (sum by default). Empty runs yield 0. The runs must cover all values."""
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_runs = np.flatnonzero(np.diff(offsets))
    result[nonempty_runs] = ufunc.reduceat(values, offsets[nonempty_runs], dtype=dtype)
    return result


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum integer values by key and return the sorted distinct keys and their sums."""
    order = np.argsort(keys)
    keys = keys[order]
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], reduce_runs(values[order], offsets)


def matches(
    sorted_keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join ``probes`` with ``sorted_keys`` and return the matching ``(probe, key)`` indices."""
    starts = np.searchsorted(sorted_keys, probes)
    counts = np.searchsorted(sorted_keys, probes, "right") - starts
    return counts_to_run_ids(counts), concat_ranges(starts, counts)


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert flat values and offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to ``(values, offsets)``, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
