"""Compressed integer sequences that support vectorised, in-place lookups.

Each class has an ``encode`` method that serializes to bytes and a constructor that takes a zero-copy
view of those bytes, so the data can stay in a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

from slotcast.llm.arrays import (
    sliding_uint64_view,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_offsets,
)

_HEADER = np.dtype("<i8")


def _low_bits(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values & (2**n_bits - 1)


def _prepend_header(first: int, second: int, body: bytes) -> bytes:
    return np.array([first, second], _HEADER).tobytes() + body


def _split_header(data: np.ndarray) -> tuple[int, int, np.ndarray]:
    header_size = 2 * _HEADER.itemsize
    return *data[:header_size].view(_HEADER).tolist(), data[header_size:]


class PackedInts:
    """Integers bit-packed to the width their range requires, which must be at most 57 bits."""

    def __init__(self, data: np.ndarray):
        self._width, self._least, body = _split_header(data)
        self._octets = sliding_uint64_view(body)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        base = int(values.min(initial=0))
        bit_width = (int(values.max(initial=0)) - base).bit_length()
        value_bytes = (values - base).astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=bit_width, bitorder="little")
        return _prepend_header(
            bit_width, base, np.packbits(bits, bitorder="little").tobytes() + bytes(8)
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            _low_bits(
                self._octets[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7),
                self._width,
            )
            + self._least
        )


class EliasFano:
    """A non-decreasing sequence of n values below u, encoded in about ``2 + log2(u / n)`` bits each.

    The low bits are bit-packed. The high bits select a bucket and are unary-coded: a 0 bit starts each
    bucket, followed by a 1 bit per value. The constructor indexes these bit positions; low bits stay in place.
    """

    def __init__(self, data: np.ndarray):
        self._count, self._largest, body = _split_header(data)
        self._shift, high_bytes = self._layout(self._count, self._largest)
        high_bits = np.unpackbits(body[:high_bytes], bitorder="little").view(bool)
        self._ones = np.flatnonzero(high_bits)
        self._zeros = np.flatnonzero(~high_bits)
        self._low = PackedInts(body[high_bytes:])

    @staticmethod
    def _layout(count: int, max_value: int) -> tuple[int, int]:
        shift = max((max_value // count).bit_length() - 1, 0)
        return shift, (count + (max_value >> shift) + 2) // 8 + 1

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        """Encode a non-empty, sorted array of non-negative values."""
        shift, high_bytes = cls._layout(len(values), int(values[-1]))
        high_bits = np.zeros(8 * high_bytes, bool)
        high_bits[(values >> shift) + np.arange(len(values)) + 1] = True
        body = np.packbits(high_bits, bitorder="little").tobytes() + PackedInts.encode(
            _low_bits(values, shift)
        )
        return _prepend_header(len(values), values[-1], body)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices - 1) << self._shift | self._low[indices]

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        bucket = np.minimum(targets, self._largest) >> self._shift
        low_bits = _low_bits(targets, self._shift)
        start = self._zeros[bucket] - bucket
        end = self._zeros[bucket + 1] - bucket - 1
        active = np.flatnonzero(start < end)
        while len(active):
            mid = (start[active] + end[active]) >> 1
            is_below = self._low[mid] < low_bits[active]
            start[active[is_below]], end[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[start[active] < end[active]]
        return np.where(targets > self._largest, self._count, start)


class TrieLevel:
    """One trie level, holding the children of all nodes in the previous level (Pibiri and Venturini, 2017).

    Non-decreasing pointers delimit each parent's children. Each child's word id is offset by the last
    value before its parent's range, so the whole level also forms a monotonic sequence.
    """

    def __init__(self, data: np.ndarray):
        pointer_bytes, self._children, body = _split_header(data)
        self._pointers = EliasFano(body[:pointer_bytes])
        self._words = EliasFano(body[pointer_bytes:])

    @staticmethod
    def encode(parents: np.ndarray, words: np.ndarray, parent_count: int) -> bytes:
        """Encode sorted, distinct ``(parent, word)`` pairs."""
        counts = np.bincount(parents, minlength=parent_count)
        pointers = counts_to_offsets(counts)
        spans = np.where(counts > 0, np.append(0, words + 1)[pointers[1:]], 0)
        offset_words = np.append(
            0, counts_to_offsets(spans)[counts_to_run_ids(counts)] + words + 1
        )
        encoded_pointers = EliasFano.encode(pointers)
        return _prepend_header(
            len(encoded_pointers),
            len(words),
            encoded_pointers + EliasFano.encode(offset_words),
        )

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child index for each ``(parent, word)`` pair, or -1 if it is missing or the parent is -1."""
        children = np.full(len(parents), -1)
        run_bounds = run_offsets(parents)
        valid_runs = np.flatnonzero(parents[run_bounds[:-1]] >= 0)
        start = self._pointers[parents[run_bounds[valid_runs]]]
        end = self._pointers[parents[run_bounds[valid_runs]] + 1]
        counts = np.diff(run_bounds)[valid_runs] * (start < end)
        query_idx = concat_ranges(run_bounds[valid_runs], counts)
        targets = np.repeat(self._words[start], counts) + words[query_idx] + 1
        positions = np.minimum(self._words.successor(targets), np.repeat(end, counts))
        children[query_idx] = np.where(
            self._words[positions] == targets, positions - 1, -1
        )
        return children

    def __len__(self) -> int:
        return self._children
