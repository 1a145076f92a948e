"""Vectorized tokenization and word shingling over batches of UTF-8 text.

Words and shingles are identified by 64-bit hashes to avoid allocating a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.arrays import (
    mix64,
    sliding_uint64_view,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    slices,
)

# Bytes of text per chunk: small enough for the working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive character range."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def lower_case(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data + between(data, "A", "Z").view(np.uint8) * np.uint8(32)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. The buffer must have 8 bytes of padding after the last span."""
    view = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = (
        mix64(view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_blocks = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, n_blocks)
    offsets = concat_ranges(1, n_blocks) << 3
    blocks = (
        view[starts[span_idx] + offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(blocks + offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        counts_to_offsets(n_blocks)[:-1],
    )
    return hashes


class Texts:
    """Newline-terminated texts in one buffer, padded with 8 trailing spaces. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array):
        self.column = column
        values = column.cast(pa.binary()).fill_null(b"")
        self.sizes = pc.binary_length(values).to_numpy().astype(np.int64)
        self.offsets = counts_to_offsets(self.sizes + 1)
        joined = pc.binary_join_element_wise(values, b"", b"\n").buffers()[2]
        self.raw = joined[: self.offsets[-1]].to_pybytes() + b" " * 8
        self.data = np.frombuffer(self.raw, np.uint8)

    def __len__(self) -> int:
        return len(self.sizes)

    def words(self, lower: bool = False) -> Words:
        """Split the texts into words on ASCII whitespace."""
        return Words(
            self, lower_case(self.data) if lower else self.data, ~is_space(self.data)
        )


class Words:
    """Word spans in a text buffer, one per run of ``in_word`` bytes; ``offsets`` delimits each text's words."""

    def __init__(self, texts: Texts, data: np.ndarray, in_word: np.ndarray):
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.data = data
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.text = counts_to_run_ids(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        combined ^= combined >> 29
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


def iter_text_chunks(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Split a text column on row boundaries into chunks of about ``CHUNK_BYTES`` each."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    for row_slice in slices(sizes + 1, CHUNK_BYTES):
        yield row_slice, Texts(column[row_slice])
