"""SimHash fingerprints of weighted shingle windows, with Hamming distance search."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from slotcast.llm.arrays import matches, counts_to_offsets, concat_ranges, reduce_runs
from slotcast.llm.texts import Texts, Words, between, window_hashes

# Number of one-byte blocks a fingerprint is split into for indexing.
NUM_BLOCKS = 8
# Cap the weight per word so that a single long junk token cannot dominate a window.
MAX_WORD_WEIGHT = 16
# Non-ASCII word separators: Latin-1 symbols, general punctuation, CJK and full-width punctuation.
SEPARATOR_RANGES = (
    (0x80, 0xBF),
    (0x2000, 0x206F),
    (0x3000, 0x3003),
    (0x3008, 0x301F),
    (0xFEFF, 0xFF0F),
)
# Lowercase letters that do not survive an uppercase/lowercase round trip.
CASE_FOLD_MAP = {"ß": "ss", "ς": "σ"}


def tokenize_normalized(texts: Texts) -> Words:
    """Tokenize ignoring case and punctuation, so duplicates match despite curly quotes or non-breaking spaces."""
    folded = pc.utf8_lower(texts.column)
    for letter, replacement in CASE_FOLD_MAP.items():
        folded = pc.replace_substring(folded, letter, replacement)
    texts = Texts(folded)
    data = texts.data
    in_word = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    lead_positions = np.flatnonzero(between(data, "\xc2", "\xef"))
    first, second, third = (
        data[lead_positions + offset].astype(np.int32) for offset in range(3)
    )
    is_three_byte = first >= 0xE0
    leading_bits = (first & 0x1F) << 6 | second & 0x3F
    code_points = np.where(
        is_three_byte, leading_bits << 6 | third & 0x3F, leading_bits
    )
    is_separator = np.logical_or.reduce(
        [(low <= code_points) & (code_points <= high) for low, high in SEPARATOR_RANGES]
    )
    in_word[
        concat_ranges(lead_positions[is_separator], 2 + is_three_byte[is_separator])
    ] = False
    return Words(texts, data, in_word)


class Shingles(NamedTuple):
    """Ordered shingles for a batch of texts; ``offsets`` marks the text boundaries."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> Shingles:
        """Build shingles of ``width`` words from the output of ``tokenize_normalized``.

        Shingles are weighted by word length, since short words are common and weak evidence of a match.
        """
        words = tokenize_normalized(texts)
        starts = words.window_starts(width)
        cumulative_weights = counts_to_offsets(
            np.minimum(words.ends - words.starts, MAX_WORD_WEIGHT)
        )
        weights = (cumulative_weights[width:] - cumulative_weights[:-width])[starts]
        return cls(
            window_hashes(words.hashes(), width)[starts],
            weights,
            np.searchsorted(starts, words.offsets),
        )

    def fingerprints(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute each window's 64-bit SimHash by a weighted bitwise majority vote over its shingle hashes."""
        indices = concat_ranges(starts, sizes)
        signs = (
            np.unpackbits(self.hashes[indices].view(np.uint8))
            .reshape(-1, 64)
            .view(np.int8)
            * 2
            - 1
        )
        votes = reduce_runs(
            signs * self.weights[indices, None].astype(np.int32),
            counts_to_offsets(sizes),
            dtype=np.int32,
        )
        return np.packbits(votes > 0).view(np.uint64)

    def bag(self, start: int, size: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag = Counter()
        window = slice(start, start + size)
        for shingle, weight in zip(
            self.hashes[window].tolist(), self.weights[window].tolist()
        ):
            bag[shingle] += weight
        return bag


def weighted_jaccard(left: Counter, right: Counter) -> float:
    """Return the weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights."""
    intersection = (left & right).total()
    return intersection / (left.total() + right.total() - intersection)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over fingerprints partitioned by group.

    Two fingerprints within the radius differ by at most ``radius // NUM_BLOCKS`` bits in at least one block.
    Each fingerprint is indexed under every such variant of its blocks, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(256)) <= radius // NUM_BLOCKS
        )
        keys = (self._block_keys(fingerprints, groups)[:, None] ^ flip_masks).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = (order // (NUM_BLOCKS * len(flip_masks))).astype(np.int32)

    @staticmethod
    def _block_keys(fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return np.add.outer(
            groups * NUM_BLOCKS, np.arange(NUM_BLOCKS)
        ).ravel() << 8 | fingerprints.view(np.uint8)

    def search(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``(query, entry)`` indices of all same-group pairs within the Hamming radius."""
        block_idx, key_idx = matches(self._keys, self._block_keys(fingerprints, groups))
        candidates = np.unique(block_idx // NUM_BLOCKS << 32 | self._entries[key_idx])
        query_idx = candidates >> 32
        entry_idx = candidates & 0xFFFFFFFF
        within_radius = (
            np.bitwise_count(fingerprints[query_idx] ^ self._fingerprints[entry_idx])
            <= self._radius
        )
        return query_idx[within_radius], entry_idx[within_radius]
