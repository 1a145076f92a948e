"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

For any two positions there is a shift below ``COVER_PERIOD`` that maps both into the cover sample. Once
the sampled suffixes are ranked, two suffixes that share their first ``COVER_PERIOD`` bytes can be compared
with one lookup, regardless of their common prefix length. Each bucket can therefore be sorted independently,
without holding the full suffix array in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from slotcast.llm.arrays import sliding_uint64_view

# A perfect difference set: every residue modulo 31 is a difference of two cover elements.
COVER_PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)
BUCKET_SUFFIXES = 1 << 16

# A sort key packs a tie group id followed by this many bytes of text.
_KEY_BYTES = 5
_GROUP_BITS = 64 - 8 * _KEY_BYTES
MAX_TEXT_BYTES = 2**_GROUP_BITS

_SAMPLED = np.isin(
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD,
    DIFFERENCE_COVER,
)
_COMMON_SHIFT = (_SAMPLED[:, None, :] & _SAMPLED[None, :, :]).argmax(axis=2)
_COVER_INDEX = np.cumsum(_SAMPLED[0]) - 1


class _PartialOrder:
    """Suffix positions in sorted tie groups; ``heads`` marks the first member of each group."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.heads = np.arange(len(positions)) == 0

    def tied(self) -> np.ndarray:
        """Return the indices of entries in groups with more than one member."""
        return np.flatnonzero(~(self.heads & np.roll(self.heads, -1)))

    def refine(self, tied: np.ndarray, keys: np.ndarray) -> None:
        """Sort each group by its members' keys, and split it where they differ."""
        keys = (
            np.cumsum(self.heads[tied], dtype=np.uint64) << (8 * _KEY_BYTES)
        ) | keys.astype(np.uint64)
        order = np.argsort(keys)
        self.positions[tied] = self.positions[tied[order]]
        self.heads[tied[1:]] = np.diff(keys[order]) != 0


class SuffixSorter:
    """Sorts selected suffixes of a text, storing only the text and the ranks of its cover sample."""

    def __init__(self, text: bytes):
        if len(text) > MAX_TEXT_BYTES:
            raise ValueError(f"A block holds at most {MAX_TEXT_BYTES} bytes")
        self._size = len(text)
        self._octets = sliding_uint64_view(
            np.frombuffer(text + bytes(COVER_PERIOD + 16), np.uint8), ">"
        )
        self._ranks = self._rank_sample()

    def buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array for ``positions`` one bucket at a time.

        Suffixes with the same two-byte prefix share a bucket, so longer matches never span buckets.
        """
        prefixes = (self._octets[positions] >> 48).astype(np.uint16)
        prefix_to_bucket = np.cumsum(np.bincount(prefixes)) // bucket_size
        bucket_ids = prefix_to_bucket[prefixes]
        for bucket_id in np.unique(prefix_to_bucket):
            order = self._sort_to_period(positions[bucket_ids == bucket_id])
            self._break_long_ties(order)
            yield order.positions

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether the ``length`` bytes at each pair of positions are equal. All spans must be in bounds."""
        candidates = np.arange(len(left))
        for offset in range(0, length, 8):
            difference = (
                self._octets[left[candidates] + offset]
                ^ self._octets[right[candidates] + offset]
            )
            candidates = candidates[
                (difference >> (8 * max(offset + 8 - length, 0))) == 0
            ]
        is_equal = np.zeros(len(left), bool)
        is_equal[candidates] = True
        return is_equal

    def _sort_to_period(self, positions: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(positions)
        for depth in range(0, COVER_PERIOD, _KEY_BYTES):
            tied = order.tied()
            order.refine(
                tied, self._octets[order.positions[tied] + depth] >> _GROUP_BITS
            )
        return order

    @staticmethod
    def _slot(positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(positions, COVER_PERIOD)
        return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[residues]

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Shifts by a multiple of the period stay in the sample."""
        sample = np.add.outer(
            np.arange(0, self._size + 2 * COVER_PERIOD, COVER_PERIOD), DIFFERENCE_COVER
        ).ravel()
        n_padding = np.count_nonzero(sample >= self._size)
        # Positions past the end rank lowest, farthest first, so that the shorter suffix sorts first in a tie.
        ranks = np.arange(len(sample), dtype=np.int32)[::-1].copy()
        order = self._sort_to_period(sample[:-n_padding])
        prefix_length = COVER_PERIOD
        while True:
            ranks[self._slot(order.positions)] = n_padding + np.cumsum(order.heads)
            tied = order.tied()
            if not len(tied):
                return ranks
            order.refine(
                tied,
                ranks[
                    np.minimum(
                        self._slot(order.positions[tied] + prefix_length),
                        len(ranks) - 1,
                    )
                ],
            )
            prefix_length *= 2

    def _break_long_ties(self, order: _PartialOrder) -> None:
        """Quicksort all tie groups at once, using sample ranks to compare members with their pivot."""
        while len(tied := order.tied()):
            members = order.positions[tied]
            group_starts = np.flatnonzero(order.heads[tied])
            sizes = np.diff(group_starts, append=len(tied))
            pivots = np.repeat(members[group_starts + sizes // 2], sizes)
            shift = _COMMON_SHIFT[members % COVER_PERIOD, pivots % COVER_PERIOD]
            rank_diff = (
                self._ranks[self._slot(members + shift)]
                - self._ranks[self._slot(pivots + shift)]
            )
            order.refine(tied, np.sign(rank_diff) + 1)
