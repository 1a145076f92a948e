"""Build word shingle sets and compute their intersection sizes within a single task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from slotcast.llm.arrays import (
    changes,
    matches,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    reduce_runs,
    run_offsets,
    slices,
)
from slotcast.llm.texts import Texts, window_hashes

# Sentinel owner for a shingle that appears in multiple sets.
SHARED_OWNER = 0
# Approximate per-pair speedup of matrix multiplication over a posting list scan.
_MATMUL_SPEEDUP = 200
_CELLS_PER_BATCH = 1 << 21


class ShingleSets(NamedTuple):
    """Sets of 64-bit hashes, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return one 64-bit hash per set."""
        return reduce_runs(mix64(self.values).view(np.int64), self.offsets)


def build_shingle_sets(texts: Texts, width: int) -> ShingleSets:
    """Return each text's distinct lower-cased shingles. Fewer than ``width`` words form a single shingle."""
    words = texts.words(lower=True)
    padded_sizes = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = counts_to_offsets(padded_sizes)[:-1]
    padded = np.zeros(padded_sizes.sum(), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(padded_sizes - width + 1, 0)
    values = window_hashes(padded, width)[concat_ranges(starts, counts)]
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_distinct = changes(values)
    is_distinct[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        values[is_distinct], counts_to_offsets(reduce_runs(is_distinct, offsets))
    )


def resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per distinct shingle, in input order, with its sole owner or ``SHARED_OWNER``."""
    order = np.argsort(shingles)
    offsets = run_offsets(shingles[order])
    sorted_owners = owners[order]
    distinct_indices = order[offsets[:-1]]
    owner_run_ids = np.cumsum(changes(sorted_owners))
    owners = owners.copy()
    owners[
        distinct_indices[owner_run_ids[offsets[:-1]] != owner_run_ids[offsets[1:] - 1]]
    ] = SHARED_OWNER
    distinct_indices.sort()
    return shingles[distinct_indices], owners[distinct_indices]


def overlaps(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    Left sets probe an inverted index of the right sets. Shingles with long posting lists on both
    sides are counted in bulk by multiplying incidence matrices.
    """
    vocabulary, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    codes = np.split(codes, [len(left.values)])
    set_ids = [counts_to_run_ids(left.sizes), counts_to_run_ids(right.sizes)]
    shape = (len(left.sizes), len(right.sizes))
    doc_freqs = [np.bincount(side, minlength=len(vocabulary)) for side in codes]
    is_frequent = doc_freqs[0] * doc_freqs[1] * _MATMUL_SPEEDUP > shape[0] * shape[1]
    column_by_code = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    num_frequent = int(is_frequent.sum())

    def build_incidence(side: int, start: int, count: int) -> np.ndarray:
        matrix = np.zeros((shape[side], count), np.float32)
        columns = column_by_code[codes[side]] - start
        in_range = (columns >= 0) & (columns < count)
        matrix[set_ids[side][in_range], columns[in_range]] = 1
        return matrix

    overlap_counts = np.zeros(shape, np.int64)
    step = _CELLS_PER_BATCH // max(shape)
    for start in range(0, num_frequent, step):
        count = min(step, num_frequent - start)
        overlap_counts += (
            build_incidence(0, start, count) @ build_incidence(1, start, count).T
        ).astype(np.int64)

    probes = np.flatnonzero(~is_frequent[codes[0]] & (doc_freqs[1][codes[0]] > 0))
    postings = np.argsort(codes[1])
    for chunk in slices(doc_freqs[1][codes[0][probes]], _CELLS_PER_BATCH):
        probe, posting = matches(codes[1][postings], codes[0][probes[chunk]])
        cells = (
            set_ids[0][probes[chunk][probe]] * shape[1] + set_ids[1][postings[posting]]
        )
        overlap_counts += np.bincount(cells, minlength=overlap_counts.size).reshape(
            shape
        )
    return overlap_counts


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges ``(left, right)``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
