"""Detect benchmark contamination in training documents.

Each document is scanned with sliding windows of each item's size. A window is a candidate if its
SimHash is within a Hamming radius of an item's, and candidates are verified by exact weighted Jaccard
similarity. SimHash can miss a near-duplicate at any radius, so a window is also a candidate if it
contains one of the item's key shingles, as every match must. Windows with too little weight in benchmark
shingles to reach the threshold are pruned before fingerprinting, which does not affect results. The
benchmark is broadcast one bounded-size block at a time, so the search does not shuffle documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import (
    changes,
    matches,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    reduce_runs,
    slices,
)
from slotcast.llm.frames import (
    Columns,
    salted_join,
    share,
    store,
    temp_column_name,
    with_text_columns,
)
from slotcast.llm.simhash import (
    HammingIndex,
    Shingles,
    tokenize_normalized,
    weighted_jaccard,
)
from slotcast.llm.texts import Texts
from slotcast.operators.grouping import union_all
from slotcast.sources.scratch import BROADCAST_ROWS

LEAKS_SCHEMA = "array<struct<item_id: long, similarity: double, first_word: long>>"
# Target size of the benchmark text indexed and broadcast in one block.
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22
_WORK_BATCH_SIZE = 1 << 15


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    radius: int = 15,
) -> DataFrame:
    """Add or replace a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) found in ``text``.

    Each entry holds the ``item_id`` and the best window's ``similarity`` and ``first_word``; ties go to the
    earliest window. Every window that reaches ``threshold`` is found, regardless of ``radius``. A text
    shorter than an item is treated as one window, so a standalone item is found even with a few words missing.

    An item with fewer than ``width`` words is a single shingle and matches wherever its words appear
    consecutively. Texts and items that are null, empty or have no words never match. Duplicate items
    are reported once; duplicate documents are each marked.

    Documents are scanned once per ``BLOCK_BYTES`` of benchmark text, so memory does not grow with benchmark size.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold in (0, 1]")
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    n_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BLOCK_BYTES + 1

    def broadcast_index(block_id: int) -> Broadcast:
        block = items.filter(
            (F.length("text") > 0)
            & (F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block_id)
        )
        return share(
            docs.sparkSession, _build_indexes(block.toArrow(), width, threshold, radius)
        )

    return (
        _search_index(docs, broadcast_index(0))
        if n_blocks == 1
        else _search_in_passes(docs, map(broadcast_index, range(n_blocks)))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows flagged by ``mark_contamination``, leaving the input columns unchanged."""
    row_col = temp_column_name()
    marked = mark_contamination(
        docs.select("text", F.struct("*").alias(row_col)), benchmark, **kwargs
    )
    return marked.filter(F.size("leaks") == 0).select(f"{row_col}.*")


def _search_index(docs: DataFrame, index: Broadcast) -> DataFrame:
    marked = with_text_columns(
        docs, partial(_find_leaks, index=index), f"leaks {LEAKS_SCHEMA}"
    )
    return marked.withColumn("leaks", F.sort_array("leaks"))


def _search_in_passes(docs: DataFrame, indexes: Iterable[Broadcast]) -> DataFrame:
    """Materialize each block's hits and destroy its broadcast before building the next, then join the hits to ``docs``."""
    key_col = temp_column_name()
    leaks_col = temp_column_name()
    block_hits = []
    keyed_docs = docs.withColumn(key_col, F.xxhash64("text"))
    for index in indexes:
        block_hits.append(
            store(
                _search_index(keyed_docs, index).select(
                    key_col, F.explode("leaks").alias(leaks_col)
                )
            )
        )
        index.destroy()
    hits = union_all(*block_hits)
    leaks = hits.groupBy(key_col).agg(
        F.sort_array(F.collect_set(leaks_col)).alias(leaks_col)
    )
    if hits.count() <= BROADCAST_ROWS:
        marked = keyed_docs.join(F.broadcast(leaks), key_col, "left")
    else:
        marked = salted_join(keyed_docs, leaks, key_col, F.spark_partition_id(), "left")
    return marked.withColumn(
        "leaks", F.coalesce(leaks_col, F.array().cast(LEAKS_SCHEMA))
    ).drop(key_col, leaks_col)


def _find_leaks(texts: Texts, index: Broadcast) -> Columns:
    best_hits = [{} for _ in range(len(texts))]
    for text_idx, item_id, similarity, first_word in chain.from_iterable(
        subindex.search(texts) for subindex in index.value
    ):
        best_hits[text_idx][item_id] = max(
            (similarity, -first_word), best_hits[text_idx].get(item_id, (0, 0))
        )
    return {
        "leaks": [
            [
                (item_id, score, -neg_start)
                for item_id, (score, neg_start) in hits.items()
            ]
            for hits in best_hits
        ]
    }


def _build_indexes(
    items: pa.Table, width: int, threshold: float, radius: int
) -> list[_BenchmarkIndex]:
    """Build one index per shingle width in a block: ``width``, or the word count for shorter items."""
    widths = np.minimum(
        tokenize_normalized(Texts(items["text"].combine_chunks())).counts, width
    )
    return [
        _BenchmarkIndex(items.filter(widths == w), w, threshold, radius)
        for w in set(widths.tolist()) - {0}
    ]


class _BenchmarkIndex:
    """A search index over benchmark items with the same shingle width. Sizes are measured in shingles."""

    def __init__(self, items: pa.Table, width: int, threshold: float, radius: int):
        self._width, self._threshold = width, threshold
        self._ids = items["item_id"].to_pylist()
        self._items = Shingles.of(Texts(items["text"].combine_chunks()), width)
        hashes, weights, offsets = self._items
        sizes = np.diff(offsets)
        self._near = HammingIndex(
            self._items.fingerprints(offsets[:-1], sizes), sizes, radius
        )
        self._items_of_size = np.bincount(sizes)
        self._least_weight = np.full(len(self._items_of_size), np.inf)
        np.minimum.at(self._least_weight, sizes, reduce_runs(weights, offsets))

        size_by_shingle = np.repeat(sizes, sizes)
        order = np.lexsort((size_by_shingle, hashes))
        order = order[changes(hashes[order]) | changes(size_by_shingle[order])]
        self._shingles = hashes[order]
        self._size_of_shingle = size_by_shingle[order]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[hashes >> (64 - _FILTER_BITS)] = True
        self._keys, self._item_of_key = self._key_shingles()

    def search(self, texts: Texts) -> Iterator[tuple[int, int | None, float, int]]:
        """Yield the text index, item id, similarity and first word position of each verified window."""
        shingles = Shingles.of(texts, self._width)
        windows = np.stack(self._hopeful_windows(shingles))
        for batch in slices(
            windows[2] + self._items_of_size[windows[2]], _WORK_BATCH_SIZE
        ):
            text_idx, starts, sizes = windows[:, batch]
            lengths = np.minimum(sizes, shingles.offsets[text_idx + 1] - starts)
            for window_idx, item_idx in zip(
                *self._candidates(shingles, starts, lengths, sizes)
            ):
                start = starts[window_idx]
                item_bag = self._items.bag(
                    self._items.offsets[item_idx], sizes[window_idx]
                )
                similarity = weighted_jaccard(
                    shingles.bag(start, lengths[window_idx]), item_bag
                )
                if similarity >= self._threshold:
                    yield text_idx[window_idx], self._ids[
                        item_idx
                    ], similarity, start - shingles.offsets[text_idx[window_idx]]

    def _key_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted prefix-filter keys (hash plus item size) and their item indices.

        Key shingles are an item's rarest shingles, with enough total weight that any match must contain one.
        """
        hashes, weights, offsets = self._items
        item_idx = counts_to_run_ids(np.diff(offsets))
        keys = hashes + np.diff(offsets).astype(np.uint64)[item_idx]
        _, key_idx, key_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        order = np.lexsort((key_counts[key_idx], item_idx))
        cum_weights = counts_to_offsets(weights[order])
        max_missing_weight = np.ceil(
            (1 - self._threshold) * np.diff(cum_weights[offsets])
        )
        prefix_idx = order[
            cum_weights[:-1] - cum_weights[offsets[item_idx]]
            <= max_missing_weight[item_idx]
        ]
        _, unique_idx = np.unique(
            key_idx[prefix_idx] << 32 | item_idx[prefix_idx], return_index=True
        )
        return keys[prefix_idx[unique_idx]], item_idx[prefix_idx[unique_idx]]

    def _candidates(
        self,
        shingles: Shingles,
        starts: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(window, item)`` indices of same-size pairs that are within the radius or share a key shingle."""
        window_idx, item_idx = self._near.search(
            shingles.fingerprints(starts, lengths), sizes
        )
        window_by_shingle = counts_to_run_ids(lengths)
        hit_idx, key_idx = matches(
            self._keys,
            shingles.hashes[concat_ranges(starts, lengths)]
            + sizes.astype(np.uint64)[window_by_shingle],
        )
        return np.divmod(
            np.union1d(
                window_idx << 32 | item_idx,
                window_by_shingle[hit_idx] << 32 | self._item_of_key[key_idx],
            ),
            1 << 32,
        )

    def _hopeful_windows(
        self, shingles: Shingles
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and size of windows sharing enough shingle weight with same-size items.

        A window may extend past the end of a text only if it starts at the beginning of that text.
        """
        candidate_idx = np.flatnonzero(
            self._filter[(shingles.hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        hit_idx, entry_idx = matches(self._shingles, shingles.hashes[candidate_idx])
        # Pack window size and position into one key so a single sorted array holds the hits for all sizes.
        hit_keys = np.sort(
            self._size_of_shingle[entry_idx] << 32 | candidate_idx[hit_idx]
        )
        cum_weights = counts_to_offsets(shingles.weights[hit_keys & 0xFFFFFFFF])

        def has_min_weight(start_keys: np.ndarray) -> np.ndarray:
            sizes = start_keys >> 32
            start_weight, end_weight = cum_weights[
                np.searchsorted(hit_keys, [start_keys, start_keys + sizes])
            ]
            return (end_weight - start_weight) / self._least_weight[
                sizes
            ] >= self._threshold

        # Enumerate windows by their first hit; the window starting at that hit is an upper bound on their hits.
        window_counts = np.minimum.reduce(
            [np.diff(hit_keys, prepend=0), hit_keys >> 32, (hit_keys & 0xFFFFFFFF) + 1]
        ) * has_min_weight(hit_keys)
        windows = concat_ranges(hit_keys - window_counts + 1, window_counts)
        sizes, starts = np.divmod(windows[has_min_weight(windows)], 1 << 32)
        text_idx = np.searchsorted(shingles.offsets, starts, "right") - 1
        is_valid = (starts + sizes <= shingles.offsets[text_idx + 1]) | (
            starts == shingles.offsets[text_idx]
        )
        return text_idx[is_valid], starts[is_valid], sizes[is_valid]
