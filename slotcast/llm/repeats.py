"""Exact substring deduplication of a corpus, using blockwise suffix sorting.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is a substring determined only by
the window's content (a minimizer), so equal windows have equal anchors at equal offsets.
Consecutive windows with the same anchor form a *segment*.

1. Spark partitions the suffixes into buckets by anchor. The windows in a segment are all distinct,
   so a single-segment bucket needs no further work, and its text is not shuffled for sorting.
2. The remaining buckets receive their text, with segments deduplicated before the shuffle. Oversized
   buckets are split on a longer substring that their windows must share, until none is oversized.
3. Tasks sort the suffixes of a few buckets at a time (see ``suffix_array``). A window is unique if
   it differs from both its neighbours in suffix order.
4. The bytes covered by non-unique windows are removed from each document.

Hashes are used only to partition suffixes; equality is checked on the bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import (
    changes,
    from_list_array,
    sliding_uint64_view,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_offsets,
)
from slotcast.llm.frames import (
    Columns,
    look_up,
    map_batches,
    map_groups,
    row_key,
    store,
    temp_column_name,
    with_text_columns,
)
from slotcast.llm.suffix_array import SuffixSorter
from slotcast.llm.texts import Texts, iter_text_chunks, hash_spans

# Bytes of text that a task sorts at a time.
BLOCK_BYTES = 1 << 21
_SEGMENTS_PER_BATCH = 20_000
_MAX_SLOTS = 128


def remove_repeats(
    docs: DataFrame, length: int = 200, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those in the same document. Matches
    never span documents. Adds or replaces these columns in ``docs`` (``doc_id``, ``text``):

    - ``removed``: the maximal removed spans, as ``(start, end)`` offsets into the UTF-8 bytes;
    - ``kept``: the remaining bytes. It is binary because a span may end inside a character.

    A null text is treated as empty. A duplicate row counts as a second occurrence, and both rows are returned.
    Null and duplicate ids are allowed. Buckets over ``bucket_bytes`` are split, which does not affect the result.
    """
    if length < 2 or bucket_bytes < 2 * length:
        raise ValueError(
            "length must be at least 2, and a bucket must hold two strings of that length"
        )
    keyed_docs = docs.select(row_key().alias("doc"), F.col("text").cast("string"))
    unique_anchor_runs = store(
        _group_runs_by_document(_find_unique_anchor_segments(keyed_docs, length))
    )
    shared_segments = map_batches(
        keyed_docs.join(unique_anchor_runs.hint("shuffle_hash"), "doc", "left"),
        partial(_extract_shared_segments, length=length),
        "doc long, start long, slot int, bytes binary",
    )
    segments = _build_bounded_buckets(
        shared_segments.withColumn("copies", F.lit(1)), length, bucket_bytes
    )
    runs = unique_anchor_runs.unionByName(
        _group_runs_by_document(_find_unique_runs(segments, length))
    )
    key_col = temp_column_name()
    runs_col = temp_column_name()
    runs = store(
        runs.groupBy(F.col("doc").alias(key_col)).agg(
            F.flatten(F.collect_list("runs")).alias(runs_col)
        )
    )
    return with_text_columns(
        docs.withColumn(key_col, row_key()).join(
            runs.hint("shuffle_hash"), key_col, "left"
        ),
        partial(_remove_repeated_windows, length=length),
        "removed array<struct<start: long, end: long>>, kept binary",
        runs_col,
    ).drop(key_col, runs_col)


def _num_slots(length: int) -> int:
    """Return the number of anchor offsets: a power of two that keeps the anchor at least a third of the window."""
    return min(1 << int(math.log2(2 * length // 3)), _MAX_SLOTS)


def _pack_runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pack each run of window start positions into one integer that sorts by position."""
    return (starts << 32) | (starts + counts)


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc").agg(F.collect_list("run").alias("runs"))


def _find_segments(
    texts: Texts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's text index, start, window count and anchor. Positions are buffer offsets."""
    num_slots = _num_slots(length)
    # Put each position's hash in the high bits and its index in the low bits, so ties go to the leftmost.
    minimizers = sliding_uint64_view(texts.data) << (
        8 * max(8 - (length - num_slots + 1), 0)
    )
    minimizers *= 0x9E3779B97F4A7C15
    minimizers &= 0xFFFFFFFF00000000
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    for level in range(num_slots.bit_length() - 1):
        minimizers = np.minimum(minimizers[: -(1 << level)], minimizers[1 << level :])
    is_start = changes(minimizers)
    is_start[texts.offsets[texts.offsets < len(is_start)]] = True
    starts = np.flatnonzero(is_start)
    text_ids = np.searchsorted(texts.offsets[:-1], starts, "right") - 1
    counts = (
        np.minimum(
            np.append(starts[1:], len(is_start)), texts.offsets[text_ids + 1] - length
        )
        - starts
    )
    valid = counts > 0
    return (
        text_ids[valid],
        starts[valid],
        counts[valid],
        (minimizers[starts[valid]] & 0xFFFFFFFF).astype(np.int64),
    )


def _find_unique_anchor_segments(keyed_docs: DataFrame, length: int) -> DataFrame:
    """Return the segments whose anchor is not shared with any other segment in the corpus."""

    def hash_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, texts in iter_text_chunks(batch["text"]):
            segments = np.stack(_find_segments(texts, length))
            for offset in range(0, segments.shape[1], _SEGMENTS_PER_BATCH):
                text_ids, starts, counts, anchors = segments[
                    :, offset : offset + _SEGMENTS_PER_BATCH
                ]
                yield {
                    "anchor": hash_spans(
                        texts.data, anchors, anchors + length - _num_slots(length) + 1
                    ).view(np.int64),
                    "doc": batch["doc"][rows].to_numpy()[text_ids],
                    "run": _pack_runs(starts - texts.offsets[text_ids], counts),
                }

    return (
        map_batches(keyed_docs, hash_anchors, "anchor long, doc long, run long")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("stretches"),
            F.min("doc").alias("doc"),
            F.min("run").alias("run"),
        )
        .filter(F.col("stretches") == 1)
    )


def _extract_shared_segments(batch: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Yield shared-anchor segments with their bytes. A window's *slot* increases as its anchor offset decreases."""
    for rows, texts in iter_text_chunks(batch["text"]):
        runs, offsets = from_list_array(batch["runs"][rows])
        segments = np.stack(_find_segments(texts, length))
        segments = segments[
            :,
            ~np.isin(
                segments[1],
                (runs >> 32) + np.repeat(texts.offsets[:-1], np.diff(offsets)),
            ),
        ]
        for offset in range(0, segments.shape[1], _SEGMENTS_PER_BATCH):
            text_ids, starts, counts, anchors = segments[
                :, offset : offset + _SEGMENTS_PER_BATCH
            ]
            yield {
                "doc": batch["doc"][rows].to_numpy()[text_ids],
                "start": starts - texts.offsets[text_ids],
                "slot": _num_slots(length) - 1 - (anchors - starts),
                "bytes": [
                    texts.raw[a:b]
                    for a, b in zip(
                        starts.tolist(), (starts + counts + length - 1).tolist()
                    )
                ],
            }


def _deduplicate_segments(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Return one row per distinct segment, bucketed by the bytes common to its ``width`` slots.

    ``doc`` and ``start`` are meaningful only for segments that occur once; only those can have unique windows.
    """
    deduplicated = segments.groupBy("bytes", "slot").agg(
        F.sum("copies").alias("copies"),
        F.min("doc").alias("doc"),
        F.min("start").alias("start"),
    )
    bucket_key = F.substring("bytes", width - F.col("slot") % width, length - width + 1)
    return deduplicated.withColumns(
        {"bucket": F.xxhash64(bucket_key), "size": F.length("bytes")}
    )


def _split_at_slots(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments at every slot that is a multiple of ``width``."""
    slot = F.col("slot")
    last_slot = F.col("slot") + F.col("size") - length
    exploded = segments.withColumn(
        "cell", F.explode(F.sequence(slot - slot % width, last_slot, F.lit(width)))
    )
    first = F.greatest("cell", slot)
    last = F.least(F.col("cell") + width - 1, last_slot)
    return exploded.select(
        "doc",
        "copies",
        (F.col("start") + first - slot).alias("start"),
        first.alias("slot"),
        F.substring("bytes", first - slot + 1, last - first + length).alias("bytes"),
    )


def _build_bounded_buckets(
    segments: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Assign distinct segments to size-bounded buckets. Terminates because a width-1 bucket is a single window."""
    finalized, width = [], _num_slots(length)
    while True:
        segments = store(_deduplicate_segments(segments, length, width))
        sizes = segments.groupBy("bucket").agg(F.sum("size").alias("size"))
        oversized = store(sizes.filter(F.col("size") > bucket_bytes).select("bucket"))
        if width == 1 or oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, segments)
        width = max(width // 4, 1)
        finalized.append(look_up(segments, oversized, "bucket", "bytes", "left_anti"))
        segments = _split_at_slots(
            look_up(segments, oversized, "bucket", "bytes", "left_semi"), length, width
        )


def _find_unique_runs(segments: DataFrame, length: int) -> DataFrame:
    """Find the runs of unique windows in the segments, one block at a time."""
    total_bytes = segments.agg(F.sum("size")).first()[0] or 0
    blocks = segments.withColumn(
        "block", F.pmod("bucket", F.lit(total_bytes // BLOCK_BYTES + 1))
    )
    return map_groups(
        blocks.select("block", "doc", "start", "copies", "size", "bytes"),
        ["block"],
        partial(_find_unique_windows, length=length),
        "doc long, run long",
    )


def _find_unique_windows(block: pa.Table, length: int) -> Columns:
    sizes = block["size"].to_numpy()
    offsets = counts_to_offsets(sizes)
    positions = concat_ranges(offsets[:-1], sizes - length + 1)
    sorter = SuffixSorter(b"".join(block["bytes"].to_pylist()))
    is_repeated = np.repeat(block["copies"].to_numpy() > 1, sizes)
    for suffixes in sorter.buckets(positions):
        matches_next = sorter.agree(suffixes[:-1], suffixes[1:], length)
        is_repeated[suffixes[:-1][matches_next]] = is_repeated[
            suffixes[1:][matches_next]
        ] = True

    is_unique = ~is_repeated[positions]
    positions = positions[is_unique]
    segment_ids = counts_to_run_ids(sizes - length + 1)[is_unique]
    run_bounds = run_offsets(positions - np.arange(len(positions)))
    run_starts = positions[run_bounds[:-1]]
    segment_ids = segment_ids[run_bounds[:-1]]
    starts = block["start"].to_numpy()[segment_ids] + run_starts - offsets[segment_ids]
    return {
        "doc": block["doc"].to_numpy()[segment_ids],
        "run": _pack_runs(starts, np.diff(run_bounds)),
    }


def _remove_repeated_windows(
    texts: Texts, unique_runs: pa.Array, length: int
) -> Columns:
    """Remove from each text the windows that fall outside its runs of unique windows."""
    runs, offsets = from_list_array(unique_runs)
    removed_spans, kept_bytes = [], []
    for row, (base, size) in enumerate(
        zip(texts.offsets.tolist(), texts.sizes.tolist())
    ):
        spans, cursor = [], 0
        for run in [
            *sorted(runs[offsets[row] : offsets[row + 1]].tolist()),
            max(size - length + 1, 0) << 32,
        ]:
            if run >> 32 > cursor:
                start = spans.pop()[0] if spans and spans[-1][1] >= cursor else cursor
                spans.append((start, (run >> 32) + length - 1))
            cursor = run & 0xFFFFFFFF
        bounds = [0, *(bound for span in spans for bound in span), size]
        removed_spans.append(spans)
        kept_bytes.append(
            b"".join(
                texts.raw[base + a : base + b]
                for a, b in zip(bounds[::2], bounds[1::2])
            )
        )
    return {"removed": removed_spans, "kept": kept_bytes}
