"""Tests for interval operators against brute-force reference results."""

import random
from collections import Counter

import pytest

from slotcast.operators.intervals import BinnedBreaks, merge_intervals
from tests.support import make_frame, rows

SPANS_SCHEMA = "key string, start_s double, end_s bigint"
BREAKS_SCHEMA = "key string, break_start bigint, break_end bigint"


def test_adjacent_intervals_do_not_overlap(spark):
    breaks_df = make_frame(
        spark,
        BREAKS_SCHEMA,
        [("k", 90, 110), ("k", 150, 200), ("k", 160, 170), ("k", 50, 100)],
    )
    overlaps_df = BinnedBreaks(breaks_df, ["key"]).overlaps(
        make_frame(spark, SPANS_SCHEMA, [("k", 100.0, 160)])
    )
    assert rows(overlaps_df, "break_start", "overlap") == [(90, 10), (150, 10)]


@pytest.mark.parametrize(
    ("min_bin", "max_bins"), [(1, 5000), (7, 256), (900, 256), (1, 3)]
)
def test_overlap_join_matches_brute_force_for_any_bin_size(spark, min_bin, max_bins):
    rng = random.Random(min_bin)

    def generate_intervals(count):
        starts = [rng.randrange(-200, 800) for _ in range(count)]
        return [
            (rng.choice(["a", "b", None]), start, start + rng.randrange(-5, 90))
            for start in starts
        ]

    spans = [(key, start - 0.25, end) for key, start, end in generate_intervals(150)]
    spans += [("a", -1e300, 10**12), ("a", None, 5), ("b", 1.0, None), ("c", 0.0, 9)]
    breaks = generate_intervals(30) * 2 + [("b", 300, 4 * 10**9), ("a", None, 7)]
    expected = Counter(
        (
            key,
            start,
            end,
            break_start,
            break_end,
            min(end, break_end) - max(start, break_start),
        )
        for key, start, end in spans
        for break_key, break_start, break_end in breaks
        if None not in (key, start, end, break_start, break_end)
        and key == break_key
        and min(end, break_end) > max(start, break_start)
    )

    overlaps_df = BinnedBreaks(
        make_frame(spark, BREAKS_SCHEMA, breaks), ["key"], min_bin, max_bins
    ).overlaps(make_frame(spark, SPANS_SCHEMA, spans))
    actual = Counter()
    for *pair, copies in rows(
        overlaps_df,
        "key",
        "start_s",
        "end_s",
        "break_start",
        "break_end",
        "overlap",
        "copies",
    ):
        actual[tuple(pair)] += copies
    assert actual == expected


def test_merges_transitive_overlaps_but_not_adjacent_intervals(spark):
    spans = [
        (0, 100),
        (10, 20),
        (30, 40),
        (30, 40),
        (90, 120),
        (120, 130),
        (120, 125),
        (200, 201),
    ]
    breaks_df = make_frame(spark, BREAKS_SCHEMA, [(None, *span) for span in spans])
    merged_df = merge_intervals(breaks_df, ["key"], "break_start", "break_end")
    assert rows(merged_df) == [(None, 0, 120), (None, 120, 130), (None, 200, 201)]
