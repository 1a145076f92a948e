from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotcast.llm.repeats import remove_repeats
from slotcast.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from slotcast.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force_repeats(texts, length):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        raw[start : start + length]
        for raw in encoded
        for start in range(len(raw) - length + 1)
    )
    for raw in encoded:
        repeat_mask = np.zeros(len(raw) + 1, bool)
        for start in range(len(raw) - length + 1):
            repeat_mask[start : start + length] |= (
                window_counts[raw[start : start + length]] > 1
            )
        bounds = np.flatnonzero(np.diff(repeat_mask, prepend=False)).tolist()
        yield list(zip(bounds[::2], bounds[1::2])), bytes(
            byte for byte, is_repeat in zip(raw, repeat_mask) if not is_repeat
        )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"abc\xff", b"b" * 31]),
            st.integers(1, 70),
        ),
        max_size=6,
    )
)
def test_buckets_form_suffix_array_with_long_common_prefixes(fragments):
    text = b"".join(fragment * count for fragment, count in fragments)
    buckets = SuffixSorter(text).buckets(np.arange(len(text)), bucket_size=40)
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    "length, bucket_bytes", [(200, 1 << 20), (200, 1500), (9, 1 << 20)]
)
def test_remove_repeats_matches_brute_force(spark, length, bucket_bytes):
    passage = generate_text(1, 70)
    original = generate_text(2, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        *(apply_random_edits(original, seed, 5) for seed in range(6)),
        *(
            f"{generate_text(seed, 40)} {passage} {generate_text(seed + 50, 40)}"
            for seed in range(10, 40)
        ),
        *(
            f"{delimiter}{generate_text(3, 99)[:size]}{delimiter}"
            for delimiter, size in zip("!?", (199, 199))
        ),
        *(
            f"{delimiter}{generate_text(4, 99)[:size]}{delimiter}"
            for delimiter, size in zip("!?", (200, 200))
        ),
        f"{generate_text(5, 60)} between {generate_text(5, 60)}",
        generate_text(6, 80)[:150],
        generate_text(6, 80)[150:],
        generate_text(6, 80),
        "z" * 200,
        "w" * 201,
        "né " * 300,
        generate_text(7, 120_000),
    ]
    actual = collect_by_id(
        remove_repeats(documents(spark, texts), length, bucket_bytes)
    )
    for doc_id, (spans, kept_bytes) in enumerate(brute_force_repeats(texts, length)):
        assert (
            [tuple(span) for span in actual[doc_id].removed],
            actual[doc_id].kept,
        ) == (spans, kept_bytes), doc_id


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    first = generate_text(1, 80)
    second = generate_text(2, 80)
    third = generate_text(3, 80)
    docs = create_small_dataframe(
        spark,
        "doc_id long, text string",
        [(1, first), (1, first), (1, second), (None, third)],
    )
    docs = docs.withColumns({name: F.lit("given") for name in ("doc", "runs", "kept")})
    rows = remove_repeats(docs).collect()
    assert sorted(row.kept for row in rows) == sorted(
        [b"", b"", second.encode(), third.encode()]
    )
    assert {(row.doc, row.runs) for row in rows} == {("given", "given")}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
