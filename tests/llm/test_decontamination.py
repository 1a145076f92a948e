import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast
from pyspark.sql import functions as F

from slotcast.llm import decontamination
from slotcast.llm.decontamination import drop_contaminated, mark_contamination
from slotcast.llm.simhash import HammingIndex, tokenize_normalized
from slotcast.llm.texts import Texts
from slotcast.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)

BENCHMARK_ITEMS = [
    generate_text(seed, size) for seed, size in enumerate((5, 14, 14, 30, 59, 120), 500)
]


def make_benchmark(spark, rows):
    return create_small_dataframe(spark, "item_id long, text string", rows)


def split_words_without_punctuation(text):
    normalized = re.sub(
        "[\x80-\xbf\u2000-\u206f\u3000-\u3003\u3008-\u301f\ufeff-\uff0f]",
        " ",
        (text or "").casefold(),
    )
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", normalized)


def find_best_window(text, item):
    def build_shingles(words):
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    def to_weighted_multiset(shingles):
        return Counter(
            {
                shingle: n * sum(min(len(word.encode()), 16) for word in shingle)
                for shingle, n in Counter(shingles).items()
            }
        )

    doc_shingles, item_shingles = (
        build_shingles(split_words_without_punctuation(s)) for s in (text, item)
    )
    windows = [
        to_weighted_multiset(doc_shingles[i : i + len(item_shingles)])
        for i in range(max(len(doc_shingles) - len(item_shingles), 0) + 1)
    ]
    scores = [
        (window & to_weighted_multiset(item_shingles)).total()
        / (window | to_weighted_multiset(item_shingles)).total()
        for window in windows
    ]
    return max(scores), scores.index(max(scores))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.none() | st.text("aZ9 \x00\n-’\xa0¿À×ÞßΣςЖ\u206f\u2070。々，😀"),
        min_size=1,
        max_size=4,
    )
)
def test_tokenizer_matches_reference_implementation(texts):
    words = tokenize_normalized(Texts(pa.array(texts, pa.string())))
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [
        word for text in texts for word in split_words_without_punctuation(text)
    ]


@pytest.mark.parametrize("radius", [0, 7, 15, 26])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    groups = rng.integers(0, 3, 300)
    queries = fingerprints ^ np.packbits(
        rng.random((300, 64)) < rng.random((300, 1)) / 2
    ).view(np.uint64)
    expected = np.nonzero(
        (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
        & (groups[:, None] == groups)
    )
    assert np.array_equal(
        HammingIndex(fingerprints, groups, radius).search(queries, groups), expected
    )


def test_leaks_match_brute_force_at_max_radius(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 600)
    texts = [
        *EDGE_CASE_TEXTS,
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[3][:80],
        BENCHMARK_ITEMS[3][80:],
        f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}",
    ]
    texts += [
        f"{generate_text(n, n % 7)} {apply_random_edits(item, n, n % 4)} {generate_text(n, 9)}"
        for n in range(8)
        for item in BENCHMARK_ITEMS
    ]
    texts += [
        " ".join(item.split()[span])
        for item in BENCHMARK_ITEMS
        for span in (slice(-1), slice(2, None), slice(3, -4))
    ]
    marked_df = mark_contamination(
        documents(spark, texts, 1),
        make_benchmark(spark, enumerate(BENCHMARK_ITEMS)),
        threshold=0.6,
        radius=64,
    )
    rows_by_id = collect_by_id(marked_df)
    for doc_id, text in enumerate(texts):
        windows = [
            (item_id, *find_best_window(text, item))
            for item_id, item in enumerate(BENCHMARK_ITEMS)
        ]
        assert [tuple(leak) for leak in rows_by_id[doc_id].leaks] == [
            window for window in windows if window[1] >= 0.6
        ]


def test_defaults_detect_reformatted_and_edited_copies_at_any_offset(spark):
    contaminated = [
        f"{generate_text(1, 150_000)} {BENCHMARK_ITEMS[1]}",
        BENCHMARK_ITEMS[2].upper().replace(" ", ",\n"),
        "yes no",
    ]
    contaminated += [
        f"{generate_text(seed, 30)} {apply_random_edits(BENCHMARK_ITEMS[5], seed, 1)} {generate_text(seed, 30)}"
        for seed in range(40)
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 300) for seed in range(20)),
        BENCHMARK_ITEMS[5][:300],
        "no yes",
    ]
    docs_df = documents(spark, clean + contaminated).withColumn("leaks", F.lit("given"))
    benchmark_df = make_benchmark(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            *enumerate(BENCHMARK_ITEMS),
            (7, None),
            (8, ""),
            (None, "yes no"),
        ],
    )
    clean_rows = drop_contaminated(docs_df.union(docs_df), benchmark_df).collect()
    assert sorted(row.doc_id for row in clean_rows) == sorted([*range(len(clean))] * 2)
    assert {row.leaks for row in clean_rows} == {"given"}


@pytest.mark.parametrize("options", [{}, {"radius": 0}])
def test_detects_all_copies_that_barely_meet_threshold(spark, options):
    items = [generate_text(seed, 52) for seed in range(4)]
    texts = [apply_random_edits(items[seed % 4], seed, 1) for seed in range(600)]
    rows_by_id = collect_by_id(
        mark_contamination(
            documents(spark, texts, 1),
            make_benchmark(spark, enumerate(items)),
            **options,
        )
    )
    for doc_id, text in enumerate(texts):
        window = (doc_id % 4, *find_best_window(text, items[doc_id % 4]))
        assert [tuple(leak) for leak in rows_by_id[doc_id].leaks] == [window] * (
            window[1] >= 0.8
        )


def test_items_shorter_than_a_shingle_require_full_match(spark):
    # The items and texts are synthetic.
    benchmark_df = make_benchmark(
        spark, enumerate(["Quillon", "name the red moon", "?!", BENCHMARK_ITEMS[0]])
    )
    texts = [
        "Now NAME the red moon, Quillon!",
        "name the red",
        "moon",
        "name the pale red moon ?!",
        BENCHMARK_ITEMS[0],
    ]
    rows_by_id = collect_by_id(
        mark_contamination(documents(spark, texts, 1), benchmark_df)
    )
    leaks = [[tuple(leak) for leak in rows_by_id[doc_id].leaks] for doc_id in range(5)]
    assert leaks == [[(0, 1, 5), (1, 1, 1)], [], [], [], [(3, 1, 0)]]


def test_detects_typographic_variants_and_truncated_copies(spark):
    # The question is synthetic.
    question = "Which of Zoé's three answers - if any - isn't the one that Émile Weiß would spell as Жук?"
    variants = [
        question.replace("'", "’").replace(" - ", "—"),
        f"«{question.upper()}»",
        question.replace(" ", "\xa0"),
    ]
    words = BENCHMARK_ITEMS[4].split()
    truncated = [" ".join(words[:-1]), " ".join(words[3:])]
    halves = [" ".join(words[:30]), " ".join(words[26:])]
    docs_df = documents(spark, [*variants, *truncated, None, *halves], 1)
    rows_by_id = collect_by_id(
        mark_contamination(
            docs_df, make_benchmark(spark, [(1, question), (2, BENCHMARK_ITEMS[4])])
        )
    )
    assert [
        [leak.item_id for leak in rows_by_id[doc_id].leaks] for doc_id in range(8)
    ] == [[1], [1], [1], [2], [2], [], [], []]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_multi_block_benchmark_matches_single_block_and_destroys_broadcasts(
    spark, monkeypatch, broadcast_rows
):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, *BENCHMARK_ITEMS, " ".join(BENCHMARK_ITEMS)], 1
    ).withColumn("leaks", F.lit("given"))
    docs_df = docs_df.union(docs_df)
    benchmark_df = make_benchmark(
        spark, [*enumerate(BENCHMARK_ITEMS), (None, BENCHMARK_ITEMS[1])]
    )
    single_block_rows = (
        mark_contamination(docs_df, benchmark_df).orderBy("doc_id").collect()
    )

    events = []
    original_share = decontamination.share
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        decontamination,
        "share",
        lambda *args: events.append("sent") or original_share(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: events.append("released") or original_destroy(broadcast),
    )
    monkeypatch.setattr(
        decontamination, "BLOCK_BYTES", len("".join(BENCHMARK_ITEMS).encode())
    )
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    assert (
        mark_contamination(docs_df, benchmark_df).orderBy("doc_id").collect()
        == single_block_rows
    )
    assert events == ["sent", "released"] * 2


def test_empty_tables(spark):
    assert (
        mark_contamination(
            documents(spark, []), make_benchmark(spark, enumerate(BENCHMARK_ITEMS))
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), make_benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
