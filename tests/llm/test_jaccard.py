import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotcast.llm import jaccard
from slotcast.llm.arrays import counts_to_offsets
from slotcast.llm.components import connected_components
from slotcast.llm.jaccard import drop_near_duplicates, jaccard_join
from slotcast.llm.shingle_sets import ShingleSets, overlaps
from slotcast.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)


def brute_force_near_duplicates(texts, width, threshold_percent):
    words = [split_words(text, lower=True) for text in texts]
    sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width, 0) + 1) if w}
        for w in words
    ]
    labels, degrees = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            degrees[a] += 1
            degrees[b] += 1
            merged = {labels[a], labels[b]}
            labels = [min(merged) if label in merged else label for label in labels]
    return [(len(shingles), *rest) for shingles, *rest in zip(sets, labels, degrees)]


def make_corpus():
    long_text = generate_text(1, 300)
    short_text = generate_text(2, 24)
    sliding_window_words = generate_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two   WORDS",
        long_text.upper(),
        *[long_text] * 3,
        *(apply_random_edits(long_text, seed, 1 + seed % 9) for seed in range(60)),
        *(
            " ".join(short_text.split()[: 24 - num_dropped])
            for num_dropped in range(22)
        ),
        *(" ".join(sliding_window_words[i : i + 200]) for i in range(0, 200, 8)),
        *(generate_text(seed, 3 + seed % 9, vocabulary=3) for seed in range(80)),
        *(
            f"{generate_text(4, 60)} {generate_text(seed, 30)}"
            for seed in range(100, 120)
        ),
        generate_text(5, 30_000),
        apply_random_edits(generate_text(5, 30_000), 1, 100),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, boundary, count_links",
    [(3, 90, None, False), (3, 90, 20, True), (5, 50, 256, False)],
)
def test_join_matches_brute_force(
    spark, monkeypatch, width, percent, boundary, count_links
):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 3000)
    texts = make_corpus()
    rows_by_id = collect_by_id(
        jaccard_join(
            documents(spark, texts), width, percent / 100, count_links, boundary
        )
    )
    expected = [
        row[: 2 + count_links]
        for row in brute_force_near_duplicates(texts, width, percent)
    ]
    assert [tuple(rows_by_id[doc_id])[1:] for doc_id in range(len(texts))] == expected


def test_cost_model_chooses_subsets_for_small_sets_of_frequent_shingles(spark):
    def make_sets(count, size, prefix_length, frequency):
        entry = F.struct(F.lit(frequency).alias("sets"), F.lit(1).alias("shingle"))
        columns = {
            "size": F.lit(size),
            "length": F.lit(prefix_length),
            "prefix": F.array_repeat(entry, prefix_length),
        }
        return spark.range(count).withColumns(columns)

    assert (
        jaccard._choose_size_boundary(
            make_sets(50_000, 20, 4, 2).union(make_sets(100, 200, 22, 2))
        )
        == 1
    )
    assert (
        jaccard._choose_size_boundary(
            make_sets(50_000, 20, 4, 900).union(make_sets(100, 200, 22, 2))
        )
        == 32
    )


def test_overlaps_sum_across_long_and_short_posting_lists():
    rng = random.Random(1)
    sides = [
        [{0, *rng.sample(range(2000), rng.randrange(30))} for _ in range(count)]
        for count in (70, 90)
    ]
    packed = (
        ShingleSets(
            np.array([v for shingles in side for v in shingles]),
            counts_to_offsets([len(shingles) for shingles in side]),
        )
        for side in sides
    )
    assert overlaps(*packed).tolist() == [
        [len(a & b) for b in sides[1]] for a in sides[0]
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, "a long, b long", edges)
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids_and_extra_columns(spark):
    a = generate_text(1, 200)
    b = generate_text(2, 200)
    c = generate_text(3, 200)
    rows = [
        (5, a),
        (2, apply_random_edits(a, 1, 1)),
        (None, a),
        (3, b),
        (3, b),
        (3, c),
        (None, "alone"),
        (7, None),
        (8, None),
    ]
    docs_df = create_small_dataframe(
        spark, "doc_id long, text string", rows
    ).withColumns({"row": F.lit(1), "first": F.lit(2)})
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(map(repr, (row[:2] for row in deduplicated_df.collect()))) == sorted(
        map(repr, [rows[1], *rows[4:]])
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
