from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotcast.llm.additive_model import fit_additive_model
from slotcast.llm.monotone_trees import fit_forest
from slotcast.llm.quality import apply_quality_rules, drop_low_quality, score_quality
from slotcast.llm.queries import quality_scores, read_table
from slotcast.llm.statistics import (
    COUNT_COLUMNS,
    feature_matrix,
    sample_labelled_examples,
    text_statistics,
)
from slotcast.llm.texts import Texts
from slotcast.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


TEXT_FRAGMENTS = [
    "a ",
    "a b ",
    "A ",
    "\n",
    "a\n",
    "\r\n",
    "\x0b",
    "\x00",
    "é\xa0",
    "#|",
    "longer-than-eight ",
]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_text_statistics_match_reference_counts(texts):
    texts = [*texts, *(2 * (text or "") for text in texts)]
    stats = text_statistics(Texts(pa.array(texts, pa.string())))
    assert list(zip(*(stats[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )
    assert np.isfinite(feature_matrix(stats)).all()


def test_forest_enforces_monotonic_constraints_on_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = (
        features[:, 0]
        + np.sin(12 * features[:, 0]) / 3
        - features[:, 1]
        + np.abs(features[:, 2] - 0.5)
    )
    labels = (signal > 0.25).astype(float)
    unconstrained, constrained = (
        fit_forest(features[:2000], labels[:2000], np.array(signs))
        for signs in ((0, 0, 0), (1, -1, 0))
    )
    assert (
        (constrained.probability(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.8

    def compute_probability_deltas(forest, feature_index):
        grid = np.repeat(features[:40, None], 101, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 101)
        return np.diff(forest.probability(grid.reshape(-1, 3)).reshape(40, 101))

    assert compute_probability_deltas(unconstrained, 0).min() < -0.01
    assert (
        compute_probability_deltas(constrained, 0).min() > -1e-12
        and compute_probability_deltas(constrained, 1).max() < 1e-12
    )


def test_additive_model_learns_pure_interaction():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)
    accuracy = {}
    for num_pairs in (0, 1):
        model = fit_additive_model(features[:3000], labels[:3000], num_pairs)
        accuracy[num_pairs] = (
            (model.probability(features[3000:]) > 0.5) == labels[3000:]
        ).mean()
    assert model.terms[-1].features == (1, 3)
    assert accuracy[0] < 0.6 and accuracy[1] > 0.9


def test_both_filters_are_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model_results = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    rule_results = apply_quality_rules(docs, labels.filter("doc_id % 3 > 0")).filter(
        "NOT base_failed"
    )
    rule_results = rule_results.join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    ).collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in model_results
                    if row.quality == quality
                ]
            )
            > 0.85
        )
        assert (
            np.mean(
                [row.kept == quality for row in rule_results if row.quality == quality]
            )
            > 0.85
        )


def test_only_hard_rules_apply_without_labels(spark):
    passage = generate_text(1, 5)
    texts = [
        generate_text(2, 10),
        f"{passage} {generate_text(3, 40)} {passage}",
        f"{passage} {generate_text(3, 39)} {passage}",
        generate_text(2, 9),
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS, "again " * 200_000]).withColumns(
        {"kept": F.lit(7), "score": F.lit("x")}
    )
    invalid_labels = create_small_dataframe(
        spark, LABELS_SCHEMA, [(None, 1), (0, None)]
    )
    assert sorted(
        tuple(row)
        for row in drop_low_quality(docs.union(docs), invalid_labels).collect()
    ) == [(doc_id, texts[doc_id], 7, "x") for doc_id in (0, 0, 1, 1)]
    assert {
        row.score for row in collect_by_id(score_quality(docs, invalid_labels)).values()
    } == {0.5}
    assert (
        apply_quality_rules(docs.limit(0), invalid_labels).collect()
        == score_quality(docs.limit(0), invalid_labels).collect()
        == []
    )


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    docs = create_small_dataframe(
        spark,
        "doc_id long, text string",
        [(n % 10, generate_text(n, 20)) for n in range(100)],
    )
    features, labels = sample_labelled_examples(
        docs,
        create_small_dataframe(
            spark, LABELS_SCHEMA, [(n // 2, n % 2) for n in range(400)]
        ),
        8,
    )
    assert len(features) == 8 and set(labels) == {0.5}
