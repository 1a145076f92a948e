"""Compare report queries on the sample tables with reference implementations."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from slotcast.llm import queries
from tests.llm import test_jaccard, test_pii, test_quality, test_repeats
from tests.llm.corpus import split_words


@pytest.fixture
def texts(data_root):
    return (
        pq.read_table(data_root / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture
def report(spark, data_root):
    return lambda query: sorted(query(spark, str(data_root / "sf0.001")).collect())


def test_repeated_strings(report, texts):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, test_repeats.brute_force_repeats(texts, 200)
        )
    ]
    assert [row[1:5] for row in report(queries.repeated_string_removal)] == expected


def test_near_duplicates(report, texts):
    expected = test_jaccard.brute_force_near_duplicates(texts, 3, 90)
    assert any(links for _, _, links in expected)
    assert [row[1:] for row in report(queries.near_duplicate_groups)] == expected


def test_pii_spans(report, texts):
    for row, text in zip(report(queries.personal_data_spans), texts, strict=True):
        spans = [
            ":".join(map(str, span)) for span in test_pii.find_reference_spans(text)
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_quality_verdicts(report, texts):
    for row, text in zip(report(queries.quality_verdicts), texts, strict=True):
        assert row[1:6] == test_quality.plain_counts(text)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_benchmark_contamination(report, texts, data_root):
    benchmark_items = pq.read_table(data_root / "sf0.001" / "benchmark.parquet")[
        "text"
    ].to_pylist()
    expected = [any(item in text for item in benchmark_items) for text in texts]
    assert (
        any(expected)
        and [row.contaminated for row in report(queries.benchmark_leaks)] == expected
    )


def test_source_mix(report, texts):
    rows = report(queries.source_mix)
    sampled_word_counts = Counter()
    assert [row["size"] for row in rows] == [len(split_words(text)) for text in texts]
    for row in rows:
        sampled_word_counts[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_word_counts) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    for (source, target), word_count in sampled_word_counts.items():
        assert (
            abs(word_count - target)
            <= max(row["size"] for row in rows if row.source == source) / 2
        )


def test_detected_page_languages_match_declared_languages(report):
    assert all(row.lang == row.declared_lang for row in report(queries.page_languages))
