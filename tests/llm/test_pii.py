"""All names, addresses, numbers and credentials in these tests are synthetic."""

import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotcast.llm import crf
from slotcast.llm.pii import find_pii, fit_tagger, mask_pii
from slotcast.llm.pii_examples import generate_synthetic_examples
from slotcast.llm.pii_patterns import passes_luhn, find_pattern_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_synthetic_examples(spark))


def find_reference_spans(text):
    def digits(value):
        return re.sub(r"\D", "", value)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1000, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._-+ (é", "a@b.c", "1.", "255.", "256", "0000", "+1 ", "4242", "1.2.3"]
        ),
        max_size=25,
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_patterns_run_in_linear_time_and_validate_card_checksums():
    start_time = time.perf_counter()
    assert find_pattern_spans(f"{'7' * 300_000} @ {'0' * 5000}1.2.3.4") == [
        ("ip", 300_003, 305_010)
    ]
    assert time.perf_counter() - start_time < 20
    assert (
        passes_luhn("4111111111111111")
        and passes_luhn("79927398713")
        and not passes_luhn("4111111111111112")
    )


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    sequences = crf.Sequences(
        rng.integers(0, 3, 10), [["a"], ["a", "b"], ["c"]], np.array([3, 1, 4, 2])
    )
    labels = rng.integers(0, 3, 10)
    model = crf.fit_crf(sequences, labels, 3, steps=0)
    model.weights[:], model.transitions[:] = rng.normal(
        size=model.weights.shape
    ), 3 * rng.normal(size=(3, 3))
    batch = crf._PackedBatch(sequences, model.feature_ids)
    lines = np.split(np.arange(10), [3, 4, 8])

    def score_paths(line):
        emissions = batch.emissions(model.weights)[:, np.argsort(batch.tokens)].astype(
            float
        )
        paths = map(np.array, product(range(3), repeat=len(line)))
        return {
            tuple(path): emissions[path, line].sum()
            + model.transitions[path[:-1], path[1:]].sum()
            for path in paths
        }

    def log_likelihood():
        return sum(
            score_paths(line)[tuple(labels[line])]
            - np.logaddexp.reduce([*score_paths(line).values()])
            for line in lines
        )

    assert model.decode(sequences).tolist() == [
        state
        for scores in map(score_paths, lines)
        for state in max(scores, key=scores.get)
    ]
    gradients = crf._compute_gradients(model, batch, np.eye(3)[:, labels[batch.tokens]])
    baseline = log_likelihood()
    for params, gradient, index in zip(
        (model.weights, model.transitions), gradients, [(1, 0, 2), (2, 1)]
    ):
        params[index] += 1e-3
        assert (log_likelihood() - baseline) / 1e-3 == pytest.approx(
            gradient[index], abs=0.01
        )
        params[index] -= 1e-3


@pytest.mark.parametrize("lead", [-50, 0, 4, 8, 12, 100])
def test_skipping_high_confidence_tokens_matches_full_viterbi(lead):
    rng = np.random.default_rng(lead + 50)
    lengths = np.append(rng.integers(1, 9, 300), 2000)
    sequences = crf.Sequences(
        rng.integers(0, 9, lengths.sum()), [[name] for name in "abcdefghi"], lengths
    )
    model = crf.fit_crf(sequences, np.zeros(lengths.sum(), int), 4, steps=0)
    model.weights[:], model.transitions[:] = rng.normal(
        size=model.weights.shape
    ), 2 * rng.normal(size=(4, 4))
    model.weights[crf.CONTEXT_OFFSETS.index(0), :, 0] += lead
    scores = crf._ContextFeatures(sequences, model.feature_ids).emissions(model.weights)
    assert np.array_equal(
        model.decode(sequences), crf._viterbi(scores, model.transitions, lengths)
    )


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = find_pii(
        generate_synthetic_examples(spark, 500, seed=1).withColumnRenamed(
            "spans", "truth"
        ),
        tagger,
    ).collect()
    correct = sum(len(set(row.spans) & set(row.truth)) for row in rows)
    assert correct > 0.9 * sum(len(row.truth) for row in rows) and correct > 0.9 * sum(
        len(row.spans) for row in rows
    )


def test_tagger_supplements_pattern_spans_and_preserves_clean_text(spark, tagger):
    expected_by_text = {
        "é😀 write to ann@example.org, from 192.0.2.7": "é😀 write to [EMAIL], from [IP]",
        "paid with 4111 1111 1111 1111 or +1 (202) 555-0143.": "paid with [CARD] or [PHONE].",
        "😀 ask Dr. Ivo Marsh, on (202) 555-0143 today": "😀 ask Dr. [NAME], on [PHONE] today",
        'set token = "0f3a9c1e5b7d2f4a6c8e0b1d3f5a7c9e" and\nrun': 'set token = "[SECRET]" and\nrun',
        "mail ann [at] example [dot] org soon": "mail [EMAIL] soon",
        "both 192.0.2.7@example.org": "both [EMAIL]",
        f"{generate_text(1, 30_000)} 078-05-1120": f"{generate_text(1, 30_000)} [ACCOUNT]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Version 2.0. of JavaScript cost $12.50 in 1999-2004, ÉRÉIERAI order 4111111111111112 key points",
    ]
    docs = documents(spark, [*expected_by_text, *clean_texts]).withColumn(
        "spans", F.lit(0)
    )
    masked = collect_by_id(mask_pii(docs, tagger))
    detected = collect_by_id(find_pii(docs, tagger))
    assert [masked[doc_id].text for doc_id in sorted(masked)] == [
        *expected_by_text.values(),
        *clean_texts,
    ]
    assert all(set(row.base_spans) <= set(row.spans) for row in detected.values())
    assert [tuple(span) for span in detected[5].spans] == [
        ("email", 5, 26),
        ("ip", 5, 14),
    ]


def test_tagger_uses_context_to_avoid_false_positives(spark, tagger):
    expected_by_text = {
        "Dear Mara Quill, about the invoice": "Dear [NAME], about the invoice",
        "my name is Ivo Marsh and we cook": "my name is [NAME] and we cook",
        "lives at 221 Quill Street, near the park": "lives at [ADDRESS], near the park",
        "was born on 12/03/1985 in town": "was born on [BIRTHDAY] in town",
        "host 2001:db8:85a3::8a2e:370:7334 has 00:00:5E:00:53:AF now": "host [IP] has [MAC] now",
        "password: teapot7": "password: [SECRET]",
        "pay to XX12 3456 0000 1111 2222 33 please": "pay to [ACCOUNT] please",
    }
    clean_texts = [
        "The capital is New Quill and 120 000 people walk down Mill Street",
        "Released on 12/03/1985 at 10:22:33 as version 10.2.33",
        "in 2001 2002 2003 2004 it changed its name. Then the road was built",
        "Notes On The Long And Winding History Of Small Harbour Towns " * 20,
        "the ISBN is 978-3-16-148410-0 and std::vector2 is no address",
    ]
    masked = collect_by_id(
        mask_pii(documents(spark, [*expected_by_text, *clean_texts]), tagger)
    )
    assert [masked[doc_id].text for doc_id in sorted(masked)] == [
        *expected_by_text.values(),
        *clean_texts,
    ]


def test_empty_tables(spark, tagger):
    assert find_pii(documents(spark, []), tagger).collect() == []
    untrained = fit_tagger(generate_synthetic_examples(spark, 0))
    docs = documents(spark, ["Dr. Ivo at a@b.c", None], partitions=2)
    assert {row.text for row in mask_pii(docs, untrained).collect()} == {
        "Dr. Ivo at [EMAIL]",
        None,
    }
