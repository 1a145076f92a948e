"""Detect and mask personally identifiable information (PII).

Regex patterns detect PII with a fixed format. A conditional random field (CRF) over word shapes and
their context detects the rest: names and birthdays that follow cue words, street and network addresses,
secrets, account numbers, local phone numbers and obfuscated e-mail addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import counts_to_offsets
from slotcast.llm.crf import Crf, fit_crf
from slotcast.llm.frames import Columns, with_text_columns
from slotcast.llm.pii_patterns import Span, find_pattern_spans
from slotcast.llm.texts import Texts
from slotcast.llm.word_shapes import EDGE_PUNCTUATION, Lines

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
OUTSIDE_STATE = 0


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF with BIO tags. Each state except ``OUTSIDE_STATE`` is a ``(kind, is_continuation)`` pair."""

    crf: Crf
    states: list[tuple[str, bool]]

    def spans(self, texts: Texts) -> list[list[Span]]:
        """Return the tagged spans for each text. Spans cover whole words and never cross line boundaries."""
        lines = Lines.of(texts)
        tags = self.crf.decode(lines.sequences)
        follows_span = np.roll(tags, 1) != OUTSIDE_STATE
        follows_span[counts_to_offsets(lines.sequences.lengths)[:-1]] = False
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        for word in np.flatnonzero(tags != OUTSIDE_STATE):
            (kind, is_continuation), spans = (
                self.states[tags[word]],
                spans_by_text[lines.text[word]],
            )
            extends_span = (
                is_continuation and follows_span[word] and spans[-1][0] == kind
            )
            spans.append(
                (
                    kind,
                    spans.pop()[1] if extends_span else int(lines.starts[word]),
                    int(lines.ends[word]),
                )
            )
        return spans_by_text


def fit_tagger(examples: DataFrame, max_examples: int = 10_000) -> Tagger:
    """Train on at most ``max_examples`` short texts, sampled by hash, with ``spans`` of type ``SPANS_SCHEMA``.

    A word takes the label of a span it overlaps. With no examples, the tagger detects nothing.
    """
    examples = examples.select(F.col("text").cast("string"), "spans")
    table = examples.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
    lines = Lines.of(Texts(table["text"].combine_chunks()))
    state_ids = {("", False): OUTSIDE_STATE}
    tags = np.full(len(lines.text), OUTSIDE_STATE)
    for row, spans in enumerate(table["spans"].to_pylist()):
        words = np.arange(*np.searchsorted(lines.text, [row, row + 1]))
        for span in (
            span for span in spans or () if span and None not in span.values()
        ):
            overlaps_span = (lines.ends[words] > span["start"]) & (
                lines.starts[words] < span["end"]
            )
            for position, word in enumerate(words[overlaps_span]):
                tags[word] = state_ids.setdefault(
                    (span["kind"], position > 0), len(state_ids)
                )
    return Tagger(fit_crf(lines.sequences, tags, len(state_ids)), list(state_ids))


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add (or replace) ``base_spans`` (regex matches) and ``spans`` (regex matches plus tagger spans).

    Spans are ``(kind, start, end)`` in code points, sorted by start, with an exclusive end. Tagger spans
    that overlap a regex match are dropped. A null text has no spans; rows are processed independently.
    """

    def compute_span_columns(texts: Texts) -> Columns:
        _, base_spans, spans = zip(*_detect_spans(texts, tagger))
        return {"base_spans": list(base_spans), "spans": list(spans)}

    return with_text_columns(
        docs, compute_span_columns, f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. A null text stays null, and other columns are unchanged.
    """

    def mask_texts(texts: Texts) -> Columns:
        return {
            "text": [
                _mask_spans(text, spans)
                for text, _, spans in _detect_spans(texts, tagger)
            ]
        }

    return with_text_columns(docs, mask_texts, "text string")


def _detect_spans(
    texts: Texts, tagger: Tagger
) -> list[tuple[str | None, list[Span], list[Span]]]:
    """Return a tuple of (text, regex spans, all spans) for each text."""
    result = []
    for text, tagged_spans in zip(texts.column.to_pylist(), tagger.spans(texts)):
        base_spans = find_pattern_spans(text or "")
        extra_spans = []
        covered = bytearray(len(text or ""))
        for _, start, end in base_spans:
            covered[start:end] = b"\1" * (end - start)
        for kind, start, end in tagged_spans:
            span_text = text[start:end]
            start, end = end - len(span_text.lstrip(EDGE_PUNCTUATION)), start + len(
                span_text.rstrip(EDGE_PUNCTUATION)
            )
            if start < end and 1 not in covered[start:end]:
                extra_spans.append((kind, start, end))
        result.append(
            (
                text,
                base_spans,
                sorted(base_spans + extra_spans, key=lambda span: span[1]),
            )
        )
    return result


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else text
