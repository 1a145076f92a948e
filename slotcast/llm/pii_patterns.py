"""Detect fixed-format PII with regex patterns that run in linear time on any input."""

from __future__ import annotations

import re

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


# Maps each kind to its prefilter characters (every match contains at least one), regex and validator.
# The e-mail pattern also consumes local parts without a domain, so that it never rescans them.
_RULES = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    "ip": (
        "0123456789",
        re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        lambda match: all(
            int(octet[-3:]) <= 255 and not octet[:-3].strip("0")
            for octet in match[0].split(".")
        ),
    ),
    "card": (
        "0123456789",
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda match: 12 <= len(_extract_digits(match)) <= 19
        and passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` for each kind's leftmost non-overlapping matches that pass validation.

    Spans are sorted by start, then in ``PATTERN_KINDS`` order. Spans of different kinds may overlap.
    """
    spans = [
        (kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _RULES.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
