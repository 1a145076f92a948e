"""Convert lines of text into sequences of word-shape features."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from slotcast.llm.crf import Sequences
from slotcast.llm.pii_patterns import find_pattern_spans
from slotcast.llm.texts import Texts, between, hash_spans, lower_case

# Context words that introduce PII or connect its parts, grouped by cue type.
CUE_WORDS = {
    "title": "mr mrs ms dr prof herr frau mme sr sra",
    "phone": "phone tel mobile fax call telefon",
    "secret": "password passwd pwd secret token key api_key apikey access_token bearer",
    "account": "ssn iban passport",
    "greeting": "dear hello sincerely regards",
    "name": "name surname",
    "is": "is",
    "street": "street avenue road boulevard",
    "born": "born dob birthday birthdate",
    "at": "[at] (at)",
    "dot": "[dot] (dot)",
}
# Leading and trailing punctuation to exclude from spans.
EDGE_PUNCTUATION = "\"'<>,.;:!?"

_WORD_TO_CUE = {
    word + suffix: cue
    for cue, words in CUE_WORDS.items()
    for word in words.split()
    for suffix in ("", *".:,")
}
# Network addresses whose shapes vary too much to be learned individually.
_ADDRESS_PATTERNS = {
    "mac": re.compile(r"(?i)[0-9a-f]{2}([:-])(?:[0-9a-f]{2}\1){4}[0-9a-f]{2}"),
    "ip": re.compile(
        r"(?i)(?=[0-9a-f:]{0,35}::|(?:[0-9a-f]{1,4}:){7})[0-9a-f]{4}(?:::?[0-9a-f]{1,4}){1,7}"
    ),
}
_BYTE_TO_SHAPE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(0x80, 0x100)),
    b"x" * 26 + b"X" * 26 + b"9" * 10 + b"x" * 0x80,
)
_CUE_HASHES = Texts(pa.array(list(_WORD_TO_CUE))).words().hashes()


def word_features(word: bytes) -> list[str]:
    """Extract a word's features. They depend only on its shape, unless it contains a digit or is a cue word."""
    text = word.decode()
    shape = word.translate(_BYTE_TO_SHAPE).decode()
    core_shape = shape.strip(EDGE_PUNCTUATION)
    # Collapse repeated characters, then replace long mixed runs with "m" if they contain digits, else "c" (camel case).
    short_shape = re.sub(
        "[xX9]{4,}",
        lambda match: "m" if "9" in match[0] else "c",
        re.sub(r"(.)\1+", r"\1", shape),
    )
    features = [
        "word",
        f"outline {short_shape[:16]}",
        f"core {short_shape.strip(EDGE_PUNCTUATION)[:16]}",
    ]
    if cue := _WORD_TO_CUE.get(word.lower().decode()):
        features.append(f"cue {cue}")
    if "9" in core_shape:
        name, separator, value = text.rpartition("=")
        features.append(
            f"classes {''.join(sorted(set(core_shape) & set('xX9')))} length {min(len(core_shape) // 4, 5)}"
        )
        features += [f"is {kind}" for kind, _, _ in find_pattern_spans(text)[:1]]
        features += [
            f"is {kind}"
            for kind, pattern in _ADDRESS_PATTERNS.items()
            if pattern.fullmatch(text.strip(EDGE_PUNCTUATION))
        ]
        if not set(core_shape) & set("xX") or len(core_shape) <= 4:
            features.append(f"number {core_shape[:24]}")
        if re.fullmatch("[0-9a-f]*[a-f][0-9a-f]*", value.strip(EDGE_PUNCTUATION)[:64]):
            features.append("hexadecimal")
        if separator:
            features.append(f"assigns {_WORD_TO_CUE.get(name.lower())}")
    return features


@dataclass(frozen=True)
class Lines:
    """Per-line word sequences for a batch of texts, with each word's text index and code point offsets."""

    sequences: Sequences
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Lines:
        words = texts.words()
        shapes = np.frombuffer(texts.raw.translate(_BYTE_TO_SHAPE), np.uint8)
        keys = hash_spans(shapes, words.starts, words.ends)
        needs_exact_key = (
            pd.Index(_CUE_HASHES).get_indexer(
                hash_spans(lower_case(texts.data), words.starts, words.ends)
            )
            >= 0
        )
        needs_exact_key[
            np.searchsorted(
                words.ends, np.flatnonzero(between(texts.data, "0", "9")), "right"
            )
        ] = True
        keys[needs_exact_key] = ~hash_spans(
            texts.data, words.starts[needs_exact_key], words.ends[needs_exact_key]
        )
        type_ids, unique_keys = pd.factorize(keys)
        example_idx = np.zeros(len(unique_keys), np.int64)
        example_idx[type_ids] = np.arange(len(words))
        features = [
            word_features(texts.raw[start:end])
            for start, end in zip(words.starts[example_idx], words.ends[example_idx])
        ]

        line_lengths = np.diff(
            np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n"))),
            prepend=0,
        )
        char_offsets = np.cumsum(texts.data & 0xC0 != 0x80, dtype=np.int32)
        text_starts = char_offsets[texts.offsets[:-1]][words.text]
        sequences = Sequences(type_ids, features, line_lengths[line_lengths > 0])
        return cls(
            sequences,
            words.text,
            char_offsets[words.starts] - text_starts,
            char_offsets[words.ends] - text_starts,
        )
