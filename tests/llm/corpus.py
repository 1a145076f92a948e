"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from slotcast.sources.scratch import create_small_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two Words",
    "é ü 😀 \x00 ß\r\nend",
    "y" * 5000,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return WORD_PATTERN.findall((text or "").translate(_LOWER) if lower else text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aeioutnrsl")
    return " ".join(
        str(rng.randrange(vocabulary) * 7).translate(digits_to_letters)
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def documents(spark, texts, partitions: int = 3):
    return create_small_dataframe(
        spark, "doc_id long, text string", enumerate(texts)
    ).repartition(partitions)


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
