"""A small synthetic training set for the PII tagger, for users without labelled data of their own.

All values are generated from templates; none comes from a real person.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from slotcast.llm.pii import SPANS_SCHEMA
from slotcast.llm.pii_patterns import Span, passes_luhn
from slotcast.llm.word_shapes import CUE_WORDS
from slotcast.sources.scratch import create_small_dataframe

# Template syntax: <d3> is three digits, <h8-40> is 8 to 40 hex digits (see _ALPHABETS), and <secret> is
# a cue word from that category. Braces mark the PII span; without them, the whole template is PII.
TEMPLATES = {
    "email": (
        "<word>@<word>.<l2-3>",
        "<word>.<word>@<word>.<l2-3>",
        "<word>.<d2>@<word><d1>.<word>.<l3>",
        "<word> <at> <word> <dot> <l2-3>",
        "<word>.<word> <at> <word>.<l2-3>",
        "<word>[at]<word>.<l2-3>",
    ),
    "ip": (
        "<byte>.<byte>.<byte>.<byte>",
        "<h4>:<h4>:<h4>:<h4>:<h4>:<h4>:<h4>:<h4>",
        "2<h3>:<h1-4>::<h1-4>",
        "2<h3>:<h1-4>:<h1-4>::<h1-4>:<h1-4>:<h1-4>",
    ),
    "mac": (
        "<d2>:<h2>:<h2>:<h2>:<h2>:<h2>",
        "<d2>:<x2>:<x2>:<x2>:<x2>:<x2>",
        "<d2>-<x2>-<x2>-<x2>-<x2>-<x2>",
    ),
    "card": ("<card>",),
    "phone": (
        "+<d1-2> (<d3>) <d3>-<d4>",
        "+<d2> <d2-3> <d4> <d4>",
        "(<d3>) <d3>-<d4>",
        "<d3>-<d3>-<d4>",
        "<d3>.<d3>.<d4>",
        "<phone> {0<d2-4> <d6-8>}",
        "<phone>: {<d3>-<d4>}",
    ),
    "secret": (
        '<secret> = "{<h24-64>}"',
        "<secret> = '{<a20-40>}'",
        "<secret>: {<l3-6><d1-2><l2-4><d1-3>}",
        "<secret>: {<l4-9><d1-4>}",
        "<secret>: {<Word><d2-4>}",
        "<secret>: {<h16-40>}",
        "<secret> {<a24-48>}",
        "<secret>=<h12-40>",
        "<secret>=<l4-8><d2-4>",
        "<secret>=<a10-30><d1>",
        "<u4><b0-7><d1><b8-12>",
        "<l2-4>_<a24-40>",
    ),
    "account": (
        "<d3>-<d2>-<d4>",
        "<u2><d18-22>",
        "<u2><d2> <d4> <d4> <d4> <d4> <d1-4>",
        "<account> {<u2><d2> <d4> <d4> <d4> <d4> <d2>}",
        "<account>: {<u2><d2> <u4> <d4> <d4> <d4> <d2>}",
        "<account>: {<u1><d8>}",
        "<account> {<d9>}",
    ),
    "name": (
        "<Title>. {<Word> <Word>}",
        "<Title>. {<Word>}",
        "<Title> {<Word> <Word>}",
        "<Greeting> {<Word> <Word>}",
        "<Greeting>, {<Word> <Word>}",
        "<Name>: {<Word> <Word>}",
        "<name> <is> {<Word> <Word>}",
    ),
    "address": (
        "<d1-4> <Word> <Street>",
        "<d1-3> <Word> <Street>",
        "<d1-4> <Word> <Word> <Street>",
    ),
    "birthday": (
        "<born> <l2> {<d2>/<d2>/<d4>}",
        "<born> {<d2>.<d2>.<d4>}",
        "<Born>: {<d4>-<d2>-<d2>}",
    ),
}
# Hard negatives: text that resembles PII but is not.
NEGATIVE_TEMPLATES = (
    "<d1-9>",
    "<d4> <d4>",
    "<d4>-<d4>",
    "<d4>-<d2>-<d2>",
    "<d2>.<d2>.<d4>",
    "<d2>/<d2>/<d4>",
    "<d2>:<d2>:<d2>",
    "<d1-3>,<d3>,<d3>",
    "$<d1-3>.<d2>",
    "+<d1-2>%",
    "+<d1-2>",
    "(<d1-4>)",
    "<Word> <d1>.<d1-2>",
    "<d1>.<d1-2>.<d1-2>",
    "<byte>.<byte>.<byte>.9<d2>",
    "<not_card>",
    "<u2-4>-<d1-4>",
    "<u2-4><d1-3>",
    "<word><d1-2>",
    "<word> <h32-40>",
    "<word>=<d1-4>",
    "<word> = <d1-4>",
    '<word> = "<word>"',
    "<word>_<word>",
    "@<word>",
    "<word>.<l2-3>",
    "https://<word>.<l3>/<word>/<d4>",
    "<Word> <Word> <Word>",
    "<Word><Word><Word>",
    "<u2-22>",
    "<u2-9>!!",
    "<word><p1-3>",
    "<p1-3>",
    "<secret> <word>",
    "<phone> <Word>",
    "<account>",
    "<d4> <d4> <d4> <d4>",
    "<d3> <d3>",
    "<d1-3> <d3> <d3>",
    "<d1-4> <Word> <Word>",
    "<Word> <Word> <Word> <Word> <Word> <Word> <Word>",
    "<Word> <Word> <Word> <Word> <Word> <Word> <Word> <Word> <Word> <Word> <Word> <Word>",
    "<Word> <Is> <Word> <Is> <Word>",
    "<Is> <Is> <Is> <Is> <Is>",
    "<greeting> <word>",
    "<name> <word>",
    "<name>. <Word>",
    "<is> <word>",
    "<is> <Word> <Word>",
    "<is>. <Word>",
    "<street>",
    "<word> <Word> <Street>",
    "<born> <l2> <d4>",
)

_ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "x": string.digits + "ABCDEF",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "b": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "p": "#*$%&|-",
}


def generate_synthetic_examples(
    spark: SparkSession, num_lines: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate lines of filler words, hard negatives and PII, as ``text`` and its labelled ``spans``."""
    rng = random.Random(seed)
    return create_small_dataframe(
        spark,
        f"text string, spans {SPANS_SCHEMA}",
        [_generate_line(rng) for _ in range(num_lines)],
    )


def _generate_line(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    positives = [
        (kind, template)
        for kind, templates in TEMPLATES.items()
        for template in templates
    ]
    for _ in range(rng.randint(1, 14)):
        options = [
            rng.choice(positives),
            (None, rng.choice(NEGATIVE_TEMPLATES)),
            (None, "<Word>"),
            (None, "<word>"),
        ]
        kind, template = rng.choices(options, weights=(3, 4, 2, 11))[0]
        rendered = re.sub(
            r"<([\w-]+)>", lambda match: _fill_placeholder(match[1], rng), template
        )
        prefix, value, suffix = (
            re.split("[{}]", rendered) if "{" in rendered else ("", rendered, "")
        )
        if kind:
            spans.append((kind, len(text + prefix), len(text + prefix + value)))
        text += (
            prefix
            + value
            + suffix
            + rng.choices(("", ",", "."), weights=(8, 1, 2))[0]
            + " "
        )
    return text.rstrip(), spans


def _fill_placeholder(field: str, rng: random.Random) -> str:
    if field[0].isupper():
        return _fill_placeholder(field.lower(), rng).capitalize()
    if field in CUE_WORDS:
        return rng.choice(CUE_WORDS[field].split())
    if field == "byte":
        return str(rng.randrange(256))
    if field in ("card", "not_card"):
        prefix = _fill_placeholder("d15", rng)
        return next(
            prefix + digit
            for digit in string.digits
            if passes_luhn(prefix + digit) == (field == "card")
        )
    alphabet, lengths = (
        ("l", [1, 11])
        if field == "word"
        else (field[0], [int(n) for n in field[1:].split("-")])
    )
    return "".join(
        rng.choices(_ALPHABETS[alphabet], k=rng.randint(lengths[0], lengths[-1]))
    )
