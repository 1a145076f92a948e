"""String expressions for lookups, normalization and delimited lists."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a projection so that it is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it. It does not inline
    through a generator, so downstream operators see a plain column.
    """
    return F.explode(F.array(expr))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lowercase_columns(*names: str) -> list[Column]:
    """Lowercase the values of the given columns, preserving the column names."""
    return [F.lower(name).alias(name) for name in names]


def camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def json_literal(value: list | dict, data_type: str) -> Column:
    """Build a single constant from a list or dict, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def translate(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in ``mapping``, returning null if the key is missing."""
    return F.try_element_at(json_literal(dict(mapping), "map<string, string>"), text)


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    return reduce(or_, (text.contains(term) for term in terms), F.lit(False))


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    return reduce(or_, (text.startswith(prefix) for prefix in prefixes), F.lit(False))


def map_by_longest_prefix(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in ``mapping`` by longest prefix match, falling back to the original text."""
    prefix_pattern = "|".join(
        re.escape(prefix) for prefix in sorted(mapping, key=len, reverse=True)
    )
    return F.coalesce(
        translate(F.regexp_extract(text, rf"\A(?:{prefix_pattern})", 0), mapping), text
    )


def normalize_language(text: Column, prefixes: Mapping[str, str]) -> Column:
    """Map a language name, code or native-script name to its canonical name, or ``unknown`` if null or empty."""
    return F.when(text != "", map_by_longest_prefix(F.lower(text), prefixes)).otherwise(
        "unknown"
    )


def normalize_carrier(text: Column, carriers: Sequence[str]) -> Column:
    """Return the first of ``carriers`` found in a free-text carrier field, or ``other``."""
    text = F.lower(text)
    return F.coalesce(
        *(F.when(text.contains(name), name) for name in carriers), F.lit("other")
    )


def fuzzy_match_name(text: Column, names: Sequence[str]) -> Column:
    """Return the closest name by Levenshtein distance, with no threshold. Ties go to the earlier name."""
    distances = F.array(*(F.levenshtein(text, F.lit(name)) for name in names))
    best_match = F.get(
        F.lit(list(names)),
        F.array_position(distances, F.array_min(distances)).cast("int") - 1,
    )
    return F.when(text.isin(*names), text).otherwise(best_match)


def split_distinct(text: Column | str) -> Column:
    """Split a comma-separated string into distinct values, including empty strings."""
    return F.array_distinct(F.split(text, ","))


def concat_sorted(parts: Column, separator: str) -> Column:
    """Sort the parts by code point and join them with ``separator``."""
    return F.array_join(F.sort_array(parts), separator)
