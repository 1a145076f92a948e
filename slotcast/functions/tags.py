"""Parse and decode audience tags.

A *cohort* is a viewer's sorted, pipe-delimited targeting tags, such as ``NCCS_A|R_FX1824``. A
*delivery tag* is the ad-insertion service's own label, such as ``SSAI::A_YNG:G_F:M_KOR``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.functions.text import (
    null_to_empty,
    concat_sorted,
    starts_with_any,
    translate,
)

# Prefixes and infixes that tag providers use for gender, social class, location and profile data.
FEMALE_PREFIXES = ("FMD00", "R_F")
FEMALE_INFIX = "_FEMALE_"
MALE_PREFIXES = ("MMD00", "R_M")
MALE_INFIX = "_MALE_"
SOCIAL_CLASS_PREFIX = "NCCS_"
OTHER_COHORT_PREFIXES = (SOCIAL_CLASS_PREFIX, "CITY_", "STATE_", "P_")
DELIVERY_PREFIX = "SSAI::"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def _is_json_array(segments: Column) -> Column:
    return segments.startswith("[") | F.btrim(segments, F.lit(" \t\r\n")).startswith(
        "["
    )


def _parse_segments(
    segments: Column, schema: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse player segments to a struct and apply ``extract``. Null unless the text is exactly one JSON array or object.

    A top-level array becomes the struct's ``data`` field. The parser ignores trailing text, so the
    input's hash is appended as a sentinel and must be parsed as the very next value.
    """
    sentinel = F.xxhash64(segments).cast("string")

    def parse(prefix: str, suffix: str, element_type: str) -> Column:
        wrapped_json = F.concat(
            F.lit("["), segments, F.lit(f',{prefix}["'), sentinel, F.lit(f'"]{suffix}]')
        )
        return F.from_json(wrapped_json, f"array<{element_type}>", STRICT_JSON_OPTIONS)

    def extract_if_valid(values: Column) -> Column:
        return F.when(F.get(values, 1)["data"] == F.array(sentinel), extract(values[0]))

    empty_struct = F.from_json(F.lit("{}"), schema)
    wrapped_arrays = F.transform(
        parse("", "", "array<string>"),
        lambda data: empty_struct.withField("data", data),
    )
    values = F.when(_is_json_array(segments), wrapped_arrays).otherwise(
        parse('{"data":', "}", f"struct<{schema}>")
    )
    return F.transform(F.array(values), extract_if_valid)[0]


def _is_female(tag: Column) -> Column:
    return starts_with_any(tag, FEMALE_PREFIXES) | tag.contains(FEMALE_INFIX)


def _is_male(tag: Column) -> Column:
    return starts_with_any(tag, MALE_PREFIXES) | tag.contains(MALE_INFIX)


def _is_cohort_tag(tag: Column, price_tags: Collection[str]) -> Column:
    return (
        starts_with_any(tag, OTHER_COHORT_PREFIXES)
        | _is_female(tag)
        | _is_male(tag)
        | tag.isin(*price_tags)
    )


def _first(tags: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.get(F.filter(tags, predicate), 0)


def extract_event_cohort(segments: Column, price_tags: Collection[str]) -> Column:
    """Extract the cohort from a watch event's JSON segments, or null if there are no cohort tags."""

    def is_valid_tag(tag: Column) -> Column:
        # The JSON parser returns nested arrays and objects as raw JSON strings.
        is_nested = starts_with_any(tag, ("[", "{")) & tag.contains('"')
        return _is_cohort_tag(tag, price_tags) & ~is_nested

    tags = _parse_segments(
        segments, "data array<string>", lambda parsed: parsed["data"]
    )
    cohort = concat_sorted(F.array_distinct(F.filter(tags, is_valid_tag)), "|")
    # Convert an empty string to null. Using nullif would parse the JSON twice.
    return F.get(F.array_remove(F.array(cohort), ""), 0)


def extract_request_cohort(
    segment: Column, tag_codes: Mapping[str, str], price_tags: Collection[str]
) -> Column:
    """Extract the cohort, possibly empty, from an ad request's comma-separated tags and short codes."""
    tags = F.transform(
        F.split(segment, ","), lambda part: F.coalesce(translate(part, tag_codes), part)
    )
    return concat_sorted(
        F.array_distinct(F.filter(tags, lambda tag: _is_cohort_tag(tag, price_tags))),
        "|",
    )


def split_cohort_tags(cohort: Column | str) -> Column:
    return F.split(cohort, r"\|")


def extract_gender(tags: Column) -> Column:
    """Return ``f`` or ``m`` from the first gender tag, or an empty string if there is none."""
    genders = F.transform(
        tags, lambda tag: F.when(_is_female(tag), "f").when(_is_male(tag), "m")
    )
    return null_to_empty(_first(genders, F.isnotnull))


def social_class(tags: Column) -> Column:
    return null_to_empty(_first(tags, lambda tag: tag.startswith(SOCIAL_CLASS_PREFIX)))


def decode_tags(
    tags: Column, age_tags: Mapping[str, str], price_tags: Collection[str]
) -> dict[str, Column]:
    """Extract gender, age band, social class and device price tag, each defaulting to an empty string."""
    return {
        "gender": extract_gender(tags),
        "age": null_to_empty(
            _first(F.transform(tags, lambda tag: translate(tag, age_tags)), F.isnotnull)
        ),
        "nccs": social_class(tags),
        "price": null_to_empty(_first(tags, lambda tag: tag.isin(*price_tags))),
    }


def delivery_tag(segments: Column) -> Column:
    """Extract a watch event's delivery tag: the first one in a JSON array, or a JSON object's ``ssaiTag``."""

    def extract_tag(parsed: Column) -> Column:
        array_tag = _first(parsed["data"], lambda tag: tag.startswith(DELIVERY_PREFIX))
        ssai_tag = parsed["ssaiTag"]
        return F.when(_is_json_array(segments), array_tag).when(
            F.schema_of_variant(ssai_tag) == "STRING", ssai_tag.cast("string")
        )

    return _parse_segments(segments, "data array<string>, ssaiTag variant", extract_tag)


def split_delivery_tag(tag: Column | str) -> Column:
    """Split a delivery tag on colons and drop empty parts."""
    return F.array_remove(F.split(tag, ":"), "")
