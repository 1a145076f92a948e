"""Convert player events into watched spans with normalized feed attributes and cohorts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.clock import epoch_to_hour
from slotcast.functions.identity import id_suffix, in_quarter_sample
from slotcast.functions.numbers import is_positive, sum_or_zero
from slotcast.functions.tags import extract_event_cohort, extract_request_cohort
from slotcast.functions.text import (
    map_by_longest_prefix,
    normalize_language,
    lowercase_columns,
    evaluate_once,
)
from slotcast.operators.catalog import MATCH_KEYS
from slotcast.sources.lookups import Lookups
from slotcast.sources.scratch import broadcast_if_small, materialize

# The device id comes first because sorts compare the leading key fastest, and it has the highest cardinality.
DEVICE_DAY_KEYS = ["dw_d_id", "cd"]

# Values that players report for an unknown feed language, and the two feeds those events are split across.
PLACEHOLDER_LANGUAGES = ("", "na", "unknown language")
DEFAULT_LANGUAGES = ("hindi", "english")

# Caps span duration to prevent overflow. It exceeds the full calendar range, so overlaps are unaffected.
_MAX_SECONDS = 1e15


def _reported_end() -> Column:
    return F.coalesce(
        F.floor(F.col("ts_occurred_ms") / 1000), F.unix_seconds("event_time")
    )


def extract_watched_spans(
    events: DataFrame, languages: Mapping[str, str], *extra_columns: str
) -> DataFrame:
    """Convert each event to a ``[start_s, end_s)`` span in client time and resolve its feed language.

    A null feed language falls back to the audio language. Placeholders are split evenly across the
    default feeds by the parity of ``end_s``, which is deterministic across task retries.
    """
    reported_language = F.coalesce(
        F.lower("language"), normalize_language(F.col("audio_language"), languages)
    )
    language = F.col("language")
    default_language = F.when(F.col("end_s") % 2 == 0, DEFAULT_LANGUAGES[0]).otherwise(
        DEFAULT_LANGUAGES[1]
    )
    return (
        events.withColumn("end_s", _reported_end())
        .filter(F.isnotnull("end_s") & is_positive(F.col("watch_time")))
        .withColumn("language", evaluate_once(reported_language))
        .select(
            "cd",
            "dw_d_id",
            "dw_p_id",
            "content_id",
            (F.col("end_s") - F.col("watch_time")).alias("start_s"),
            "end_s",
            F.when(language.isin(*PLACEHOLDER_LANGUAGES), default_language)
            .otherwise(language)
            .alias("language"),
            *lowercase_columns("platform", "country", "city", "state"),
            *extra_columns,
        )
    )


def extract_billed_spans(events: DataFrame) -> DataFrame:
    """Convert each event to a span in whole seconds, capping its end at the server receive time."""
    end = F.least(_reported_end(), F.unix_seconds("received_at"))
    duration = F.floor(F.least("watch_time", F.lit(_MAX_SECONDS)))
    return events.filter(is_positive(F.col("watch_time"))).select(
        *MATCH_KEYS, "dw_d_id", (end - duration).alias("start_s"), end.alias("end_s")
    )


def with_parsed_cohort(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Replace ``user_segments`` with the much shorter ``cohort`` parsed from it, or null if there is none."""
    cohort = extract_event_cohort(F.col("user_segments"), lookups["price_tag"])
    return events.withColumn("cohort", evaluate_once(cohort)).drop("user_segments")


def fill_missing_cohorts(
    df: DataFrame, requests: DataFrame, lookups: Lookups
) -> DataFrame:
    """Fill a null ``cohort`` from the device's same-day ad request with the longest ``user_segment``.

    Adds ``origin``: ``event``, ``ad_request`` or ``none``. The input is materialized, so aggregate
    it per device first. Rows with a cohort or without a device id bypass the join, and only the
    requests of the remaining devices are compared and decoded.
    """
    df = materialize(df).withColumn(
        "origin", F.when(F.isnotnull("cohort"), "event").otherwise("none")
    )
    needs_cohort = F.isnull("cohort") & F.isnotnull("dw_d_id")
    longest_segment = F.max(F.struct(F.length("user_segment"), "user_segment"))[
        "user_segment"
    ]
    fallback_cohorts = (
        requests.filter(F.isnotnull("user_segment"))
        .join(
            broadcast_if_small(df.filter(needs_cohort).select(DEVICE_DAY_KEYS)),
            DEVICE_DAY_KEYS,
            "left_semi",
        )
        .groupBy(DEVICE_DAY_KEYS)
        .agg(
            extract_request_cohort(
                longest_segment, lookups["tag_code"], lookups["price_tag"]
            ).alias("cohort")
        )
    )
    filled = (
        df.filter(needs_cohort)
        .drop("cohort")
        .join(fallback_cohorts, DEVICE_DAY_KEYS, "left")
    )
    origin = F.when(F.isnotnull("cohort"), "ad_request").otherwise("none")
    return df.filter(~needs_cohort).unionByName(filled.withColumn("origin", origin))


def resolve_event_cohorts(
    events: DataFrame, requests: DataFrame, lookups: Lookups
) -> DataFrame:
    """Resolve the cohort and its origin for every event.

    Identical events within an input partition are shuffled as one row with a count. This keeps a
    device id with millions of events from becoming a hot key, and no task has to write more events
    than an input partition held.
    """
    event_cohorts = with_parsed_cohort(
        events.select("cd", "dw_d_id", "content_id", "user_segments"), lookups
    )
    event_counts = (
        event_cohorts.withColumn("split", F.spark_partition_id())
        .groupBy(*event_cohorts.columns, "split")
        .count()
    )
    filled = fill_missing_cohorts(event_counts, requests, lookups).repartition(
        "split", "dw_d_id"
    )
    return filled.withColumn("copy", F.explode(F.sequence(F.lit(1), "count"))).select(
        *event_cohorts.columns, "origin"
    )


def get_observed_feeds(events: DataFrame, languages: Mapping[str, str]) -> DataFrame:
    """Return the sorted ``languages`` and ``platforms`` on which each match was watched."""
    raw_feeds = events.select(*MATCH_KEYS, "language", "platform").distinct()
    language = F.trim(F.lower("language"))
    platform = F.trim(F.lower("platform"))
    parsed_languages = F.when(
        language.contains("["), F.split(F.translate(language, '[]"', ""), ",")
    ).otherwise(F.array(language))
    normalized_languages = F.transform(
        parsed_languages, lambda value: map_by_longest_prefix(F.trim(value), languages)
    )
    normalized_platform = (
        F.when(platform.endswith("ndroid"), "android")
        .when(platform == "mb", "mobile")
        .otherwise(platform)
    )
    return (
        raw_feeds.select(
            *MATCH_KEYS,
            F.explode(normalized_languages).alias("language"),
            normalized_platform.alias("platform"),
        )
        .groupBy(*MATCH_KEYS)
        .agg(
            F.sort_array(F.array_remove(F.collect_set("language"), "")).alias(
                "languages"
            ),
            F.sort_array(F.array_remove(F.collect_set("platform"), "")).alias(
                "platforms"
            ),
        )
    )


def build_archive_sample(
    events: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Sample raw events for 25% of profiles, with the archive partition keys ``cd``, ``hr`` and ``suffix``."""
    return events.filter(in_quarter_sample("dw_p_id")).select(
        *dict.fromkeys(["cd", *(columns or events.columns), "dw_p_id", "watch_time"]),
        epoch_to_hour(F.unix_seconds("received_at")).alias("hr"),
        id_suffix("dw_p_id").alias("suffix"),
    )


def aggregate_archive_totals(archive: DataFrame) -> DataFrame:
    """Aggregate event count, distinct profiles and watch time per archive partition."""
    return archive.groupBy("cd", "hr", "suffix").agg(
        F.count("*").alias("events"),
        F.count_distinct("dw_p_id").alias("profiles"),
        sum_or_zero("watch_time").alias("watch_time"),
    )
