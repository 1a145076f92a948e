"""Delivered mid-roll inventory, measured as watch time during ad breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.numbers import sum_or_zero
from slotcast.functions.text import null_to_empty
from slotcast.operators.breaks import (
    ANY_PLATFORM,
    BREAK_INTERVAL_COLUMNS,
    get_billed_breaks,
    filter_valid_breaks,
)
from slotcast.operators.catalog import MATCH_KEYS
from slotcast.operators.grouping import explode_variants, union_all
from slotcast.operators.intervals import BinnedBreaks
from slotcast.operators.watching import (
    extract_billed_spans,
    fill_missing_cohorts,
    extract_watched_spans,
    with_parsed_cohort,
)
from slotcast.sources.lookups import Lookups
from slotcast.sources.scratch import materialize

# Inventory is sold in slots of this many seconds.
SLOT_SECONDS = 10

FEED_LOCATION_KEYS = (
    *MATCH_KEYS,
    "playout_id",
    "language",
    "platform",
    "country",
    "city",
    "state",
)
FACT_KEYS = (*FEED_LOCATION_KEYS, "cohort")

# Feeds whose break lists are used to cross-check the billed list, as language/platform/country.
ALTERNATIVE_FEEDS = ("hindi/android/in", "english/android/in")

# 2^14 registers per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def slots(seconds: Column) -> Column:
    return F.floor(seconds / SLOT_SECONDS)


def _ad_seconds() -> Column:
    return F.sum(F.col("overlap") * F.col("copies"))


def compute_device_delivery(
    events: DataFrame, breaks: DataFrame, requests: DataFrame, lookups: Lookups
) -> DataFrame:
    """Compute each device's ``ad_time`` per feed, location and cohort.

    Events are joined to the breaks of their own feed and of the any-platform feed. JSON is parsed only
    for events that overlap a break, and these are aggregated per device and cohort before the ad log
    join. A device has two rows for a cohort that was both reported and filled in from the ad log.
    """
    feed_breaks = breaks.select(
        *MATCH_KEYS,
        "playout_id",
        "language",
        "country",
        F.col("platform").alias("aired_on"),
        *BREAK_INTERVAL_COLUMNS,
    )
    spans = extract_watched_spans(events, lookups["language"], "user_segments")
    candidate_platforms = F.array(
        F.lit(ANY_PLATFORM), F.nullif("platform", F.lit(ANY_PLATFORM))
    )
    overlaps = BinnedBreaks(
        feed_breaks, [*MATCH_KEYS, "language", "country", "aired_on"]
    ).overlaps(spans.withColumn("aired_on", F.explode(candidate_platforms)))
    devices = (
        with_parsed_cohort(overlaps, lookups)
        .groupBy(*FACT_KEYS, "dw_d_id")
        .agg(_ad_seconds().alias("ad_time"))
    )
    return fill_missing_cohorts(devices, requests, lookups).drop("origin")


def aggregate_cohort_facts(devices: DataFrame) -> DataFrame:
    """Aggregate ad time and distinct devices per feed, location and cohort, from :func:`compute_device_delivery`."""
    return devices.groupBy(*FACT_KEYS).agg(
        F.sum("ad_time").alias("ad_time"), F.count_distinct("dw_d_id").alias("reach")
    )


def compute_device_ad_seconds(
    events: DataFrame, break_list: BinnedBreaks, *group_cols: str
) -> DataFrame:
    """Compute each device's total ``ad_seconds`` within a match's break list, regardless of feed."""
    overlaps = break_list.overlaps(extract_billed_spans(events))
    return overlaps.groupBy(*group_cols, *MATCH_KEYS, "dw_d_id").agg(
        _ad_seconds().alias("ad_seconds")
    )


def match_totals(devices: DataFrame) -> DataFrame:
    """Aggregate inventory and reach per match, from :func:`compute_device_ad_seconds`."""
    return devices.groupBy(*MATCH_KEYS).agg(
        F.sum("ad_seconds").alias("ad_seconds"),
        slots(F.sum("ad_seconds")).alias("total_inventory"),
        F.count("dw_d_id").alias("total_reach"),
    )


def compute_season_reach_rates(devices: DataFrame, seasons: DataFrame) -> DataFrame:
    """Compute each match's reach as a fraction of its season's distinct devices."""
    reach = materialize(
        devices.dropna(subset="dw_d_id")
        .join(seasons, MATCH_KEYS)
        .groupingSets([["season", *MATCH_KEYS], ["season"]], "season", *MATCH_KEYS)
        .agg(F.count_distinct("dw_d_id").alias("match_reach"))
    )
    season_totals = reach.groupBy("season").agg(
        F.max("match_reach").alias("season_reach"),
        F.count("content_id").alias("season_matches"),
    )
    return (
        reach.dropna(subset="content_id")
        .join(season_totals, "season")
        .withColumn("reach_rate", F.col("match_reach") / F.col("season_reach"))
    )


def compare_inventory_by_break_list(
    events: DataFrame,
    breaks: DataFrame,
    seasons: DataFrame,
    feeds: Sequence[str] = ALTERNATIVE_FEEDS,
) -> DataFrame:
    """Measure inventory and reach using the billed break list and individual feeds' break lists.

    Positive results are combined by mean per match and by maximum per season; -1 means there was
    no measurement. All lists and both levels are computed in a single pass over the events.
    """
    feed_key = F.concat("language", F.lit("/"), "platform", F.lit("/"), "country")
    break_lists = union_all(
        get_billed_breaks(breaks).withColumn("list", F.lit("billed")),
        filter_valid_breaks(
            breaks.withColumn("list", feed_key).filter(F.col("list").isin(*feeds)),
            "list",
        ),
    )
    # Union the season rows so that matches with no viewers still appear in the output.
    metrics = (
        union_all(
            compute_device_ad_seconds(
                events, BinnedBreaks(break_lists, MATCH_KEYS), "list"
            ).join(seasons, MATCH_KEYS),
            seasons,
        )
        .groupingSets(
            [["list", "season", *MATCH_KEYS], ["list", "season"]],
            "list",
            "season",
            *MATCH_KEYS,
        )
        .agg(
            slots(F.sum("ad_seconds")).alias("inventory"),
            F.count_distinct("dw_d_id").alias("reach"),
        )
    )

    def aggregate_measure(measure: str) -> Column:
        positive_value = F.when(F.col(measure) > 0, F.col(measure))
        aggregated = F.when(F.isnull("cd"), F.max(positive_value)).otherwise(
            F.floor(F.avg(positive_value))
        )
        return F.coalesce(aggregated, F.lit(-1)).alias(measure)

    level = F.when(F.isnull("cd"), "season").otherwise("match").alias("level")
    return metrics.groupBy(level, "season", *MATCH_KEYS).agg(
        aggregate_measure("inventory"), aggregate_measure("reach")
    )


def reconcile_reach(devices: DataFrame, labels: DataFrame) -> DataFrame:
    """Reconcile summed cohort reach with true distinct reach and with the match labels."""
    device_facts = devices.groupBy(*FACT_KEYS, "dw_d_id").agg(
        F.sum("ad_time").alias("ad_time")
    )
    matches = device_facts.groupBy(*MATCH_KEYS).agg(
        F.count("dw_d_id").alias("summed_reach"),
        F.count_distinct("dw_d_id").alias("distinct_reach"),
        F.sum("ad_time").alias("ad_time"),
    )
    return matches.join(labels, MATCH_KEYS, "left").select(
        *MATCH_KEYS,
        "summed_reach",
        "distinct_reach",
        F.try_divide("summed_reach", "distinct_reach").alias("overcount"),
        "ad_time",
        F.col("ad_seconds").alias("label_seconds"),
        F.col("total_reach").alias("label_reach"),
        F.try_divide("ad_time", "ad_seconds").alias("time_ratio"),
        F.try_divide("distinct_reach", "total_reach").alias("reach_ratio"),
    )


def reach_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of viewing devices per day, match and platform."""
    return (
        events.filter(F.isnotnull("dw_d_id") & (F.col("watch_time") > 0))
        .groupBy(*MATCH_KEYS, null_to_empty(F.lower("platform")).alias("platform"))
        .agg(
            F.count("*").alias("events"),
            # Hash the id because sketches ignore empty strings.
            F.hll_sketch_agg(F.xxhash64("dw_d_id"), SKETCH_PRECISION).alias("devices"),
        )
    )


def roll_up_reach_sketches(sketches: DataFrame, seasons: DataFrame) -> DataFrame:
    """Merge sketches to estimate reach per match, per season, per season and platform, and overall."""
    null_string = F.lit(None).cast("string")
    sketches_by_level = sketches.join(seasons, MATCH_KEYS).select(
        "season",
        "events",
        "devices",
        explode_variants(
            {
                "level": F.lit("match"),
                "content_id": "content_id",
                "platform": null_string,
            },
            {
                "level": F.lit("season"),
                "content_id": null_string,
                "platform": null_string,
            },
            {
                "level": F.lit("season_platform"),
                "content_id": null_string,
                "platform": "platform",
            },
        ),
    )
    in_season_sketches = sketches.join(seasons, MATCH_KEYS, "left_semi")
    return (
        union_all(
            sketches_by_level,
            in_season_sketches.select(F.lit("all").alias("level"), "events", "devices"),
        )
        .groupBy("level", "season", "content_id", "platform")
        .agg(
            sum_or_zero("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("reach"),
        )
    )
