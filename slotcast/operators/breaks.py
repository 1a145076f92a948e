"""Extract ad breaks from broadcast logs.

These tables scale with the broadcast schedule, not the audience: a match has a few hundred
distinct breaks regardless of viewer count, so per-match window partitions stay small.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    date_to_epoch,
    parse_clock,
    parse_date,
    parse_duration,
)
from slotcast.functions.numbers import sum_or_zero
from slotcast.functions.text import evaluate_once
from slotcast.operators.catalog import MATCH_KEYS
from slotcast.operators.intervals import merge_intervals

# Broadcast log codes for an all-platform feed, an inserted ad and an on-screen overlay.
ANY_PLATFORM = "na"
INSERTED_AD = "ssaid"
OVERLAY = "aston"

BREAK_INTERVAL_COLUMNS = ["break_start", "break_end"]


def _with_timestamps(log: DataFrame, utc_offset: timedelta) -> DataFrame:
    timestamps = (
        (
            date_to_epoch(parse_date(F.col(f"{prefix}_date")), utc_offset)
            + parse_clock(F.col(f"{prefix}_time"))
        ).alias(name)
        for prefix, name in zip(("start", "end"), BREAK_INTERVAL_COLUMNS)
    )
    return log.withColumn("_times", evaluate_once(F.struct(*timestamps))).select(
        *log.columns, "_times.*"
    )


def _parse_log_rows(log: DataFrame, utc_offset: timedelta) -> DataFrame:
    feed_keys = {
        name: F.lower(F.trim(name))
        for name in ("playout_id", "language", "tenant", "platform")
    }
    parsed_log = _with_timestamps(log, utc_offset).dropna(subset=BREAK_INTERVAL_COLUMNS)
    return parsed_log.withColumns({**feed_keys, "content_id": F.trim("content_id")})


def extract_feed_breaks(log: DataFrame, utc_offset: timedelta) -> DataFrame:
    """Return one break interval, in epoch seconds, per parseable log row and listed platform."""
    return _parse_log_rows(log, utc_offset).select(
        *MATCH_KEYS,
        "playout_id",
        "language",
        F.col("tenant").alias("country"),
        F.explode_outer(F.split("platform", r"\|")).alias("platform"),
        "creative_path",
        *BREAK_INTERVAL_COLUMNS,
    )


def get_rejected_log_rows(log: DataFrame, utc_offset: timedelta) -> DataFrame:
    """Return the log rows that :func:`extract_feed_breaks` drops, each with a ``reason``."""
    reason = F.when(F.isnull("break_start"), "unreadable start").when(
        F.isnull("break_end"), "unreadable end"
    )
    return (
        _with_timestamps(log, utc_offset)
        .select(*log.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def filter_valid_breaks(breaks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each match's distinct non-overlay breaks with a positive duration under one hour."""
    duration = F.col("break_end") - F.col("break_start")
    is_valid = (
        F.isnotnull("content_id")
        & (duration > 0)
        & (duration < SECONDS_PER_HOUR)
        & (F.col("creative_path") != OVERLAY)
    )
    return (
        breaks.filter(is_valid)
        .select(*extra_cols, *MATCH_KEYS, *BREAK_INTERVAL_COLUMNS)
        .distinct()
    )


def get_billed_breaks(breaks: DataFrame) -> DataFrame:
    """Return each match's valid breaks that do not overlap the immediately preceding break.

    Feeds air the same break a few seconds apart, and this keeps the earliest airing. Inventory is
    counted on these breaks. A long break can still overlap later ones; see
    :func:`merge_overlapping_breaks` for disjoint intervals.
    """
    previous_end = F.lag("break_end").over(
        Window.partitionBy(*MATCH_KEYS).orderBy(*BREAK_INTERVAL_COLUMNS)
    )
    return (
        filter_valid_breaks(breaks)
        .withColumn(
            "_clear", F.coalesce(F.col("break_start") >= previous_end, F.lit(True))
        )
        .filter("_clear")
        .drop("_clear")
    )


def merge_overlapping_breaks(breaks: DataFrame) -> DataFrame:
    """Merge each match's valid breaks into disjoint intervals."""
    return merge_intervals(
        filter_valid_breaks(breaks), MATCH_KEYS, *BREAK_INTERVAL_COLUMNS
    )


def compute_feed_statistics(log: DataFrame, utc_offset: timedelta) -> DataFrame:
    """Compute the inserted-ad load per feed and flag each match's most complete feed as ``chosen``."""
    feed_stats = (
        _parse_log_rows(
            log.filter(F.lower("creative_path") == INSERTED_AD).dropna(
                subset="content_id"
            ),
            utc_offset,
        )
        .groupBy("content_id", "playout_id")
        .agg(
            F.count_distinct("break_id").alias("breaks"),
            sum_or_zero(parse_duration(F.col("delivered_time"))).alias("total_seconds"),
            ((F.max("break_end") - F.min("break_start")) / SECONDS_PER_MINUTE).alias(
                "span_minutes"
            ),
        )
        .withColumn("mean_seconds", F.try_divide("total_seconds", "breaks"))
    )
    completeness_window = Window.partitionBy("content_id").orderBy(
        F.desc("breaks"), F.desc("mean_seconds"), F.asc_nulls_last("playout_id")
    )
    return feed_stats.select(
        "content_id",
        "playout_id",
        "breaks",
        "total_seconds",
        "mean_seconds",
        "span_minutes",
        (F.row_number().over(completeness_window) == 1).alias("chosen"),
    )
