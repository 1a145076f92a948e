"""Incremental updates to the training table from finished matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.clock import date_partition_filter
from slotcast.functions.text import contains_any
from slotcast.operators.bookings import BOOKING_KEYS
from slotcast.operators.catalog import MATCH_KEYS
from slotcast.operators.grouping import first_per_key
from slotcast.sources.lookups import Lookups

# Sentinel value for a missing label in the training table.
MISSING_LABEL = -1.0

MEASURED_LABELS = (
    "total_frees_number",
    "total_subscribers_number",
    "match_active_free_num",
    "match_active_sub_num",
    "frees_watching_match_rate",
    "subscribers_watching_match_rate",
    "watch_time_per_free_per_match",
    "watch_time_per_subscriber_per_match",
    "total_inventory",
    "total_reach",
    "preroll_free_inventory",
    "preroll_sub_inventory",
    "preroll_free_sessions",
    "preroll_sub_sessions",
)


def find_unlabelled_matches(
    features: DataFrame,
    training: DataFrame,
    lookups: Lookups,
    touring_team: str | None = None,
) -> DataFrame:
    """Return finished focal matches missing from the training table, deduplicated by content id, with ``cd``.

    Tours whose name contains ``touring_team`` also count as focal.
    """
    tournament = F.col("tournament")
    eligible_matches = features.filter(
        F.col("finished")
        & (
            contains_any(tournament, lookups["focal"])
            | (tournament.contains(" tour ") & tournament.contains(F.lit(touring_team)))
        )
        & ~date_partition_filter(lookups.by_date("excluded_day"), "match_date")
    )
    new_matches = eligible_matches.join(
        training.select("content_id"), "content_id", "left_anti"
    )
    return first_per_key(new_matches, ["content_id"], BOOKING_KEYS).withColumn(
        "cd", F.col("match_date")
    )


def average_tournament_viewers(features: DataFrame, viewers: DataFrame) -> DataFrame:
    """Average daily free viewers and subscribers over each tournament's match days."""
    match_days = features.select(
        "tournament", F.col("match_date").alias("ds")
    ).distinct()
    return (
        match_days.join(viewers, "ds")
        .groupBy("tournament")
        .agg(
            F.count("*").alias("match_days"),
            F.avg("free_vv").alias("total_frees_number"),
            F.avg("sub_vv").alias("total_subscribers_number"),
        )
    )


def attach_labels(
    matches: DataFrame,
    tournaments: DataFrame,
    inventory: DataFrame,
    audience: DataFrame,
    preroll: DataFrame,
) -> DataFrame:
    """Label matches that have mid-roll inventory, plus viewers and pre-roll inventory in both tiers.

    ``reach_rate`` requires data for the full tournament, so it is set to ``MISSING_LABEL``.
    """
    preroll_by_tier = preroll.groupBy(*MATCH_KEYS).agg(
        *(
            F.max(F.when(F.col("tier") == tier, F.col("inventory"))).alias(
                f"preroll_{tier}_inventory"
            )
            for tier in ("free", "sub")
        )
    )
    return (
        matches.join(inventory, MATCH_KEYS)
        .join(audience.filter("free_viewers > 0 AND sub_viewers > 0"), MATCH_KEYS)
        .join(preroll_by_tier.dropna(), MATCH_KEYS)
        .join(tournaments, "tournament", "left")
        .withColumns(
            {
                "frees_watching_match_rate": F.try_divide(
                    "free_viewers", "total_frees_number"
                ),
                "subscribers_watching_match_rate": F.try_divide(
                    "sub_viewers", "total_subscribers_number"
                ),
                "preroll_free_sessions": F.try_divide(
                    "preroll_free_inventory", "free_viewers"
                ),
                "preroll_sub_sessions": F.try_divide(
                    "preroll_sub_inventory", "sub_viewers"
                ),
                "reach_rate": F.lit(MISSING_LABEL),
            }
        )
        .withColumnsRenamed(
            {
                "free_viewers": "match_active_free_num",
                "sub_viewers": "match_active_sub_num",
                "free_minutes": "watch_time_per_free_per_match",
                "sub_minutes": "watch_time_per_subscriber_per_match",
            }
        )
        .select(*matches.drop("cd", "finished").columns, *MEASURED_LABELS, "reach_rate")
    )
