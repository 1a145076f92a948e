"""Metrics for pre-roll on live matches, the ad shown whenever a viewer starts a session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.numbers import sum_or_zero
from slotcast.functions.text import (
    normalize_carrier,
    normalize_language,
    lowercase_columns,
)
from slotcast.operators.catalog import MATCH_KEYS
from slotcast.sources.lookups import Lookups

_LOGGED_ATTRIBUTES = (
    "city",
    "state",
    "location_cluster",
    "pincode",
    "ibt",
    "device_brand",
    "device_model",
    "device_network_data",
    "device_platform",
    "device_os_version",
    "device_app_version",
    "user_account_type",
    "content_type",
)
COHORT_ATTRIBUTES = (
    "gender",
    "age_bucket",
    "language",
    "carrier",
    *_LOGGED_ATTRIBUTES,
    "content_genre",
)
MEASURES = ("inventory", "reach")
IMPUTED_ATTRIBUTES = ("gender", "age_bucket")
NON_IMPUTED_ATTRIBUTES = tuple(
    name for name in COHORT_ATTRIBUTES if name not in IMPUTED_ATTRIBUTES
)


def _filter_preroll_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.lower("ad_placement") == "preroll")


def aggregate_cohort_facts(match_requests: DataFrame, lookups: Lookups) -> DataFrame:
    """Count pre-roll opportunities and distinct devices per day and targeting cohort (``COHORT_ATTRIBUTES``)."""
    return (
        _filter_preroll_requests(match_requests)
        .filter(F.lower("content_type") == "sport_live")
        .groupBy(
            "cd",
            F.lower(F.substring_index("demo_gender", ",", 1)).alias("gender"),
            F.lower(F.substring_index("demo_age_range", ",", 1)).alias("age_bucket"),
            normalize_language(F.col("content_language"), lookups["language"]).alias(
                "language"
            ),
            normalize_carrier(F.col("device_carrier"), lookups.carriers).alias(
                "carrier"
            ),
            *lowercase_columns(*_LOGGED_ATTRIBUTES),
            F.lit("cricket").alias("content_genre"),
        )
        .agg(
            F.count("dw_d_id").alias("inventory"),
            F.count_distinct("dw_d_id").alias("reach"),
        )
    )


def aggregate_session_counts(match_requests: DataFrame) -> DataFrame:
    """Count pre-roll breaks, requests, profiles, devices and slots per match and tier."""
    account_type = F.lower("user_account_type")
    tier = F.when(
        (account_type == "") | account_type.contains("subscribed_free"), "free"
    ).otherwise("sub")
    return (
        _filter_preroll_requests(match_requests)
        .groupBy(*MATCH_KEYS, tier.alias("tier"))
        .agg(
            F.count_distinct("break_id").alias("inventory"),
            F.count_distinct("request_id").alias("requests"),
            F.count_distinct("dw_p_id").alias("profiles"),
            F.count_distinct("dw_d_id").alias("devices"),
            sum_or_zero("break_slot_count").alias("slots"),
        )
    )


def compute_session_rates(counts: DataFrame, audience: DataFrame) -> DataFrame:
    """Add slots per break, sessions per profile and the share of the tier's viewers reached by pre-roll."""
    viewers = F.when(F.col("tier") == "free", F.col("free_viewers")).otherwise(
        F.col("sub_viewers")
    )
    return counts.join(audience, MATCH_KEYS, "left").select(
        *counts.columns,
        F.try_divide("slots", "inventory").alias("slots_per_break"),
        F.try_divide("inventory", "profiles").alias("sessions_per_profile"),
        F.try_divide("profiles", viewers).alias("reach_ratio"),
    )
