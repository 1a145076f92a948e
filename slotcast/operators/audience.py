"""Daily and per-match audience metrics from the daily viewing table. All counts are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.clock import SECONDS_PER_MINUTE
from slotcast.functions.numbers import is_finite, sum_or_zero
from slotcast.functions.text import null_to_empty
from slotcast.operators.catalog import MATCH_KEYS

TIERS = ("free", "sub")

# Subscription statuses with paid access.
SUBSCRIBER_STATUSES = ("active", "cancelled", "graceperiod")

# Ratio of daily viewers on other carriers to those on the control carrier when access is free for all.
OPEN_ACCESS_RATIO = 0.63


def _is_subscriber() -> Column:
    return F.lower("subscription_status").isin(*SUBSCRIBER_STATUSES)


def _tier() -> Column:
    """Return ``sub`` or ``free``, or null if the subscription status is null."""
    return F.when(_is_subscriber(), "sub").when(
        F.isnotnull("subscription_status"), "free"
    )


def count_daily_viewers(daily_watch: DataFrame) -> DataFrame:
    """Count distinct profiles per day. A profile with any subscriber row that day counts as a subscriber."""
    return (
        daily_watch.groupBy(F.col("cd").alias("ds"), "dw_p_id")
        .agg(F.bool_or(_is_subscriber()).alias("subscriber"))
        .groupBy("ds")
        .agg(
            F.count("dw_p_id").alias("vv"),
            F.count(F.when(F.col("subscriber"), F.col("dw_p_id"))).alias("sub_vv"),
        )
        .withColumn("free_vv", F.col("vv") - F.col("sub_vv"))
    )


def aggregate_match_audience(match_watch: DataFrame) -> DataFrame:
    """Compute distinct profile counts and mean watch minutes per match and tier."""
    profiles = match_watch.groupBy(*MATCH_KEYS, _tier().alias("tier"), "dw_p_id").agg(
        sum_or_zero("watch_time").alias("seconds")
    )
    viewers = {
        tier: F.count(F.when(F.col("tier") == tier, F.col("dw_p_id"))) for tier in TIERS
    }
    minutes = {
        tier: F.sum(F.when(F.col("tier") == tier, F.col("seconds")))
        / SECONDS_PER_MINUTE
        for tier in TIERS
    }
    return profiles.groupBy(*MATCH_KEYS).agg(
        *(viewers[tier].alias(f"{tier}_viewers") for tier in TIERS),
        *(
            F.try_divide(minutes[tier], viewers[tier]).alias(f"{tier}_minutes")
            for tier in TIERS
        ),
    )


def build_viewer_funnel(
    daily_watch: DataFrame, matches: DataFrame, user_base: DataFrame
) -> DataFrame:
    """Build the funnel from user base to daily active profiles to viewers, per match and tier.

    Watching only the day's other matches does not make a profile active. The active count is
    therefore profiles with non-match viewing plus this match's viewers without any, which avoids
    duplicating rows per match. ``user_base`` must have ``ds``, ``registered`` and ``subscribers``.
    """
    flagged = daily_watch.join(
        matches.withColumn("is_match", F.lit(True)), MATCH_KEYS, "left"
    )
    viewing = flagged.withColumns(
        {"content_id": F.when(F.col("is_match"), F.col("content_id")), "tier": _tier()}
    )
    is_non_match = F.isnull("content_id")
    profile_counts = (
        viewing.select(*MATCH_KEYS, "tier", "dw_p_id")
        .dropna(subset=["tier", "dw_p_id"])
        .distinct()
        .withColumn(
            "also_elsewhere",
            F.bool_or(is_non_match).over(Window.partitionBy("cd", "tier", "dw_p_id")),
        )
        .groupBy(*MATCH_KEYS, "tier")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if(~F.col("also_elsewhere")).alias("only_matches"),
        )
    )
    device_counts = (
        viewing.dropna(subset="content_id")
        .select(*MATCH_KEYS, "tier", "dw_d_id")
        .distinct()
        .groupBy(*MATCH_KEYS)
        .agg(
            F.array(
                *(
                    F.count(F.when(F.col("tier") == tier, F.col("dw_d_id")))
                    for tier in TIERS
                )
            ).alias("counts")
        )
        .select(
            *MATCH_KEYS,
            F.explode(F.map_from_arrays(F.lit(list(TIERS)), "counts")).alias(
                "tier", "devices"
            ),
        )
    )
    non_match_viewers = F.sum(F.when(is_non_match, F.col("viewers")).otherwise(0)).over(
        Window.partitionBy("cd", "tier")
    )
    base = F.when(F.col("tier") == "sub", F.col("subscribers")).otherwise(
        F.col("registered") - F.col("subscribers")
    )
    return (
        device_counts.join(profile_counts, [*MATCH_KEYS, "tier"], "full")
        .fillna(0, ["viewers", "only_matches"])
        .withColumn("active", non_match_viewers + F.col("only_matches"))
        .filter(~is_non_match)
        .join(user_base, F.col("cd") == F.col("ds"), "left")
        .select(
            *MATCH_KEYS,
            "tier",
            base.alias("base"),
            "active",
            "viewers",
            "devices",
            F.try_divide("active", base).alias("active_rate"),
            F.try_divide("viewers", "active").alias("watch_rate"),
            F.try_divide("viewers", "devices").alias("profiles_per_device"),
        )
    )


def estimate_free_access_uplift(
    daily_watch: DataFrame,
    requests: DataFrame,
    matches: DataFrame,
    control_carrier: str,
) -> DataFrame:
    """Estimate the additional viewers per match day if access were free on every carrier."""
    control_profiles = (
        requests.filter(F.lower("device_carrier").contains(control_carrier))
        .select("dw_p_id", F.lit(True).alias("control"))
        .distinct()
    )
    match_days = matches.select("cd", F.lit(True).alias("match_day")).distinct()
    other_viewers = F.col("vv") - F.col("control_viewers")
    uplift = F.when(
        F.col("match_day"), OPEN_ACCESS_RATIO * F.col("control_viewers") - other_viewers
    ).otherwise(0.0)
    return (
        daily_watch.select("cd", "dw_p_id")
        .distinct()
        .join(control_profiles, "dw_p_id", "left")
        .groupBy("cd")
        .agg(
            F.count("dw_p_id").alias("vv"), F.count("control").alias("control_viewers")
        )
        .join(match_days, "cd", "left")
        .select(
            F.col("cd").alias("ds"),
            "vv",
            "control_viewers",
            other_viewers.alias("other_viewers"),
            uplift.alias("uplift"),
            (F.col("vv") + uplift).alias("adjusted_vv"),
        )
    )


def summarize_watch_time_by_genre(daily_watch: DataFrame) -> DataFrame:
    """Compute exact summary statistics and approximate quartiles of watch time per genre in one pass."""
    quartiles = F.percentile_approx("watch_time", [0.25, 0.5, 0.75], accuracy=1000)
    return (
        daily_watch.filter(is_finite("watch_time"))
        .groupBy(null_to_empty(F.lower(F.trim("cms_genre"))).alias("genre"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("watch_time").alias("mean_seconds"),
            F.stddev_samp("watch_time").alias("stddev_seconds"),
            F.min("watch_time").alias("min_seconds"),
            F.max("watch_time").alias("max_seconds"),
            *(quartiles[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))),
        )
    )


def compute_daily_fingerprint(daily_watch: DataFrame, *group_cols: str) -> DataFrame:
    """Compute daily metrics that reveal if a file format drops rows, trims strings or conflates null and empty."""
    return daily_watch.groupBy(*group_cols, "cd").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("dw_p_id").alias("profiles"),
        F.count_if(F.isnull("subscription_status")).alias("null_status"),
        F.count_if(F.col("subscription_status") == "").alias("empty_status"),
        sum_or_zero(F.length("cms_genre")).alias("genre_chars"),
        sum_or_zero("watch_time").alias("watch_time"),
    )
