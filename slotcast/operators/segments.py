"""Custom audiences: lists of devices that advertisers book against."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.clock import SECONDS_PER_DAY, epoch_to_date
from slotcast.functions.numbers import sum_or_zero
from slotcast.functions.text import null_to_empty
from slotcast.operators.grouping import (
    cross_join_variants,
    filter_to_allowed,
    with_shares,
)


def aggregate_audience_usage(
    members: DataFrame, daily_watch: DataFrame, requested: DataFrame
) -> DataFrame:
    """Aggregate watch time and reach per combination of requested audiences, for cricket and other viewing.

    ``requested`` maps each ``segment`` to its ``code``. If there are no members, return a single
    placeholder row so that splitting by custom audience leaves shares unchanged.
    """
    members = filter_to_allowed(members, requested, "segment")
    if members.isEmpty():
        return members.sparkSession.sql(
            "SELECT true AS is_cricket, '' AS segments, 1D AS watch_time, 1L AS reach"
        )

    # Deduplicate each device's requested audiences, since an audience may be loaded more than once.
    audiences = F.sort_array(
        F.collect_set(F.when(F.isnotnull("code"), F.struct("tag_type", "code")))
    )
    device_segments = (
        members.join(
            requested.withColumnRenamed("segment", "tag_type"), "tag_type", "left"
        )
        .groupBy("dw_d_id")
        .agg(F.array_join(audiences["code"], "|").alias("segments"))
    )
    valid_watch_time = F.when(
        F.col("watch_time") < SECONDS_PER_DAY, F.col("watch_time")
    )
    return (
        daily_watch.groupBy(
            F.lower("cms_genre").contains("cricket").alias("is_cricket"), "dw_d_id"
        )
        .agg(sum_or_zero(valid_watch_time).alias("watch_time"))
        .join(device_segments, "dw_d_id", "left")
        .groupBy("is_cricket", "segments")
        .agg(F.sum("watch_time").alias("watch_time"), F.count("dw_d_id").alias("reach"))
    )


def split_by_custom_audience(
    shares: DataFrame, usage: DataFrame, inventory_share: str
) -> DataFrame:
    """Split each cohort's shares across custom audiences, assuming audience and cohort are independent."""
    cricket_usage = (
        usage.filter(~F.col("is_cricket").eqNullSafe(False))
        .groupBy(null_to_empty("segments").alias("custom_cohort"))
        .agg(F.sum("watch_time").alias("watch_time"), F.sum("reach").alias("reach"))
    )
    audience_shares = with_shares(
        cricket_usage, {"time_part": "watch_time", "reach_part": "reach"}
    ).fillna(0.0)
    return cross_join_variants(
        shares, audience_shares.drop("watch_time", "reach")
    ).select(
        *shares.drop(inventory_share, "reach_share").columns,
        "custom_cohort",
        (F.col(inventory_share) * F.col("time_part")).alias(inventory_share),
        (F.col("reach_share") * F.col("reach_part")).alias("reach_share"),
    )


def compute_membership_lifetimes(members: DataFrame, run_date: date) -> DataFrame:
    """Count members per load and expiry date, with their lifetime and whether they expire after the run date."""
    return (
        members.groupBy(
            "origin",
            "segment",
            "cd",
            epoch_to_date(F.unix_seconds("expiry_time")).alias("expiry_date"),
        )
        .agg(
            F.count("*").alias("members"), F.count_distinct("dw_d_id").alias("devices")
        )
        .select(
            "origin",
            "segment",
            "cd",
            "expiry_date",
            F.datediff("expiry_date", "cd").alias("lifetime_days"),
            "members",
            "devices",
            F.coalesce(F.col("expiry_date") > run_date, F.lit(False)).alias(
                "still_valid"
            ),
        )
    )
