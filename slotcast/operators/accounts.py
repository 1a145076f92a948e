"""Registration and subscription metrics for the user base."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.clock import (
    epoch_to_date,
    date_range_from_anchor,
    parse_instant,
)
from slotcast.functions.identity import profile_id
from slotcast.operators.grouping import with_distributed_rank
from slotcast.operators.intervals import merge_intervals

PLAN_COLUMNS = ("partner", "billing_interval_unit", "billing_frequency")


def _get_valid_orders(accounts: DataFrame) -> DataFrame:
    """Return the subscription orders that cover at least one day."""
    return accounts.select("pid", F.inline("subscriptions")).filter(
        "order_start_date <= actual_order_end_date"
    )


def _compute_daily_balance(
    deltas: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate ``(ds, change)`` rows into a daily net ``change`` and a running ``balance``."""
    opening_date = start_date - timedelta(days=1)
    date_spine = deltas.sparkSession.range(1).select(
        F.explode(
            date_range_from_anchor(
                F.lit(start_date), F.lit((end_date - opening_date).days)
            )
        ).alias("ds"),
        F.lit(0).alias("change"),
    )
    daily_deltas = (
        deltas.filter(F.col("ds") <= end_date)
        .unionByName(date_spine)
        .groupBy(F.greatest("ds", F.lit(opening_date)).alias("ds"))
        .agg(F.sum("change").alias("change"))
    )
    balances = with_distributed_rank(daily_deltas, ["ds"], running="change").filter(
        F.col("ds") >= start_date
    )
    return balances.select("ds", "change", F.col("running_total").alias("balance"))


def count_daily_subscribers(
    accounts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the accounts with an active order on each day.

    Each account's orders are merged into disjoint intervals. An interval contributes +1 on its first
    day and -1 on the day after its last, which avoids exploding orders into one row per day.
    """
    clipped_orders = _get_valid_orders(accounts).select(
        "pid",
        F.greatest("order_start_date", F.lit(start_date)).alias("since"),
        F.date_add(F.least("actual_order_end_date", F.lit(end_date)), 1).alias("until"),
    )
    intervals = merge_intervals(
        clipped_orders.filter("since < until"), ["pid"], "since", "until"
    )
    deltas = intervals.select(
        F.explode(F.create_map("since", F.lit(1), "until", F.lit(-1))).alias(
            "ds", "change"
        )
    )
    return _compute_daily_balance(deltas, start_date, end_date).select(
        "ds", F.col("balance").alias("subscribers")
    )


def count_daily_registrations(
    accounts: DataFrame, start_date: date, end_date: date, utc_offset: timedelta
) -> DataFrame:
    """Count new (``joined``) and cumulative (``registered``) accounts per local day, excluding guests."""
    sign_ups = (
        accounts.filter(F.col("userstatus") != "guest")
        .groupBy("pid")
        .agg(
            F.min(epoch_to_date(parse_instant(F.col("joinedon")), utc_offset)).alias(
                "ds"
            )
        )
        .select("ds", F.lit(1).alias("change"))
    )
    return _compute_daily_balance(sign_ups, start_date, end_date).toDF(
        "ds", "joined", "registered"
    )


def count_visitors_by_plan(daily_watch: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count daily viewing profiles with an active, uncancelled order, per partner and billing plan.

    Orders are first merged per profile and plan, so a visit joins to at most one interval per plan.
    """
    orders = (
        _get_valid_orders(accounts)
        .filter(F.col("is_cancel") == 0)
        .select(
            profile_id("pid").alias("dw_p_id"),
            *PLAN_COLUMNS,
            F.col("order_start_date").alias("since"),
            F.date_add("actual_order_end_date", 1).alias("until"),
        )
    )
    return (
        daily_watch.select("cd", "dw_p_id")
        .distinct()
        .join(
            merge_intervals(orders, ["dw_p_id", *PLAN_COLUMNS], "since", "until"),
            "dw_p_id",
        )
        .filter("since <= cd AND cd < until")
        .groupBy("cd", *PLAN_COLUMNS)
        .agg(F.count("*").alias("profiles"))
    )
