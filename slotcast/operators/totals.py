"""Match-level and tournament-level forecasts of inventory and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.numbers import sums, whole
from slotcast.operators.bookings import BOOKING_KEYS
from slotcast.operators.delivery import SLOT_SECONDS
from slotcast.operators.features import LABELS
from slotcast.operators.grouping import global_aggregate
from slotcast.operators.training import average_tournament_viewers

DAILY_VIEWERS = {"total_frees_number": "free_vv", "total_subscribers_number": "sub_vv"}


def with_historical_estimates(bookings: DataFrame, training: DataFrame) -> DataFrame:
    """Estimate each booking's labels by averaging past matches with the same format and monetization model."""
    historical_means = (
        training.withColumn("match_category", F.explode(F.array_distinct("match_type")))
        .withColumn("tournament_type", F.explode(F.array_distinct("vod_type")))
        .groupBy("match_category", "tournament_type")
        .agg(
            *(
                F.avg(F.when(F.col(name) >= 0, F.col(name))).alias(name)
                for name in (*LABELS, *DAILY_VIEWERS)
            )
        )
    )
    return bookings.join(
        historical_means, ["match_category", "tournament_type"], "left"
    )


def with_learned_estimates(
    bookings: DataFrame, features: DataFrame, predictions: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Estimate each booking's labels using the engagement models and the daily viewer forecast.

    ``viewers`` has ``ds``, ``free_vv`` and ``sub_vv``. Seasons entirely outside its date range fall
    back to its overall mean, and labels without a model default to 0. ``stand_ins`` lists the
    columns imputed this way for each booking.
    """
    engagement = (
        predictions.filter("has_model")
        .groupBy(*BOOKING_KEYS)
        .pivot("label", list(LABELS))
        .agg(F.max("estimate"))
    )
    season_means = average_tournament_viewers(features, viewers)
    global_means = {
        name: global_aggregate(viewers, F.avg(series))
        for name, series in DAILY_VIEWERS.items()
    }
    null_columns = F.array(
        *(F.when(F.isnull(name), name) for name in (*LABELS, *DAILY_VIEWERS))
    )
    return (
        bookings.join(engagement, BOOKING_KEYS, "left")
        .join(
            season_means, F.col("season_name").eqNullSafe(F.col("tournament")), "left"
        )
        .withColumn("stand_ins", F.array_compact(null_columns))
        .fillna(0.0, list(LABELS))
        .withColumns(
            {
                name: F.coalesce(name, mean, F.lit(0.0))
                for name, mean in global_means.items()
            }
        )
        .drop("tournament", "match_days")
    )


def with_totals(
    estimates: DataFrame, retention: float = 1.0, uplift: float = 1.0
) -> DataFrame:
    """Add viewers, minutes, inventory and reach, plus a ``reason`` for bookings that cannot be forecast.

    Mid-roll inventory is the mean number of concurrent viewers times the slots in the planned
    breaks. Pre-roll inventory is one per session. For free-to-view (AVOD) matches, the subscriber
    session rate also applies to free viewers.
    """
    free_viewers = F.col("free_viewers")
    sub_viewers = F.col("sub_viewers")
    total_minutes = F.col("free_minutes") + F.col("sub_minutes")
    free_sessions = F.when(
        F.col("tournament_type") == "avod", F.col("preroll_sub_sessions")
    ).otherwise(F.col("preroll_free_sessions"))
    reason = (
        F.when(F.isnull("break_seconds"), "no break plan")
        .when(
            F.coalesce("estimated_match_duration", F.lit(0)) <= 0, "no match duration"
        )
        .when(F.isnull("inventory") | F.isnull("preroll_inventory"), "no estimate")
    )
    return (
        estimates.withColumns(
            {
                "free_viewers": F.col("total_frees_number")
                * uplift
                * F.col("frees_watching_match_rate"),
                "sub_viewers": F.col("total_subscribers_number")
                * uplift
                * F.col("subscribers_watching_match_rate"),
            }
        )
        .withColumns(
            {
                "free_minutes": free_viewers * F.col("watch_time_per_free_per_match"),
                "sub_minutes": sub_viewers
                * F.col("watch_time_per_subscriber_per_match"),
            }
        )
        .withColumn(
            "concurrency", F.try_divide(total_minutes, "estimated_match_duration")
        )
        .withColumns(
            {
                "inventory": whole(
                    F.col("concurrency")
                    * retention
                    * F.col("break_seconds")
                    / SLOT_SECONDS
                ),
                "reach": whole((free_viewers + sub_viewers) * retention),
                "preroll_inventory": whole(
                    free_viewers * free_sessions
                    + sub_viewers * F.col("preroll_sub_sessions")
                ),
            }
        )
        .withColumn("reason", reason)
    )


def filter_forecastable(totals: DataFrame) -> DataFrame:
    """Keep the bookings from :func:`with_totals` that have a forecast."""
    return totals.filter(F.isnull("reason")).drop("reason")


def aggregate_tournament_totals(totals: DataFrame) -> DataFrame:
    """Sum match forecasts per tournament and estimate tournament reach as the mean of ``reach / reach_rate``."""
    return totals.groupBy("tournament_id", "season_name").agg(
        F.count("*").alias("matches"),
        *sums(["inventory", "preroll_inventory"]),
        F.sum("reach").alias("summed_reach"),
        F.avg(F.try_divide("reach", "reach_rate")).alias("tournament_reach"),
    )
