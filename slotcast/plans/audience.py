"""Jobs that count and forecast viewers and subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.clock import date_partition_filter
from slotcast.models import backtests, baselines, series
from slotcast.operators import accounts, audience, bookings, segments, training
from slotcast.plans.run import RunContext
from slotcast.session import run_in_parallel
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.warehouse import distinct_days

VIEWER_SERIES = ["vv", "sub_vv", "free_vv"]
USAGE_MATCH_DAYS = 5


def _read_watch_history(run: RunContext) -> DataFrame:
    return run.read("daily_watch").filter(F.col("cd") < run.settings.run_date)


def _count_subscribers(run: RunContext) -> DataFrame:
    return accounts.count_daily_subscribers(
        run.read("user_accounts"), run.settings.history_start, run.settings.yesterday
    )


def _count_registrations(run: RunContext) -> DataFrame:
    settings = run.settings
    return accounts.count_daily_registrations(
        run.read("user_accounts"),
        settings.history_start,
        settings.yesterday,
        settings.utc_offset,
    )


def store_daily_viewers(run: RunContext) -> DataFrame:
    """Write the previous snapshot plus viewer counts for missing days, including late-arriving ones."""

    def build_snapshot() -> DataFrame:
        previous = run.snapshot_before("daily_viewers", run.settings.run_date)
        if previous is None:
            return audience.count_daily_viewers(_read_watch_history(run))
        previous = previous.filter(~date_partition_filter(run.settings.redo_days, "ds"))
        unprocessed = _read_watch_history(run).filter(
            ~date_partition_filter(distinct_days(previous, "ds"))
        )
        return previous.unionByName(audience.count_daily_viewers(unprocessed))

    return run.snapshot("daily_viewers", build_snapshot)


def store_viewer_forecast(run: RunContext, viewers: DataFrame) -> DataFrame:
    """Write the forecast with its bounds, then write and return the combined actuals and forecast."""
    run_date = run.settings.run_date
    history = viewers.unpivot("ds", VIEWER_SERIES, "series", "y")
    forecast = run.snapshot(
        "daily_viewers_forecast",
        lambda: series.forecast(
            history, run.day_effects, "series", series.VIEWERS_MODEL, F.lit(run_date)
        ),
    )
    return run.snapshot(
        "daily_viewers_combined",
        series.combine_actuals_and_forecast(forecast, "series", run_date),
    )


def store_audience_usage(run: RunContext) -> DataFrame:
    def compute_usage() -> DataFrame:
        past_days = [day for day in run.match_days if day < run.settings.run_date]
        daily_watch = run.read("daily_watch", past_days[-USAGE_MATCH_DAYS:])
        requested_segments = run.snapshot(
            "requested_segments",
            bookings.requested_segments(run.read("booking_requests")),
        )
        return segments.aggregate_audience_usage(
            run.read("segment_members"), daily_watch, requested_segments
        )

    return run.snapshot("custom_audience_usage", compute_usage, reuse=True)


def daily_viewers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally update the daily distinct counts of viewers, subscribers and free viewers."""
    return store_daily_viewers(RunContext(spark, data_dir, settings))


def daily_viewers_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast daily viewer counts one year ahead, including the effects of booked matches and holidays."""
    run = RunContext(spark, data_dir, settings)
    return store_viewer_forecast(run, store_daily_viewers(run))


def masked_viewer_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the viewer model by holding out each finished season in turn."""
    run = RunContext(spark, data_dir, settings)
    seasons = (
        run.bookings.dropna(subset="season_name")
        .groupBy("season_name")
        .agg(
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
        .filter(F.col("last_date") < settings.run_date)
    )
    history = audience.count_daily_viewers(_read_watch_history(run)).select(
        "ds", F.col("vv").alias("y")
    )
    return backtests.backtest_holdout_periods(
        history, seasons, run.day_effects, series.VIEWERS_MODEL
    )


def tournament_daily_viewers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Average daily viewers over each season's match days to get the denominators for watch rates."""
    run = RunContext(spark, data_dir, settings)
    matches = run.bookings.withColumnRenamed("season_name", "tournament")
    return training.average_tournament_viewers(
        matches, audience.count_daily_viewers(_read_watch_history(run))
    )


def match_audience(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute viewer counts and average watch time per match for free viewers and subscribers."""
    return audience.aggregate_match_audience(
        RunContext(spark, data_dir, settings).match_rows("daily_watch")
    )


def audience_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a funnel of total users, daily active users and match viewers per match and tier."""
    run = RunContext(spark, data_dir, settings)
    subscribers, registrations = run_in_parallel(
        spark, [lambda: _count_subscribers(run), lambda: _count_registrations(run)]
    )
    return audience.build_viewer_funnel(
        run.read("daily_watch", run.match_days),
        run.matches,
        subscribers.join(registrations, "ds"),
    )


def viewer_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate daily viewers if all users had the same free access as the control carrier's customers."""
    run = RunContext(spark, data_dir, settings)
    requests = run.read("ad_requests")
    return audience.estimate_free_access_uplift(
        _read_watch_history(run), requests, run.matches, settings.control_carrier
    )


def watch_time_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute summary statistics for daily watch time by genre."""
    return audience.summarize_watch_time_by_genre(
        RunContext(spark, data_dir, settings).read("daily_watch")
    )


def active_subscribers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count accounts with an active subscription on each day."""
    return _count_subscribers(RunContext(spark, data_dir, settings))


def registered_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count daily and cumulative account registrations."""
    return _count_registrations(RunContext(spark, data_dir, settings))


def visiting_subscribers_by_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count subscribers with watch activity by day and subscription plan."""
    run = RunContext(spark, data_dir, settings)
    return run.daily("visiting_subscribers").fill(
        distinct_days(run.read("daily_watch")),
        lambda days: accounts.count_visitors_by_plan(
            run.read("daily_watch", days), run.read("user_accounts")
        ),
    )


def user_base_projection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project the subscriber count for each upcoming match date."""
    run = RunContext(spark, data_dir, settings)
    return baselines.projected_subscribers(run.bookings, _count_subscribers(run))


def custom_audience_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate watch activity for booked custom audiences over the last five match days."""
    return store_audience_usage(RunContext(spark, data_dir, settings))


def segment_lifetimes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report membership expiry for each audience load to identify audiences that are still usable."""
    return segments.compute_membership_lifetimes(
        RunContext(spark, data_dir, settings).read("segment_members"), settings.run_date
    )
