"""Jobs that compute ad delivery metrics for live matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import audience, concurrency, delivery, preroll, watching
from slotcast.operators.breaks import get_billed_breaks
from slotcast.operators.catalog import MATCH_KEYS
from slotcast.operators.intervals import BinnedBreaks
from slotcast.plans.run import Days, RunContext
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.warehouse import distinct_days


def build_break_list(run: RunContext, days: Days = None) -> BinnedBreaks:
    return BinnedBreaks(get_billed_breaks(run.breaks(days)), MATCH_KEYS)


def device_seconds(run: RunContext, days: Days) -> DataFrame:
    return delivery.compute_device_ad_seconds(
        run.read("watch_events", days), build_break_list(run, days)
    )


def store_match_inventory(run: RunContext, days: Days = None) -> DataFrame:
    """Write match inventory for unprocessed days whose playout log and watch events are available."""
    return run.measure(
        "match_inventory",
        ["watch_events"],
        distinct_days(run.read("playout_log", days)),
        lambda missing_days: delivery.match_totals(device_seconds(run, missing_days)),
    )


def watch_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert each watch event to a time interval labelled with its feed."""
    run = RunContext(spark, data_dir, settings)
    return watching.extract_watched_spans(
        run.read("watch_events"), run.lookups["language"]
    )


def watch_cohort_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve each watch event's cohort and report its source: the event or the ad request log."""
    run = RunContext(spark, data_dir, settings)
    return watching.resolve_event_cohorts(
        run.read("watch_events"), run.read("ad_requests"), run.lookups
    )


def content_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the languages and platforms on which each match had viewers."""
    run = RunContext(spark, data_dir, settings)
    return watching.get_observed_feeds(
        run.match_rows("watch_events"), run.lookups["language"]
    )


def match_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute delivered mid-roll slots and device reach per match, the ground truth for forecasts."""
    return store_match_inventory(RunContext(spark, data_dir, settings))


def multi_feed_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare match and season inventory across three break lists to limit the impact of one faulty log."""
    run = RunContext(spark, data_dir, settings)
    return delivery.compare_inventory_by_break_list(
        run.read("watch_events", run.match_days), run.breaks(), run.seasons
    )


def tournament_reach_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each match's device reach as a fraction of its season's reach."""
    run = RunContext(spark, data_dir, settings)
    return delivery.compute_season_reach_rates(
        device_seconds(run, run.match_days), run.seasons
    )


def approximate_reach_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write daily device sketches and roll them up to estimate reach at four levels without rescanning events."""
    run = RunContext(spark, data_dir, settings)
    sketches = run.measure(
        "reach_sketches",
        ["watch_events"],
        run.match_days,
        lambda days: delivery.reach_sketches(run.match_rows("watch_events", days)),
    )
    return delivery.roll_up_reach_sketches(sketches, run.seasons)


def preroll_session_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute session rates per match for free viewers and subscribers; session starts trigger pre-roll ads."""
    run = RunContext(spark, data_dir, settings)
    session_counts = preroll.aggregate_session_counts(run.match_rows("ad_requests"))
    return preroll.compute_session_rates(
        session_counts, audience.aggregate_match_audience(run.match_rows("daily_watch"))
    )


def concurrency_ad_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate ad time per delivery tag from server-side concurrency instead of watch events."""
    run = RunContext(spark, data_dir, settings)
    return run.measure(
        "concurrency_ad_time",
        ["playout_log", "live_concurrency"],
        run.match_days,
        lambda days: concurrency.aggregate_ad_time_by_tag(
            run.match_rows("live_concurrency", days), run.breaks(days)
        ),
    )


def concurrency_break_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate match inventory from server-side concurrency to cross-check the measured inventory."""
    run = RunContext(spark, data_dir, settings)
    return concurrency.estimate_inventory_at_break_starts(
        run.read("live_concurrency"), get_billed_breaks(run.breaks())
    )
