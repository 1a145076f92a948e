"""Jobs that measure, forecast and allocate mid-roll inventory by cohort."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.identity import in_quarter_sample
from slotcast.operators import (
    allocation,
    cohorts,
    concentration,
    delivery,
    segments,
    smoothing,
)
from slotcast.operators.catalog import filter_to_matches
from slotcast.operators.cohorts import (
    COHORT_ATTRIBUTES,
    MEASURES,
    IMPUTED_ATTRIBUTES,
    ProportionalImputer,
)
from slotcast.plans.audience import store_audience_usage
from slotcast.plans.broadcast import store_playout_rejects
from slotcast.plans.delivery import device_seconds
from slotcast.plans.forecasts import forecast_upcoming_totals
from slotcast.plans.run import Days, RunContext
from slotcast.session import run_in_parallel
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.messages import MessageSink, folder_sink
from slotcast.sources.scratch import materialize

HISTORY_MATCH_DAYS = 30
SHARE_COLUMNS = ("ad_time_share", "reach_share")
ALLOCATION_KEYS = ("match_id", *COHORT_ATTRIBUTES, "custom_cohort")


def _compute_device_delivery(
    run: RunContext, days: Days, sampled: bool = False
) -> DataFrame:
    events = run.read("watch_events", days)
    if sampled:
        events = events.filter(in_quarter_sample("dw_p_id"))
    breaks = filter_to_matches(run.breaks(days), run.focal_matches)
    return delivery.compute_device_delivery(
        events, breaks, run.read("ad_requests", days), run.lookups
    )


def _compute_facts(run: RunContext, days: Days) -> DataFrame:
    return delivery.aggregate_cohort_facts(_compute_device_delivery(run, days))


def _backfill_facts(run: RunContext, days: Collection[date]) -> DataFrame:
    return run.measure(
        "midroll_cohort_facts",
        ["playout_log", "watch_events"],
        days,
        partial(_compute_facts, run),
    )


def store_facts(run: RunContext) -> DataFrame:
    """Backfill the focal match days missing from the fact table and return the full table."""
    stored, _ = run_in_parallel(
        run.spark,
        [
            lambda: _backfill_facts(run, run.focal_days),
            partial(store_playout_rejects, run),
        ],
    )
    return stored


def facts(run: RunContext, days: Days = None) -> DataFrame:
    """Return cohort facts covering at least ``days``: the stored table if output is persisted, else a scratch table."""
    days = run.focal_days if days is None else days
    return (
        _backfill_facts(run, days)
        if run.keeps_output
        else materialize(_compute_facts(run, days))
    )


def load_recent_facts(run: RunContext, count: int) -> DataFrame:
    """Load the facts for the last ``count`` match days without reading older events."""
    return run.recent(
        partial(facts, run), run.logged_days(["playout_log"], run.focal_days), count
    )


def _build_rollup(run: RunContext) -> DataFrame:
    return cohorts.roll_up(facts(run), run.lookups)


def _build_recent_rollup(run: RunContext) -> tuple[DataFrame, ProportionalImputer]:
    recent_facts = load_recent_facts(run, HISTORY_MATCH_DAYS)
    rollup = materialize(cohorts.roll_up(recent_facts, run.lookups))
    return rollup, ProportionalImputer(rollup, IMPUTED_ATTRIBUTES, MEASURES)


def store_shares(run: RunContext) -> DataFrame:
    def compute_base_shares() -> DataFrame:
        rollup, imputer = _build_recent_rollup(run)
        smoothed = smoothing.compute_smoothed_shares(rollup, COHORT_ATTRIBUTES, imputer)
        return smoothing.seed_missing_values(
            smoothed, "language", smoothing.PLANNED_LANGUAGES, SHARE_COLUMNS
        )

    def compute_shares() -> DataFrame:
        base_shares, usage = run_in_parallel(
            run.spark, [compute_base_shares, lambda: store_audience_usage(run)]
        )
        return segments.split_by_custom_audience(base_shares, usage, SHARE_COLUMNS[0])

    return run.snapshot("midroll_cohort_shares", compute_shares)


def store_allocation(
    run: RunContext,
    name: str,
    totals: DataFrame,
    shares: DataFrame,
    publish: bool = False,
) -> DataFrame:
    """Store the allocation partitioned by tournament. No new snapshot is created if there are no match forecasts."""

    def build_allocation() -> DataFrame:
        df = allocation.allocate_to_cohorts(
            allocation.deduplicate_match_bookings(totals),
            shares,
            "MIDROLL",
            SHARE_COLUMNS[0],
        )
        return df.select(*ALLOCATION_KEYS, *df.drop(*ALLOCATION_KEYS).columns)

    if totals.isEmpty() and not run.was_attempted(name):
        return build_allocation()
    return run.snapshot(
        name, build_allocation, partition_by=["tournament_id"], publish=publish
    )


def _store_baseline_allocation(run: RunContext) -> DataFrame:
    totals, shares = run_in_parallel(
        run.spark,
        [lambda: materialize(forecast_upcoming_totals(run)), lambda: store_shares(run)],
    )
    return store_allocation(run, "baseline_midroll_allocation", totals, shares)


def midroll_cohort_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate ad seconds and device counts by cohort and feed for the focal matches."""
    return store_facts(RunContext(spark, data_dir, settings))


def cohort_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the cohort facts by day and the nine targeting attributes."""
    return _build_rollup(RunContext(spark, data_dir, settings))


def redistribute_unknown_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Redistribute recent delivery with unknown attributes across the known values, so that all of it is sellable."""
    rollup, imputer = _build_recent_rollup(RunContext(spark, data_dir, settings))
    return imputer.spread(rollup)


def midroll_cohort_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each cohort's share of a match's inventory and reach from the last 30 match days."""
    return store_shares(RunContext(spark, data_dir, settings))


def inventory_reach_ratio(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the ratio of inventory share to reach share by attribute value. A higher ratio means higher ad frequency."""
    run = RunContext(spark, data_dir, settings)
    ratios = run.snapshot(
        "cohort_share_ratios", concentration.with_share_ratio(store_shares(run))
    )
    return concentration.summarize_ratios_by_attribute(
        ratios, [*COHORT_ATTRIBUTES, "custom_cohort"]
    )


def midroll_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each upcoming match's mid-roll forecast across its eligible cohorts."""
    return _store_baseline_allocation(RunContext(spark, data_dir, settings))


def forecast_messages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    sink: MessageSink | None = None,
) -> DataFrame:
    """Send the mid-roll allocation to the booking system as JSON messages. The default sink writes to a folder."""
    run = RunContext(spark, data_dir, settings)
    messages = allocation.with_messages(
        _store_baseline_allocation(run), version=settings.run_date.isoformat()
    )
    run_folder = run.warehouse.snapshots("forecast_messages").location(
        settings.run_date
    )
    send_messages = sink or folder_sink(str(run_folder), mode="overwrite")
    send_messages(
        messages.select(
            F.concat_ws("|", *ALLOCATION_KEYS).alias("key"),
            F.col("message").alias("value"),
        )
    )
    return messages.drop("tournament_id", "season_id", "request_id", "ad_placement")


def smoothing_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest nine smoothing factors on their one-step-ahead forecast error across match days."""
    return smoothing.compute_smoothing_errors(
        materialize(_build_rollup(RunContext(spark, data_dir, settings))),
        COHORT_ATTRIBUTES,
    )


def reach_overcount_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how much summed cohort reach overcounts a match's distinct devices, and reconcile with its label."""
    run = RunContext(spark, data_dir, settings)
    days = run.focal_days
    return delivery.reconcile_reach(
        _compute_device_delivery(run, days),
        delivery.match_totals(device_seconds(run, days)),
    )


def quarter_sample_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare ad time shares between the full data and a 25% profile sample, by day and attribute.

    Days with no break views in the sample are flagged ``empty_sample``; all their sampled shares are 0.
    """
    run = RunContext(spark, data_dir, settings)
    days = run.focal_days
    full_rollup, sample_rollup = (
        cohorts.roll_up(
            delivery.aggregate_cohort_facts(
                _compute_device_delivery(run, days, sampled)
            ),
            run.lookups,
        )
        for sampled in (False, True)
    )
    return cohorts.compare_attribute_shares(full_rollup, sample_rollup)


def collapsed_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate all delivery into the few cohorts that are large enough to sell."""
    run = RunContext(spark, data_dir, settings)
    return cohorts.collapse_to_sellable_cohorts(_build_rollup(run), run.lookups)


def reach_concentration_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all cohorts by reach with their cumulative share, and report each decile's contribution."""
    run = RunContext(spark, data_dir, settings)
    curve = run.snapshot(
        "reach_concentration",
        concentration.compute_concentration_curve(_build_rollup(run)),
    )
    run.snapshot(
        "reach_concentration_deciles", concentration.compute_curve_deciles(curve), "csv"
    )
    return curve


def top_cohort_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the match-day time series of the 20 largest tag cohorts."""
    return concentration.get_top_cohort_series(
        facts(RunContext(spark, data_dir, settings))
    )


def top_cohort_stability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the top 20% of this year's cohorts with the top cohorts before this year."""
    year_start = settings.run_date.replace(month=1, day=1)
    return concentration.compute_top_cohort_churn(
        _build_rollup(RunContext(spark, data_dir, settings)), year_start
    )
