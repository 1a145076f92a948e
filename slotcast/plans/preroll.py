"""Jobs that measure, forecast and allocate live pre-roll inventory by cohort."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators import allocation, concentration, preroll, segments, smoothing
from slotcast.operators.catalog import filter_to_matches
from slotcast.operators.cohorts import ProportionalImputer
from slotcast.plans.audience import store_audience_usage
from slotcast.plans.forecasts import forecast_upcoming_totals
from slotcast.plans.run import Days, RunContext
from slotcast.session import run_in_parallel
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.scratch import materialize

HISTORY_MATCH_DAYS = 15


def _compute_facts(run: RunContext, days: Days) -> DataFrame:
    return preroll.aggregate_cohort_facts(
        filter_to_matches(run.read("ad_requests", days), run.focal_matches), run.lookups
    )


def store_facts(run: RunContext, days: Days = None) -> DataFrame:
    """Backfill missing fact partitions for ``days`` (default: the focal match days) and return the full table."""
    days = run.focal_days if days is None else days
    return run.measure(
        "preroll_cohort_facts", ["ad_requests"], days, partial(_compute_facts, run)
    )


def _load_facts(run: RunContext, days: Days) -> DataFrame:
    """Return cohort facts covering at least ``days``: the stored table if output is persisted, else a scratch table."""
    return (
        store_facts(run, days)
        if run.keeps_output
        else materialize(_compute_facts(run, days))
    )


def store_shares(run: RunContext) -> DataFrame:
    def compute_weighted_facts() -> DataFrame:
        recent_facts = run.recent(
            partial(_load_facts, run), run.focal_days, HISTORY_MATCH_DAYS
        ).fillna("")
        return ProportionalImputer(
            recent_facts, preroll.IMPUTED_ATTRIBUTES, preroll.MEASURES
        ).spread(recent_facts, sparse=True)

    def compute_base_shares() -> DataFrame:
        weighted_facts = run.snapshot(
            "preroll_weighted_facts", compute_weighted_facts, reuse=True
        )
        return smoothing.compute_decayed_shares(
            weighted_facts,
            preroll.COHORT_ATTRIBUTES,
            preroll.MEASURES,
            shuffle_by=preroll.NON_IMPUTED_ATTRIBUTES,
        )

    def compute_shares() -> DataFrame:
        base_shares, usage = run_in_parallel(
            run.spark, [compute_base_shares, lambda: store_audience_usage(run)]
        )
        return segments.split_by_custom_audience(base_shares, usage, "inventory_share")

    return run.snapshot("preroll_cohort_shares", compute_shares)


def preroll_cohort_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count pre-roll opportunities and devices by cohort on the focal match days."""
    return store_facts(RunContext(spark, data_dir, settings))


def preroll_cohort_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each cohort's share of a match's pre-roll from its most recent observations."""
    return store_shares(RunContext(spark, data_dir, settings))


def preroll_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each upcoming booking's pre-roll forecast across its eligible cohorts."""
    run = RunContext(spark, data_dir, settings)
    totals, shares = run_in_parallel(
        spark,
        [lambda: materialize(forecast_upcoming_totals(run)), lambda: store_shares(run)],
    )
    preroll_totals = totals.withColumn("inventory", F.col("preroll_inventory"))
    df = allocation.allocate_to_cohorts(
        preroll_totals, shares, "PREROLL", "inventory_share", platform="device_platform"
    )
    return run.snapshot(
        "baseline_preroll_allocation", df, partition_by=["tournament_id"]
    )


def attribute_coverage_cut(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report pre-roll cohort cardinality after excluding rare attribute values."""
    run = RunContext(spark, data_dir, settings)
    return concentration.compute_cardinality_by_coverage(
        _load_facts(run, run.focal_days)
    )
