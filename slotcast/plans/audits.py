"""Data quality jobs for the tags and attributes used in ad targeting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators import concurrency, profiling, tag_audits
from slotcast.operators.catalog import MATCH_KEYS
from slotcast.plans.run import RunContext
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.warehouse import distinct_days

PROFILED_ATTRIBUTES = (
    "city",
    "state",
    "location_cluster",
    "pincode",
    "demo_gender",
    "demo_age_range",
    "ibt",
    "content_language",
    "device_brand",
    "device_model",
    "device_carrier",
    "device_platform",
    "user_account_type",
)
BASE_COHORT_ATTRIBUTES = ("demo_gender", "demo_age_range", "device_platform")


def coverage_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report daily coverage gaps: untargetable devices and breaks with a missing platform."""
    run = RunContext(spark, data_dir, settings)
    return tag_audits.measure_attribute_coverage(
        run.read("watch_events"),
        run.read("ad_requests"),
        run.read("playout_log"),
        run.lookups,
    )


def gender_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-tabulate gender tags against self-reported gender."""
    run = RunContext(spark, data_dir, settings)
    return tag_audits.build_gender_crosstab(
        run.read("watch_events"), run.read("user_accounts"), run.lookups
    )


def delivery_tag_volatility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a daily histogram of delivery tags per device; each extra tag inflates summed reach."""
    run = RunContext(spark, data_dir, settings)
    return run.daily("delivery_tag_volatility").fill(
        distinct_days(run.read("watch_events")),
        lambda days: tag_audits.build_tag_count_histogram(
            run.read("watch_events", days)
        ),
    )


def delivery_tag_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the tokens added and removed when a device's delivery tag changes."""
    return tag_audits.count_token_changes(
        tag_audits.find_tag_transitions(
            RunContext(spark, data_dir, settings).read("watch_events")
        )
    )


def last_tag_share_bias(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the bias in metro shares from keeping only the latest tag per device and day."""
    return tag_audits.measure_last_tag_bias(
        RunContext(spark, data_dir, settings).read("watch_events")
    )


def compare_tag_distributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each match's audience distribution between player events and ad-insertion server counts."""
    run = RunContext(spark, data_dir, settings)
    return tag_audits.compare_audience_mix(
        run.match_rows("watch_events"), run.match_rows("live_concurrency")
    )


def delivery_tag_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute viewer shares per match and delivery tag token, and write a pivoted metro share report."""
    run = RunContext(spark, data_dir, settings)
    shares = run.snapshot(
        "delivery_tag_shares",
        concurrency.compute_token_shares(run.match_rows("live_concurrency")),
    )
    token = F.concat_ws("_", "prefix", "value")
    metro_shares = shares.filter(token.startswith(tag_audits.METRO_PREFIX))
    run.snapshot(
        "metro_share_report",
        profiling.wide_report(metro_shares, MATCH_KEYS, token, "share"),
        "csv",
    )
    return shares


def cohort_rank_over_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank delivery tags for each minute of a match and summarize rank stability."""
    run = RunContext(spark, data_dir, settings)
    ranks = run.snapshot(
        "delivery_tag_minute_ranks",
        concurrency.rank_tags_per_minute(run.read("live_concurrency")),
    )
    return concurrency.summarize_ranks(ranks)


def carrier_prefix_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Weight carrier name prefixes by request volume to find candidates for the carrier lookup table."""
    return profiling.prefix_weights(
        RunContext(spark, data_dir, settings).read("ad_requests"), "device_carrier"
    )


def request_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each request attribute's completeness and the number of cohorts that targeting it would add."""
    requests = RunContext(spark, data_dir, settings).read("ad_requests")
    return profiling.column_profile(
        requests, PROFILED_ATTRIBUTES, BASE_COHORT_ATTRIBUTES
    )
