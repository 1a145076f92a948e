"""Jobs that classify cohorts by density for the ad-insertion service and evaluate the classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators import density
from slotcast.operators.grouping import union_all
from slotcast.plans.midroll import facts, load_recent_facts
from slotcast.plans.run import RunContext
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.targeting import Targeting

HISTORY_MATCH_DAYS = 15


def _load_targeting(run: RunContext) -> Targeting:
    return Targeting.parse(run.lookups["targeting"])


def cohort_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify cohorts by recent reach, write a dated snapshot and export the fine-grained classes as JSON."""
    run = RunContext(spark, data_dir, settings)
    targeting = _load_targeting(run)
    recent_facts = load_recent_facts(run, HISTORY_MATCH_DAYS)
    levels = run.snapshot(
        "cohort_density",
        density.compute_density_levels(recent_facts, run.lookups, targeting),
    )
    run.warehouse.replace(
        "cohort_density_delivery",
        levels.filter(F.col("level") == "fine").drop("level"),
        "json",
    )
    return levels


def delivery_tag_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export density classes as JSON, keyed by the ad-insertion service's delivery tags."""
    run = RunContext(spark, data_dir, settings)
    targeting = _load_targeting(run)
    fine_cohorts = density.aggregate_fine_cohorts(
        load_recent_facts(run, HISTORY_MATCH_DAYS), run.lookups, targeting
    )
    density_classes = density.classify_density(
        density.aggregate_coarse_cohorts(fine_cohorts, targeting)
    )
    return run.snapshot(
        "delivery_tag_density",
        density.build_delivery_tags(density_classes, targeting),
        "json",
    )


def density_baseline_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare current density classes with those of the baseline day to detect tag drift."""
    run = RunContext(spark, data_dir, settings)
    targeting = _load_targeting(run)
    baseline_day = settings.density_baseline_day
    period_facts = union_all(
        load_recent_facts(run, HISTORY_MATCH_DAYS).withColumn("current", F.lit(True)),
        facts(run, [baseline_day])
        .filter(F.col("cd") == baseline_day)
        .withColumn("current", F.lit(False)),
    )
    fine_cohorts = density.compute_density_levels(
        period_facts, run.lookups, targeting, ["current"]
    ).filter(F.col("level") == "fine")
    return density.build_confusion_matrix(
        fine_cohorts.filter(F.col("current")), fine_cohorts.filter(~F.col("current"))
    )


def density_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest predicted density classes against actual classes for every past match day."""
    run = RunContext(spark, data_dir, settings)
    targeting = _load_targeting(run)
    fine_cohorts = density.aggregate_fine_cohorts(
        facts(run), run.lookups, targeting, ["cd"]
    )
    return density.replay(
        density.aggregate_coarse_cohorts(fine_cohorts, targeting, ["cd"])
    )
