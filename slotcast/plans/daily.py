"""Daily live and on-demand pipelines. Both can resume after any interruption if rerun with the same settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.clock import date_partition_filter
from slotcast.functions.numbers import sum_or_zero
from slotcast.operators import evaluation, features, samples, totals
from slotcast.operators.bookings import BOOKING_KEYS
from slotcast.operators.grouping import union_all
from slotcast.plans import (
    audience,
    engagement,
    forecasts,
    matches,
    midroll,
    on_demand,
    preroll,
)
from slotcast.plans.run import RunContext
from slotcast.session import run_in_parallel
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.warehouse import distinct_days


def _forecast_totals_with_models(run: RunContext) -> DataFrame:
    """Update viewer counts and training labels, run the models and publish the per-match forecast."""
    viewers, _ = run_in_parallel(
        run.spark,
        [
            lambda: audience.store_daily_viewers(run),
            lambda: matches.store_features(run),
        ],
    )

    def forecast_viewers() -> DataFrame:
        matches.store_calendar(run)
        combined = audience.store_viewer_forecast(run, viewers)
        return (
            combined.groupBy("ds")
            .pivot("series", audience.VIEWER_SERIES)
            .agg(F.max("value"))
        )

    def predict_engagement() -> DataFrame:
        engagement.store_training(run, viewers)
        return engagement.store_predictions(run, "live_engagement_predictions")

    estimates = run_in_parallel(run.spark, [predict_engagement, forecast_viewers])
    booking_estimates = totals.with_learned_estimates(
        run.bookings.filter("should_update"), run.features, *estimates
    )
    return forecasts.store_totals(
        run, "match_totals", forecasts.with_totals(run, booking_estimates), publish=True
    )


def _forecast_cohort_shares(run: RunContext) -> DataFrame:
    """Bring the full fact table up to date, then forecast cohort shares from its most recent days."""
    midroll.store_facts(run)
    return midroll.store_shares(run)


def _store_monitoring_reports(run: RunContext) -> None:
    """Write alerts for unseen feature values, fallback values and drift, plus a scorecard for new matches."""
    run_date = run.settings.run_date
    forecast_runs = (
        run.warehouse.snapshots("match_totals")
        .history(run_date)
        .withColumnRenamed("run", "run_date")
    )
    actuals = run.warehouse.snapshots("new_training_matches").read(run_date)
    run.snapshot(
        "unseen_value_alerts", features.find_unseen_values(run.upcoming, run.training)
    )
    fallback_forecasts = forecast_runs.filter(
        (F.col("run_date") == run_date) & (F.size("stand_ins") > 0)
    )
    run.snapshot(
        "stand_in_alerts",
        fallback_forecasts.select(*BOOKING_KEYS, "match_date", "stand_ins"),
    )
    run.snapshot(
        "drift_alerts",
        evaluation.drift_alerts(forecast_runs).filter(F.col("run_date") == run_date),
    )
    run.snapshot(
        "new_match_scorecard",
        evaluation.scorecard(actuals, forecast_runs),
        publish=True,
    )


def live_daily_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the daily live sports pipeline, from bookings and logs to published forecasts per match and cohort.

    Match totals and cohort shares are independent, so they are computed in parallel. Returns each
    updated match with its forecast inputs and its allocated inventory and reach.
    """
    run = RunContext(spark, data_dir, settings, resume=True)
    matches.store_catalog(run)
    matches.store_bookings(run)
    match_totals, shares, _ = run_in_parallel(
        spark,
        [
            lambda: _forecast_totals_with_models(run),
            lambda: _forecast_cohort_shares(run),
            lambda: preroll.store_facts(run),
        ],
    )
    allocation, _ = run_in_parallel(
        spark,
        [
            lambda: midroll.store_allocation(
                run, "midroll_allocation", match_totals, shares, publish=True
            ),
            lambda: _store_monitoring_reports(run),
        ],
    )
    allocated_totals = allocation.groupBy(*BOOKING_KEYS).agg(
        F.sum("inventory").alias("allocated_inventory"),
        F.sum("reach").alias("allocated_reach"),
    )
    summary = match_totals.select(
        *BOOKING_KEYS,
        "match_date",
        "estimated_match_duration",
        "break_seconds",
        F.col("total_frees_number").alias("free_dau"),
        F.col("total_subscribers_number").alias("sub_dau"),
        F.col("frees_watching_match_rate").alias("free_rate"),
        F.col("subscribers_watching_match_rate").alias("sub_rate"),
        F.col("watch_time_per_free_per_match").alias("free_minutes"),
        F.col("watch_time_per_subscriber_per_match").alias("sub_minutes"),
        "inventory",
        "reach",
    )
    return summary.join(allocated_totals, BOOKING_KEYS, "left").fillna(
        0, ["allocated_inventory", "allocated_reach"]
    )


def on_demand_daily_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run sampling, indexing, inventory counts and forecasting for unprocessed days of the request log.

    Each sample is drawn from the previous stage's stored output, so only the backup and the inventory
    count scan the full log. Returns daily row counts for each stage; counts for days that were already
    summarized are reused from the previous snapshot.
    """
    run = RunContext(spark, data_dir, settings, resume=True)
    days = [day for day in on_demand.list_request_days(run) if day < settings.run_date]
    content = on_demand.store_content(run)

    def run_sampling() -> dict[str, DataFrame]:
        backup = on_demand.store_backup(run, days)
        enriched = on_demand.store_enriched(run, days, backup, content)
        compact = run.daily("compact_sample").fill(
            days,
            lambda missing_days: samples.compact_sample(
                enriched.filter(date_partition_filter(missing_days)),
                run.lookups["price_tag"],
            ),
        )
        index, _ = on_demand.store_index(run, days, compact)
        tags = index.select("cd", "attribute", "tag").distinct()
        return {
            "backup_rows": backup,
            "enriched_rows": enriched,
            "compact_rows": compact,
            "index_tags": tags,
        }

    def run_forecasting() -> DataFrame:
        inventory = on_demand.store_inventory(run, days)
        on_demand.store_forecast(run, inventory)
        on_demand.store_backtest(run, inventory)
        return inventory

    def build_summary() -> DataFrame:
        previous = run.snapshot_before("on_demand_summary", settings.run_date)
        existing_summaries = (
            []
            if previous is None
            else [previous.filter(~date_partition_filter(settings.redo_days))]
        )
        dfs_to_count = {"request_rows": run.read("ad_requests"), **stage_outputs}
        row_indicators = (
            df.select("cd", F.lit(1).alias(name)) for name, df in dfs_to_count.items()
        )
        new_summary = (
            union_all(*row_indicators, inventory.select("cd", "inventory"))
            .filter(
                date_partition_filter(
                    set(days).difference(*map(distinct_days, existing_summaries))
                )
            )
            .groupBy("cd")
            .agg(
                *(
                    sum_or_zero(name).alias(name)
                    for name in (*dfs_to_count, "inventory")
                )
            )
        )
        return union_all(new_summary, *existing_summaries)

    stage_outputs, inventory = run_in_parallel(spark, [run_sampling, run_forecasting])
    return run.snapshot("on_demand_summary", build_summary).filter(
        date_partition_filter(days)
    )
