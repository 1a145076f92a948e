"""Jobs that forecast match and tournament totals and monitor forecast quality.

Estimates are based on historical means, so no trained model is required. The daily live pipeline
applies the same formula to model predictions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.models import baselines
from slotcast.operators import evaluation, totals
from slotcast.operators.bookings import BOOKING_KEYS, latest_bookings
from slotcast.operators.grouping import union_all
from slotcast.plans.audience import store_daily_viewers
from slotcast.plans.engagement import label_matches
from slotcast.plans.run import RunContext
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.scratch import materialize


def with_totals(run: RunContext, booking_estimates: DataFrame) -> DataFrame:
    return totals.with_totals(
        booking_estimates, run.settings.retention, run.settings.viewer_uplift
    )


def _forecast_from_history(run: RunContext, bookings: DataFrame) -> DataFrame:
    return with_totals(run, totals.with_historical_estimates(bookings, run.training))


def forecast_upcoming_totals(run: RunContext) -> DataFrame:
    """Forecast totals from historical means for unfinished bookings, excluding those that cannot be forecast."""
    return totals.filter_forecastable(
        _forecast_from_history(run, run.bookings.filter(~F.col("finished")))
    )


def _build_forecast_runs(run: RunContext) -> DataFrame:
    """Build each booking's forecast as of each of its request dates."""
    forecast_runs = totals.filter_forecastable(
        _forecast_from_history(
            run, latest_bookings(run.booking_history, "request_date")
        )
    )
    return forecast_runs.withColumnRenamed("request_date", "run_date")


def store_totals(
    run: RunContext, table_name: str, forecasts: DataFrame, publish: bool = False
) -> DataFrame:
    """Write booking forecasts, and record skipped bookings with their reasons in a separate table."""
    run.snapshot(
        f"{table_name}_skipped",
        forecasts.dropna(subset="reason").select(*BOOKING_KEYS, "match_date", "reason"),
    )
    return run.snapshot(
        table_name, totals.filter_forecastable(forecasts), publish=publish
    )


def match_total_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast mid-roll inventory, pre-roll inventory and reach of every upcoming match."""
    run = RunContext(spark, data_dir, settings)
    match_totals = store_totals(
        run,
        "baseline_match_totals",
        _forecast_from_history(run, run.bookings.filter(~F.col("finished"))),
    )
    return match_totals.select(
        *BOOKING_KEYS,
        "request_id",
        "season_name",
        "match_date",
        "free_viewers",
        "sub_viewers",
        "free_minutes",
        "sub_minutes",
        "concurrency",
        "inventory",
        "reach",
        "preroll_inventory",
    )


def tournament_total_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each tournament's inventory and deduplicated reach."""
    return totals.aggregate_tournament_totals(
        forecast_upcoming_totals(RunContext(spark, data_dir, settings))
    )


def forecast_drift_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List forecasts that more than doubled or halved between runs, usually due to a booking entry error."""
    return evaluation.drift_alerts(
        _build_forecast_runs(RunContext(spark, data_dir, settings))
    )


def forecast_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare actuals with pre-match forecasts for finished matches not in the initial training table."""
    run = RunContext(spark, data_dir, settings)
    actuals = label_matches(run, run.read("training_matches"), store_daily_viewers(run))
    scorecard = run.snapshot(
        "scorecard",
        evaluation.scorecard(actuals, _build_forecast_runs(run)),
        partition_by=["match_date"],
    )
    run.snapshot(
        "scorecard_in_millions", evaluation.format_in_millions(scorecard), "csv"
    )
    return scorecard


def _read_stored_runs(run: RunContext) -> DataFrame:
    """Union the ``forecast_runs`` table with any ``match_totals`` snapshots from the daily live pipeline."""
    snapshots = run.warehouse.snapshots("match_totals")
    latest_run_date = snapshots.latest_before(run.settings.run_date + timedelta(days=1))
    if latest_run_date is None:
        return run.read("forecast_runs")
    model_runs = snapshots.history(latest_run_date).join(
        run.features.select(*BOOKING_KEYS, "content_id"), BOOKING_KEYS
    )
    origin = F.lit("model").alias("origin")
    run_date = F.col("run").alias("run_date")
    return union_all(
        run.read("forecast_runs"),
        model_runs.select(
            origin, run_date, *evaluation.PLAYED_MATCH_KEYS, *evaluation.METRICS
        ),
    )


def live_forecast_monitors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect drift between stored forecast runs, and score internal and external forecasts against actuals."""
    run = RunContext(spark, data_dir, settings)
    latest_forecasts = materialize(
        evaluation.get_latest_forecasts(_read_stored_runs(run))
    )
    actuals = label_matches(run, run.read("training_matches"), store_daily_viewers(run))
    return union_all(
        run.snapshot(
            "stored_run_scores",
            evaluation.score_forecasts(latest_forecasts, actuals),
            partition_by=["match_date"],
        ),
        run.snapshot(
            "stored_run_drift",
            evaluation.detect_forecast_drift(latest_forecasts),
            partition_by=["run_date"],
        ),
    )


def forecast_error_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report per-match and per-tournament errors for a leave-one-tournament-out mean baseline."""
    run = RunContext(spark, data_dir, settings)
    predictions = baselines.forecast_from_other_tournaments(
        run.training, ["total_inventory", "total_reach"]
    )
    errors = run.snapshot("match_forecast_errors", evaluation.with_errors(predictions))
    return evaluation.summarize_errors(errors, ["tournament", "measure"])
