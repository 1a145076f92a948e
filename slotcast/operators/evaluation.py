"""Forecast evaluation: accuracy against actuals and drift between runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.clock import day_number
from slotcast.functions.numbers import sums
from slotcast.operators.bookings import BOOKING_KEYS
from slotcast.operators.grouping import first_per_key, explode_variants, union_all
from slotcast.sources.warehouse import distinct_days

METRICS = (
    "free_viewers",
    "sub_viewers",
    "free_minutes",
    "sub_minutes",
    "inventory",
    "reach",
)
PLAYED_MATCH_KEYS = ["content_id", "match_date"]


def drift_alerts(runs: DataFrame, max_ratio: float = 2.0) -> DataFrame:
    """Return runs whose inventory rose or fell by a factor above ``max_ratio`` since the booking's previous run."""
    booking_window = Window.partitionBy(*BOOKING_KEYS).orderBy("run_date")
    return (
        runs.select(
            *BOOKING_KEYS,
            "run_date",
            F.lag("run_date").over(booking_window).alias("previous_run_date"),
            "match_date",
            F.lag("inventory").over(booking_window).alias("old_inventory"),
            F.col("inventory").alias("new_inventory"),
        )
        .withColumn("ratio", F.try_divide("new_inventory", "old_inventory"))
        .filter(~F.col("ratio").between(1 / max_ratio, max_ratio))
    )


def compute_actual_metrics(played_matches: DataFrame) -> DataFrame:
    """Compute the actual ``METRICS`` of labelled matches."""
    return played_matches.select(
        *PLAYED_MATCH_KEYS,
        F.col("match_active_free_num").alias("free_viewers"),
        F.col("match_active_sub_num").alias("sub_viewers"),
        (F.col("match_active_free_num") * F.col("watch_time_per_free_per_match")).alias(
            "free_minutes"
        ),
        (
            F.col("match_active_sub_num") * F.col("watch_time_per_subscriber_per_match")
        ).alias("sub_minutes"),
        F.col("total_inventory").alias("inventory"),
        F.col("total_reach").alias("reach"),
    )


def scorecard(
    played_matches: DataFrame, runs: DataFrame, uplift: float = 1.3
) -> DataFrame:
    """Combine each labelled match's actual metrics with forecasts made on or before its match date.

    ``dynamic`` is the latest such forecast and ``static`` the earliest. Both are also reported
    multiplied by ``uplift``, the margin that sales plans add.
    """
    actuals = compute_actual_metrics(played_matches).withColumn(
        "source", F.lit("actual")
    )
    run_struct = F.struct("run_date", *METRICS)
    variants = (
        {"source": F.lit(name + suffix), "run": name, "factor": F.lit(factor)}
        for name in ("dynamic", "static")
        for suffix, factor in (("", 1.0), (f"_{uplift}", uplift))
    )
    forecasts = (
        played_matches.select(*BOOKING_KEYS, "content_id", "match_date")
        .join(runs.drop("match_date"), BOOKING_KEYS)
        .filter(F.col("run_date") <= F.col("match_date"))
        .groupBy("content_id", "match_date")
        .agg(F.max(run_struct).alias("dynamic"), F.min(run_struct).alias("static"))
        .select("content_id", "match_date", explode_variants(*variants))
        .select(
            "content_id",
            "source",
            "match_date",
            "run.run_date",
            *((F.col(f"run.{name}") * F.col("factor")).alias(name) for name in METRICS),
        )
    )
    free_viewers = F.col("free_viewers")
    sub_viewers = F.col("sub_viewers")
    return union_all(forecasts, actuals).withColumns(
        {
            "viewer_ratio": F.try_divide(free_viewers, sub_viewers),
            "free_reach": F.col("reach")
            * F.try_divide(free_viewers, free_viewers + sub_viewers),
            "sub_reach": F.col("reach")
            * F.try_divide(sub_viewers, free_viewers + sub_viewers),
        }
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the last-written forecast per match, origin and run date, dropping rows with null match keys."""
    order_by = [F.desc_nulls_last(name) for name in ("forecast_id", *METRICS)]
    return first_per_key(
        forecasts.dropna(subset=PLAYED_MATCH_KEYS),
        [*PLAYED_MATCH_KEYS, "origin", "run_date"],
        order_by,
    )


def detect_forecast_drift(
    latest_forecasts: DataFrame, max_ratio: float = 2.0
) -> DataFrame:
    """Return matches whose inventory changed by a factor above ``max_ratio`` between consecutive model runs."""
    runs = latest_forecasts.filter(F.col("origin") == "model")
    run_number = day_number(distinct_days(runs, "run_date"), "run_date")
    inventory = F.col("inventory").cast("double")
    current_runs = runs.select(
        *PLAYED_MATCH_KEYS,
        run_number.alias("run"),
        "run_date",
        inventory.alias("forecast"),
    )
    previous_runs = runs.select(
        *PLAYED_MATCH_KEYS,
        (run_number + 1).alias("run"),
        inventory.alias("baseline"),
        F.col("run_date").alias("baseline_date"),
    )
    return (
        current_runs.join(previous_runs, [*PLAYED_MATCH_KEYS, "run"])
        .withColumns({"monitor": F.lit("drift"), "measure": F.lit("inventory")})
        .withColumn("ratio", F.try_divide("forecast", "baseline"))
        .filter(~F.col("ratio").between(1 / max_ratio, max_ratio))
        .drop("run")
    )


def score_forecasts(
    latest_forecasts: DataFrame, played_matches: DataFrame
) -> DataFrame:
    """Compare each metric forecast on or before the match date with its actual value (``baseline``).

    ``dynamic`` is the model's latest forecast, ``static`` its earliest, and ``outside`` another team's latest.
    """

    def build_metrics_array() -> Column:
        return F.array(*(F.col(name).cast("double") for name in METRICS))

    def build_run_struct(origin: str) -> Column:
        return F.when(
            F.col("origin") == origin,
            F.struct("run_date", build_metrics_array().alias("figures")),
        )

    model_run = build_run_struct("model")
    external_run = build_run_struct("outside")
    monitor_aggs = {
        "dynamic": F.max(model_run),
        "static": F.min(model_run),
        "outside": F.max(external_run),
    }
    measures = (
        {
            "measure": F.lit(name),
            "forecast": F.col("run.figures")[index],
            "baseline": F.col("actuals")[index],
        }
        for index, name in enumerate(METRICS)
    )
    return (
        latest_forecasts.filter(F.col("run_date") <= F.col("match_date"))
        .groupBy(*PLAYED_MATCH_KEYS)
        .agg(*(agg_expr.alias(name) for name, agg_expr in monitor_aggs.items()))
        .unpivot(PLAYED_MATCH_KEYS, list(monitor_aggs), "monitor", "run")
        .filter(F.isnotnull("run"))
        .join(
            compute_actual_metrics(played_matches).select(
                *PLAYED_MATCH_KEYS, build_metrics_array().alias("actuals")
            ),
            PLAYED_MATCH_KEYS,
        )
        .select(
            "monitor", *PLAYED_MATCH_KEYS, "run.run_date", explode_variants(*measures)
        )
        .withColumns(
            {
                "baseline_date": F.lit(None).cast("date"),
                "ratio": F.try_divide("forecast", "baseline"),
            }
        )
    )


def format_in_millions(scorecard_df: DataFrame) -> DataFrame:
    """Format a scorecard for display, with volumes in millions and all metrics rounded to one decimal."""
    volumes = {
        name: F.round(F.col(name) / 1e6, 1)
        for name in (*METRICS, "free_reach", "sub_reach")
    }
    return scorecard_df.withColumns(
        {**volumes, "viewer_ratio": F.round("viewer_ratio", 1)}
    )


def with_errors(scored_forecasts: DataFrame) -> DataFrame:
    """Add the signed and absolute errors of ``forecast`` against ``actual``, and their relative rates."""
    error = F.col("forecast") - F.col("actual")
    return scored_forecasts.withColumns(
        {
            "error": error,
            "absolute_error": F.abs(error),
            "error_rate": F.try_divide(error, "actual"),
            "absolute_error_rate": F.try_divide(F.abs(error), "actual"),
        }
    )


def summarize_errors(errors: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's relative bias (where opposite errors cancel), MAPE and weighted MAPE."""
    total_actual = F.sum("actual")
    return errors.groupBy(*by).agg(
        F.count("*").alias("matches"),
        *sums(["actual", "forecast"]),
        F.try_divide(F.sum("forecast") - total_actual, total_actual).alias(
            "total_error"
        ),
        F.avg("absolute_error_rate").alias("mean_match_error"),
        F.try_divide(F.sum("absolute_error"), total_actual).alias(
            "weighted_match_error"
        ),
    )
