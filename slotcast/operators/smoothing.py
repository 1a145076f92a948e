"""Forecasts of cohort shares by exponential smoothing over match days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from slotcast.functions.clock import day_number
from slotcast.functions.numbers import share_or_zero, sums
from slotcast.functions.text import json_literal
from slotcast.operators.cohorts import ProportionalImputer
from slotcast.operators.grouping import (
    repartition_by_keys,
    explode_variants,
    with_shares,
)
from slotcast.sources.scratch import collect_bounded, materialize
from slotcast.sources.warehouse import MAX_DAYS

ALPHA = 0.2

# Feed languages that can be booked even if no recent match was broadcast in them.
PLANNED_LANGUAGES = ("marathi", "malayalam", "bengali", "gujarati")


def compute_smoothing_weights(num_days: int, alpha: float) -> list[float]:
    """Return daily exponential smoothing weights, oldest first, using the oldest day as the initial level."""
    return [
        (1 - alpha) ** (num_days - 1 - n) * (alpha if n else 1) for n in range(num_days)
    ]


def _lookup_by_day(values: Mapping[date, float]) -> Column:
    return F.get(
        json_literal([values[day] for day in sorted(values)], "array<double>"),
        day_number(values) - 1,
    )


def _collect_daily_totals(
    facts: DataFrame, measures: Mapping[str, Column]
) -> list[Row]:
    totals = facts.groupBy("cd").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    return sorted(collect_bounded(totals, MAX_DAYS, "days"))


def compute_smoothed_shares(
    facts: DataFrame,
    attributes: Sequence[str],
    imputer: ProportionalImputer,
    alpha: float = ALPHA,
    include_latest: bool = False,
) -> DataFrame:
    """Compute each cohort's smoothed ``<measure>_share`` of daily totals, imputing blank attributes.

    A cohort counts as 0 on days when it is absent. The latest day may be incomplete and has zero
    weight unless ``include_latest`` is set. If no days remain, the result is empty.

    Smoothing and imputation are both linear, so days are aggregated first and the expensive
    imputation runs once instead of once per day.
    """
    totals = _collect_daily_totals(
        facts, {name: imputer.surviving(name) for name in imputer.measures}
    )
    weights = compute_smoothing_weights(len(totals) - (not include_latest), alpha)

    def sum_weighted_shares(measure: str) -> Column:
        factors = {
            day.cd: weight / day[measure] if day[measure] else 0
            for day, weight in zip(totals, [*weights, 0])
        }
        return F.sum(F.col(measure) * _lookup_by_day(factors)).alias(measure)

    smoothed = (
        facts.filter(F.lit(bool(weights)))
        .groupBy(*attributes)
        .agg(*map(sum_weighted_shares, imputer.measures))
    )
    return imputer.spread(smoothed).withColumnsRenamed(
        {name: f"{name}_share" for name in imputer.measures}
    )


def compute_decayed_shares(
    facts: DataFrame,
    attributes: Sequence[str],
    measures: Sequence[str],
    decay: float = ALPHA,
    shuffle_by: Sequence[str] = (),
) -> DataFrame:
    """Compute each cohort's ``<measure>_share``, weighting its k-th latest row by ``decay * (1 - decay)^(k - 1)``.

    Days when the cohort is absent are skipped, which suits sparse cohorts but means the shares
    may not sum to 1. ``facts`` has one row per day and cohort.

    ``shuffle_by`` lists attributes whose values tend to repeat in adjacent rows. Repartitioning
    by them improves shuffle compression and does not affect results.
    """
    daily_shares = with_shares(
        facts, {f"{name}_share": name for name in measures}, ["cd"], few_groups=True
    )
    if shuffle_by:
        daily_shares = repartition_by_keys(daily_shares, shuffle_by)
    recency_rank = (
        F.row_number().over(Window.partitionBy(*attributes).orderBy(F.desc("cd"))) - 1
    )
    return (
        daily_shares.withColumn("weight", decay * F.pow(F.lit(1 - decay), recency_rank))
        .groupBy(*attributes)
        .agg(
            *(
                F.sum(F.col("weight") * F.coalesce(f"{name}_share", F.lit(0.0))).alias(
                    f"{name}_share"
                )
                for name in measures
            )
        )
    )


def seed_missing_values(
    shares: DataFrame, attribute: str, values: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Seed missing ``values`` with copies of the lowest-share attribute value's rows, then renormalize.

    The donor value is chosen per measure. Copied rows get 0 for measures with a different donor.
    """
    shares = materialize(shares)
    summary = (
        shares.groupBy(attribute)
        .agg(*sums(measures))
        .agg(
            F.collect_set(
                F.when(F.col(attribute).isin(*values), F.col(attribute))
            ).alias("present"),
            *sums(measures),
            *(
                F.min(F.struct(F.round(name, 9), attribute, name)).alias(
                    f"least_{name}"
                )
                for name in measures
            ),
        )
        .first()
    )
    if summary[measures[0]] is None:
        return shares
    missing_values = [value for value in values if value not in summary.present]
    donors = {name: summary[f"least_{name}"] for name in measures}

    source_value = F.col(attribute)
    is_donor = source_value.isin(*{donor[attribute] for donor in donors.values()})
    targets = F.when(
        is_donor, F.array(source_value, *map(F.lit, missing_values))
    ).otherwise(F.array(source_value))

    def renormalize(name: str) -> Column:
        total = summary[name] + len(missing_values) * donors[name][name]
        keep_measure = (source_value == F.col("_target")) | (
            source_value == donors[name][attribute]
        )
        return F.when(keep_measure, share_or_zero(name, F.lit(total))).otherwise(0.0)

    return (
        shares.withColumn("_target", F.explode(targets))
        .withColumns(
            {
                attribute: F.col("_target"),
                **{name: renormalize(name) for name in measures},
            }
        )
        .groupBy(*shares.drop(*measures).columns)
        .agg(*sums(measures))
    )


def _predicted_overlap(history: Column, alpha: Column, warm_up: int) -> Column:
    """Sum ``min(prediction, share)`` times the daily total over a group's observations after warm-up."""

    def make_state(level: Column, day: Column, overlap: Column) -> Column:
        return F.struct(
            level.alias("level"), day.alias("day"), overlap.alias("overlap")
        )

    def update_state(acc: Column, obs: Column) -> Column:
        prediction = acc["level"] * F.pow(1 - alpha, obs["day"] - acc["day"] - 1)
        level = F.when(obs["day"] == 1, obs["share"]).otherwise(
            (1 - alpha) * prediction + alpha * obs["share"]
        )
        daily_overlap = F.when(
            obs["day"] > warm_up, F.least(prediction, obs["share"]) * obs["total"]
        ).otherwise(0.0)
        return make_state(level, obs["day"], acc["overlap"] + daily_overlap)

    return F.aggregate(
        history, make_state(F.lit(0.0), F.lit(0), F.lit(0.0)), update_state
    )["overlap"]


def compute_smoothing_errors(
    rollup: DataFrame,
    attributes: Sequence[str],
    alpha_tenths: Sequence[int] = range(1, 10),
    warm_up: int = 15,
) -> DataFrame:
    """Compute the ad-time-weighted error of next-day share predictions per attribute and smoothing factor.

    Predictions and shares both sum to 1 each day, so their absolute differences sum to
    ``2 - 2 * sum(min(prediction, share))``. This only requires predictions for days when a group
    is observed, avoiding a cross join of all groups and days.
    """
    totals = {
        row.cd: row.ad_time
        for row in _collect_daily_totals(rollup, {"ad_time": F.col("ad_time")})
    }
    scored_totals = list(totals.values())[warm_up:]
    groupings = {"all": attributes, **{name: [name] for name in attributes}}
    total = _lookup_by_day(totals)
    observation = F.struct(
        day_number(totals).alias("day"),
        F.try_divide("ad_time", total).alias("share"),
        total.alias("total"),
    )
    overlap = F.sum(
        _predicted_overlap(F.col("history"), F.col("alpha_tenths") / 10, warm_up)
    )
    error = 2 - 2 * F.try_divide(overlap, F.lit(float(sum(scored_totals))))
    return (
        rollup.filter(F.lit(bool(scored_totals)))
        .select(
            "cd",
            "ad_time",
            explode_variants(
                *(
                    {"attribute": F.lit(name), "group": F.array(*columns)}
                    for name, columns in groupings.items()
                )
            ),
        )
        .groupBy("attribute", "group", "cd")
        .agg(F.sum("ad_time").alias("ad_time"))
        .groupBy("attribute", "group")
        .agg(F.sort_array(F.collect_list(observation)).alias("history"))
        .withColumn("alpha_tenths", F.explode(F.lit(list(alpha_tenths))))
        .groupBy("attribute", "alpha_tenths")
        .agg(
            F.lit(len(scored_totals)).cast("bigint").alias("days"), error.alias("error")
        )
        .withColumn(
            "error", F.when(F.col("error") < 1e-12, 0.0).otherwise(F.col("error"))
        )
    )
