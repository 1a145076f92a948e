"""Regression models for per-match watch rate, watch time, sessions and reach rate."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.numbers import is_finite
from slotcast.functions.text import json_literal
from slotcast.models import huber
from slotcast.operators.bookings import BOOKING_KEYS
from slotcast.operators.features import (
    CORE_LABELS,
    LABELS,
    RATE_LABELS,
    augment_training_data,
    feature_terms,
    is_exactly,
    unpivot_labels,
    merge_world_cups,
)
from slotcast.operators.grouping import union_all

HOLDOUT_START_DATE = date(2022, 1, 1)

# Huber threshold on the log scale, so relative errors above roughly 20% are treated as outliers.
_LOG_THRESHOLD = 0.2
_PENALTY = 0.0005

# Added to labels before the log transform to avoid log(0).
_OFFSET = 0.001


def _is_rate_label() -> Column:
    return F.col("label").isin(*RATE_LABELS)


def clip_estimate(estimate: Column) -> Column:
    """Clip an estimate to at least 0, and to at most 1 if the row's ``label`` is a rate. Nulls become 0."""
    return F.least(F.greatest(estimate, F.lit(0.0)), F.when(_is_rate_label(), 1.0))


def _explode_labels(labels: Iterable[str]) -> Column:
    return F.explode(json_literal(list(labels), "array<string>"))


def estimate_with_huber(upcoming: DataFrame, training: DataFrame) -> DataFrame:
    """Estimate the core labels with linear Huber regression and include each model's final ``objective``."""
    examples = (
        unpivot_labels(training, CORE_LABELS)
        .filter(is_finite("target"))
        .select(
            F.col("label").alias("model"),
            feature_terms().alias("terms"),
            "target",
            F.when(_is_rate_label(), 0.1).otherwise(1.0).alias("threshold"),
        )
    )
    models = huber.fit(examples, _PENALTY)
    label = F.col("label")
    return upcoming.withColumn("label", _explode_labels(models.weights)).select(
        *BOOKING_KEYS,
        "label",
        models.predict(label, feature_terms()).alias("estimate"),
        json_literal(models.objectives, "map<string, double>")[label].alias(
            "objective"
        ),
    )


def learned_estimates(
    upcoming: DataFrame, training: DataFrame, holdout_start: date | None = None
) -> DataFrame:
    """Estimate all labels for upcoming matches, and for holdout matches if ``holdout_start`` is given.

    Feature effects on audience are multiplicative, so the models are log-linear, which also keeps
    estimates positive. Holdout matches are scored by separate models trained only on earlier
    matches. All models share the same training passes. Labels with no training rows get an
    estimate of 0 and ``has_model`` set to false.
    """
    split = F.col("split")
    model_name = F.concat_ws(":", "split", "label")
    is_holdout = (
        F.col("match_date") >= holdout_start
        if holdout_start
        else F.lit(None).cast("boolean")
    )
    examples = (
        augment_training_data(training)
        .withColumn("split", _explode_labels(["upcoming", "holdout"]))
        .filter(is_finite("target") & ((split == "upcoming") | ~is_holdout))
        .select(
            model_name.alias("model"),
            feature_terms().alias("terms"),
            F.log(F.col("target") + _OFFSET).alias("target"),
            F.lit(_LOG_THRESHOLD).alias("threshold"),
        )
    )
    models = huber.fit(examples, _PENALTY)

    scoring_rows = union_all(
        upcoming.withColumn("label", _explode_labels(LABELS)).withColumn(
            "split", F.lit("upcoming")
        ),
        unpivot_labels(training.filter(is_holdout)).withColumn(
            "split", F.lit("holdout")
        ),
    )
    return (
        merge_world_cups(scoring_rows)
        .withColumn(
            "estimate",
            clip_estimate(F.exp(models.predict(model_name, feature_terms())) - _OFFSET),
        )
        .groupBy("split", *BOOKING_KEYS, "content_id", "label")
        .agg(F.avg("target").alias("actual"), F.avg("estimate").alias("estimate"))
        .withColumn("has_model", model_name.isin(*models.weights))
    )


def apply_peer_floor(
    estimates: DataFrame, upcoming: DataFrame, training: DataFrame, peer_tournament: str
) -> DataFrame:
    """Floor each estimate at one standard deviation below the mean of comparable low-profile matches.

    Peers are ``peer_tournament`` matches that do not involve the home team. Past peers contribute
    their labels and upcoming peers their estimates. The floor only applies if at least one peer is
    upcoming. The original value is kept as ``raw_estimate``.
    """
    is_peer = is_exactly("tournament_name", peer_tournament) & is_exactly(
        "if_contain_home_team", "0"
    )
    peers = union_all(
        unpivot_labels(training.filter(is_peer)).select("label", "target"),
        estimates.join(upcoming.filter(is_peer), BOOKING_KEYS, "left_semi").select(
            "label", "estimate"
        ),
    )
    value = F.coalesce("target", "estimate")
    lower_bounds = peers.groupBy("label").agg(
        F.when(F.count("estimate") > 0, F.avg(value) - F.stddev_samp(value)).alias(
            "lower_bound"
        )
    )
    return estimates.join(lower_bounds, "label", "left").select(
        *estimates.drop("estimate").columns,
        F.col("estimate").alias("raw_estimate"),
        "lower_bound",
        F.greatest("estimate", "lower_bound").alias("estimate"),
    )
