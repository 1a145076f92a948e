"""Daily time series forecasting with trend, seasonality and event effects.

Implements the additive model from Taylor and Letham, "Forecasting at Scale" (2018): a piecewise
linear trend, weekday and Fourier terms, and an indicator per event, here fitted by ridge regression.
Spark aggregates the logs to one row per series and day and fits each series and fold as a separate
task, so the cost of a fit depends on the number of days rather than on traffic volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.clock import date_range_from_anchor
from slotcast.operators.grouping import union_all

HORIZON_DAYS = 365
OUTPUT_COLUMNS = (
    "yhat",
    "yhat_lower",
    "yhat_upper",
    "trend",
    "weekly",
    "yearly",
    "events",
)

_DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class SeriesModel:
    """Time series hyperparameters. A ridge penalty of ``n`` acts like ``n`` days observed with zero effect.

    Attributes:
        multiplicative: Fit the log of the series, for effects that scale with its level. The
            components are then also on the log scale.
        yearly_order: Number of Fourier pairs for yearly seasonality.
        robust: Downweight outlier days that the calendar features do not explain.
        changepoint_days: Days between trend changepoints. The last one is at least this far
            from the end of the training data, so a few outliers cannot skew the forecast.
        interval: Target coverage of the prediction interval.
    """

    multiplicative: bool = False
    yearly_order: int = 0
    robust: bool = False
    changepoint_days: int = 90
    changepoint_penalty: float = 3.0
    yearly_penalty: float = 100.0
    event_penalty: float = 3.0
    interval: float = 0.8


VIEWERS_MODEL = SeriesModel(
    multiplicative=True, yearly_order=3, robust=True, event_penalty=1.0
)
INVENTORY_MODEL = SeriesModel()


def _build_design_blocks(
    pdf: pd.DataFrame, is_train: np.ndarray, model: SeriesModel
) -> list[tuple[str, np.ndarray, float]]:
    """Build the design matrix as a list of ``(component, columns, penalty)`` blocks."""
    day = pdf["_day"].to_numpy(float)[:, None]
    train_start = day[is_train].min()
    train_end = day[is_train].max()
    changepoints = np.arange(
        train_end - model.changepoint_days, train_start, -model.changepoint_days
    )
    angles = 2 * np.pi * day / _DAYS_PER_YEAR * np.arange(1, model.yearly_order + 1)

    effects = pdf["_effects"].explode().dropna()
    effect_idx, effect_names = pd.factorize(effects, sort=True)
    indicators = np.zeros((len(pdf), len(effect_names)))
    indicators[effects.index, effect_idx] = 1
    return [
        ("trend", np.ones_like(day), 0.0),
        ("trend", (day - train_end) / _DAYS_PER_YEAR, 0.1),
        (
            "trend",
            np.maximum(day - changepoints, 0) / _DAYS_PER_YEAR,
            model.changepoint_penalty,
        ),
        ("weekly", (day % 7 == np.arange(7)).astype(float), 0.1),
        ("yearly", np.hstack([np.sin(angles), np.cos(angles)]), model.yearly_penalty),
        ("events", indicators, model.event_penalty),
    ]


def _fit_series(pdf: pd.DataFrame, model: SeriesModel) -> pd.DataFrame:
    pdf = pdf.sort_values("_day", ignore_index=True)
    is_train = pdf["_train"].notna().to_numpy()
    result = pdf.drop(columns=["_day", "_train", "_effects"])
    if not is_train.any():
        return result.assign(**dict.fromkeys(OUTPUT_COLUMNS, 0.0))

    blocks = _build_design_blocks(pdf, is_train, model)
    features = np.hstack([columns for _, columns, _ in blocks])
    widths = [columns.shape[1] for _, columns, _ in blocks]
    component = np.repeat([name for name, _, _ in blocks], widths)
    ridge = np.diag(np.repeat([penalty for _, _, penalty in blocks], widths))

    x = features[is_train]
    y = pdf["_train"].to_numpy(float)[is_train]
    y = np.log1p(y) if model.multiplicative else y
    sample_weights = np.ones(len(y))
    for _ in range(8 if model.robust else 1):
        precision = (x.T * sample_weights) @ x + ridge
        weights = np.linalg.solve(precision, x.T @ (sample_weights * y))
        residuals = y - x @ weights
        outlier_threshold = max(3 * np.median(np.abs(residuals)), 1e-9)
        sample_weights = outlier_threshold / np.maximum(
            np.abs(residuals), outlier_threshold
        )

    contributions = {
        name: features[:, component == name] @ weights[component == name]
        for name in OUTPUT_COLUMNS[3:]
    }
    yhat = sum(contributions.values())
    # The prediction interval widens with parameter uncertainty, mainly as the trend is extrapolated further.
    scale = np.sqrt(
        1 + np.einsum("ij,ji->i", features, np.linalg.solve(precision, features.T))
    )
    lower_quantile, upper_quantile = np.quantile(
        residuals, [(1 - model.interval) / 2, (1 + model.interval) / 2]
    )
    predictions = np.array(
        [
            yhat,
            yhat + min(lower_quantile, 0) * scale,
            yhat + max(upper_quantile, 0) * scale,
        ]
    )
    if model.multiplicative:
        predictions = np.maximum(np.expm1(predictions), 0)
    return result.assign(**dict(zip(OUTPUT_COLUMNS, predictions)), **contributions)


def day_effects(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Collect the ``effects`` for each day from the event calendar and ``holidays`` (``ds``, ``holiday``).

    Each event has its own effect plus one shared by its ``kind``, so an unseen tournament still
    gets the generic match day effect.
    """
    events = union_all(calendar, holidays.withColumn("kind", F.lit("public_holiday")))
    return (
        events.select(
            "ds",
            F.explode(F.array("kind", F.concat_ws("=", "kind", "holiday"))).alias(
                "effect"
            ),
        )
        .groupBy("ds")
        .agg(F.collect_set("effect").alias("effects"))
    )


def fit_and_predict(
    series: DataFrame,
    effects: DataFrame,
    keys: Sequence[str],
    model: SeriesModel,
    train: Column | None = None,
) -> DataFrame:
    """Fit one model per key on the ``ds`` and ``y`` columns and add predictions to every row.

    Rows where ``y`` is null or ``train`` is false get predictions but are excluded from training.
    """
    inputs = series.join(
        effects.withColumnRenamed("effects", "_effects"), "ds", "left"
    ).withColumns(
        {
            "_day": F.unix_date("ds"),
            "_train": F.when(F.lit(True) if train is None else train, F.col("y")),
        }
    )
    schema = ", ".join(
        [
            series.schema.toNullable().toDDL(),
            *(f"{name} double" for name in OUTPUT_COLUMNS),
        ]
    )
    return inputs.groupBy(*keys).applyInPandas(
        lambda pdf: _fit_series(pdf, model), schema
    )


def forecast(
    history: DataFrame, effects: DataFrame, key: str, model: SeriesModel, start: Column
) -> DataFrame:
    """Return the fitted history of each series plus a one-year forecast from ``start``."""
    anchors = history.select(key).distinct().withColumn("_start", start)
    future = anchors.select(
        key,
        F.explode(date_range_from_anchor(F.col("_start"), F.lit(HORIZON_DAYS))).alias(
            "ds"
        ),
    )
    return fit_and_predict(union_all(history, future), effects, [key], model)


def combine_actuals_and_forecast(
    predictions: DataFrame, key: str, run_date: date
) -> DataFrame:
    """Build a single ``value`` column per series, using actuals before the run date and forecasts from then on."""
    value = F.when(F.col("ds") < run_date, F.col("y")).otherwise(F.col("yhat"))
    return predictions.select(
        key, "ds", F.col("y").alias("actual"), value.alias("value")
    )
