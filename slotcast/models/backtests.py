"""Out-of-sample backtests for the time series models. Each fold is fitted in a separate task."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.models.series import SeriesModel, fit_and_predict
from slotcast.operators.grouping import cross_join_variants, explode_variants


class BacktestScheme(NamedTuple):
    """A schedule of cutoffs spaced ``horizon`` days apart, at least ``min_history`` days after the series starts.

    Cutoffs step backward from the end of the series if ``from_end`` is set, otherwise forward from
    ``min_history``. A non-empty ``only`` restricts the scheme to the listed series.
    """

    horizon: int
    min_history: int
    from_end: bool
    only: tuple[str, ...] = ()


PLACEMENT_SCHEMES = {
    "rolling": BacktestScheme(horizon=90, min_history=270, from_end=True),
    "weekly": BacktestScheme(
        horizon=7, min_history=364, from_end=False, only=("PREROLL", "MIDROLL")
    ),
}


def _mape(prediction: Column) -> Column:
    return F.avg(F.when(F.col("y") > 0, F.abs(prediction - F.col("y")) / F.col("y")))


def _cutoffs(scheme: BacktestScheme, key: str) -> Column:
    earliest_cutoff = F.date_add("first", scheme.min_history)
    if scheme.from_end:
        start, stop, step = (
            F.date_sub("last", scheme.horizon),
            earliest_cutoff,
            -scheme.horizon,
        )
    else:
        start, stop, step = earliest_cutoff, F.date_sub("last", 1), scheme.horizon
    n_steps = F.floor(F.datediff(stop, start) / step).cast("int")
    is_eligible = F.col(key).isin(*scheme.only) if scheme.only else F.lit(True)
    cutoffs = F.transform(
        F.sequence(F.lit(0), n_steps), lambda n: F.date_add(start, n * step)
    )
    return F.when(is_eligible & (n_steps >= 0), cutoffs)


def backtest_rolling_origin(
    history: DataFrame,
    effects: DataFrame,
    key: str,
    model: SeriesModel,
    schemes: Mapping[str, BacktestScheme],
) -> DataFrame:
    """For each series, scheme and cutoff, train up to the cutoff and evaluate on the following horizon."""
    series_window = Window.partitionBy(key)
    variants = (
        {
            "scheme": F.lit(name),
            "horizon": F.lit(scheme.horizon),
            "cutoffs": _cutoffs(scheme, key),
        }
        for name, scheme in schemes.items()
    )
    fold_keys = [key, "scheme", "cutoff"]
    fold_rows = (
        history.withColumns(
            {
                "first": F.min("ds").over(series_window),
                "last": F.max("ds").over(series_window),
            }
        )
        .select(key, "ds", "y", explode_variants(*variants))
        .withColumn("cutoff", F.explode("cutoffs"))
        .filter(F.col("ds") <= F.date_add("cutoff", F.col("horizon")))
        .select(*fold_keys, "ds", "y")
    )
    is_test = F.col("ds") > F.col("cutoff")
    return (
        fit_and_predict(fold_rows, effects, fold_keys, model, train=~is_test)
        .withColumns({name: F.when(is_test, F.col(name)) for name in ("y", "yhat")})
        .groupBy(*fold_keys)
        .agg(
            F.count_if(~is_test).alias("train_days"),
            F.count_if(is_test).alias("test_days"),
            F.sum("y").alias("actual_total"),
            F.sum("yhat").alias("forecast_total"),
            _mape(F.col("yhat")).alias("mape"),
            (F.try_divide(F.sum("yhat"), F.sum("y")) - 1).alias("sum_error"),
        )
        .filter(F.col("test_days") > 0)
    )


def summarize_backtest_errors(folds: DataFrame, key: str) -> DataFrame:
    """Return the mean errors across folds and the latest fold's MAPE for each series and scheme."""
    return folds.groupBy(key, "scheme").agg(
        F.count("*").alias("folds"),
        F.avg("mape").alias("cross_validation_mape"),
        F.max_by("mape", "cutoff").alias("recent_mape"),
        F.avg(F.abs("sum_error")).alias("mean_sum_error"),
    )


def backtest_holdout_periods(
    history: DataFrame, periods: DataFrame, effects: DataFrame, model: SeriesModel
) -> DataFrame:
    """Evaluate a single series on each period, both out-of-sample (masked) and in-sample (unmasked).

    ``periods`` has a name column, ``first_date`` and ``last_date``.
    """
    in_period = F.col("ds").between(F.col("first_date"), F.col("last_date"))
    is_masked = F.col("masked")
    fold_rows = cross_join_variants(history, periods).withColumn(
        "masked", F.explode(F.lit([True, False]))
    )
    return (
        fit_and_predict(
            fold_rows,
            effects,
            [*periods.columns, "masked"],
            model,
            train=~(is_masked & in_period),
        )
        .filter(in_period)
        .groupBy(*periods.columns)
        .agg(
            F.count_if(is_masked).alias("test_days"),
            F.sum(F.when(is_masked, F.col("y"))).alias("actual_total"),
            F.sum(F.when(is_masked, F.col("yhat"))).alias("masked_total"),
            _mape(F.when(is_masked, F.col("yhat"))).alias("masked_mape"),
            _mape(F.when(~is_masked, F.col("yhat"))).alias("unmasked_mape"),
        )
    )
