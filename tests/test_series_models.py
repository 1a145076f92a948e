"""Tests for daily time series models: recovery of synthetic effects, data leakage and holdout accuracy."""

import json
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotcast import Settings
from slotcast.models import backtests, series
from tests.support import JOBS, list_data_files, make_frame, rows, run_reference_sql

START_DATE = date(2023, 1, 2)


def day(number: int) -> date:
    return START_DATE + timedelta(days=number)


def planted(number: int) -> int:
    return 1000 + 2 * number + 140 * (number % 7 == 5) + 300 * (number % 10 == 0)


def history(spark, day_offsets, value_fn=planted):
    return make_frame(
        spark,
        "name string, ds date, y bigint",
        [("s", day(n), value_fn(n)) for n in day_offsets],
    )


@pytest.fixture
def effects(spark):
    return make_frame(
        spark,
        "ds date, effects array<string>",
        [(day(n), ["match"]) for n in range(0, 1000, 10)],
    )


def test_forecast_recovers_trend_seasonality_and_events_despite_missing_days(
    spark, effects
):
    history_df = history(spark, [n for n in range(500) if not 200 <= n < 230])
    result = series.forecast(
        history_df, effects, "name", series.INVENTORY_MODEL, F.lit(day(500))
    )
    future_rows = rows(result.where(F.isnull("y")), "ds", "yhat")
    assert future_rows == [
        (day(n), pytest.approx(planted(n), rel=0.02)) for n in range(500, 865)
    ]


@pytest.mark.parametrize("model", [series.INVENTORY_MODEL, series.VIEWERS_MODEL])
@pytest.mark.parametrize("value", [0, 7])
def test_single_observation_gives_flat_forecast(spark, effects, model, value):
    result = series.forecast(
        history(spark, [0], lambda n: value), effects, "name", model, F.lit(day(1))
    )
    assert rows(result, "yhat") == [(pytest.approx(value, abs=1e-6),)] * 366


def test_rolling_origin_folds_follow_scheme_without_data_leakage(spark, effects):
    schemes = {
        "back": backtests.BacktestScheme(horizon=20, min_history=39, from_end=True),
        "on": backtests.BacktestScheme(horizon=7, min_history=85, from_end=False),
        "other": backtests.BacktestScheme(
            horizon=7, min_history=1, from_end=False, only=("another series",)
        ),
    }

    def run_backtest(value_fn):
        history_df = history(spark, [n for n in range(100) if n != 50], value_fn)
        scores_df = backtests.backtest_rolling_origin(
            history_df, effects, "name", series.INVENTORY_MODEL, schemes
        )
        return rows(
            scores_df, "scheme", "cutoff", "train_days", "test_days", "forecast_total"
        )

    baseline_folds = run_backtest(planted)
    assert [fold[:4] for fold in baseline_folds] == [
        ("back", day(39), 40, 19),
        ("back", day(59), 59, 20),
        ("back", day(79), 79, 20),
        ("on", day(85), 85, 7),
        ("on", day(92), 92, 7),
    ]
    assert run_backtest(lambda n: planted(n) * (50 if n > 92 else 1)) == baseline_folds


def test_holdout_actuals_do_not_leak_into_predictions(spark, effects):
    periods_df = make_frame(
        spark,
        "season string, first_date date, last_date date",
        [("a", day(40), day(49))],
    )

    def run_backtest(value_fn):
        scores_df = backtests.backtest_holdout_periods(
            history(spark, range(100), value_fn),
            periods_df,
            effects,
            series.VIEWERS_MODEL,
        )
        return rows(scores_df, "test_days", "masked_total")

    assert run_backtest(planted) == run_backtest(
        lambda n: 5 if 40 <= n <= 49 else planted(n)
    )
    assert run_backtest(planted) == [
        (10, pytest.approx(sum(map(planted, range(40, 50))), rel=0.02))
    ]


def test_viewer_forecast_maintains_baseline_and_rises_on_match_days(spark, data_root):
    data_dir = data_root / "sf0.1"
    calendar = (
        run_reference_sql("event_calendar", data_dir).to_arrow_table().to_pandas()
    )
    viewer_counts = (
        run_reference_sql("daily_viewers", data_dir)
        .to_arrow_table()
        .to_pandas()
        .sort_values("ds")
    )
    result = (
        JOBS["daily_viewers_forecast"](spark, str(data_dir))
        .toPandas()
        .sort_values("ds")
    )
    result["eventful"] = result["ds"].isin(calendar["ds"])

    for series_name in ("vv", "sub_vv", "free_vv"):
        series_pdf = result[result["series"] == series_name]
        past, future = (
            series_pdf[series_pdf["actual"].notna()],
            series_pdf[series_pdf["actual"].isna()],
        )
        assert (
            past["value"].tolist()
            == past["actual"].tolist()
            == viewer_counts[series_name].tolist()
        )
        assert (
            len(future) == 365
            and np.isfinite(future["value"]).all()
            and (future["value"] >= 0).all()
        )
        past_means, future_means = (
            period.groupby("eventful")["value"].mean()
            for period in (past.tail(90), future.head(28))
        )
        assert future_means[False] == pytest.approx(past_means[False], rel=0.2)
        assert future_means[True] > 2 * future_means[False]


def test_holdout_season_mape_is_within_tolerance(spark, data_root):
    season_scores = JOBS["masked_viewer_backtest"](
        spark, str(data_root / "sf0.1")
    ).toPandas()
    assert len(season_scores) >= 5 and season_scores["masked_mape"].median() < 0.3


def test_placement_forecast_is_additive_calibrated_and_published(
    spark, data_root, tmp_path
):
    settings = Settings(output_dir=str(tmp_path), report_database="placement_reports")
    result = (
        JOBS["placement_forecast"](spark, str(data_root / "sf0.1"), settings)
        .toPandas()
        .sort_values("ds")
    )
    [json_path] = list_data_files(tmp_path / "placement_forecast_json")
    exported = json.loads(json_path.read_text())

    assert spark.table("placement_reports.placement_forecast").count() == len(result)
    assert np.allclose(
        result["yhat"], result["trend"] + result["weekly"] + result["events"]
    )
    assert result["yhat"].between(result["yhat_lower"], result["yhat_upper"]).all()
    for placement, series_pdf in result.groupby("ad_placement"):
        past = series_pdf[series_pdf["y"].notna()]
        future = series_pdf[series_pdf["y"].isna()]
        assert len(future) == 365 and np.allclose(
            future["weekly"][7:], future["weekly"][:-7]
        )
        assert (
            0.7 < past["y"].between(past["yhat_lower"], past["yhat_upper"]).mean() < 0.9
        )
        assert past["yhat"].sum() == pytest.approx(past["y"].sum(), rel=0.01)
        assert exported[placement] == dict(
            zip(map(str, series_pdf["ds"]), series_pdf["yhat"])
        )


def test_placement_backtest_quarterly_error_is_within_tolerance(spark, data_root):
    folds = JOBS["placement_backtest"](spark, str(data_root / "sf0.1")).toPandas()
    assert set(folds.query("scheme == 'weekly'")["ad_placement"]) == {
        "PREROLL",
        "MIDROLL",
    }
    assert 0 < folds.query("scheme == 'rolling'")["sum_error"].abs().max() < 0.2
