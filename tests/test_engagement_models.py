"""Tests for the engagement models: convergence, agreement with reference results and holdout accuracy."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slotcast.models import engagement, huber, neighbours, trees
from slotcast.operators.features import CORE_LABELS, FEATURES, LABELS, RATE_LABELS
from slotcast.plans.run import RunContext
from tests.support import (
    JOBS,
    assert_matches_sql,
    booked,
    make_booking_request,
    make_frame,
    make_past_match,
    rows,
    run_reference_sql,
)

EXAMPLES_SCHEMA = "model string, terms array<string>, target double, threshold double"


def value_counts(matches: pd.DataFrame) -> pd.DataFrame:
    counts = (
        pd.get_dummies(matches[name].explode(), prefix=name).groupby(level=0).sum()
        for name in FEATURES
    )
    return pd.concat(counts, axis=1).assign(intercept=1).astype(float)


def test_huber_fit_matches_iteratively_reweighted_least_squares(spark, data_root):
    data_dir = data_root / "sf0.001"
    training = pd.read_parquet(data_dir / "training_matches.parquet")
    upcoming = (
        run_reference_sql("match_features", data_dir)
        .to_arrow_table()
        .to_pandas()
        .query("not finished")
    )
    upcoming = upcoming.sort_values(["tournament_id", "match_id"], ignore_index=True)
    fitted = (
        JOBS["robust_engagement_fit"](spark, str(data_dir))
        .toPandas()
        .sort_values(["tournament_id", "match_id"])
    )

    for label in CORE_LABELS:
        labelled = training[training[label] >= 0]
        inputs = value_counts(labelled)
        threshold = 0.1 if label in RATE_LABELS else 1.0
        x = inputs.to_numpy()
        y = labelled[label].to_numpy()
        ridge = 0.001 * (inputs.columns != "intercept")
        weights = np.zeros(x.shape[1])
        for _ in range(1500):
            sample_weights = (
                threshold / np.maximum(np.abs(y - x @ weights), threshold) / len(y)
            )
            weights = np.linalg.solve(
                (x.T * sample_weights) @ x + np.diag(ridge), x.T @ (sample_weights * y)
            )
        abs_residuals = np.abs(y - x @ weights)
        loss = np.where(
            abs_residuals <= threshold,
            abs_residuals**2 / 2,
            threshold * (abs_residuals - threshold / 2),
        )

        result = fitted[fitted["label"] == label]
        expected = (
            value_counts(upcoming).reindex(columns=inputs.columns, fill_value=0)
            @ weights
        )
        assert result["estimate"].to_numpy() == pytest.approx(
            expected.to_numpy(), abs=1e-6
        )
        assert result["objective"].to_numpy() == pytest.approx(
            loss.mean() + ridge @ weights**2 / 2, rel=1e-10
        )


def test_huber_model_is_robust_to_outliers_and_ignores_unseen_terms(spark):
    examples = (
        [("m", ["a"], 10.0, 1.0)] * 20
        + [("m", [], 4.0, 1.0)] * 20
        + [("m", ["a"], 1e6, 1.0)]
    )
    models = huber.fit(make_frame(spark, EXAMPLES_SCHEMA, examples), penalty=1e-6)
    cases = make_frame(
        spark, "terms array<string>", [(["new"],), (["a"],), (["a", "a"],)]
    )
    estimates = [
        value
        for (value,) in rows(cases.select(models.predict(F.lit("m"), F.col("terms"))))
    ]
    assert estimates == pytest.approx([4, 10, 16], abs=0.15)


def test_huber_fit_is_independent_of_partitioning(spark, monkeypatch):
    rng = random.Random(2)
    records = [
        (rng.choice("mn"), sorted(rng.choices("abcd", k=2)), rng.gauss(5, 3), 0.5)
        for _ in range(2000)
    ]
    baseline = huber.fit(make_frame(spark, EXAMPLES_SCHEMA, records), penalty=0.01)
    monkeypatch.setattr(huber, "_FAN_IN", 2)
    tree_aggregated = huber.fit(
        make_frame(spark, EXAMPLES_SCHEMA, records[::-1]).repartition(5), penalty=0.01
    )
    for model in "mn":
        assert tree_aggregated.weights[model] == pytest.approx(
            baseline.weights[model], abs=1e-7
        )


def test_huber_fit_converges_with_twenty_thousand_terms(spark):
    rng = np.random.default_rng(0)
    term_ids = np.column_stack(
        [np.arange(30_000) % 20_000, 20_000 + rng.integers(0, 10, 30_000)]
    )
    targets = (
        rng.normal(size=20_010)[term_ids].sum(axis=1) + rng.standard_cauchy(30_000) / 10
    )
    records = [
        ("m", [str(term_id) for term_id in pair], target, 0.5)
        for pair, target in zip(term_ids, targets)
    ]
    models = huber.fit(make_frame(spark, EXAMPLES_SCHEMA, records), penalty=0.0005)

    intercept = models.weights["m"][0]
    weights = models.weights["m"][1:][np.argsort(np.array(models.terms, int))]
    neg_gradients = np.clip(
        targets - intercept - weights[term_ids].sum(axis=1), -0.5, 0.5
    ) / len(targets)
    assert len(weights) == 20_010 and abs(neg_gradients.sum()) < 1e-9
    assert np.bincount(term_ids.ravel(), np.repeat(neg_gradients, 2)) == pytest.approx(
        0.001 * weights, abs=1e-9
    )


def test_engagement_models_beat_mean_baseline_on_holdout(spark, data_root):
    data_dir = data_root / "sf0.001"
    training = pd.read_parquet(data_dir / "training_matches.parquet")
    train_split = training[training["match_date"] < engagement.HOLDOUT_START_DATE]
    result = JOBS["engagement_forecast"](spark, str(data_dir)).toPandas()

    assert np.isfinite(result["estimate"]).all() and (result["estimate"] >= 0).all()
    assert (result[result["label"].isin(RATE_LABELS)]["estimate"] <= 1).all()
    num_upcoming = len(
        run_reference_sql("booking_snapshot", data_dir)
        .filter("NOT finished")
        .fetchall()
    )
    assert result.query("split == 'upcoming'")[
        "label"
    ].value_counts().to_dict() == dict.fromkeys(LABELS, num_upcoming)
    for label in LABELS:
        holdout = result[(result["split"] == "holdout") & (result["label"] == label)]
        baseline_mae = (
            (holdout["actual"] - train_split[train_split[label] >= 0][label].mean())
            .abs()
            .mean()
        )
        assert (
            holdout["actual"] - holdout["estimate"]
        ).abs().mean() < 0.5 * baseline_mae


def test_holdout_labels_do_not_leak_and_write_is_skipped_without_bookings(workspace):
    holdout = make_past_match(
        "later",
        match_date=date(2022, 5, 1),
        teams=None,
        watch_time_per_free_per_match=500.0,
    )
    workspace.add("training_matches", make_past_match(), holdout, holdout)
    result = workspace.run("engagement_forecast").where(
        F.col("label") == "watch_time_per_free_per_match"
    )
    assert rows(result, "split", "actual", "estimate") == [
        ("holdout", 500.0, pytest.approx(20.0))
    ]
    assert not (workspace.output / "engagement_predictions").exists()


def test_forecast_ignores_team_order_and_caps_rates_at_one(workspace):
    workspace.add(
        "training_matches",
        make_past_match(reach_rate=3.0),
        make_past_match(teams=["belmora", "x"], reach_rate=2.0),
    )
    matches = booked(1), booked(2, teams=("Belmora", "Arvenia"))
    workspace.add(
        "booking_requests", make_booking_request(1, date(2024, 7, 1), *matches)
    )
    result = workspace.run("engagement_forecast")
    first, second = (
        dict(rows(result.where(result.match_id == match_id), "label", "estimate"))
        for match_id in (1, 2)
    )
    assert first == second and first["reach_rate"] == 1.0


def test_knn_matches_reference_sql_across_blocks(workspace):
    rng = random.Random(4)
    history = [
        make_past_match(
            f"t{rng.randrange(20)}",
            match_date=date(2020, 1, rng.randint(1, 3)),
            tournament=rng.choice(["cup", "world cup 2024"]),
            teams=rng.choice(
                [
                    None,
                    [None, "arvenia"],
                    ["belmora", "arvenia"],
                    ["arvenia", "arvenia"],
                    [],
                ]
            ),
            match_stage=[rng.choice(["group", "final"])],
            reach_rate=rng.choice([None, -1.0, 0.1, 0.2]),
        )
        for _ in range(60)
    ]
    workspace.add("training_matches", *history, *history[:10])
    matches = [
        booked(n, teams=("Arvenia", other), matchType="Final")
        for n, other in enumerate(["Belmora", "X"] * 5)
    ]
    workspace.add(
        "booking_requests", make_booking_request(1, date(2024, 7, 1), *matches)
    )
    context = RunContext(workspace.spark, workspace.data)
    estimates = neighbours.estimate_with_knn(
        context.upcoming, context.training, block_size=4
    )
    assert_matches_sql(estimates, "similar_match_forecast", workspace.data)


@pytest.mark.parametrize(
    ("feature", "nearest"), [("teams", "same teams"), ("match_stage", "same stage")]
)
def test_feature_weights_determine_nearest_neighbour(spark, feature, nearest):
    upcoming = make_frame(
        spark, "training_matches", [make_past_match(tournament="new")]
    )
    history = [
        make_past_match("same teams", match_stage=["final"]),
        make_past_match("same stage", teams=["x", "y"]),
    ]
    estimates = neighbours.estimate_with_knn(
        upcoming.selectExpr("*", "1L AS tournament_id", "1L AS match_id"),
        make_frame(spark, "training_matches", history),
        count=1,
        feature_weights={feature: 3.0},
    )
    assert rows(estimates, "neighbours") == [([nearest],)] * len(LABELS)


def test_tree_search_selects_depth_that_captures_feature_interaction(spark):
    history = [
        make_past_match(
            tournament=f"cup {year}",
            match_date=date(year, 1, 1),
            match_stage=[stage],
            vod_type=[vod_type],
            **{
                **dict.fromkeys(CORE_LABELS, -1.0),
                CORE_LABELS[0]: 0.9 if (stage, vod_type) == ("final", "avod") else 0.1,
            },
        )
        for year in (2021, 2022)
        for stage in ("group", "final")
        for vod_type in ("svod", "avod")
    ]
    result = trees.search(
        make_frame(spark, "training_matches", history * 3),
        trees.build_param_grid((1, 2), (1, 2), (0.1,)),
    )
    assert rows(
        result, "tournament", "matches", "baseline_error", "depth", "error"
    ) == [("cup 2022", 12, pytest.approx(1.0), 2, pytest.approx(0.0, abs=1e-9))]


def make_match_history(spark, num_matches: int):
    """Build matches with identical features and a label counting up from 0. The last is in 2022, the rest in 2021."""
    year = F.when(F.col("id") < num_matches - 1, 2021).otherwise(2022)
    return spark.range(num_matches).withColumns(
        {
            **dict.fromkeys(FEATURES, F.array().cast("array<string>")),
            **dict.fromkeys(CORE_LABELS, F.lit(-1.0)),
            CORE_LABELS[0]: F.col("id").cast("double"),
            "if_contain_home_team": F.lit(["1"]),
            "tournament": F.concat(F.lit("cup "), year),
            "match_date": F.make_date(year, F.lit(6), F.lit(1)),
        }
    )


def test_tree_search_uses_all_rows_of_large_training_set(spark):
    result = trees.search(
        make_match_history(spark, 210_001), trees.build_param_grid((1,), (1,), (0.1,))
    ).first()
    assert result.error == pytest.approx(
        1 - np.arange(210_000).mean() / 210_000, rel=1e-9
    )


def test_tree_forecast_uses_all_rows_of_large_training_set(spark):
    matches = make_match_history(spark, 210_001).selectExpr(
        "*",
        "string(id) AS content_id",
        "0 AS tier_code",
        "map('final', 1) AS inputs",
        "id = 210000 AS upcoming",
    )
    params_by_label = {CORE_LABELS[0]: trees.TreeParams(1, 1, 0.1)}
    estimates = trees.predict_weighted_labels(
        matches, params_by_label, "cup 2021", date(2022, 1, 1)
    )
    assert estimates.where("split = 'upcoming'").first().estimate == pytest.approx(
        np.arange(210_000).mean(), rel=1e-9
    )


@pytest.mark.parametrize("job", ["tree_model_search", "forest_model_search"])
def test_tuned_trees_beat_mean_baseline_on_unseen_tournaments(spark, data_root, job):
    by_label = JOBS[job](spark, str(data_root / "sf0.001")).toPandas().groupby("label")
    assert set(by_label.groups) == set(CORE_LABELS)
    assert (by_label[["trees", "depth"]].nunique() == 1).all(axis=None)
    assert (by_label["error"].mean() < 0.6 * by_label["baseline_error"].mean()).all()
