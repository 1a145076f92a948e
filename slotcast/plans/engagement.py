"""Jobs that train match engagement models and compute the baselines used to benchmark them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.models import baselines, engagement, neighbours, trees
from slotcast.operators import audience, features, preroll, training
from slotcast.operators.grouping import union_all
from slotcast.plans.audience import store_daily_viewers
from slotcast.plans.delivery import store_match_inventory
from slotcast.plans.run import RunContext
from slotcast.session import run_in_parallel
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.scratch import materialize
from slotcast.sources.warehouse import distinct_days


def label_matches(
    run: RunContext, labelled_matches: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Label finished matches missing from ``labelled_matches``, without rescanning already processed days."""
    touring_team = run.settings.home_team if run.settings.train_on_home_tours else None
    unlabelled_matches = training.find_unlabelled_matches(
        run.features, labelled_matches, run.lookups, touring_team
    )
    days = distinct_days(unlabelled_matches)

    def aggregate_audience(missing_days: list[date]) -> DataFrame:
        return audience.aggregate_match_audience(
            run.match_rows("daily_watch", missing_days)
        )

    def aggregate_sessions(missing_days: list[date]) -> DataFrame:
        return preroll.aggregate_session_counts(
            run.match_rows("ad_requests", missing_days)
        )

    measurements = run_in_parallel(
        run.spark,
        [
            lambda: store_match_inventory(run, days),
            lambda: run.measure(
                "match_audience", ["daily_watch"], days, aggregate_audience
            ),
            lambda: run.measure(
                "preroll_sessions", ["ad_requests"], days, aggregate_sessions
            ),
        ],
    )
    return training.attach_labels(
        unlabelled_matches,
        training.average_tournament_viewers(run.features, viewers),
        *measurements,
    )


def store_training(run: RunContext, viewers: DataFrame) -> DataFrame:
    """Write the previous and new training rows as this run's snapshot, and return the new rows."""
    previous = run.training_before(run.settings.run_date)
    new_rows = run.snapshot(
        "new_training_matches", lambda: label_matches(run, previous, viewers)
    )
    run.training = run.snapshot(
        "training_matches", previous.unionByName(new_rows.select(previous.columns))
    )
    return new_rows


def store_predictions(
    run: RunContext, table_name: str, holdout_start: date | None = None
) -> DataFrame:
    """Train the models and, if there are upcoming matches, write their predictions with the peer floor applied."""

    def build_predictions() -> DataFrame:
        estimates = materialize(
            engagement.learned_estimates(run.upcoming, run.training, holdout_start)
        )
        is_upcoming = F.col("split") == "upcoming"
        floored_estimates = engagement.apply_peer_floor(
            estimates.filter(is_upcoming),
            run.upcoming,
            run.training,
            run.settings.peer_tournament,
        ).withColumn("estimate", engagement.clip_estimate(F.col("estimate")))
        return union_all(
            floored_estimates.select(estimates.columns), estimates.filter(~is_upcoming)
        )

    if run.upcoming.isEmpty() and not run.was_attempted(table_name):
        return build_predictions()
    return run.snapshot(table_name, build_predictions, partition_by=["label"])


def training_set_update(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label the matches played since the last run and append them to the training table."""
    run = RunContext(spark, data_dir, settings)
    new_rows = store_training(run, store_daily_viewers(run))
    return new_rows.select(
        "content_id", "match_date", "tournament", *training.MEASURED_LABELS
    )


def engagement_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict all seven engagement labels for upcoming matches and a holdout set of recent matches."""
    run = RunContext(spark, data_dir, settings)
    return store_predictions(
        run, "engagement_predictions", engagement.HOLDOUT_START_DATE
    ).drop("has_model")


def robust_engagement_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the core labels with Huber regression, which is robust to outliers such as rained-off matches."""
    run = RunContext(spark, data_dir, settings)
    return engagement.estimate_with_huber(run.upcoming, run.training)


def similar_match_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each label from the five nearest neighbours among past matches, and list the neighbours used."""
    run = RunContext(spark, data_dir, settings)
    return neighbours.estimate_with_knn(run.upcoming, run.training)


def floored_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the peer floor to the k-NN estimates to show its effect."""
    run = RunContext(spark, data_dir, settings)
    estimates = materialize(
        neighbours.estimate_with_knn(run.upcoming, run.training).drop("neighbours")
    )
    return engagement.apply_peer_floor(
        estimates, run.upcoming, run.training, settings.peer_tournament
    )


def stage_baseline_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the core labels from stage means of the most similar tournament, mirroring manual planning."""
    run = RunContext(spark, data_dir, settings)
    return baselines.estimate_from_stage_means(
        run.upcoming, run.training, settings.home_team
    )


def tree_model_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a grid search over boosted-tree hyperparameters, validating on held-out tournaments."""
    param_grid = trees.build_param_grid(
        settings.tree_counts, settings.tree_depths, settings.learning_rates
    )
    return trees.search(RunContext(spark, data_dir, settings).training, param_grid)


def forest_model_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a grid search over random forest hyperparameters for comparison with boosted trees."""
    return trees.search(
        RunContext(spark, data_dir, settings).training, trees.FOREST_GRID
    ).drop("learning_rate")


def weighted_tree_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    tree_settings: Mapping[str, trees.TreeParams] = trees.FORECAST_SETTINGS,
) -> DataFrame:
    """Predict the core labels with boosted trees that upweight landmark matches; evaluate on a time-based holdout."""
    run = RunContext(spark, data_dir, settings)
    matches = union_all(
        run.training, run.upcoming.withColumn("upcoming", F.lit(True))
    ).fillna({"upcoming": False})
    matches = features.override_tiers(matches, settings.tier_overrides)
    matches = materialize(features.with_tree_inputs(matches, run.training))
    run.snapshot(
        "tree_model_inputs",
        matches.select("content_id", "match_date", "upcoming", "inputs"),
    )
    estimates = trees.predict_weighted_labels(
        matches,
        tree_settings,
        settings.landmark_tournament,
        engagement.HOLDOUT_START_DATE,
    )
    return run.snapshot("tree_estimates", estimates, partition_by=["label"])


def residual_bias(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each tournament's watch time residual for use as an additive forecast bias correction."""
    return baselines.compute_watch_time_bias(
        RunContext(spark, data_dir, settings).training
    )


def access_adjusted_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate free viewers' engagement assuming most of them have unlimited access to the match."""
    return baselines.estimate_open_access_engagement(
        RunContext(spark, data_dir, settings).training
    )
