"""Hyperparameter tuning and forecasting with tree ensembles for the engagement labels.

Boosting runs thousands of small sequential steps, so each booster is trained in a single task on
all its labelled matches, and Spark runs the fits in parallel. Random forests are trained with MLlib.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import islice, product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.numbers import is_finite
from slotcast.functions.text import evaluate_once
from slotcast.models import boosting
from slotcast.models.terms import vocabulary
from slotcast.operators.features import (
    CORE_LABELS,
    feature_terms,
    is_exactly,
    unpivot_labels,
)
from slotcast.operators.grouping import first_per_key, explode_variants, union_all
from slotcast.session import run_in_parallel
from slotcast.sources.scratch import (
    collect_bounded,
    materialize,
    create_small_dataframe,
)

MAX_FOLDS = 10_000
# Sample weight of a home-team match in the landmark tournament. Other matches have weight 1.
LANDMARK_WEIGHT = 200

_FOLD_KEYS = ["label", "tournament"]
_SCORES_SCHEMA = "label string, tournament string, trees int, depth int, learning_rate double, miss double"


class TreeParams(NamedTuple):
    """Hyperparameters for boosted trees, or for a random forest if there is no learning rate."""

    trees: int
    depth: int
    learning_rate: float | None = None


def build_param_grid(
    tree_counts: Iterable[int],
    depths: Iterable[int],
    learning_rates: Iterable[float | None] = (None,),
) -> tuple[TreeParams, ...]:
    return tuple(
        TreeParams(*params) for params in product(tree_counts, depths, learning_rates)
    )


FOREST_GRID = build_param_grid((9, 33), (5, 9))
FORECAST_SETTINGS = dict.fromkeys(
    CORE_LABELS, TreeParams(trees=73, depth=3, learning_rate=0.2)
)


def _build_cv_folds(examples: DataFrame, test_year: int) -> DataFrame:
    """Return the size, mean and baseline error (predicting the training mean) per label and test tournament."""
    label_window = Window.partitionBy("label")
    train_total, train_count = (
        F.sum(name).over(label_window) - F.col(name) for name in ("total", "matches")
    )
    test_folds = (
        examples.groupBy(*_FOLD_KEYS)
        .agg(
            F.sum("target").alias("total"),
            F.count("*").alias("matches"),
            F.bool_or(F.year("match_date") == test_year).alias("is_test"),
        )
        .withColumn("others_mean", F.try_divide(train_total, train_count))
        .where("is_test AND others_mean IS NOT NULL")
    )
    return (
        examples.join(test_folds.select(*_FOLD_KEYS, "others_mean"), _FOLD_KEYS)
        .groupBy(*_FOLD_KEYS)
        .agg(
            F.count("*").alias("matches"),
            F.avg("target").alias("mean_label"),
            F.try_divide(
                F.avg(F.abs(F.col("target") - F.col("others_mean"))), F.avg("target")
            ).alias("baseline_error"),
        )
    )


def _score_boosters(
    examples: DataFrame, folds: DataFrame, param_grid: Sequence[TreeParams]
) -> DataFrame:
    """Compute MAE per fold and parameter set. Sets differing only in tree count share one staged fit."""
    spark = examples.sparkSession
    fit_keys = ["label", "tested", "depth", "learning_rate"]

    def score_fold(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        label, test_tournament, depth, learning_rate = key
        tree_counts = {
            params.trees
            for params in param_grid
            if params[1:] == (depth, learning_rate)
        }
        pdf = boosting.sort_deterministically(
            pdf.assign(weight=pdf["tournament"] != test_tournament)
        )
        is_test = ~pdf["weight"].to_numpy()
        target = pdf["target"].to_numpy()
        stages = zip(
            range(1, max(tree_counts) + 1),
            boosting.grow_trees(pdf, depth, learning_rate),
        )
        errors = (
            (n, np.abs(target - stage.estimates)[is_test].mean())
            for n, stage in stages
            if n in tree_counts
        )
        return pd.DataFrame(
            [
                (label, test_tournament, n, depth, learning_rate, mae)
                for n, mae in errors
            ]
        )

    configs = sorted({params[1:] for params in param_grid})
    return (
        examples.join(
            folds.select("label", F.col("tournament").alias("tested")), "label"
        )
        .select(
            "*",
            explode_variants(
                *(
                    {"depth": F.lit(depth), "learning_rate": F.lit(rate)}
                    for depth, rate in configs
                )
            ),
        )
        .repartition(4 * spark.sparkContext.defaultParallelism, *fit_keys)
        .groupBy(*fit_keys)
        .applyInPandas(score_fold, _SCORES_SCHEMA)
    )


def _score_forests(
    examples: DataFrame, folds: DataFrame, param_grid: Sequence[TreeParams]
) -> DataFrame:
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary(examples) or [""], "terms", "features"
    )
    spark = examples.sparkSession
    vectors = materialize(vectorizer.transform(examples).drop("terms"))

    def score_fold(label: str, tournament: str, params: TreeParams) -> tuple:
        matches = vectors.where(F.col("label") == label)
        is_test = F.col("tournament") == tournament
        model = RandomForestRegressor(
            labelCol="target",
            numTrees=params.trees,
            maxDepth=params.depth,
            minInstancesPerNode=3,
            seed=0,
        ).fit(matches.where(~is_test))
        scored = model.transform(matches.where(is_test))
        return (
            label,
            tournament,
            *params,
            RegressionEvaluator(labelCol="target", metricName="mae").evaluate(scored),
        )

    test_folds = collect_bounded(folds.select(*_FOLD_KEYS), MAX_FOLDS, "folds")
    jobs = [
        partial(score_fold, *fold, params)
        for fold in test_folds
        for params in param_grid
    ]
    return create_small_dataframe(spark, _SCORES_SCHEMA, run_in_parallel(spark, jobs))


def search(
    training: DataFrame, param_grid: Sequence[TreeParams], test_year: int = 2022
) -> DataFrame:
    """Grid-search each core label and return its best parameters and relative error per ``test_year`` tournament."""
    examples = materialize(
        unpivot_labels(training, CORE_LABELS)
        .where(is_finite("target"))
        .select(*_FOLD_KEYS, "match_date", "target", feature_terms().alias("terms"))
    )
    folds = materialize(_build_cv_folds(examples, test_year))
    booster_grid = [p for p in param_grid if p.learning_rate]
    forest_grid = [p for p in param_grid if not p.learning_rate]
    scores = union_all(
        *([_score_boosters(examples, folds, booster_grid)] if booster_grid else []),
        *([_score_forests(examples, folds, forest_grid)] if forest_grid else []),
    )

    scored = folds.join(scores, _FOLD_KEYS).withColumn(
        "error", F.try_divide("miss", "mean_label")
    )
    mean_error = F.avg("error").over(Window.partitionBy("label", *TreeParams._fields))
    rank_order = [F.asc_nulls_last("mean_error"), *TreeParams._fields]
    return first_per_key(
        scored.withColumn("mean_error", mean_error), _FOLD_KEYS, rank_order
    ).drop("miss", "mean_error")


def predict_weighted_labels(
    matches: DataFrame,
    params_by_label: Mapping[str, TreeParams],
    landmark_tournament: str,
    holdout_start: date,
) -> DataFrame:
    """Predict each label in ``params_by_label`` for past and ``upcoming`` matches from their named ``inputs``.

    Past matches are scored by models trained only on matches before ``holdout_start``, and upcoming
    ones by models trained on all past matches. A label with no training data is predicted as 0.
    """
    is_landmark = (F.col("tournament") == landmark_tournament) & is_exactly(
        "if_contain_home_team", "1"
    )
    historical = unpivot_labels(
        matches.where(~F.col("upcoming")), list(params_by_label)
    ).withColumns(
        {
            "split": F.when(F.col("match_date") < holdout_start, "fitted").otherwise(
                "holdout"
            ),
            "weight": F.when(is_landmark, LANDMARK_WEIGHT).otherwise(1),
        }
    )
    upcoming = (
        matches.where("upcoming")
        .drop(*params_by_label)
        .withColumn("split", F.lit("upcoming"))
    )
    examples = union_all(
        historical,
        upcoming.withColumn("label", F.explode(F.lit(list(params_by_label)))),
    )
    examples = examples.withColumn(
        "terms", evaluate_once(boosting.encode_threshold_terms(F.col("inputs")))
    )

    def fit_booster(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        num_trees, depth, learning_rate = params_by_label[key[0]]
        stages = islice(
            boosting.grow_trees(
                boosting.sort_deterministically(pdf), depth, learning_rate
            ),
            num_trees,
        )
        return pd.DataFrame(
            [
                (
                    *key,
                    depth,
                    [
                        {"splits": stage.splits, "leaves": stage.leaves}
                        for stage in stages
                    ],
                )
            ]
        )

    models = (
        examples.where(is_finite("target"))
        .withColumn("upcoming", F.explode(F.lit([False, True])))
        .where(F.col("upcoming") | (F.col("split") == "fitted"))
        .select("label", "upcoming", "terms", "target", "weight")
        .groupBy("label", "upcoming")
        .applyInPandas(
            fit_booster,
            f"label string, upcoming boolean, depth int, trees array<{boosting.TREE_SCHEMA}>",
        )
    )
    prediction = F.coalesce(
        boosting.predict(F.col("trees"), F.col("depth"), F.col("terms")), F.lit(0.0)
    )
    return examples.join(materialize(models), ["label", "upcoming"], "left").select(
        *("split", "content_id", "match_date", "label", "weight", "tier_code"),
        F.col("target").alias("actual"),
        prediction.alias("estimate"),
    )
