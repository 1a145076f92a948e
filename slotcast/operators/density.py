"""Density classes, which give the ad-insertion service the expected audience size of a cohort's stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.clock import day_number
from slotcast.functions.numbers import sums
from slotcast.functions.tags import DELIVERY_PREFIX
from slotcast.functions.text import translate
from slotcast.operators.cohorts import decode
from slotcast.operators.grouping import with_distributed_rank, union_all, with_shares
from slotcast.sources.lookups import Lookups
from slotcast.sources.scratch import materialize
from slotcast.sources.targeting import ATTRIBUTES, Targeting, TargetingRule
from slotcast.sources.warehouse import distinct_days

# The largest 2% of cohorts are super-dense, and the next 50% are dense.
SUPER_DENSE_LIMIT = 0.02
DENSE_LIMIT = 0.52

ABSENT = "absent"


def _map_to_value_group(attribute: str, rule: TargetingRule) -> Column:
    return F.coalesce(translate(F.col(attribute), rule.groups), F.lit(rule.default))


def aggregate_fine_cohorts(
    facts: DataFrame,
    lookups: Lookups,
    targeting: Targeting,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum reach per combination of configured values, defaulting the rest. Ages are grouped even at this level."""
    attribute_exprs = {
        name: F.when(F.col(name).isin(*rule.groups), F.col(name)).otherwise(
            rule.default
        )
        for name, rule in targeting.rules.items()
    }
    return (
        decode(facts.dropna(subset=["platform", "city", "state"]), lookups)
        .withColumns(
            {
                **attribute_exprs,
                "age": _map_to_value_group("age", targeting.rules["age"]),
            }
        )
        .groupBy(*group_cols, *ATTRIBUTES)
        .agg(*sums(["reach"]))
    )


def _value_group_columns(targeting: Targeting) -> list[Column]:
    return [
        _map_to_value_group(name, targeting.rules[name]).alias(name)
        for name in ATTRIBUTES
    ]


def aggregate_coarse_cohorts(
    fine: DataFrame, targeting: Targeting, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum reach per combination of value groups, the grain at which the service builds streams."""
    return fine.groupBy(*group_cols, *_value_group_columns(targeting)).agg(
        *sums(["reach"])
    )


def _density_by_rank() -> Column:
    percentile = F.col("position") / F.col("group_size")
    return (
        F.when(percentile <= SUPER_DENSE_LIMIT, "super_dense")
        .when(percentile <= DENSE_LIMIT, "dense")
        .otherwise("sparse")
        .alias("density")
    )


def classify_density(
    cohorts: DataFrame, size_col: str = "reach", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``density`` class based on each cohort's rank by ``size_col``."""
    return with_distributed_rank(
        cohorts, [F.desc(size_col), *ATTRIBUTES], group_cols
    ).select(*cohorts.columns, _density_by_rank())


def compute_density_levels(
    facts: DataFrame,
    lookups: Lookups,
    targeting: Targeting,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Classify each coarse cohort and propagate its class to its fine cohorts.

    Both levels have the same total reach, so the total from ranking is reused for both levels' proportions.
    """
    fine = materialize(aggregate_fine_cohorts(facts, lookups, targeting, group_cols))
    ranked = with_distributed_rank(
        aggregate_coarse_cohorts(fine, targeting, group_cols),
        [F.desc("reach"), *ATTRIBUTES],
        group_cols,
        running="reach",
    )
    coarse = ranked.select(*fine.columns, _density_by_rank(), "group_total")
    density_lookup = coarse.select(
        *group_cols, F.struct(*ATTRIBUTES).alias("coarse"), "density", "group_total"
    )
    classified_fine = (
        fine.withColumn("coarse", F.struct(*_value_group_columns(targeting)))
        .join(density_lookup, [*group_cols, "coarse"])
        .drop("coarse")
    )
    levels = union_all(
        classified_fine.withColumn("level", F.lit("fine")),
        coarse.withColumn("level", F.lit("coarse")),
    )
    proportion = F.try_divide("reach", "group_total").alias("proportion")
    return levels.select(
        *group_cols, "level", *ATTRIBUTES, "reach", proportion, "density"
    )


def build_confusion_matrix(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Count cohorts and sum reach per pair of current and baseline class. A missing cohort is ``absent``."""
    renamed_baseline = baseline.selectExpr(
        *ATTRIBUTES, "density AS baseline_density", "reach AS baseline_reach"
    )
    confusion_matrix = materialize(
        current.select(*ATTRIBUTES, "density", "reach")
        .join(renamed_baseline, list(ATTRIBUTES), "full")
        .fillna(
            {
                "density": ABSENT,
                "baseline_density": ABSENT,
                "reach": 0,
                "baseline_reach": 0,
            }
        )
        .groupBy("density", "baseline_density")
        .agg(F.count("*").alias("cohorts"), *sums(["reach", "baseline_reach"]))
    )
    return with_shares(
        confusion_matrix, {"reach_share": "reach", "baseline_share": "baseline_reach"}
    ).withColumn("mismatch", F.col("density") != F.col("baseline_density"))


def replay(daily_reach: DataFrame) -> DataFrame:
    """Backtest density classes by comparing each day's actual classes with forecasts from earlier days.

    ``daily_reach`` has reach per day and coarse cohort. A cohort's running mean reach is constant between
    observations, so it is forward-filled instead of self-joining every day with all earlier ones.
    Actuals and forecasts are then ranked in the same pass.
    """
    daily_reach = materialize(daily_reach)
    days = distinct_days(daily_reach)
    numbered = daily_reach.withColumn("day", day_number(days))
    cohort_window = Window.partitionBy(*ATTRIBUTES).orderBy("day")
    forecasts = (
        numbered.select(
            *ATTRIBUTES,
            "day",
            F.avg("reach").over(cohort_window).alias("size"),
            F.lead("day", default=len(days)).over(cohort_window).alias("until"),
        )
        .filter("day < until")
        .select(
            *ATTRIBUTES,
            "size",
            F.explode(F.sequence(F.col("day") + 1, "until")).alias("day"),
        )
    )
    actuals_and_forecasts = union_all(
        numbered.filter("day > 1").withColumns(
            {"size": F.col("reach").cast("double"), "seen": F.lit(True)}
        ),
        forecasts.withColumn("seen", F.lit(False)),
    )
    is_actual = F.col("seen")
    confusion_matrix = (
        classify_density(actuals_and_forecasts, "size", ["day", "seen"])
        .groupBy("day", *ATTRIBUTES)
        .agg(
            F.max("cd").alias("cd"),
            F.max("reach").alias("reach"),
            F.max(F.when(is_actual, F.col("density"))).alias("truth"),
            F.coalesce(
                F.max(F.when(~is_actual, F.col("density"))), F.lit(ABSENT)
            ).alias("forecast"),
        )
        .dropna(subset="truth")
        .groupBy("cd", "truth", "forecast")
        .agg(F.count("*").alias("cohorts"), *sums(["reach"]))
    )
    return confusion_matrix.withColumns(
        {
            "reach_share": F.try_divide(
                "reach", F.sum("reach").over(Window.partitionBy("cd"))
            ),
            "cohort_share": F.col("cohorts")
            / F.sum("cohorts").over(Window.partitionBy("cd", "truth")),
        }
    )


def build_delivery_tags(coarse: DataFrame, targeting: Targeting) -> DataFrame:
    """Build a delivery ``tag`` for each classified coarse cohort, with one row per enabled ``custom_code``."""
    sorted_rules = sorted(
        targeting.rules.items(), key=lambda item: (item[1].order, item[0])
    )
    tokens = (
        F.when(F.col(name) == rule.default, F.col(name)).otherwise(
            F.concat(F.lit(rule.prefix), name)
        )
        for name, rule in sorted_rules
    )
    return coarse.select(
        *ATTRIBUTES,
        F.explode(F.lit(list(targeting.custom_codes)).cast("array<string>")).alias(
            "custom_code"
        ),
        F.concat(F.lit(DELIVERY_PREFIX), F.concat_ws(":", *tokens)).alias("tag"),
        "reach",
        "density",
    )
