"""Delivery concentration across cohorts, used to decide how far cohort cardinality can be reduced."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.numbers import sum_or_zero, sums
from slotcast.operators.cohorts import COHORT_ATTRIBUTES, MEASURES
from slotcast.operators.grouping import (
    global_aggregate,
    with_distributed_rank,
    explode_variants,
    union_all,
    with_shares,
)
from slotcast.sources.scratch import materialize, create_small_dataframe

# Percent of inventory that each attribute's retained values must cover, at three levels of strictness.
COVERAGE_PERCENTS = {
    "city": (95, 97, 99),
    "state": (95, 97, 99),
    "location_cluster": (95, 97, 99),
    "pincode": (78, 78, 95),
    "gender": (95, 97, 99),
    "device_brand": (95, 97, 99),
    "device_model": (95, 97, 99),
    "device_network_data": (95, 97, 99),
    "device_platform": (100, 100, 100),
    "user_account_type": (95, 97, 99),
}


def compute_concentration_curve(rollup: DataFrame) -> DataFrame:
    """Rank cohorts by descending reach and compute their cumulative reach share."""
    cohorts = rollup.groupBy(*COHORT_ATTRIBUTES).agg(*sums(["reach"]))
    return with_distributed_rank(
        cohorts, [F.desc("reach"), *COHORT_ATTRIBUTES], running="reach"
    ).select(
        *cohorts.columns,
        F.col("position").alias("cohort_rank"),
        F.try_divide("position", "group_size").alias("rank_share"),
        F.try_divide("reach", "group_total").alias("reach_share"),
        F.try_divide("running_total", "group_total").alias("cumulative_share"),
    )


def compute_curve_deciles(curve: DataFrame) -> DataFrame:
    """Return the exact cumulative reach share at each decile: the top 10%, 20%, ... of cohorts."""
    cohort_count = F.round(F.col("cohort_rank") / F.col("rank_share"))
    prev_decile, decile = (
        F.floor(10 * rank / cohort_count)
        for rank in (F.col("cohort_rank") - 1, F.col("cohort_rank"))
    )
    return curve.filter(prev_decile < decile).select(
        F.explode(F.sequence(prev_decile + 1, decile)).alias("decile"),
        "cohort_rank",
        "cumulative_share",
    )


def get_top_cohort_series(facts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return daily delivery for the ``top_n`` tag cohorts by total ad time."""
    daily = materialize(facts.groupBy("cohort", "cd").agg(*sums(MEASURES)))
    top_cohorts = (
        daily.filter(F.col("cohort") != "")
        .groupBy("cohort")
        .agg(*sums(["ad_time"]))
        .orderBy(F.desc("ad_time"), "cohort")
        .take(top_n)
    )
    cohort_ranks = ((row.cohort, rank) for rank, row in enumerate(top_cohorts, start=1))
    return (
        with_shares(daily, {"day_share": "ad_time"}, ["cd"])
        .join(
            create_small_dataframe(
                facts.sparkSession, "cohort string, cohort_rank int", cohort_ranks
            ),
            "cohort",
        )
        .select("cohort", "cd", "cohort_rank", *MEASURES, "day_share")
    )


def compute_top_cohort_churn(
    rollup: DataFrame, new_period_start: date, top_divisor: int = 5
) -> DataFrame:
    """Count cohorts that stayed in, entered or left the top set between two periods, with their reach shares.

    Both top sets are sized as the new period's cohort count divided by ``top_divisor``.
    """
    periods = rollup.groupBy(
        (F.col("cd") >= new_period_start).alias("is_new"), *COHORT_ATTRIBUTES
    ).agg(*sums(["reach"]))
    period_filters = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    cohorts = materialize(
        with_distributed_rank(
            periods, [F.desc("reach"), *COHORT_ATTRIBUTES], ["is_new"]
        )
        .groupBy(*COHORT_ATTRIBUTES)
        .agg(
            *(
                F.max(F.when(in_period, F.col(name))).alias(f"{period}_{name}")
                for period, in_period in period_filters.items()
                for name in ("position", "reach")
            )
        )
        .drop(*COHORT_ATTRIBUTES)
    )
    in_old, in_new = (
        F.coalesce(F.col(f"{period}_position") <= F.col("top_size"), F.lit(False))
        for period in period_filters
    )
    status_filters = {
        "stayed": in_old & in_new,
        "entered": ~in_old & in_new,
        "left": in_old & ~in_new,
    }

    def compute_share(condition: Column, reach_col: str) -> Column:
        return F.try_divide(
            sum_or_zero(F.when(condition, F.col(reach_col))), F.sum(reach_col)
        )

    status_metrics = (
        F.struct(
            F.lit(status).alias("status"),
            F.count_if(condition).alias("cohorts"),
            compute_share(condition, "old_reach").alias("old_share"),
            compute_share(condition, "new_reach").alias("new_share"),
        )
        for status, condition in status_filters.items()
    )
    return (
        cohorts.withColumn(
            "top_size",
            global_aggregate(cohorts, F.floor(F.count("new_position") / top_divisor)),
        )
        .agg(F.array(*status_metrics).alias("statuses"))
        .select(F.inline("statuses"))
    )


def compute_cardinality_by_coverage(
    facts: DataFrame, percents: Mapping[str, Sequence[int]] = COVERAGE_PERCENTS
) -> DataFrame:
    """Count the attribute values and value combinations retained at each coverage level.

    A value is retained if the cumulative inventory of higher-ranked values is within the level's percent.
    Each value has a bitmask of the levels that retain it; a combination's mask is the AND of its values' masks.
    """
    attributes = list(percents)
    levels = range(len(percents[attributes[0]]))
    combinations = materialize(facts.groupBy(*attributes).agg(*sums(["inventory"])))
    value_totals = (
        combinations.unpivot("inventory", attributes, "attribute", "value")
        .groupBy("attribute", "value")
        .agg(*sums(["inventory"]))
    )

    thresholds = F.try_element_at(
        F.map_from_arrays(
            F.lit(attributes), F.lit([list(pcts) for pcts in percents.values()])
        ),
        F.col("attribute"),
    )
    preceding_total = F.col("running_total") - F.col("inventory")
    level_mask = sum(
        F.when(
            preceding_total * 100 <= thresholds[n] * F.col("group_total"), 1 << n
        ).otherwise(0)
        for n in levels
    )
    value_masks = materialize(
        with_distributed_rank(
            value_totals,
            [F.desc("inventory"), "value"],
            ["attribute"],
            running="inventory",
        ).select("attribute", "value", level_mask.alias("kept_at"))
    )

    combined_masks = combinations.withColumn("all_kept_at", F.lit(-1))
    for name in attributes:
        attribute_masks = value_masks.filter(F.col("attribute") == name).drop(
            "attribute"
        )
        combined_masks = combined_masks.join(
            attribute_masks, F.col(name).eqNullSafe(F.col("value"))
        ).select(
            *attributes,
            F.col("all_kept_at").bitwiseAND(F.col("kept_at")).alias("all_kept_at"),
        )
    retained_counts = F.array(
        *(F.count_if(F.getbit("kept_at", F.lit(n)) == 1) for n in levels)
    )
    return (
        union_all(
            value_masks,
            combined_masks.select(
                F.lit("all").alias("attribute"), F.col("all_kept_at").alias("kept_at")
            ),
        )
        .groupBy("attribute")
        .agg(F.count("*").alias("total"), retained_counts.alias("kept"))
        .select("attribute", "total", F.posexplode("kept").alias("n", "kept"))
        .select(
            (F.col("n") + 1).alias("level"),
            "attribute",
            F.get(thresholds, "n").alias("percent"),
            "total",
            "kept",
        )
    )


def with_share_ratio(shares: DataFrame) -> DataFrame:
    """Add each cohort's ``ratio`` of inventory share to reach share, null unless reach share is positive."""
    return shares.withColumn(
        "ratio",
        F.when(F.col("reach_share") > 0, F.try_divide("ad_time_share", "reach_share")),
    )


def summarize_ratios_by_attribute(
    ratios: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Summarize the output of :func:`with_share_ratio` per attribute value and across ``all`` cohorts.

    The exact median is computed with a distributed rank because the ``all`` group contains every cohort.
    """
    values = {"all": F.lit(""), **{name: F.col(name) for name in attributes}}
    groups = (
        {"attribute": F.lit(name), "value": value} for name, value in values.items()
    )
    exploded = ratios.select(
        "ad_time_share",
        "reach_share",
        F.col("ratio").alias("own"),
        explode_variants(*groups),
    )
    ranked = with_distributed_rank(
        exploded.withColumn("defined", F.isnotnull("own")),
        ["own"],
        ["attribute", "value", "defined"],
    )
    is_median_row = F.abs(2 * F.col("position") - F.col("group_size") - 1) <= 1
    return ranked.groupBy("attribute", "value").agg(
        F.count("*").alias("cohorts"),
        *sums(["ad_time_share", "reach_share"]),
        F.try_divide(F.sum("ad_time_share"), F.sum("reach_share")).alias("ratio"),
        F.avg("own").alias("mean_ratio"),
        F.min("own").alias("min_ratio"),
        F.avg(F.when(is_median_row, F.col("own"))).alias("median_ratio"),
        F.max("own").alias("max_ratio"),
    )
