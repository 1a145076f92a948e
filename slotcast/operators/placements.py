"""Sellable on-demand inventory per ad placement."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.numbers import sums
from slotcast.functions.text import translate

# Ids are unique only within each combination of these raw column values.
RAW_GROUP_KEYS = ("cd", "ad_placement", "content_id", "content_type")


def filter_sold_placements(
    df: DataFrame, placements: Mapping[str, str], keep_untyped: bool = True
) -> DataFrame:
    """Keep sold placements and map them to their reporting names, excluding pre-roll on live sport.

    ``keep_untyped`` controls whether pre-roll rows with a null content type are kept.
    """
    is_on_demand = F.coalesce(
        F.lower("content_type") != "sport_live", F.lit(keep_untyped)
    )
    return df.withColumn(
        "ad_placement", translate(F.upper("ad_placement"), placements)
    ).filter(
        F.when(is_on_demand, F.isnotnull("ad_placement")).otherwise(
            F.col("ad_placement") != "PREROLL"
        )
    )


def aggregate_raw_counts(requests: DataFrame) -> DataFrame:
    """Count distinct breaks and requests per day, placement, content and content type, as logged."""
    return requests.groupBy(*RAW_GROUP_KEYS).agg(
        F.count_distinct("break_id").alias("inventory"),
        F.count_distinct("request_id").alias("requests"),
    )


def build_daily_series(counts: DataFrame, placements: Mapping[str, str]) -> DataFrame:
    """Sum the output of :func:`aggregate_raw_counts` per day and reported placement."""
    return (
        filter_sold_placements(counts, placements)
        .groupBy("cd", "ad_placement")
        .agg(*sums(["inventory", "requests"]))
    )


def build_forecast_json(forecast: DataFrame) -> DataFrame:
    """Serialize the forecast as a single JSON document: ``{placement: {date: value}}``.

    Its size is bounded by the number of sold placements and forecast dates.
    """

    def collect_map(key: Column | str, value: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value)))

    by_placement = forecast.groupBy("ad_placement").agg(
        collect_map(F.col("ds").cast("string"), "yhat").alias("by_date")
    )
    return by_placement.agg(
        F.to_json(collect_map("ad_placement", "by_date")).alias("value")
    )
