"""Estimate the on-demand supply available to ad sets.

An ad set selects a sampled row if the row has at least one included tag for every required
attribute, and no excluded tag. Tags must match exactly, and empty targeting selects all rows.
Flight dates are inclusive, and a missing start or end date leaves that side unbounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.operators.targeting import INDEXED_ATTRIBUTES, explode_postings
from slotcast.sources.scratch import materialize

VIDEO_PLACEMENTS = ("PREROLL", "MIDROLL")

# Rows are packed into 64-bit bitmap words, one bit per row.
_BITMAP_WORD_KEYS = ["cd", "word"]


def _invalid_targeting_rules() -> Column:
    def is_invalid(rule: Column) -> Column:
        is_indexed = F.coalesce(
            rule["attribute"].isin(*INDEXED_ATTRIBUTES), F.lit(False)
        )
        return ~is_indexed | rule["tag"].isNull() | rule["excluded"].isNull()

    return F.filter("targeting", is_invalid)


def rejected(ad_sets: DataFrame) -> DataFrame:
    """Return the ad sets with invalid targeting rules (null field or unknown attribute), listed in ``faults``."""
    return ad_sets.select(
        "ad_set_id", "name", _invalid_targeting_rules().alias("faults")
    ).filter(F.size("faults") > 0)


def _with_bitmap_words(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "word": F.shiftright("row_id", 6),
            "bits": F.expr("shiftleft(1L, int(row_id % 64))"),
        }
    )


def _forecast_remaining_breaks(ad_sets: DataFrame, forecast: DataFrame) -> DataFrame:
    """Count the remaining flight ``days`` and sum their forecast breaks, per ad set and placement."""
    future_forecast = materialize(
        forecast.filter(F.isnull("y") & F.col("ad_placement").isin(*VIDEO_PLACEMENTS))
    )
    min_date, max_date = (
        F.lit(day).cast("date")
        for day in future_forecast.agg(F.min("ds"), F.max("ds")).first()
    )
    overlap_start = F.greatest("start_date", min_date)
    overlap_end = F.least("end_date", max_date)
    return (
        ad_sets.filter(min_date.isNotNull() & (overlap_start <= overlap_end))
        .select(
            "ad_set_id", F.explode(F.sequence(overlap_start, overlap_end)).alias("ds")
        )
        .join(future_forecast, "ds")
        .groupBy("ad_set_id", "ad_placement")
        .agg(
            F.count("*").alias("days"),
            # Sum as decimals to avoid floating-point error, so identical flights get identical totals.
            F.sum(F.greatest("yhat", F.lit(0.0)).cast("decimal(28, 12)"))
            .cast("double")
            .alias("placement_breaks"),
        )
    )


def _count_matched_breaks(
    ad_sets: DataFrame, index: DataFrame, sample: DataFrame
) -> DataFrame:
    """Count the sampled breaks selected per ad set and placement, or those excluded if ``asks`` is 0."""
    rules = ad_sets.select("ad_set_id", "asks", F.inline(F.array_distinct("targeting")))
    tag_bitmaps = (
        _with_bitmap_words(
            explode_postings(index.join(rules, ["attribute", "tag"], "left_semi"))
        )
        .groupBy(*_BITMAP_WORD_KEYS, "attribute", "tag")
        .agg(F.bit_or("bits").alias("bits"))
    )
    included_bits = F.when(~F.col("excluded"), F.col("bits"))
    excluded_bits = F.when(F.col("excluded"), F.col("bits")).otherwise(0)
    matched_bitmaps = (
        tag_bitmaps.join(rules, ["attribute", "tag"])
        .groupBy("ad_set_id", "asks", *_BITMAP_WORD_KEYS, "attribute", "excluded")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("ad_set_id", "asks", *_BITMAP_WORD_KEYS)
        .agg(
            F.count(included_bits).alias("met"),
            F.bit_and(included_bits).alias("asked"),
            F.bit_or(excluded_bits).alias("barred"),
        )
        .filter("met = asks")
        .withColumn(
            "matched",
            F.coalesce(F.col("asked").bitwiseAND(F.bitwise_not("barred")), "barred"),
        )
    )
    weights = sample.groupBy(*_BITMAP_WORD_KEYS, "ad_placement").agg(
        F.collect_list(F.struct("bits", "break_num")).alias("rows")
    )

    def add_matched_breaks(acc: Column, row: Column) -> Column:
        return acc + F.when(
            row["bits"].bitwiseAND(F.col("matched")) != 0, row["break_num"]
        ).otherwise(0)

    break_count = F.aggregate("rows", F.lit(0).cast("long"), add_matched_breaks)
    return (
        matched_bitmaps.join(weights, _BITMAP_WORD_KEYS)
        .groupBy("ad_set_id", "ad_placement")
        .agg(F.sum(break_count).alias("matched_breaks"))
    )


def supply(
    ad_sets: DataFrame, index: DataFrame, forward_index: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Estimate supply as sample share times forecast, per valid ad set and video placement with days remaining.

    ``target_cover`` is the ad set's total supply divided by its impression target. Frequency caps and
    competing ad sets are not considered.
    """
    valid_ad_sets = ad_sets.filter(
        F.coalesce(F.array_size(_invalid_targeting_rules()), F.lit(0)) == 0
    )
    flights = materialize(_forecast_remaining_breaks(valid_ad_sets, forecast))
    required_attrs = F.array_distinct(
        F.filter("targeting", lambda rule: ~rule["excluded"])["attribute"]
    )
    active_ad_sets = valid_ad_sets.join(flights, "ad_set_id", "left_semi").withColumn(
        "asks", F.array_size(required_attrs)
    )
    placements = explode_postings(
        index.filter(F.col("attribute") == "adPlacement")
    ).withColumnRenamed("tag", "ad_placement")
    sample = materialize(
        _with_bitmap_words(placements.join(forward_index, ["cd", "row_id"]))
    )

    matched_breaks = F.col("matched_breaks")
    selected_breaks = F.when(F.col("asks") > 0, matched_breaks).otherwise(
        F.col("sample_breaks") - matched_breaks
    )
    share = F.try_divide(selected_breaks, "sample_breaks")
    total_supply = F.sum(share * F.col("placement_breaks")).over(
        Window.partitionBy("ad_set_id")
    )
    return (
        flights.join(active_ad_sets, "ad_set_id")
        .join(
            sample.groupBy("ad_placement").agg(
                F.sum("break_num").alias("sample_breaks")
            ),
            "ad_placement",
            "left",
        )
        .join(
            _count_matched_breaks(active_ad_sets, index, sample),
            ["ad_set_id", "ad_placement"],
            "left",
        )
        .fillna(0, ["sample_breaks", "matched_breaks"])
        .select(
            *("ad_set_id", "ad_placement", "days", "sample_breaks"),
            selected_breaks.alias("selected_breaks"),
            share.alias("share"),
            "placement_breaks",
            (share * F.col("placement_breaks")).alias("supply"),
            F.try_divide(total_supply, F.greatest("impression_target", F.lit(0))).alias(
                "target_cover"
            ),
        )
    )
