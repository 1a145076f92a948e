"""Concurrent viewer counts, reported by the ad-insertion servers about once a minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.clock import SECONDS_PER_MINUTE
from slotcast.functions.numbers import plain_decimal, sums
from slotcast.functions.tags import DELIVERY_PREFIX, split_delivery_tag
from slotcast.operators.catalog import MATCH_KEYS
from slotcast.operators.delivery import SLOT_SECONDS
from slotcast.operators.grouping import with_shares
from slotcast.operators.intervals import BinnedBreaks
from slotcast.sources.scratch import materialize

_MICROS_PER_SECOND = 1_000_000

# Per-minute ranking is partitioned into time buckets of this size, each processed by a single task.
_TIME_BUCKET_SECONDS = 10 * SECONDS_PER_MINUTE


def parse_viewer_counts(samples: DataFrame) -> DataFrame:
    """Parse each sample's count into ``viewers``, dropping rows that cannot be parsed."""
    return samples.withColumn("viewers", plain_decimal(F.col("no_user"))).filter(
        F.isnotnull("viewers")
    )


def _truncate_to_minute(epoch_seconds: Column) -> Column:
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(SECONDS_PER_MINUTE))


def aggregate_ad_time_by_tag(
    samples: DataFrame, breaks: DataFrame, platform: str = "android"
) -> DataFrame:
    """Aggregate ad time per delivery tag, counting one minute for each viewer sampled during a break.

    Samples have no platform, so the breaks of ``platform`` are used for all of them. Break start
    and end times are both inclusive.
    """
    sample_intervals = (
        parse_viewer_counts(samples)
        .select(
            *MATCH_KEYS,
            "ssai_tag",
            "viewers",
            F.lower("content_language").alias("language"),
            "sample_time",
        )
        .withColumns(
            {
                "start_s": F.unix_micros("sample_time"),
                "end_s": F.unix_micros("sample_time") + 1,
            }
        )
    )
    inclusive_breaks = breaks.filter(F.col("platform") == platform).select(
        *MATCH_KEYS,
        "language",
        (F.col("break_start") * _MICROS_PER_SECOND).alias("break_start"),
        (F.col("break_end") * _MICROS_PER_SECOND + 1).alias("break_end"),
    )
    return (
        BinnedBreaks(
            inclusive_breaks,
            [*MATCH_KEYS, "language"],
            min_bin=15 * SECONDS_PER_MINUTE * _MICROS_PER_SECOND,
        )
        .overlaps(sample_intervals)
        .groupBy(*MATCH_KEYS, "ssai_tag")
        .agg(
            F.sum("copies").alias("samples"),
            (SECONDS_PER_MINUTE * F.sum(F.col("viewers") * F.col("copies"))).alias(
                "ad_time"
            ),
        )
    )


def estimate_inventory_at_break_starts(
    samples: DataFrame, break_list: DataFrame
) -> DataFrame:
    """Estimate inventory per match, assuming viewers in a break's first minute watch the whole break."""
    viewers_per_minute = (
        parse_viewer_counts(samples)
        .filter("viewers > 0 AND ssai_tag != ''")
        .groupBy(
            *MATCH_KEYS,
            _truncate_to_minute(F.unix_seconds("sample_time")).alias("minute"),
        )
        .agg(*sums(["viewers"]))
    )
    duration = F.col("break_end") - F.col("break_start")
    return (
        break_list.withColumn("minute", _truncate_to_minute(F.col("break_start")))
        .join(viewers_per_minute, [*MATCH_KEYS, "minute"])
        .groupBy(*MATCH_KEYS)
        .agg(
            F.count("*").alias("breaks"),
            F.sum(duration).alias("break_seconds"),
            F.sum("viewers").alias("viewers"),
            F.sum(duration / SLOT_SECONDS * F.col("viewers")).alias("inventory"),
        )
    )


def compute_token_shares(samples: DataFrame) -> DataFrame:
    """Compute each delivery tag token's share of viewers within its match and prefix."""
    prefix = F.substring_index("token", "_", 1)
    token_viewers = materialize(
        parse_viewer_counts(samples)
        .filter((F.col("viewers") > 0) & F.col("ssai_tag").startswith(DELIVERY_PREFIX))
        .groupBy(*MATCH_KEYS, "ssai_tag")
        .agg(*sums(["viewers"]))
        .withColumn(
            "token",
            F.explode(
                split_delivery_tag(
                    F.substr("ssai_tag", F.lit(len(DELIVERY_PREFIX) + 1))
                )
            ),
        )
        .groupBy(
            *MATCH_KEYS,
            prefix.alias("prefix"),
            F.substr("token", F.length(prefix) + 2).alias("value"),
            prefix.rlike(r"\AC\d+\z").alias("is_custom"),
        )
        .agg(*sums(["viewers"]))
    )
    return with_shares(token_viewers, {"share": "viewers"}, [*MATCH_KEYS, "prefix"])


def rank_tags_per_minute(samples: DataFrame) -> DataFrame:
    """Rank tags by ``viewers`` in every sampled minute of their match, filling missing counts with 0.

    To avoid shuffling the zero-filled grid, rows are repartitioned by ten-minute bucket first,
    then exploded into minutes and ranked within each partition.
    """
    bucket_keys = [*MATCH_KEYS, "stretch"]
    counts = materialize(
        parse_viewer_counts(samples)
        .dropna(subset=["content_id", "sample_time", "ssai_tag"])
        .groupBy(
            *MATCH_KEYS,
            "ssai_tag",
            _truncate_to_minute(F.unix_seconds("sample_time")).alias("minute_s"),
        )
        .agg(*sums(["viewers"]))
        .withColumn("stretch", F.floor(F.col("minute_s") / _TIME_BUCKET_SECONDS))
    )
    bucket_minutes = counts.groupBy(*bucket_keys).agg(
        F.collect_set("minute_s").alias("minutes")
    )
    observed_counts = counts.groupBy(*bucket_keys, "ssai_tag").agg(
        F.map_from_entries(F.collect_list(F.struct("minute_s", "viewers"))).alias(
            "seen"
        )
    )
    rank_window = Window.partitionBy(*bucket_keys, "minute_s").orderBy(
        F.desc("viewers"), "ssai_tag"
    )
    return (
        counts.select(*MATCH_KEYS, "ssai_tag")
        .distinct()
        .join(bucket_minutes, MATCH_KEYS)
        .join(observed_counts, [*bucket_keys, "ssai_tag"], "left")
        .repartition(*bucket_keys)
        .withColumn("minute_s", F.explode("minutes"))
        .withColumn(
            "viewers", F.coalesce(F.try_element_at("seen", "minute_s"), F.lit(0.0))
        )
        .select(
            *MATCH_KEYS,
            "ssai_tag",
            "minute_s",
            "viewers",
            F.row_number().over(rank_window).alias("rank"),
        )
    )


def summarize_ranks(ranks: DataFrame) -> DataFrame:
    """Return each tag's best, worst and mean rank per match, from :func:`rank_tags_per_minute`."""
    return ranks.groupBy(*MATCH_KEYS, "ssai_tag").agg(
        F.count("*").alias("minutes"),
        F.sum("viewers").alias("viewers"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        F.avg("rank").alias("mean_rank"),
    )
