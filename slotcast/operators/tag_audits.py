"""Data quality audits for the coverage, stability and accuracy of watch event tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.clock import SECONDS_PER_MINUTE
from slotcast.functions.identity import profile_id
from slotcast.functions.numbers import is_positive, sum_or_zero, sums
from slotcast.functions.tags import (
    split_cohort_tags,
    delivery_tag,
    split_delivery_tag,
    social_class,
    extract_gender,
)
from slotcast.functions.text import evaluate_once, null_to_empty
from slotcast.operators.breaks import ANY_PLATFORM
from slotcast.operators.catalog import MATCH_KEYS
from slotcast.operators.concurrency import parse_viewer_counts
from slotcast.operators.grouping import (
    compare_distributions,
    explode_variants,
    union_all,
    with_shares,
)
from slotcast.operators.watching import (
    DEVICE_DAY_KEYS,
    fill_missing_cohorts,
    with_parsed_cohort,
)
from slotcast.sources.lookups import Lookups
from slotcast.sources.scratch import materialize

METRO_PREFIX = "M_"

# Events are sorted within time buckets of this size, so no task has to sort a device's entire day.
_TIME_BUCKET_SECONDS = 10 * SECONDS_PER_MINUTE


def _with_delivery_tag(rows: DataFrame) -> DataFrame:
    """Replace ``user_segments`` with its delivery ``tag``. As with cohort parsing, prefer to aggregate first."""
    return rows.withColumn(
        "tag", evaluate_once(delivery_tag(F.col("user_segments")))
    ).drop("user_segments")


def _select_device_segments(events: DataFrame, *columns: str) -> DataFrame:
    return events.filter(F.isnotnull("dw_d_id")).select(
        *DEVICE_DAY_KEYS, "user_segments", *columns
    )


def build_tag_count_histogram(events: DataFrame) -> DataFrame:
    """Build a daily histogram of the number of distinct delivery tags per device."""
    return (
        _with_delivery_tag(_select_device_segments(events).distinct())
        .groupBy(*DEVICE_DAY_KEYS)
        .agg(F.count_distinct("tag").alias("tag_count"))
        .groupBy("cd", "tag_count")
        .agg(F.count("*").alias("devices"))
        .withColumn(
            "share", F.col("devices") / F.sum("devices").over(Window.partitionBy("cd"))
        )
    )


def find_tag_transitions(events: DataFrame) -> DataFrame:
    """Return each intraday change of a device's delivery tag as a ``before`` and ``after`` pair.

    Shared or spoofed device ids can cause heavy skew. Events are therefore sorted within short
    time buckets, and only the first and last event of each bucket are sorted again to detect
    changes across buckets.
    """
    bucket_window = Window.partitionBy(*DEVICE_DAY_KEYS, "slice").orderBy(
        "received_at", "after"
    )
    tag_pairs = (
        _with_delivery_tag(_select_device_segments(events, "received_at"))
        .filter(F.isnotnull("tag"))
        .distinct()
        .withColumnRenamed("tag", "after")
        .withColumn(
            "slice", F.floor(F.unix_seconds("received_at") / _TIME_BUCKET_SECONDS)
        )
        .withColumns(
            {
                "before": F.lag("after").over(bucket_window),
                "closes": F.isnull(F.lead("after").over(bucket_window)),
            }
        )
    )
    is_first_in_bucket = F.isnull("before")
    tag_changed = F.col("before") != F.col("after")
    # Changes within a bucket are already resolved, so partition them separately from the boundary rows.
    boundary_window = Window.partitionBy(
        *DEVICE_DAY_KEYS, F.when(~is_first_in_bucket & ~F.col("closes"), F.col("slice"))
    )
    return (
        tag_pairs.filter(is_first_in_bucket | F.col("closes") | tag_changed)
        .withColumn(
            "before",
            F.coalesce(
                "before",
                F.lag("after").over(boundary_window.orderBy("received_at", "after")),
            ),
        )
        .filter(tag_changed)
        .select(*DEVICE_DAY_KEYS, "before", "after")
    )


def count_token_changes(transitions: DataFrame) -> DataFrame:
    """Count how often, and on how many devices, each token was added to or removed from a tag."""
    before = split_delivery_tag("before")
    after = split_delivery_tag("after")
    token_diffs = explode_variants(
        {"direction": F.lit("added"), "tokens": F.array_except(after, before)},
        {"direction": F.lit("removed"), "tokens": F.array_except(before, after)},
    )
    return (
        transitions.select("dw_d_id", token_diffs)
        .withColumn("token", F.explode("tokens"))
        .groupBy("token", "direction")
        .agg(
            F.count("*").alias("changes"), F.count_distinct("dw_d_id").alias("devices")
        )
    )


def measure_last_tag_bias(events: DataFrame) -> DataFrame:
    """Compare metro shares by each event's tag and by the day's last tag, for devices whose tag changed."""

    def extract_metro(tag_col: str) -> Column:
        return null_to_empty(
            F.get(
                F.filter(
                    split_delivery_tag(tag_col),
                    lambda token: token.startswith(METRO_PREFIX),
                ),
                0,
            )
        )

    # Events are pre-aggregated, so each window partition holds one row per tag.
    device_day_window = Window.partitionBy(*DEVICE_DAY_KEYS)
    basis_variants = explode_variants(
        {"basis": F.lit("event"), "metro": extract_metro("tag")},
        {"basis": F.lit("last"), "metro": extract_metro("last_tag")},
    )
    agg_exprs = (
        *sums(["events"]),
        sum_or_zero("watch_time").alias("watch_time"),
        F.max("seen").alias("seen"),
    )
    metro_totals = materialize(
        _select_device_segments(events, "received_at", "watch_time")
        .withColumns({"events": F.lit(1), "seen": F.col("received_at")})
        .groupBy(*DEVICE_DAY_KEYS, "user_segments")
        .agg(*agg_exprs)
        .transform(_with_delivery_tag)
        .filter(F.isnotnull("tag"))
        .groupBy(*DEVICE_DAY_KEYS, "tag")
        .agg(*agg_exprs)
        .withColumns(
            {
                "tags": F.count("*").over(device_day_window),
                "last_tag": F.max(F.struct("seen", "tag")).over(device_day_window)[
                    "tag"
                ],
            }
        )
        .filter(F.col("tags") >= 2)
        .select("events", "watch_time", basis_variants)
        .groupBy("basis", "metro")
        .agg(*sums(["events", "watch_time"]))
    )
    return with_shares(
        metro_totals, {"event_share": "events", "time_share": "watch_time"}, ["basis"]
    )


def compare_audience_mix(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Compare each match's delivery tag distributions weighted by watch time and by concurrent viewers."""
    watch_time_weights = (
        events.filter(is_positive(F.col("watch_time")))
        .groupBy(*MATCH_KEYS, "user_segments")
        .agg(F.sum("watch_time").alias("weight"))
        .transform(_with_delivery_tag)
        .fillna("", "tag")
    )
    viewer_weights = (
        parse_viewer_counts(samples)
        .filter(F.col("viewers") > 0)
        .select(
            *MATCH_KEYS,
            null_to_empty("ssai_tag").alias("tag"),
            F.col("viewers").alias("weight"),
        )
    )
    return compare_distributions(
        watch_time_weights, viewer_weights, MATCH_KEYS, "tag"
    ).withColumnRenamed("items", "tags")


def measure_attribute_coverage(
    events: DataFrame, requests: DataFrame, playout_log: DataFrame, lookups: Lookups
) -> DataFrame:
    """Count devices missing tags or a social class, and breaks missing a platform, per day."""
    event_cohorts = with_parsed_cohort(
        _select_device_segments(events).distinct(), lookups
    )
    checks = {
        "event_tags": F.col("origin") == "event",
        "any_tags": null_to_empty("cohort") != "",
        "social_class": social_class(split_cohort_tags("cohort")) != "",
    }
    device_coverage = (
        fill_missing_cohorts(event_cohorts, requests, lookups)
        .groupBy(*DEVICE_DAY_KEYS)
        .agg(*(F.bool_or(condition).alias(name) for name, condition in checks.items()))
        .groupBy("cd")
        .agg(
            F.count("*").alias("total"),
            *(F.count_if(~F.col(name)).alias(name) for name in checks),
        )
        .select(
            "cd",
            explode_variants(
                *(
                    {"check_name": F.lit(name), "total": "total", "missing": name}
                    for name in checks
                )
            ),
        )
    )
    break_coverage = playout_log.groupBy(
        "cd", F.lit("break_platform").alias("check_name")
    ).agg(
        F.count("*").alias("total"),
        F.count_if(
            null_to_empty(F.lower(F.trim("platform"))).isin("", ANY_PLATFORM)
        ).alias("missing"),
    )
    return union_all(device_coverage, break_coverage).withColumn(
        "missing_share", F.col("missing") / F.col("total")
    )


def build_gender_crosstab(
    events: DataFrame, accounts: DataFrame, lookups: Lookups
) -> DataFrame:
    """Count events and profiles by declared gender and the gender inferred from each event's own tags."""
    declared_genders = accounts.select(
        profile_id("pid").alias("dw_p_id"),
        null_to_empty(F.lower(F.trim("gender"))).alias("declared"),
    ).distinct()
    return (
        with_parsed_cohort(events.groupBy("dw_p_id", "user_segments").count(), lookups)
        .groupBy("dw_p_id", extract_gender(split_cohort_tags("cohort")).alias("tagged"))
        .agg(*sums(["count"]))
        .join(declared_genders, "dw_p_id")
        .groupBy("declared", "tagged")
        .agg(F.sum("count").alias("events"), F.count("*").alias("profiles"))
        .withColumn(
            "share",
            F.col("events") / F.sum("events").over(Window.partitionBy("declared")),
        )
    )
