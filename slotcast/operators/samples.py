"""The three nested user samples of the ad request log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.identity import in_user_sample, user_hash
from slotcast.functions.numbers import sum_or_zero
from slotcast.functions.tags import SOCIAL_CLASS_PREFIX
from slotcast.functions.text import (
    normalize_carrier,
    split_distinct,
    normalize_language,
    evaluate_once,
    null_to_empty,
    concat_sorted,
    translate,
)
from slotcast.operators.grouping import explode_variants
from slotcast.operators.placements import filter_sold_placements
from slotcast.sources.lookups import Lookups

# Each sample keeps 1 in N users. Each modulus divides the next, so the samples are nested.
BACKUP_MODULUS = 4
ENRICHED_MODULUS = 100
COMPACT_MODULUS = 300

# Maps a user hash into the 32-bit key range of the targeting index.
USER_KEY_MODULUS = 2147483645

THIRD_PARTY_CODE_PATTERN = r"\A[PE][0-9A-Z]{2}\z"

TARGETING_ATTRIBUTES = (
    "city",
    "state",
    "location_cluster",
    "gender",
    "age_bucket",
    "ibt",
    "third_party_cohorts",
    "device_brand",
    "device_model",
    "device_carrier",
    "device_platform",
    "device_price",
    "user_account_type",
    "ad_placement",
    "content_id",
    "content_type",
    "content_language",
    "show_id",
    "genre",
    "season_no",
    "channel",
    "premium",
    "nccs",
)


def sample_users(requests: DataFrame, modulus: int) -> DataFrame:
    """Keep all rows for 1 in ``modulus`` users and add ``user_hash``. The same users are sampled every day."""
    hashed = requests.withColumn("user_hash", user_hash(F.col("adv_id")))
    return hashed.filter(in_user_sample(F.col("user_hash"), modulus))


def _normalize_list(name: str) -> Column:
    return concat_sorted(split_distinct(F.lower(name)), ",")


def _lowercase_columns(*names: str) -> dict[str, Column]:
    return {name: F.lower(name) for name in names}


def _passthrough_columns(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def build_enriched_sample(
    requests: DataFrame, content: DataFrame, lookups: Lookups
) -> DataFrame:
    """Build the normalized 1% sample of sold on-demand requests, enriched with content attributes.

    ``requests`` may be the full log or its backup sample.
    """
    columns = {
        **_passthrough_columns(
            "cd",
            "hr",
            "adv_id",
            "request_id",
            "break_id",
            "break_slot_count",
            "ad_placement",
            "content_id",
        ),
        **_lowercase_columns("content_type"),
        "content_language": F.lower(
            normalize_language(F.col("content_language"), lookups["language"])
        ),
        **_lowercase_columns("city", "state", "location_cluster", "pincode"),
        "gender": _normalize_list("demo_gender"),
        "age_bucket": _normalize_list("demo_age_range"),
        **_passthrough_columns("demo_source"),
        "ibt": _normalize_list("ibt"),
        **_lowercase_columns("device_brand"),
        "device_model": F.lower(F.substring_index("device_model", "%20", 1)),
        "device_carrier": normalize_carrier(F.col("device_carrier"), lookups.carriers),
        **_lowercase_columns(
            "device_network_data",
            "device_platform",
            "device_os_version",
            "device_app_version",
        ),
        **_lowercase_columns("user_account_type"),
        **_passthrough_columns("custom_tags", "user_segment", "show_id"),
        **_lowercase_columns("genre", "title"),
        **_passthrough_columns("season_no"),
        **_lowercase_columns("channel"),
        **_passthrough_columns("premium"),
    }
    nullable = {"cd", "hr", "break_slot_count", "season_no", "premium"}
    return (
        filter_sold_placements(
            sample_users(requests, ENRICHED_MODULUS),
            lookups["placement"],
            keep_untyped=False,
        )
        .join(content.filter("preferred"), "content_id", "left")
        .select(
            [
                (value if name in nullable else null_to_empty(value)).alias(name)
                for name, value in columns.items()
            ]
        )
    )


def summarize_sample(sample: DataFrame) -> DataFrame:
    """Count rows and distinct users per day and placement."""
    return sample.groupBy("cd", "ad_placement").agg(
        F.count("*").alias("row_count"), F.count_distinct("adv_id").alias("users")
    )


def compact_sample(enriched: DataFrame, price_bands: Mapping[str, str]) -> DataFrame:
    """Sample video breaks for 1 in 300 users, aggregating identical rows into ``break_num`` and ``slots``."""
    tags = F.col("tags")
    return (
        sample_users(
            enriched.filter(F.col("ad_placement").isin("PREROLL", "MIDROLL")),
            COMPACT_MODULUS,
        )
        .withColumn("tags", split_distinct("user_segment"))
        .withColumns(
            {
                "user_key": F.col("user_hash") % USER_KEY_MODULUS,
                "slots_per_break": F.col("break_slot_count"),
                "nccs": concat_sorted(
                    F.filter(tags, lambda tag: tag.startswith(SOCIAL_CLASS_PREFIX)), ","
                ),
                "device_price": concat_sorted(
                    F.transform(tags, lambda tag: translate(tag, price_bands)), ","
                ),
                "third_party_cohorts": concat_sorted(
                    F.filter(tags, lambda tag: tag.rlike(THIRD_PARTY_CODE_PATTERN)), ","
                ),
            }
        )
        .groupBy("cd", "user_key", "slots_per_break", *TARGETING_ATTRIBUTES)
        .agg(F.count("*").alias("break_num"))
        .withColumn("slots", F.col("slots_per_break") * F.col("break_num"))
    )


def compute_sampling_errors(
    requests: DataFrame, placements: Mapping[str, str]
) -> DataFrame:
    """Compute the relative error of each sample's extrapolated row and user counts per placement.

    Rows are pre-aggregated by user and placement, and each hash is reused for all three samples.
    """
    moduli = (BACKUP_MODULUS, ENRICHED_MODULUS, COMPACT_MODULUS)
    sampled_rows = {
        modulus: F.when(in_user_sample(F.col("user_hash"), modulus), F.col("count"))
        for modulus in moduli
    }
    sample_variants = (
        {"modulus": F.lit(n), "sample_rows": f"rows_{n}", "sample_users": f"users_{n}"}
        for n in moduli
    )
    return (
        filter_sold_placements(requests, placements, keep_untyped=False)
        .groupBy("ad_placement", "adv_id")
        .count()
        .withColumn("user_hash", evaluate_once(user_hash(F.col("adv_id"))))
        .filter(F.isnotnull("user_hash"))
        .groupBy("ad_placement")
        .agg(
            F.sum("count").alias("true_rows"),
            F.count("*").alias("true_users"),
            *(sum_or_zero(rows).alias(f"rows_{n}") for n, rows in sampled_rows.items()),
            *(F.count(rows).alias(f"users_{n}") for n, rows in sampled_rows.items()),
        )
        .select(
            "ad_placement",
            "true_rows",
            "true_users",
            explode_variants(*sample_variants),
        )
        .select(
            "ad_placement",
            "modulus",
            "true_rows",
            "true_users",
            "sample_rows",
            "sample_users",
            F.expr("modulus * sample_rows / true_rows - 1").alias("row_error"),
            F.expr("modulus * sample_users / true_users - 1").alias("user_error"),
        )
    )
