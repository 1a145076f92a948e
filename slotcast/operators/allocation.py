"""Allocate match forecasts across cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.numbers import whole
from slotcast.operators.bookings import BOOKING_KEYS
from slotcast.operators.grouping import first_per_key, global_aggregate
from slotcast.sources.scratch import materialize

_WILDCARD = "*"


def _exact_match_key(value: Column) -> Column:
    return F.concat(F.lit("="), value)


def _explode_cohort_join_keys(attribute: str) -> Column:
    return F.explode(F.array(_exact_match_key(F.col(attribute)), F.lit(_WILDCARD)))


def _explode_booking_join_keys(allowlist_col: str) -> Column:
    exact_keys = F.transform(F.array_distinct(allowlist_col), _exact_match_key)
    return F.explode(
        F.when(F.size(allowlist_col) > 0, exact_keys).otherwise(F.lit([_WILDCARD]))
    )


def deduplicate_match_bookings(totals: DataFrame) -> DataFrame:
    """Deduplicate bookings of the same match across tournaments, keeping the one with the most inventory."""
    return first_per_key(totals, ["match_id"], [F.desc("inventory"), "tournament_id"])


def allocate_to_cohorts(
    totals: DataFrame,
    shares: DataFrame,
    placement: str,
    inventory_share_col: str,
    platform: str = "platform",
) -> DataFrame:
    """Allocate each booking's ``inventory`` and ``reach`` to the cohorts in its languages and platforms.

    An empty language or platform list allows all values. The shares of eligible cohorts are
    renormalized to the total. Results are rounded down; rows under one impression or one viewer are
    not sellable and are dropped, as are rows with a single-character city.

    Most cohorts are too small to give any booking a viewer, so bookings are not joined to cohorts
    directly. Cohorts are bucketed by language, platform and order of magnitude of reach share. For
    each booking, buckets whose largest cohort cannot produce a row are pruned before the join, so
    the cost scales with the output size. ``shares`` is read three times.
    """
    share_cols = {"inventory": inventory_share_col, "reach": "reach_share"}
    bucket_keys = ["language", platform, "_magnitude"]
    cohorts = shares.withColumn("_magnitude", F.floor(F.log2("reach_share")))
    buckets = (
        cohorts.groupBy(*bucket_keys)
        .agg(
            *(
                F.sum(share).alias(f"cell_{measure}")
                for measure, share in share_cols.items()
            ),
            *(
                F.max(share).alias(f"largest_{measure}")
                for measure, share in share_cols.items()
            ),
        )
        .withColumn("language_key", _explode_cohort_join_keys("language"))
        .withColumn("platform_key", _explode_cohort_join_keys(platform))
    )
    keyed_bookings = totals.withColumn(
        "language_key", _explode_booking_join_keys("content_languages")
    ).withColumn("platform_key", _explode_booking_join_keys("platforms_supported"))

    def compute_scale_factor(measure: str) -> Column:
        eligible_share = F.sum(f"cell_{measure}").over(
            Window.partitionBy(*BOOKING_KEYS)
        )
        return F.col(measure) * F.try_divide(
            global_aggregate(shares, F.sum(share_cols[measure])), eligible_share
        )

    candidate_buckets = materialize(
        keyed_bookings.join(buckets, ["language_key", "platform_key"])
        .withColumns({measure: compute_scale_factor(measure) for measure in share_cols})
        .filter(
            F.least(
                *(
                    whole(F.nvl(name, F.lit(0)) * F.col(f"largest_{name}"))
                    for name in share_cols
                )
            )
            >= 1
        )
        .select(*BOOKING_KEYS, "season_id", "request_id", *bucket_keys, *share_cols)
    )
    return (
        cohorts.filter(F.length("city") != 1)
        .join(candidate_buckets, bucket_keys)
        .select(
            *BOOKING_KEYS,
            *shares.drop(*share_cols.values()).columns,
            "season_id",
            "request_id",
            F.lit(placement).alias("ad_placement"),
            *(
                whole(F.col(measure) * F.col(share)).alias(measure)
                for measure, share in share_cols.items()
            ),
        )
        .filter("inventory >= 1 AND reach >= 1")
    )


# Maps mid-roll allocation columns to the booking system's field names.
MESSAGE_FIELDS = {
    "tournament_id": "tournamentId",
    "season_id": "seasonId",
    "match_id": "matchId",
    "ad_placement": "adPlacement",
    "country": "country",
    "platform": "platform",
    "city": "city",
    "state": "state",
    "language": "language",
    "gender": "gender",
    "age": "ageBucket",
    "nccs": "nccs",
    "price": "devicePrice",
    "custom_cohort": "customCohort",
    "inventory": "inventory",
    "reach": "reach",
    "request_id": "inventoryId",
}


def with_messages(allocation: DataFrame, version: str) -> DataFrame:
    """Add a JSON ``message`` for the booking system to each mid-roll allocation row."""
    fields = [F.col(column).alias(name) for column, name in MESSAGE_FIELDS.items()]
    message = F.to_json(
        F.struct(*fields, F.lit(version).alias("version")),
        {"ignoreNullFields": "false"},
    )
    return allocation.withColumn("message", message)
