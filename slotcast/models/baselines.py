"""Average-based baseline forecasts used to benchmark the learned models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.operators.bookings import BOOKING_KEYS
from slotcast.operators.features import (
    CORE_LABELS,
    KNOCKOUT_STAGES,
    RATE_LABELS,
    is_exactly,
    unpivot_labels,
)
from slotcast.operators.grouping import (
    first_per_key,
    global_aggregate,
    explode_variants,
)

# Columns used to find similar tournaments, in priority order.
SIMILARITY_COLUMNS = ("match_type", "vod_type", "tournament_type", "tournament_name")

# Uplift for knockout matches involving the home team: additive for watch rates, multiplicative for watch times.
HOME_KNOCKOUT_RATE_GAIN = 0.1
HOME_KNOCKOUT_TIME_FACTOR = 1.5

# Share of the audience with unlimited free access, and the free trial lengths in minutes.
OPEN_ACCESS_SHARE = 0.75
SHORT_TRIAL, LONG_TRIAL = "5", "1000"


def _match_category_key() -> Column:
    """Build a null-safe composite key from the match format and monetisation model."""
    return F.struct("match_type", "vod_type").alias("kind")


def with_base_tournament(upcoming: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``base_tournament``, the latest tournament with the longest prefix match on ``SIMILARITY_COLUMNS``."""
    prefixes = F.array(
        *(
            F.slice(F.array(*SIMILARITY_COLUMNS), 1, n)
            for n in range(len(SIMILARITY_COLUMNS) + 1)
        )
    )
    recency_order = [F.desc("base_date"), "base_tournament"]
    latest_per_prefix = first_per_key(
        training.select(
            F.explode(prefixes).alias("run"),
            F.col("match_date").alias("base_date"),
            F.col("tournament").alias("base_tournament"),
        ),
        ["run"],
        recency_order,
    )
    candidates = upcoming.withColumn("run", F.explode(prefixes)).join(
        latest_per_prefix, "run"
    )
    return first_per_key(candidates, BOOKING_KEYS, [F.size("run").desc()]).drop(
        "run", "base_date"
    )


def estimate_from_stage_means(
    upcoming: DataFrame, training: DataFrame, home_team: str
) -> DataFrame:
    """Estimate each core label as its mean over the base tournament's most comparable group of matches."""
    is_knockout = is_exactly("match_stage", *KNOCKOUT_STAGES)
    has_home_team = F.array_contains("teams", home_team)
    groups = {
        "knockout": F.when(is_knockout, F.col("match_stage")),
        "same_teams": F.sort_array("teams"),
        "home": F.when(has_home_team, F.lit([home_team])),
        "stage": F.col("match_stage"),
        "all": F.lit(["all"]),
    }
    memberships = explode_variants(
        *(
            {"preference": F.lit(n), "basis": F.lit(basis), "group": groups[basis]}
            for n, basis in enumerate(groups)
        )
    )
    group_means = (
        unpivot_labels(training, CORE_LABELS)
        .select(
            F.col("tournament").alias("base_tournament"), "label", "target", memberships
        )
        .groupBy("base_tournament", "basis", "group", "label")
        .agg(F.avg("target").alias("mean"))
    )
    candidates = (
        with_base_tournament(upcoming, training)
        .select(
            *BOOKING_KEYS,
            "base_tournament",
            (is_knockout & has_home_team).alias("home_knockout"),
            memberships,
        )
        .join(group_means, ["base_tournament", "basis", "group"])
    )
    mean = F.col("mean")
    uplifted = F.when(
        F.col("label").isin(*RATE_LABELS),
        F.least(mean + HOME_KNOCKOUT_RATE_GAIN, F.lit(1.0)),
    ).otherwise(mean * HOME_KNOCKOUT_TIME_FACTOR)
    return first_per_key(candidates, [*BOOKING_KEYS, "label"], ["preference"]).select(
        *BOOKING_KEYS,
        "label",
        "base_tournament",
        "basis",
        F.when(F.col("home_knockout"), uplifted).otherwise(mean).alias("estimate"),
    )


def projected_subscribers(bookings: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Project the subscriber count for each upcoming match date.

    Up to the start of a season, extrapolate with the growth rate between the last two observed
    seasons. After that, use the growth rate within the latest observed season.
    """
    seasons = (
        bookings.dropna(subset="season_name")
        .groupBy("season_name")
        .agg(F.min("match_date").alias("first"), F.max("match_date").alias("last"))
    )
    recent_seasons = (
        seasons.join(subscribers.toDF("first", "at_first"), "first")
        .join(subscribers.toDF("last", "at_last"), "last")
        .orderBy(F.desc("last"), "season_name")
        .limit(2)
    )
    season_struct = F.struct(
        -F.unix_date("last"), "season_name", "first", "last", "at_first", "at_last"
    )
    latest = F.get("recent", 0)
    previous = F.get("recent", 1)

    def compute_slope(growth: Column, days: Column) -> Column:
        return F.when(days > 0, growth / days).otherwise(0.0)

    gap_slope = compute_slope(
        latest["at_first"] - previous["at_last"],
        F.datediff(latest["first"], previous["last"]),
    )
    season_slope = compute_slope(
        latest["at_last"] - latest["at_first"],
        F.datediff(latest["last"], latest["first"]),
    )
    projection = (
        latest["at_last"]
        + gap_slope * F.datediff("first", latest["last"])
        + season_slope * F.datediff("match_date", "first")
    )
    return (
        bookings.filter(~F.col("finished"))
        .join(seasons, "season_name")
        .withColumn(
            "recent",
            global_aggregate(
                recent_seasons, F.sort_array(F.collect_list(season_struct))
            ),
        )
        .filter(F.size("recent") == 2)
        .select(
            *BOOKING_KEYS,
            "match_date",
            gap_slope.alias("gap_slope"),
            season_slope.alias("season_slope"),
            projection.alias("projected_subscribers"),
        )
    )


def compute_watch_time_bias(training: DataFrame) -> DataFrame:
    """Compute mean actual minus fitted watch minutes per tournament and tier, fitting from match category means."""
    tiers = explode_variants(
        {
            "tier": F.lit("free"),
            "base": "total_frees_number",
            "viewers": "match_active_free_num",
            "rate": "frees_watching_match_rate",
            "minutes": "watch_time_per_free_per_match",
        },
        {
            "tier": F.lit("sub"),
            "base": "total_subscribers_number",
            "viewers": "match_active_sub_num",
            "rate": "subscribers_watching_match_rate",
            "minutes": "watch_time_per_subscriber_per_match",
        },
    )
    window = Window.partitionBy("tier", "kind")
    mean_rate, mean_minutes = (
        F.sum(name).over(window) / F.sum("matches").over(window)
        for name in ("rate", "minutes")
    )
    return (
        training.select("tournament", _match_category_key(), tiers)
        .filter("base >= 0 AND viewers >= 0 AND rate >= 0 AND minutes >= 0")
        .groupBy("tier", "kind", "tournament")
        .agg(
            F.count("*").alias("matches"),
            F.sum(F.col("viewers") * F.col("minutes")).alias("actual"),
            *(F.sum(name).alias(name) for name in ("base", "rate", "minutes")),
        )
        .withColumn("fitted", F.col("base") * mean_rate * mean_minutes)
        .groupBy("tournament", "tier")
        .agg(
            F.sum("matches").alias("matches"),
            *(
                (F.sum(name) / F.sum("matches")).alias(f"{name}_minutes")
                for name in ("actual", "fitted")
            ),
        )
        .withColumn("bias", F.col("actual_minutes") - F.col("fitted_minutes"))
    )


def estimate_open_access_engagement(training: DataFrame) -> DataFrame:
    """Estimate free-tier watch rate and time per format and stage when most users have unlimited free access.

    The open-access rate is derived by treating the AVOD rate as a weighted average of it and the
    SVOD rate. Watch time is a weighted average over short and long free trials.
    """

    def mean_where(label: str, feature: str, value: str) -> Column:
        return F.avg(
            F.when((F.col(label) >= 0) & F.array_contains(feature, value), F.col(label))
        )

    paid_rate, mixed_rate = (
        mean_where("frees_watching_match_rate", "vod_type", vod)
        for vod in ("svod", "avod")
    )
    short, long = (
        mean_where("watch_time_per_free_per_match", "free_timer", t)
        for t in (SHORT_TRIAL, LONG_TRIAL)
    )
    limited_share = 1 - OPEN_ACCESS_SHARE
    return (
        training.groupBy(
            *(F.get(name, 0).alias(name) for name in ("match_type", "match_stage"))
        )
        .agg(
            paid_rate.alias("paid_rate"),
            mixed_rate.alias("mixed_rate"),
            ((mixed_rate - limited_share * paid_rate) / OPEN_ACCESS_SHARE).alias(
                "open_rate"
            ),
            short.alias("short_minutes"),
            long.alias("long_minutes"),
            (
                limited_share * F.least(short, long)
                + OPEN_ACCESS_SHARE * F.greatest(short, long)
            ).alias("blended_minutes"),
        )
        .dropna(subset=["match_type", "match_stage"])
    )


def forecast_from_other_tournaments(
    training: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return each match's ``actual`` measures with a leave-one-tournament-out category mean as the ``forecast``."""
    keys = ["measure", "kind", "tournament"]
    actuals = (
        training.select("*", _match_category_key())
        .unpivot(
            ["content_id", "match_date", "tournament", "kind"],
            list(measures),
            "measure",
            "actual",
        )
        .filter(F.col("actual") > 0)
    )
    window = Window.partitionBy("measure", "kind")
    other_total, other_count = (
        F.sum(name).over(window) - F.col(name) for name in ("total", "matches")
    )
    forecasts = (
        actuals.groupBy(*keys)
        .agg(F.sum("actual").alias("total"), F.count("*").alias("matches"))
        .select(*keys, F.try_divide(other_total, other_count).alias("forecast"))
        .dropna(subset="forecast")
    )
    return actuals.join(forecasts, keys).drop("kind")
