"""Catalogs of live matches and on-demand content, built from the CMS."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.clock import epoch_to_date, epoch_to_hour
from slotcast.functions.text import contains_any, concat_sorted, translate
from slotcast.operators.grouping import first_per_key

# Columns that identify a match in every log.
MATCH_KEYS = ["cd", "content_id"]

# Summary keywords that identify test streams.
TEST_STREAM_WORDS = ("mock", "shadow", "test stream", "dummy")

# Title keywords that identify streams outside a season's match schedule.
SIDE_STREAM_WORDS = ("warm-up", "follow on")

# Approximate delay between a broadcast's first break and the start of play.
LEAD_IN_SECONDS = 3620

# Sentinel knockout rank for group-stage matches.
GROUP_RANK = 100

CONTENT_ATTRIBUTES = ("show_id", "genre", "title", "season_no", "channel", "premium")


def filter_live_matches(cms: DataFrame) -> DataFrame:
    """Return live cricket matches, excluding test streams, replays and highlights."""
    is_live_match = (
        (F.col("origin") == "match")
        & (F.col("contenttype") == "SPORT_LIVE")
        & (F.lower("gamename") == "cricket")
        & F.lower("title").contains(" vs ")
        & ~contains_any(F.lower("shortsummary"), TEST_STREAM_WORDS)
        & F.expr("NOT (hidden OR deleted OR replay OR highlight)")
    )
    return (
        cms.filter(is_live_match)
        .select(
            F.col("contentid").alias("content_id"),
            F.col("tournamentid").alias("tournament_id"),
            F.col("sportsseasonid").alias("season_id"),
            F.col("sportsseasonname").alias("season"),
            "title",
            F.lower("shortsummary").alias("shortsummary"),
            "premium",
            "monetisable",
            "languageid",
            "freeduration",
            epoch_to_date(F.col("startdate")).alias("start_date"),
            epoch_to_date(F.col("enddate")).alias("end_date"),
        )
        .distinct()
    )


def is_focal(terms: Collection[str]) -> Column:
    """Return whether the season name contains any of ``terms``, marking it as forecast training data."""
    return F.coalesce(contains_any(F.lower("season"), terms), F.lit(False))


def get_match_keys(catalog: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct, non-null ``(cd, content_id)`` keys of a catalog, with any extra columns."""
    return (
        catalog.select(*extra_cols, F.col("start_date").alias("cd"), "content_id")
        .dropna()
        .distinct()
    )


def filter_to_matches(log: DataFrame, matches: DataFrame) -> DataFrame:
    """Filter a log to the given matches with a semi join."""
    return log.join(matches.select(*MATCH_KEYS), MATCH_KEYS, "left_semi")


def build_on_demand_catalog(cms: DataFrame) -> DataFrame:
    """Build a catalog of episodes, movies and clips, flagging one ``preferred`` row per content id."""
    is_episode = F.col("origin") == "episode"
    content = (
        cms.filter(F.col("origin").isin("episode", "movie", "clip") & ~F.col("deleted"))
        .select(
            F.col("contentid").alias("content_id"),
            F.col("showcontentid").alias("show_id"),
            F.col("primarygenre").alias("genre"),
            "title",
            F.when(is_episode, F.col("seasonno")).alias("season_no"),
            F.when(is_episode, F.col("channelname")).alias("channel"),
            "premium",
        )
        .distinct()
    )
    content_window = Window.partitionBy("content_id").orderBy(
        *map(F.asc_nulls_last, CONTENT_ATTRIBUTES)
    )
    return content.withColumn("preferred", F.row_number().over(content_window) == 1)


def normalize_matchup(title: Column, short_names: Mapping[str, str]) -> Column:
    """Normalize a title such as ``Final: B vs A, Day 2`` to ``a vs b``, with sorted full team names."""
    full_names = {short: team for team, short in short_names.items()}
    matchup = F.substring_index(
        F.substring_index(F.trim(F.lower(title)), ": ", -1), ", ", 1
    )
    teams = F.transform(
        F.split(matchup, " vs "),
        lambda team: F.coalesce(translate(team, full_names), team),
    )
    return concat_sorted(teams, " vs ")


def build_season_sequence(
    catalog: DataFrame,
    breaks: DataFrame,
    short_names: Mapping[str, str],
    utc_offset: timedelta,
) -> DataFrame:
    """Derive each match's matchup, number within its season, stage and six-hour start slot.

    The catalog has no stage column, so the last three matches of a tournament are assumed to be its
    semi-finals and final. Tours and seasons with fewer than four matches have no knockouts.
    """
    season_streams = catalog.dropna(subset=["season", "start_date"]).filter(
        ~contains_any(F.lower("title"), SIDE_STREAM_WORDS)
    )
    matches = first_per_key(
        season_streams, ["season", "content_id"], ["start_date", "title"]
    )
    first_breaks = breaks.groupBy("content_id").agg(
        F.min("break_start").alias("first_break")
    )

    season_window = Window.partitionBy("season")
    numbered = matches.withColumns(
        {
            "match_no": F.row_number().over(
                season_window.orderBy("start_date", "content_id")
            ),
            "matches": F.count("*").over(season_window),
        }
    )
    rank_from_end = F.col("matches") - F.col("match_no") + 1
    is_knockout = (
        (F.col("matches") >= 4)
        & ~F.lower("season").contains("tour")
        & (rank_from_end <= 3)
    )
    return numbered.join(first_breaks, "content_id", "left").select(
        "season",
        "content_id",
        "start_date",
        normalize_matchup(F.col("title"), short_names).alias("matchup"),
        "match_no",
        F.when(~is_knockout, "group")
        .when(rank_from_end == 1, "final")
        .otherwise("semi-final")
        .alias("stage"),
        F.when(is_knockout, rank_from_end)
        .otherwise(GROUP_RANK)
        .cast("int")
        .alias("knockout_rank"),
        (epoch_to_hour(F.col("first_break") + LEAD_IN_SECONDS, utc_offset) / 6)
        .cast("int")
        .alias("start_slot"),
    )
