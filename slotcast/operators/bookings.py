"""Transform nested JSON booking requests into the current list of booked matches."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.clock import parse_date
from slotcast.functions.tags import STRICT_JSON_OPTIONS
from slotcast.functions.text import evaluate_once, translate
from slotcast.operators.grouping import (
    first_per_key,
    global_aggregate,
    explode_variants,
    union_all,
)

BOOKING_KEYS = ["tournament_id", "match_id"]

# Placeholder for a team that is not decided yet.
UNKNOWN = "<unk>"

# The booking tool's fields. Each can be set on a match, or on the request as a default for its matches.
_VALUE_FIELDS = (
    "tournamentId",
    "seasonId",
    "matchId",
    "tournamentName",
    "seasonName",
    "tournamentType",
    "svodFreeTimeDuration",
    "matchDate",
    "matchStartHour",
    "estimatedMatchDuration",
    "matchCategory",
    "matchType",
    "fixedBreak",
    "averageBreakDuration",
    "adhocBreak",
    "adhocBreakDuration",
    "publicHoliday",
    "contentLanguages",
    "platformsSupported",
)

# Array fields whose names differ between versions of the booking tool.
_TEAM_LISTS = ("teams", "team", "teamResponses")
_MATCH_LISTS = ("matchDetails", "matchDetailsResponses")
_AUDIENCE_LISTS = ("customAudiences", "customAudienceResponses")


def _fields(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


# Values are read as strings and cast individually, so a type mismatch only affects that field.
MATCH_SCHEMA = ", ".join(
    [
        _fields(_VALUE_FIELDS, "string"),
        _fields(_TEAM_LISTS, "array<struct<name: string, tier: string>>"),
    ]
)
REQUEST_SCHEMA = ", ".join(
    [
        "id string",
        MATCH_SCHEMA,
        _fields(_MATCH_LISTS, "array<string>"),
        _fields(
            _AUDIENCE_LISTS, "array<struct<segmentName: string, customCohort: string>>"
        ),
    ]
)


def _is_json_object(column: str) -> Column:
    return F.isnotnull(F.json_object_keys(column))


def _parse_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(_is_json_object("body")).select(
        "fetch_id",
        "cd",
        evaluate_once(F.from_json("body", REQUEST_SCHEMA, STRICT_JSON_OPTIONS)).alias(
            "request"
        ),
    )


def _listed(names: tuple[str, ...]) -> Column:
    return F.posexplode(F.coalesce(*(f"request.{name}" for name in names)))


def _coalesce_fields(*names: str) -> Column:
    return F.coalesce(
        *(f"{level}.{name}" for level in ("match", "request") for name in names)
    )


def _numeric_field(name: str, data_type: str = "bigint") -> Column:
    return _coalesce_fields(name).try_cast(data_type)


def _text_field(name: str) -> Column:
    return F.lower(_coalesce_fields(name))


def _text_array_field(name: str) -> Column:
    values = F.transform(
        F.from_json(_coalesce_fields(name), "array<string>"),
        lambda value: F.lower(value),
    )
    return F.coalesce(values, F.array())


def _team_fields(position: int) -> dict[str, Column]:
    team = F.get(_coalesce_fields(*_TEAM_LISTS), position)
    tier = F.lower(team["tier"])
    return {
        "name": F.lower(team["name"]),
        "tier": F.when(tier.contains("tier"), tier).otherwise(
            F.concat(F.lit("tier"), tier)
        ),
    }


def _entries(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per match entry, with a rejection ``reason`` if it is invalid."""
    reason = (
        F.when(F.isnull(_numeric_field("tournamentId")), "no tournament id")
        .when(F.isnull(_numeric_field("matchId")), "no match id")
        .when(
            F.isnull(parse_date(_coalesce_fields("matchDate"))), "no valid match date"
        )
    )
    return (
        _parse_requests(requests)
        .select("*", _listed(_MATCH_LISTS).alias("entry", "text"))
        .withColumn("match", evaluate_once(F.from_json("text", MATCH_SCHEMA)))
        .withColumns({"entry": F.col("entry") + 1, "reason": reason})
    )


def flatten_requests(requests: DataFrame) -> DataFrame:
    """Flatten requests into one typed, lower-cased row per valid match. Supports streaming DataFrames."""
    stage = _text_field("matchType")
    team1, team2 = _team_fields(0), _team_fields(1)
    break_seconds = F.try_add(
        F.try_multiply(
            _numeric_field("fixedBreak"), _numeric_field("averageBreakDuration")
        ),
        F.try_multiply(
            _numeric_field("adhocBreak"), _numeric_field("adhocBreakDuration")
        ),
    )
    return (
        _entries(requests)
        .filter(F.isnull("reason"))
        .select(
            "fetch_id",
            "entry",
            F.col("cd").alias("request_date"),
            F.col("request.id").alias("request_id"),
            _numeric_field("tournamentId").alias("tournament_id"),
            _numeric_field("seasonId").alias("season_id"),
            _numeric_field("matchId").alias("match_id"),
            _text_field("tournamentName").alias("tournament_name"),
            _text_field("seasonName").alias("season_name"),
            _text_field("tournamentType").alias("tournament_type"),
            _numeric_field("svodFreeTimeDuration", "int").alias(
                "svod_free_time_duration"
            ),
            parse_date(_coalesce_fields("matchDate")).alias("match_date"),
            _numeric_field("matchStartHour", "int").alias("match_start_hour"),
            _numeric_field("estimatedMatchDuration", "int").alias(
                "estimated_match_duration"
            ),
            _text_field("matchCategory").alias("match_category"),
            F.when(stage.contains("group"), "group")
            .when(stage.contains("knockout"), "final")
            .otherwise(stage)
            .alias("stage"),
            team1["name"].alias("team1"),
            team2["name"].alias("team2"),
            team1["tier"].alias("tier1"),
            team2["tier"].alias("tier2"),
            break_seconds.alias("break_seconds"),
            _text_field("publicHoliday").alias("public_holiday"),
            _text_array_field("contentLanguages").alias("content_languages"),
            _text_array_field("platformsSupported").alias("platforms_supported"),
        )
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the request bodies and match entries that :func:`flatten_requests` drops, each with a reason."""
    invalid_entries = (
        _entries(requests)
        .dropna(subset="reason")
        .select("fetch_id", "cd", "entry", "reason", "text")
    )
    invalid_bodies = requests.filter(~_is_json_object("body")).select(
        "fetch_id",
        "cd",
        F.nvl2("body", F.lit("body is not a JSON object"), F.lit("no body")).alias(
            "reason"
        ),
        F.col("body").alias("text"),
    )
    return union_all(invalid_entries, invalid_bodies)


def requested_segments(requests: DataFrame) -> DataFrame:
    """Return each custom audience ``segment`` booked by advertisers, with its latest ``code``."""
    audiences = _parse_requests(requests).select(
        "fetch_id", _listed(_AUDIENCE_LISTS).alias("entry", "audience")
    )
    segments = audiences.select(
        "fetch_id",
        "entry",
        F.col("audience.segmentName").alias("segment"),
        F.col("audience.customCohort").alias("code"),
    ).dropna()
    return first_per_key(
        segments, ["segment"], [F.desc("fetch_id"), F.desc("entry")]
    ).select("segment", "code")


def latest_bookings(history: DataFrame, *by: str) -> DataFrame:
    """Return the latest version of each booking. Reapplying this to its output plus new rows is an upsert."""
    return first_per_key(
        history,
        [*BOOKING_KEYS, *by],
        [F.desc("request_date"), F.desc("fetch_id"), F.desc("entry")],
    )


def with_run_flags(bookings: DataFrame, run_date: date) -> DataFrame:
    """Flag the bookings to forecast on ``run_date``.

    Unfinished matches are flagged on the day they are requested. All unfinished matches are flagged
    on the day after any match, because its result has just changed the training data.
    """
    is_old_request = F.col("request_date") < run_date
    is_finished = F.col("match_date") < run_date
    had_match_yesterday = global_aggregate(
        bookings, F.bool_or(F.col("match_date") == run_date - timedelta(days=1))
    )
    return bookings.select(
        *BOOKING_KEYS,
        *(name for name in bookings.columns if name not in BOOKING_KEYS),
        is_old_request.alias("from_old_request"),
        is_finished.alias("finished"),
        (~is_finished & (~is_old_request | had_match_yesterday)).alias("should_update"),
    )


def classify_tournament_scope(name: Column) -> Column:
    return (
        F.when(name.contains("league"), "national")
        .when(name.contains("tour"), "tour")
        .otherwise("international")
    )


def involves_team(team: str) -> Column:
    """Return whether a booking's ``team1`` or ``team2`` equals ``team``."""
    return (F.col("team1") == team) | (F.col("team2") == team)


def build_event_calendar(
    bookings: DataFrame, periods: DataFrame, home_team: str
) -> DataFrame:
    """Build a daily event calendar with one match label per day and kind, plus the periods covering each day.

    ``periods`` must have a ``term`` column and a ``meaning`` column with a ``FIRST/LAST`` date range.
    """
    scope = classify_tournament_scope(F.col("tournament_name"))
    labels = {
        "stage": "stage",
        "format": "match_category",
        "name": "tournament_name",
        "pay_model": "tournament_type",
        "scope": scope,
        "home": F.when(involves_team(home_team), "home_team"),
        "super": F.when(
            involves_team(home_team),
            F.concat(F.lit("home_team_"), scope, F.lit("_"), "tournament_type"),
        ),
    }
    match_events = (
        bookings.select(
            F.col("match_date").alias("ds"),
            explode_variants(
                *(
                    {"kind": F.lit(kind), "holiday": label}
                    for kind, label in labels.items()
                )
            ),
        )
        .dropna()
        .groupBy("ds", "kind")
        .agg(F.max("holiday").alias("holiday"))
    )
    start_date, end_date = (
        parse_date(F.substring_index("meaning", "/", side)) for side in (1, -1)
    )
    period_events = periods.filter(start_date <= end_date).select(
        F.explode(F.sequence(start_date, end_date)).alias("ds"),
        F.concat(F.lit("period:"), "term").alias("kind"),
        F.col("term").alias("holiday"),
    )
    return union_all(match_events, period_events).withColumns(
        {"lower_window": F.lit(0), "upper_window": F.lit(0)}
    )


def _single_deletion_variants(name: Column) -> Column:
    """Return an array of the name and every string obtained by deleting one of its characters."""
    positions = F.sequence(F.lit(1), F.length(name) + 1)
    return F.array_distinct(
        F.transform(positions, lambda position: F.overlay(name, F.lit(""), position, 1))
    )


def find_spelling_corrections(names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Map each ``name`` to itself if it is ``known``, else to the lexicographically first known name one edit away.

    Strings within edit distance 1 become equal when at most one character is deleted from each.
    Using those variants as join keys (symmetric delete) finds every such pair without a cross join.
    """
    name_variants = names.distinct().withColumn(
        "variant", F.explode(_single_deletion_variants(F.col("name")))
    )
    known_variants = known_names.distinct().withColumn(
        "variant", F.explode(_single_deletion_variants(F.col("known")))
    )
    return (
        name_variants.join(known_variants, "variant")
        .withColumn("edits", F.levenshtein("name", "known"))
        .filter(F.col("edits") <= 1)
        .groupBy("name")
        .agg(F.min(F.struct("edits", "known"))["known"].alias("known"))
    )


def correct_teams(
    bookings: DataFrame, training: DataFrame, overrides: Mapping[str, str]
) -> DataFrame:
    """Correct team name spellings against the training table, then apply ``TEAM1|TEAM2`` overrides by date.

    Adds a ``corrected`` flag and keeps the names as booked in ``booked1`` and ``booked2``.
    """
    booked = bookings.withColumns(
        {
            f"booked{n}": F.when(
                F.col(f"team{n}") != "unknown", F.col(f"team{n}")
            ).otherwise(UNKNOWN)
            for n in (1, 2)
        }
    )
    known_names = union_all(
        training.select(F.explode("teams").alias("known")),
        training.sparkSession.range(1).select(F.lit(UNKNOWN).alias("known")),
    )
    corrections = find_spelling_corrections(
        booked.select(F.explode(F.array("booked1", "booked2")).alias("name")),
        known_names,
    )
    override = F.split(translate(F.col("match_date").cast("string"), overrides), r"\|")
    corrected_names = {n: F.coalesce(f"known{n}", f"booked{n}") for n in (1, 2)}
    return (
        booked.join(corrections.toDF("booked1", "known1"), "booked1", "left")
        .join(corrections.toDF("booked2", "known2"), "booked2", "left")
        .withColumns(
            {
                "team1": F.coalesce(F.get(override, 0), corrected_names[1]),
                "team2": F.coalesce(F.get(override, 1), corrected_names[2]),
                "corrected": (corrected_names[1] != F.col("booked1"))
                | (corrected_names[2] != F.col("booked2")),
            }
        )
        .drop("known1", "known2")
    )


def resolve_content_ids(
    bookings: DataFrame, catalog: DataFrame, short_names: Mapping[str, str]
) -> DataFrame:
    """Look up each booking's ``content_id`` by date and team names in the title, falling back to a placeholder."""

    def title_contains_matchup(team_a: Column, team_b: Column) -> Column:
        title = F.col("title")
        return title.contains(F.concat(team_a, F.lit(" vs "), team_b)) | title.contains(
            F.concat(team_b, F.lit(" vs "), team_a)
        )

    teams = F.col("team1"), F.col("team2")
    has_matchup = title_contains_matchup(*teams) | title_contains_matchup(
        *(translate(team, short_names) for team in teams)
    )
    streams = catalog.select(
        "start_date", "content_id", F.lower("title").alias("title")
    )
    placeholder = F.concat_ws(
        "#-#", F.col("match_date").cast("string"), F.col("match_id").cast("string")
    )
    return (
        bookings.join(
            streams, (F.col("start_date") == F.col("match_date")) & has_matchup, "left"
        )
        .groupBy(*bookings.columns)
        .agg(F.min("content_id").alias("found"))
        .withColumns(
            {
                "content_id": F.coalesce("found", placeholder),
                "in_catalog": F.isnotnull("found"),
            }
        )
        .drop("found")
    )
