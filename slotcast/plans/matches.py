"""Jobs that build the match catalog, bookings and match features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators import bookings, catalog, features
from slotcast.operators.bookings import BOOKING_KEYS
from slotcast.plans.run import RunContext
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.scratch import materialize


def store_catalog(run: RunContext) -> DataFrame:
    flagged = run.catalog.withColumn("focal", catalog.is_focal(run.lookups["focal"]))
    run.catalog = run.snapshot("live_match_catalog", flagged)
    return run.catalog


def store_bookings(run: RunContext) -> DataFrame:
    """Upsert new booking requests into the previous snapshot's rows and store the result."""
    run_date = run.settings.run_date
    snapshots = run.warehouse.snapshots("bookings")
    previous_date = snapshots.latest_before(run_date)
    requests = run.read("booking_requests").filter(F.col("cd") <= run_date)
    if previous_date:
        # Re-read the previous snapshot date to pick up late-arriving requests.
        requests = requests.filter(F.col("cd") >= previous_date)

    def merge_bookings() -> DataFrame:
        versions = bookings.flatten_requests(requests)
        if previous_date:
            versions = versions.unionByName(
                snapshots.read(previous_date).select(versions.columns)
            )
        return bookings.with_run_flags(
            materialize(bookings.latest_bookings(versions)), run_date
        )

    run.snapshot("booking_rejects", bookings.get_rejected_requests(requests))
    run.bookings = run.snapshot("bookings", merge_bookings)
    return run.bookings


def store_calendar(run: RunContext) -> DataFrame:
    run.calendar = run.snapshot("event_calendar", run.calendar, "csv")
    return run.calendar


def store_features(run: RunContext) -> DataFrame:
    """Store the features of all bookings, the subset to forecast, and the team name corrections."""
    resolved = run.snapshot("resolved_bookings", lambda: run.resolved_bookings)
    corrections = resolved.filter("corrected").select(
        *BOOKING_KEYS, "match_date", "booked1", "booked2", "team1", "team2"
    )
    run.snapshot("corrected_team_names", corrections)
    run.features = run.snapshot(
        "match_features",
        features.build_features(resolved, run.lookups, run.settings.home_team),
    )
    run.snapshot(
        "prediction_matches",
        run.features.join(resolved.filter("should_update"), BOOKING_KEYS, "left_semi"),
    )
    return run.features


def live_match_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Snapshot the catalog of valid live cricket matches, which all live jobs use to filter their logs."""
    return store_catalog(RunContext(spark, data_dir, settings))


def match_sequence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Infer pairing, order, stage and start slot of catalog matches, for seasons that were never booked."""
    run = RunContext(spark, data_dir, settings)
    return catalog.build_season_sequence(
        run.catalog, run.breaks(), run.lookups["team_short"], settings.utc_offset
    )


def booking_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten each booking request into one typed row per match, and quarantine malformed records."""
    run = RunContext(spark, data_dir, settings)
    run.snapshot(
        "booking_history_rejects",
        bookings.get_rejected_requests(run.read("booking_requests")),
    )
    return run.booking_history


def booking_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update the snapshot of booked matches and flag those that need a new forecast."""
    return store_bookings(RunContext(spark, data_dir, settings)).drop("entry")


def event_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write a CSV of the match days and special periods that explain spikes in the daily time series."""
    return store_calendar(RunContext(spark, data_dir, settings))


def resolved_bookings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correct each booking's team names and resolve the content ID of its stream."""
    return RunContext(spark, data_dir, settings).resolved_bookings.select(
        *BOOKING_KEYS,
        "match_date",
        "team1",
        "team2",
        "corrected",
        "content_id",
        "in_catalog",
    )


def match_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the categorical features of every booked match for the engagement models."""
    return store_features(RunContext(spark, data_dir, settings))


def unseen_feature_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report feature values of upcoming matches that are absent from the training data, often due to typos."""
    run = RunContext(spark, data_dir, settings)
    return features.find_unseen_values(run.upcoming, run.training)


def encoded_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Encode booked matches as indexes and multi-hot counts using the training table's vocabularies."""
    run = RunContext(spark, data_dir, settings)
    return features.encode(run.features, features.build_vocabularies(run.training))


def augmented_training_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the augmented training examples: both team orderings, and knockout matches with masked teams."""
    return features.augment_training_data(
        RunContext(spark, data_dir, settings).training
    ).select(
        "content_id",
        "ordering",
        "masked",
        "label",
        "target",
        "tournament_name",
        "if_contain_home_team",
        "teams",
        "continents",
        "teams_tier",
    )
