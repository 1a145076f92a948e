"""Jobs that extract ad break intervals from current and legacy broadcast logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators import breaks, legacy
from slotcast.operators.grouping import union_all
from slotcast.plans.run import RunContext
from slotcast.settings import DEFAULT_SETTINGS, Settings, Source
from slotcast.sources.raw_logs import read_csv_by_header
from slotcast.sources.schemas import INPUT_SCHEMAS
from slotcast.sources.scratch import materialize


def store_playout_rejects(run: RunContext) -> DataFrame:
    return run.snapshot(
        "playout_rejects",
        breaks.get_rejected_log_rows(run.read("playout_log"), run.settings.utc_offset),
    )


def store_playout_files(run: RunContext, sources: Mapping[str, Source]) -> DataFrame:
    """Ingest raw broadcast files into one date-partitioned table, using each source's key as its ``dialect``."""
    schema = INPUT_SCHEMAS["playout_log"]
    raw_rows = union_all(
        *(
            read_csv_by_header(
                run.spark, source.location, schema, source.separator, source.header
            ).withColumn("dialect", F.lit(dialect))
            for dialect, source in sources.items()
        )
    )
    key_cols = ["dialect", "cd", "file_name"]
    data_cols = raw_rows.drop(*key_cols).columns
    non_empty_rows = (
        raw_rows.dropna(how="all", subset=data_cols)
        .select(*key_cols, *data_cols)
        .drop("sr_no")
    )
    return run.snapshot("playout_rows", non_empty_rows, partition_by=["cd"])


def _read_legacy_rows(run: RunContext) -> DataFrame:
    return legacy.parse_log_files(run.read("legacy_logs"), run.lookups["log_header"])


def playout_breaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert logged breaks to UTC intervals per feed and platform, and quarantine unparseable rows."""
    run = RunContext(spark, data_dir, settings)
    store_playout_rejects(run)
    return run.breaks()


def clean_break_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate each match's breaks in two modes: as billed (``previous_row``) and fully ``merged``."""
    logged_breaks = RunContext(spark, data_dir, settings).breaks()
    breaks_by_mode = {
        "previous_row": breaks.get_billed_breaks(logged_breaks),
        "merged": breaks.merge_overlapping_breaks(logged_breaks),
    }
    return union_all(
        *(
            df.select(F.lit(mode).alias("mode"), "*")
            for mode, df in breaks_by_mode.items()
        )
    )


def break_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the ad load per feed and select the most representative feed for each match."""
    return breaks.compute_feed_statistics(
        RunContext(spark, data_dir, settings).read("playout_log"), settings.utc_offset
    )


def legacy_log_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest manually maintained logs into a common schema, partitioned by date, and report rejected files."""
    run = RunContext(spark, data_dir, settings)
    log_rows = _read_legacy_rows(run).withColumn("log_date", legacy.parse_folder_date())
    accepted_rows = run.snapshot("legacy_log_rows", log_rows, partition_by=["log_date"])
    rejected_files = run.snapshot(
        "legacy_rejected_files", legacy.get_rejected_files(run.read("legacy_logs"))
    )
    return union_all(
        accepted_rows.select(
            "file_path", "line_no", F.lit("ok").alias("status"), *legacy.FIELDS
        ),
        rejected_files.select(
            "file_path", F.lit(0).alias("line_no"), F.lit("rejected").alias("status")
        ),
    )


def legacy_log_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert legacy log rows to breaks per feed, and quarantine rows that cannot be repaired."""
    run = RunContext(spark, data_dir, settings)
    repair_results = materialize(
        legacy.repair_log_rows(_read_legacy_rows(run), settings.utc_offset)
    )
    rejected_rows = repair_results.dropna(subset="reason").select(
        "file_path", "line_no", "start_time", "duration", "reason"
    )
    run.snapshot("legacy_rejected_rows", rejected_rows)
    return legacy.filter_usable_breaks(repair_results)


def legacy_log_alignment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map legacy logs to content IDs and write their breaks with those IDs for downstream measurement."""
    run = RunContext(spark, data_dir, settings)
    valid_breaks = materialize(
        legacy.filter_usable_breaks(
            legacy.repair_log_rows(_read_legacy_rows(run), settings.utc_offset)
        )
    )
    alignment = run.snapshot(
        "legacy_alignment", legacy.assign_content_ids(valid_breaks, run.matches)
    )
    content_ids = alignment.select("log_date", "matchup", "content_id")
    run.snapshot(
        "legacy_breaks", valid_breaks.join(content_ids, ["log_date", "matchup"])
    )
    return alignment
