"""Jobs that archive raw tables and convert them between file formats."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.clock import date_partition_filter
from slotcast.operators import audience, watching
from slotcast.operators.grouping import union_all
from slotcast.plans.run import RunContext
from slotcast.session import run_in_parallel
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.formats import file_format
from slotcast.sources.warehouse import distinct_days

EXCHANGE_FORMATS = (
    "parquet",
    "parquet_gzip",
    "orc",
    "orc_positional",
    "json",
    "csv",
    "csv_gzip",
)


def watch_event_archive(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Archive watch events for a 25% sample of profiles and return the archive totals.

    Archives all columns unless ``columns`` is given; those needed for the totals are always included.
    Raises an error if existing date partitions have different columns.
    """
    run = RunContext(spark, data_dir, settings)
    archive = run.daily("watch_event_archive", ["hr", "suffix"])
    sample = watching.build_archive_sample(run.read("watch_events"), columns)
    archive.require_columns(sample.columns)
    archived = archive.fill(
        distinct_days(run.read("watch_events")),
        lambda days: sample.filter(date_partition_filter(days)),
    )
    return watching.aggregate_archive_totals(archived)


def daily_watch_conversion(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    formats: Sequence[str] = EXCHANGE_FORMATS,
) -> DataFrame:
    """Write ``daily_watch`` in each format and return daily fingerprints for reconciling the copies."""
    run = RunContext(spark, data_dir, settings)
    for name in formats:
        file_format(name)
    daily_watch = run.read("daily_watch")
    warehouse = run.warehouse
    write_tasks = [
        partial(warehouse.replace, f"daily_watch_{name}", daily_watch, name)
        for name in formats
    ]
    # The first write scans the source and caches it on executor disk for the remaining writes.
    if len(write_tasks) > 1:
        daily_watch.persist(StorageLevel.DISK_ONLY)
    try:
        copies = run_in_parallel(spark, write_tasks[:1]) + run_in_parallel(
            spark, write_tasks[1:]
        )
    finally:
        daily_watch.unpersist()
    labelled_copies = (
        df.withColumn("file_format", F.lit(name)) for name, df in zip(formats, copies)
    )
    return audience.compute_daily_fingerprint(
        union_all(*labelled_copies), "file_format"
    )
