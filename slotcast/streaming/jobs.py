"""Streaming counterparts of the batch jobs. Results are independent of micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.numbers import sums
from slotcast.operators import bookings, delivery, placements, presence
from slotcast.operators.catalog import MATCH_KEYS, filter_to_matches
from slotcast.plans.delivery import build_break_list
from slotcast.plans.run import RunContext
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.formats import write_table
from slotcast.streaming.state import (
    AggregationSpec,
    run_streaming_aggregation,
    run_streaming_upsert,
)

_SPAN_COLUMNS = (
    *MATCH_KEYS,
    "dw_d_id",
    "ts_occurred_ms",
    "event_time",
    "received_at",
    "watch_time",
)


def _read_stream(run: RunContext, name: str) -> DataFrame:
    return run.inputs.stream(name, run.settings.files_per_batch)


def _sum_by(
    keys: Sequence[str], measures: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*keys).agg(*sums(measures))


def _nullify_seen_device_ids(devices: DataFrame, earlier: DataFrame) -> DataFrame:
    """Sum ad seconds under a null device ID for devices already counted in a match's reach."""
    seen_devices = earlier.select(*MATCH_KEYS, "dw_d_id", F.lit(True).alias("known"))
    return (
        devices.join(seen_devices, [*MATCH_KEYS, "dw_d_id"], "left")
        .groupBy(
            *MATCH_KEYS, F.when(F.isnull("known"), F.col("dw_d_id")).alias("dw_d_id")
        )
        .agg(*sums(["ad_seconds"]))
    )


def _run_aggregation_job(
    run: RunContext, name: str, stream: DataFrame, spec: AggregationSpec
) -> DataFrame:
    return run_streaming_aggregation(
        stream, run.warehouse.root / name, spec, run.settings.poll_interval
    )


def stream_match_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally aggregate watch events into ad seconds, inventory and exact reach per match."""
    run = RunContext(spark, data_dir, settings)
    breaks = build_break_list(run)

    def merge_totals(df: DataFrame) -> DataFrame:
        totals = _sum_by(MATCH_KEYS, ["ad_seconds", "total_inventory", "total_reach"])(
            df
        )
        return totals.withColumn("total_inventory", delivery.slots(F.col("ad_seconds")))

    spec = AggregationSpec(
        key=["content_id", "dw_d_id"],
        ids_of=lambda events: delivery.compute_device_ad_seconds(events, breaks),
        new_part=_nullify_seen_device_ids,
        totals_of=delivery.match_totals,
        merge=merge_totals,
    )
    return _run_aggregation_job(
        run,
        "stream_match_inventory",
        _read_stream(run, "watch_events").select(*_SPAN_COLUMNS),
        spec,
    )


def stream_minute_concurrency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally aggregate watch events into concurrent device counts per match at each minute boundary."""
    run = RunContext(spark, data_dir, settings)
    spec = AggregationSpec(
        key=["content_id", "hour", "dw_d_id"],
        ids_of=lambda events: presence.compute_minutes_watched(
            filter_to_matches(events, run.matches)
        ),
        new_part=presence.without,
        totals_of=presence.devices_per_minute,
        merge=_sum_by([*MATCH_KEYS, "minute_s"], ["devices"]),
    )
    events = _read_stream(run, "watch_events").select(*_SPAN_COLUMNS)
    return _run_aggregation_job(run, "stream_minute_concurrency", events, spec)


def stream_placement_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally aggregate ad requests into daily inventory per placement, deduplicating ad breaks."""
    run = RunContext(spark, data_dir, settings)
    sold_placements = run.lookups["placement"]
    spec = AggregationSpec(
        key=["logged_as", "content_id", "content_type", "break_id"],
        ids_of=lambda requests: placements.filter_sold_placements(
            requests, sold_placements
        ).distinct(),
        new_part=DataFrame.subtract,
        totals_of=lambda breaks: breaks.groupBy("cd", "ad_placement").agg(
            F.count("break_id").alias("inventory")
        ),
        merge=_sum_by(["cd", "ad_placement"], ["inventory"]),
    )
    requests = _read_stream(run, "ad_requests").select(
        *placements.RAW_GROUP_KEYS, "break_id"
    )
    requests = requests.withColumn("logged_as", F.col("ad_placement"))
    return _run_aggregation_job(run, "stream_placement_inventory", requests, spec)


def stream_booking_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert incoming booking requests into the booked matches. Older requests never overwrite newer ones."""
    run = RunContext(spark, data_dir, settings)
    folder = run.warehouse.root / "stream_bookings"

    def prepare_updates(requests: DataFrame, batch_id: int) -> DataFrame:
        rejects_path = folder / "rejects" / f"batch={batch_id}"
        write_table(
            bookings.get_rejected_requests(requests),
            str(rejects_path),
            mode="overwrite",
        )
        return bookings.flatten_requests(requests)

    request_stream = _read_stream(run, "booking_requests")
    current_bookings = run_streaming_upsert(
        request_stream,
        folder,
        prepare_updates,
        bookings.latest_bookings,
        settings.poll_interval,
    )
    return current_bookings.select(
        *bookings.BOOKING_KEYS,
        "fetch_id",
        "request_date",
        "match_date",
        "stage",
        "team1",
        "team2",
        "break_seconds",
    )
