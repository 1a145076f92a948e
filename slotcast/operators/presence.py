"""Track which devices were watching at each minute boundary.

Each device-hour is one row holding a bitmask with one bit per minute. This shuffles and stores up to
60x less data than one row per minute, and overlapping or duplicate events merge with a bitwise OR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    date_to_epoch,
)
from slotcast.operators.catalog import MATCH_KEYS
from slotcast.operators.watching import extract_billed_spans

_DEVICE_HOUR_KEYS = [*MATCH_KEYS, "hour", "dw_d_id"]
_MINUTES_PER_HOUR = SECONDS_PER_HOUR // SECONDS_PER_MINUTE


def _minute_mask_before(minute_col: str) -> Column:
    """Build a bitmask of the minutes in the row's hour that precede the epoch minute in ``minute_col``."""
    num_bits = F.least(
        F.greatest(F.col(minute_col) - F.col("hour") * _MINUTES_PER_HOUR, F.lit(0)),
        F.lit(_MINUTES_PER_HOUR),
    )
    return (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), num_bits.cast("int")) - 1
    )


def compute_minutes_watched(events: DataFrame) -> DataFrame:
    """Compute the watched ``minutes`` bitmask per match, device and ``hour``, clipping events to their UTC day."""
    day_start = date_to_epoch("cd")
    hours = F.sequence(
        F.floor(F.col("since") / _MINUTES_PER_HOUR),
        F.floor((F.col("until") - 1) / _MINUTES_PER_HOUR),
    )
    return (
        extract_billed_spans(events.filter(F.isnotnull("dw_d_id")))
        .withColumns(
            {
                "since": F.ceil(F.greatest("start_s", day_start) / SECONDS_PER_MINUTE),
                "until": F.ceil(
                    F.least("end_s", day_start + SECONDS_PER_DAY) / SECONDS_PER_MINUTE
                ),
            }
        )
        .filter("since < until")
        .withColumn("hour", F.explode(hours))
        .groupBy(*_DEVICE_HOUR_KEYS)
        .agg(
            F.bit_or(_minute_mask_before("until") - _minute_mask_before("since")).alias(
                "minutes"
            )
        )
    )


def without(watched: DataFrame, counted: DataFrame) -> DataFrame:
    """Return the minutes in ``watched`` that are not already in ``counted``."""
    counted_masks = counted.groupBy(*_DEVICE_HOUR_KEYS).agg(
        F.bit_or("minutes").alias("known")
    )
    uncounted_mask = F.col("minutes").bitwiseAND(
        F.bitwise_not(F.coalesce("known", F.lit(0)))
    )
    return (
        watched.join(counted_masks, _DEVICE_HOUR_KEYS, "left")
        .select(*_DEVICE_HOUR_KEYS, uncounted_mask.alias("minutes"))
        .filter(F.col("minutes") != 0)
    )


def devices_per_minute(watched: DataFrame) -> DataFrame:
    """Count concurrent devices per match and minute (``minute_s``, in epoch seconds).

    Devices with identical bitmasks are pre-aggregated before the bits are exploded into rows.
    """
    return (
        watched.groupBy(*MATCH_KEYS, "hour", "minutes")
        .count()
        .withColumn(
            "minute", F.explode(F.sequence(F.lit(0), F.lit(_MINUTES_PER_HOUR - 1)))
        )
        .filter(F.getbit("minutes", "minute") == 1)
        .groupBy(
            *MATCH_KEYS,
            (
                F.col("hour") * SECONDS_PER_HOUR + F.col("minute") * SECONDS_PER_MINUTE
            ).alias("minute_s"),
        )
        .agg(F.sum("count").alias("devices"))
    )
