"""Date and time expressions that are independent of the session time zone and time parser policy."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
UTC = timedelta(0)

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_TIME_24H_PATTERN = r"\A([01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_TIME_12H_PATTERN = r"\A(0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]\z"
_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string to a date, or null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a UTC timestamp such as ``2023-05-20T07:58:50.358Z`` to epoch seconds, or null if invalid."""
    return F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN), F.unix_seconds(text.try_cast("timestamp"))
    )


def _hms_to_seconds(text: Column) -> Column:
    hours, minutes, seconds = (
        F.split_part(text, F.lit(":"), F.lit(n)).try_cast("int") for n in (1, 2, 3)
    )
    return hours * SECONDS_PER_HOUR + minutes * SECONDS_PER_MINUTE + seconds


def parse_duration(text: Column) -> Column:
    """Parse an ``H:mm:ss`` duration to seconds, or null if invalid. Surrounding spaces are ignored."""
    text = F.trim(text)
    return F.when(text.rlike(_TIME_24H_PATTERN), _hms_to_seconds(text))


def parse_clock(text: Column) -> Column:
    """Parse a 24-hour or AM/PM time to seconds since midnight, or null if invalid."""
    text = F.trim(text)
    seconds = _hms_to_seconds(F.substring_index(text, " ", 1))
    pm_offset = F.when(text.rlike("[Pp]"), 12 * SECONDS_PER_HOUR).otherwise(0)
    return F.when(text.rlike(_TIME_24H_PATTERN), seconds).when(
        text.rlike(_TIME_12H_PATTERN), seconds % (12 * SECONDS_PER_HOUR) + pm_offset
    )


def date_to_epoch(day: Column | str, utc_offset: timedelta = UTC) -> Column:
    """Return the start of the day at the given UTC offset, in epoch seconds."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY - int(
        utc_offset.total_seconds()
    )


def epoch_to_date(epoch_seconds: Column, utc_offset: timedelta = UTC) -> Column:
    """Convert epoch seconds to a date at the given UTC offset."""
    days = F.floor((epoch_seconds + utc_offset.total_seconds()) / SECONDS_PER_DAY)
    return F.date_from_unix_date(days.try_cast("int"))


def epoch_to_hour(epoch_seconds: Column, utc_offset: timedelta = UTC) -> Column:
    """Convert epoch seconds to the hour of day (0-23) at the given UTC offset."""
    return F.floor(
        F.pmod(epoch_seconds + utc_offset.total_seconds(), F.lit(SECONDS_PER_DAY))
        / SECONDS_PER_HOUR
    ).cast("int")


def _date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(days))


def date_partition_filter(days: Iterable[date], column: str = "cd") -> Column:
    """Build a filter on the given dates that allows partition pruning."""
    literals = _date_literals(days)
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)


def day_number(days: Iterable[date], column: str = "cd") -> Column:
    """Return the 1-based position of the column's date in ``days``, sorted oldest first."""
    return F.expr(
        f"int(array_position(cast(array({_date_literals(days)}) AS array<date>), `{column}`))"
    )


def date_range_from_anchor(anchor: Column, num_days: Column) -> Column:
    """Return ``num_days`` dates starting at ``anchor``, or ending at it if negative. Always includes the anchor."""
    return F.sequence(
        anchor, F.date_add(anchor, (num_days - F.signum(num_days)).cast("int"))
    )
