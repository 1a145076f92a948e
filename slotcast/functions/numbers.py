"""Numeric expressions that tolerate dirty values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values (Spark orders NaN above infinity)."""
    return F.abs(value) < float("inf")


def is_positive(value: Column) -> Column:
    """Return true for finite values greater than zero."""
    return (value > 0) & is_finite(value)


def whole(value: Column) -> Column:
    """Round to six decimals, then floor, so that a floating-point sum such as 2.9999999996 becomes 3."""
    return F.floor(value + 0.0000005)


def plain_decimal(text: Column) -> Column:
    """Parse a decimal string such as ``12``, ``12.0`` or ``-1`` to a double, or null for any other format."""
    return F.when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text.try_cast("double"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def share_or_zero(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total``, or 0 if either is null or ``total`` is zero."""
    return F.coalesce(F.try_divide(part, total), F.lit(0.0))


def sums(measures: Iterable[str]) -> list[Column]:
    """Build a sum aggregation for each measure, aliased to the measure's name."""
    return [F.sum(measure).alias(measure) for measure in measures]
