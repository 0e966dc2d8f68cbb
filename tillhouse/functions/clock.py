"""Date and time helpers for the shop's ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The midnight before the earliest valid timestamp. Streaming queries drop events at or before the
# Unix epoch, so offsets are measured from here to keep every event time positive.
_EPOCH = "TIMESTAMP_NTZ '0000-12-31 00:00:00'"


def format_day(timestamp_col: str) -> Column:
    """Format a timestamp column as ``yyyy-MM-dd``."""
    return F.col(timestamp_col).cast("date").cast("string")


def format_month(date_col: str) -> Column:
    """Format a date or ``yyyy-MM-dd`` column as ``yyyy-MM``."""
    return F.substring(F.col(date_col).cast("string"), 1, 7)


def first_day(date_col: str) -> Column:
    """Return the minimum of a ``yyyy-MM-dd`` column. Casting to date avoids a sort-based aggregation on strings."""
    return F.min(F.col(date_col).cast("date")).cast("string")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since ``_EPOCH``, which preserves ordering and reduces shuffle size."""
    return seconds_between(F.expr(_EPOCH), timestamp)


def from_seconds(seconds: Column) -> Column:
    """Convert the result of ``to_seconds`` back to a ``TIMESTAMP_NTZ``."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 SECOND") * seconds


def to_event_time(timestamp: Column) -> Column:
    """Map a ``TIMESTAMP_NTZ`` to the ``TIMESTAMP`` type that watermarks require, preserving intervals."""
    return F.timestamp_seconds(seconds_between(F.expr(_EPOCH), timestamp))


def from_event_time(event_time: Column) -> Column:
    """Convert the result of ``to_event_time`` back to a ``TIMESTAMP_NTZ``."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 SECOND") * F.unix_seconds(event_time)
