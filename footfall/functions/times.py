"""Arithmetic on timezone-naive timestamps, with no conversion through the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.numbers import to_column
from footfall.schema import SECONDS_TYPE, TIMESTAMP_TYPE


def at(timestamp: datetime | None) -> Column:
    """Return ``timestamp`` as a timezone-naive literal, or the query start time if it is None."""
    if timestamp is None:
        return F.localtimestamp()
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"Stored times have no zone, so {timestamp.isoformat()} cannot be compared with them."
        )
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP_TYPE)


def on(day: date | None) -> Column:
    """Return ``day`` as a date literal, or the current date if it is None."""
    return F.current_date() if day is None else F.lit(day.isoformat()).cast("date")


def to_day(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp``."""
    return to_column(timestamp).cast("date")


def to_week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.trunc(to_day(timestamp), "week")


def to_time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the tumbling window of size ``width`` containing ``timestamp``, which must not be null.

    Unlike ``date_trunc``, this does not shift timestamps that fall in a daylight saving gap.
    """
    return F.window(timestamp, f"{width // timedelta(microseconds=1)} microseconds")[
        "start"
    ]


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (to_column(end) - to_column(start)).cast(SECONDS_TYPE)
