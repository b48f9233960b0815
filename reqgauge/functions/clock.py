"""Timestamp helpers that are independent of the session time zone.

`date_trunc`, `date_format` and `timestamp_diff` first convert a `timestamp_ntz` to the session time zone,
which shifts timestamps that fall in a daylight-saving gap. This module uses interval arithmetic to avoid that.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqgauge.functions.exact import integer_divide

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Midnight on a Monday before any valid timestamp, so periods align with clock and calendar boundaries.
ORIGIN = datetime.min


def to_naive_utc(dt: datetime | None = None) -> datetime:
    """Convert `dt` to a naive UTC datetime, defaulting to the current time truncated to seconds."""
    if dt is None:
        dt = datetime.now(timezone.utc).replace(microsecond=0)
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_lit(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal."""
    return F.lit(to_naive_utc(dt).isoformat(sep=" ")).cast("timestamp_ntz")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from `start` to `end`, truncated toward zero."""
    return integer_divide(end - start, F.lit(unit))


def period_index_col(time_col: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing `time_col`. Adjacent periods have consecutive indices."""
    return elapsed(
        timestamp_lit(ORIGIN),
        F.col(time_col) if isinstance(time_col, str) else time_col,
        duration,
    )


def period_index(dt: datetime, duration: timedelta) -> int:
    """Return the index of the period containing `dt`; the scalar equivalent of `period_index_col`."""
    return (to_naive_utc(dt) - ORIGIN) // duration


def period_start(index_col: Column, duration: timedelta) -> Column:
    """Return the start timestamp for a period index produced by `period_index_col`."""
    return timestamp_lit(ORIGIN) + F.lit(duration) * index_col


def truncate_to_period(time_col: str, duration: timedelta) -> Column:
    """Truncate `time_col` to the start of its period. `duration` must divide a day evenly.

    Prefer this for grouping requests: a tumbling window uses integer arithmetic and is much cheaper than
    `period_index_col`. Spark allows one window per `select` or `groupBy`, and drops rows with a null timestamp.
    """
    return F.window(time_col, f"{duration // MICROSECOND} microseconds")["start"]


def request_date() -> Column:
    return F.col("request_time").cast("date").alias("request_date")


def hour_of_day() -> Column:
    return F.hour("request_time").alias("hour_of_day")


def minute_label(time_col: Column) -> Column:
    """Truncate `time_col` to the minute and format it as `yyyy-MM-dd HH:mm:00`."""
    return F.concat(F.substring_index(time_col.cast("string"), ":", 2), F.lit(":00"))
