"""Date and timestamp column expressions.

All timestamps are timezone-naive (``timestamp_ntz``) and are never converted to instants,
so results do not depend on the session time zone or daylight saving transitions.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    hour,
    lit,
    make_dt_interval,
    sequence,
    trunc,
)

from tillwatch.timetable import RUN_TIME, DateRange


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal, treating a date as midnight on that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval from 1970-01-01 00:00:00 to ``timestamp``."""
    return timestamp - timestamp_ntz_literal(date(1970, 1, 1))


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds with microsecond precision."""
    return interval.cast("decimal(20,6)")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def start_of_month(column: str) -> Column:
    """Return the first day of the month for a date or timestamp column."""
    return trunc(col(column).cast("date"), "month")


def explode_days(date_range: DateRange) -> Column:
    """Explode an inclusive date range into one row per day."""
    return explode(
        sequence(lit(date_range.first), lit(date_range.last), expr("INTERVAL 1 DAY"))
    )


def next_date_at(timestamp: Column, time_of_day: time) -> Column:
    """Return the first date on which ``time_of_day`` falls at or after ``timestamp``."""
    time_to_day_end = datetime.max - datetime.combine(date.max, time_of_day)
    return (
        timestamp + expr(f"INTERVAL {time_to_day_end.total_seconds():.6f} SECONDS")
    ).cast("date")


def first_visible_run_date(created_at: Column, min_run_date: Column) -> Column:
    """Return the first daily run date, on or after ``min_run_date``, on which a row is visible.

    Rows with a null ``created_at`` are visible to every run.
    """
    return greatest(next_date_at(created_at, RUN_TIME), min_run_date)
