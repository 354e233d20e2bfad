"""Date arithmetic on wall-clock (``timestamp_ntz``) timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofweek,
    hour,
    lit,
    make_dt_interval,
    trunc,
    year,
)

MICROS_PER_HOUR = 3_600_000_000
SUNDAY, SATURDAY = 0, 6


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Create a date literal."""
    return lit(value.isoformat()).cast("date")


def truncate_to_day(timestamp_col: str) -> Column:
    """Truncate a timestamp to its date."""
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    return truncate_to_day(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def days_between(start_col: str, end_col: str) -> Column:
    """Count the calendar days between two timestamps: 23:59 to 00:01 is one day."""
    return datediff(truncate_to_day(end_col), truncate_to_day(start_col)).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Return wall-clock microseconds from ``start`` to ``end``. ``timestamp_diff`` would be off across DST changes."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def month_index(month: Column | str) -> Column:
    """Return months since year 0, so that subtracting two indexes gives the difference in calendar months."""
    return year(month) * 12 + F.month(month)


def weekday_from_sunday(date_col: Column) -> Column:
    """Return the day of week, from 0 (Sunday) to 6 (Saturday)."""
    return (dayofweek(date_col) - 1).cast("long")


def is_weekend(weekday: Column) -> Column:
    return weekday.isin(SATURDAY, SUNDAY)
