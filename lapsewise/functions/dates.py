"""Date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null date if ``day`` is None."""
    return F.lit(day.isoformat() if day else None).cast("date")


def open_end_date() -> Column:
    """Return the sentinel for a missing end date, later than any date an export can contain."""
    return F.expr("DATE '+10000-01-01'")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months have consecutive numbers."""
    return F.year(day) * 12 + F.month(day) - 1


def month_number_to_date(month_index: Column | str) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return F.add_months(F.expr("DATE '0000-01-01'"), month_index)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole ``period_seconds`` periods from the Unix epoch to a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour in UTC."""
    return F.timestamp_seconds(period_number(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's date in UTC."""
    return F.date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))
