"""Helpers for ``timestamp_ntz`` values that are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def period_number(timestamp: Column, duration: timedelta | Column) -> Column:
    """Return the number of whole periods since year 1, so that all periods have equal duration."""
    return call_function(
        "div", timestamp - timestamp_literal(datetime.min), lit(duration)
    )


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in integer microseconds, which can be summed exactly."""
    return call_function("div", end - start, lit(timedelta(microseconds=1)))


def within_days(day: Column, as_of: date, days: int) -> Column:
    """Check whether ``day`` is at most ``days`` before ``as_of``. Later dates also match."""
    return day >= lit(as_of - timedelta(days=days))
