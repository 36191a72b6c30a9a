"""Calendar arithmetic on UTC times held as ``timestamp_ntz``, whatever the session's time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(time: Column | str) -> Column:
    """The Monday of a date's or time's week, named ``week_start``."""
    return F.trunc(F.to_date(time), "week").alias("week_start")


def month_start(time: Column | str) -> Column:
    """The first day of a date's or time's month, named ``month_start``."""
    return F.trunc(F.to_date(time), "month").alias("month_start")


def in_last_days(time: Column | str, days: int, last_day: Column) -> Column:
    """Whether a date or time lies in the ``days`` days that end on ``last_day``."""
    return F.to_date(time).between(F.date_sub(last_day, days - 1), last_day)


def minutes(count: int) -> Column:
    """An interval to add to or subtract from a time."""
    return F.lit(timedelta(minutes=count))


def seconds_between(earlier: Column, later: Column) -> Column:
    """The time that passed, in seconds with their fraction."""
    return (later - earlier).cast("decimal(20, 6)").cast("double")


def floor_to_seconds(time: Column) -> Column:
    """A time floored to seconds. Counting from the year 1 keeps it positive, so truncating floors."""
    return (time - time_literal(datetime.min)).cast("bigint")


def date_literal(day: date | None) -> Column:
    """A date constant that keeps its type when it is None."""
    return F.lit(day.isoformat() if day else None).cast("date")


def time_literal(time: datetime | None) -> Column:
    """A naive UTC time as a constant. ``lit`` alone would read it in the machine's own zone."""
    return F.lit(time.isoformat() if time else None).cast("timestamp_ntz")
