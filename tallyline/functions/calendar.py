"""Date and time helpers. Timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def day_literal(day: date) -> Column:
    """Return a date literal."""
    return F.lit(day.isoformat()).cast("date")


def time_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.make_dt_interval(secs=F.lit(duration.total_seconds()))


def format_duration(duration: timedelta) -> str:
    """Format a timedelta as a duration string for ``pyspark.sql.functions.window``."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before a timestamp."""
    return F.trunc(F.to_date(time), "week")


def month_start(time: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(F.to_date(time), "month")


def slot_start(time: Column | str, duration: timedelta) -> Column:
    """Return the start of a timestamp's tumbling window. Selecting it drops rows with null time."""
    return F.window(time, format_duration(duration))["start"]


def month_name(time: Column | str) -> Column:
    """Return the full English name of a timestamp's month."""
    return F.elt(F.month(time), *map(F.lit, MONTH_NAMES))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to a later ``end``."""
    start, end = (
        F.col(time) if isinstance(time, str) else time for time in (start, end)
    )
    return (end - start).cast("long")


def get_week_start(day: date) -> date:
    """Return the Monday on or before a Python date."""
    return day - timedelta(days=day.weekday())


def get_previous_day(run_date: date) -> date:
    """Return the day before the run date."""
    return run_date - timedelta(days=1)
