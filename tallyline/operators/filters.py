"""Row filters. Date filters also use ``event_date``, when present, for partition pruning."""

from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.calendar import day_literal, time_literal


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    return df.filter(reduce(and_, map(F.isnotnull, columns)))


def filter_by_date_range(
    events: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Keep events from ``start_date`` to ``end_date`` inclusive; ``None`` means unbounded."""
    has_event_date = "event_date" in events.columns
    events = filter_not_null(events, "time")
    if start_date is not None:
        events = events.filter(F.col("time") >= time_literal(start_date))
        if has_event_date:
            events = events.filter(F.col("event_date") >= day_literal(start_date))
    if end_date is not None and end_date < date.max:
        events = events.filter(
            F.col("time") < time_literal(end_date + timedelta(days=1))
        )
        if has_event_date:
            events = events.filter(F.col("event_date") <= day_literal(end_date))
    return events


def filter_by_dates(events: DataFrame, dates: Collection[date]) -> DataFrame:
    """Keep events that occurred on any of the given dates."""
    if not dates:
        return events.limit(0)
    event_date = (
        F.col("event_date") if "event_date" in events.columns else F.to_date("time")
    )
    return filter_by_date_range(events, min(dates), max(dates)).filter(
        event_date.isin(*map(day_literal, dates))
    )
