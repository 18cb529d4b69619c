"""As-of joins and sessionization that avoid sorting all of a hot key's events in one task."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.calendar import interval, slot_start
from tallyline.operators.filters import filter_not_null
from tallyline.operators.joins import HOT_KEY_ROWS, HotKeys
from tallyline.plans.lineage import checkpoint_dataframe
from tallyline.plans.parallelism import repartition_by_row_count

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_ONE_MICROSECOND = timedelta(microseconds=1)


def asof_self_join(
    events: DataFrame,
    keys: Sequence[str],
    tie_break: Column,
    marks: Mapping[str, Column],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Deduplicate events and add the ``time`` of the key's latest preceding match per condition.

    ``marks`` maps output column names to conditions. Each key's rows are ordered by ``time``, then
    ``tie_break``; rows with a null key or time are dropped. Regular keys are shuffled once. Where
    the first key column is hot, the window is also partitioned by hour, and one summary row per
    hour forward-fills the result across hours.
    """
    match_times = {
        name: F.when(condition, F.col("time")) for name, condition in marks.items()
    }

    def add_last_match_times(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("time", tie_break)
            .rowsBetween(*_PRECEDING_FRAME)
        )
        return df.withColumns(
            {name: F.max(time).over(window) for name, time in match_times.items()}
        )

    valid_events = filter_not_null(events, *keys, "time")
    hot_keys = HotKeys.measure(valid_events, keys[0], hot_rows)
    regular_events, hot_events = hot_keys.split(valid_events)
    regular_result = add_last_match_times(
        regular_events.repartition(*keys).distinct(), *keys
    )
    if not hot_keys.count:
        return regular_result

    hour = slot_start("time", timedelta(hours=1))
    hourly_events = checkpoint_dataframe(
        hot_events.distinct().withColumn("_hour", hour)
    )
    hot_result = (
        add_last_match_times(hourly_events, *keys, "_hour")
        .join(
            _forward_fill_hourly(hourly_events, keys, match_times),
            [*keys, "_hour"],
            "left",
        )
        .select(
            *events.columns,
            *(F.coalesce(name, f"_{name}").alias(name) for name in marks),
        )
    )
    return regular_result.unionByName(hot_result)


def _forward_fill_hourly(
    hourly_events: DataFrame, keys: Sequence[str], match_times: Mapping[str, Column]
) -> DataFrame:
    """Return the latest match times from earlier hours per key and hour, as ``_<name>`` columns."""
    window = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(*_PRECEDING_FRAME)
    latest_times = [
        F.max(F.max(time)).over(window).alias(f"_{name}")
        for name, time in match_times.items()
    ]
    return hourly_events.groupBy(*keys, "_hour").agg(*latest_times)


def session_time_bucket(time_col: str, gap: timedelta) -> Column:
    """Return a time bucket narrow enough that its events are never more than ``gap`` apart.

    A key's rows in one bucket share a session, so they can be pre-aggregated before sorting.
    """
    if gap < timedelta(0):
        raise ValueError("a gap cannot be negative")
    return slot_start(time_col, max(gap, _ONE_MICROSECOND))


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Number each key's sessions from 1, starting a new one after inactivity longer than ``gap``.

    Intervals run from ``started_at`` to ``ended_at`` and may overlap. Each key is sorted in one
    task, so pre-aggregate hot keys by ``session_time_bucket`` to bound their size by the time range.
    ``row_count`` is an upper bound used to size the shuffle; if omitted, the input is counted.
    """
    intervals = repartition_by_row_count(
        intervals, intervals.count() if row_count is None else row_count, *keys
    )
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("started_at") <= max_previous_end + interval(gap)
    with_start_flags = intervals.withColumn(
        output_col, F.when(is_same_session, 0).otherwise(1)
    )
    return with_start_flags.withColumn(output_col, F.sum(output_col).over(window))


def time_bounds_aggs(
    start_col: str = "started_at", end_col: str = "ended_at"
) -> list[Column]:
    """Return ``started_at`` and ``ended_at`` aggregates for a group of intervals or timestamps."""
    return [F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")]
