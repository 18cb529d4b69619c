"""Slice table jobs: nightly loads, date range backfills and upserts for late-arriving events."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.analytics.slices import SLICES, daily_slices, slice_changes
from tallyline.analytics.user_days import Received
from tallyline.functions.calendar import day_literal, time_literal, get_previous_day
from tallyline.jobs.event_store import EventStore
from tallyline.operators.filters import (
    filter_by_date_range,
    filter_not_null,
    filter_by_dates,
)
from tallyline.plans.lineage import checkpoint_dataframe
from tallyline.sources.inputs import enforce_input_schema, require_load_time
from tallyline.sources.tables import DayPartitioner, Table

BACKFILL_STEP = timedelta(days=31)


class SliceTable(Table):
    """The slice table, partitioned by ``event_date`` and created if it does not exist.

    The ``received`` mode is fixed at creation, so loads cannot mix the two metric definitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, received: Received = Received.LEGACY
    ) -> None:
        self.received = received
        settings = {} if received is Received.LEGACY else {"received": received.value}
        super().__init__(spark, path, SLICES, DayPartitioner(), settings=settings)


def _validate_inputs(feed: DataFrame, messages: DataFrame) -> list[DataFrame]:
    return [
        enforce_input_schema(feed, "feed_actions"),
        enforce_input_schema(messages, "message_actions"),
    ]


def load_yesterday(
    feed: DataFrame, messages: DataFrame, table: SliceTable, run_date: date
) -> None:
    """Overwrite only the partition for the day before ``run_date``. Reruns are idempotent."""
    backfill(
        feed, messages, table, get_previous_day(run_date), get_previous_day(run_date)
    )


def backfill(
    feed: DataFrame,
    messages: DataFrame,
    table: SliceTable,
    start_date: date | None = None,
    end_date: date | None = None,
) -> None:
    """Overwrite every partition in the inclusive date range, by default the full history.

    Slices and partitions that the events no longer produce are deleted. Rerun if interrupted.
    """
    filtered_inputs = [
        filter_by_date_range(events, start_date, end_date)
        for events in _validate_inputs(feed, messages)
    ]
    existing_dates = [
        day
        for day in table.partitions()
        if (start_date or day) <= day <= (end_date or day)
    ]
    table.replace(
        daily_slices(*filtered_inputs, received=table.received), covering=existing_dates
    )


def backfill_with_checkpoints(
    feed: DataFrame,
    messages: DataFrame,
    table: SliceTable,
    start_date: date,
    end_date: date,
    backfill_id: str,
    step: timedelta = BACKFILL_STEP,
) -> None:
    """Run a long ``backfill`` in steps, skipping those already completed for ``backfill_id``."""
    for offset in range(0, (end_date - start_date).days + 1, step.days):
        step_start = start_date + timedelta(days=offset)
        step_end = min(get_previous_day(step_start + step), end_date)
        change_id = f"backfill-{backfill_id}-{step_start}-{step_end}"
        if not table.has_applied(change_id):
            backfill(feed, messages, table, step_start, step_end)
            table.mark_applied(change_id)


def merge_new_batches(
    feed: EventStore, messages: EventStore, table: SliceTable
) -> DataFrame:
    """Merge unprocessed batches into the table and return the changes.

    The event stores record the dates each batch affects, so other partitions are never listed.
    """
    dates_by_batch = {
        f"{store.name}/{batch_id}": store.events.touched_by(batch_id)
        for store in (feed, messages)
        for batch_id in store.events.applied_changes()
        if not table.has_applied(f"{store.name}/{batch_id}")
    }
    dates = set().union(*dates_by_batch.values())
    changes = _upsert_days(
        feed.events.read(dates), messages.events.read(dates), table, dates
    )
    for batch_id in dates_by_batch:
        table.mark_applied(batch_id)
    return changes


def merge_late_events(
    feed: DataFrame,
    messages: DataFrame,
    table: SliceTable,
    loaded_since: date | datetime,
) -> DataFrame:
    """Like ``merge_new_batches``, but scan flat tables for rows loaded since ``loaded_since``."""
    inputs = _validate_inputs(feed, messages)
    require_load_time(*inputs)
    new_events = (
        inputs[0]
        .select("time", "loaded_at")
        .union(inputs[1].select("time", "loaded_at"))
    )
    new_events = filter_not_null(new_events, "time").filter(
        F.col("loaded_at") >= time_literal(loaded_since)
    )
    dates = table.sizes_of(new_events.select(F.to_date("time").alias("event_date")))
    return _upsert_days(
        *(filter_by_dates(events, dates) for events in inputs), table, dates
    )


def _upsert_days(
    feed: DataFrame, messages: DataFrame, table: SliceTable, dates: Collection[date]
) -> DataFrame:
    """Recompute the given dates, overwrite only the partitions that differ, and return the changes.

    Whole days are reaggregated because one late row can move a user's entire day to another slice.
    """
    recomputed = checkpoint_dataframe(
        daily_slices(feed, messages, received=table.received)
    )
    changes = checkpoint_dataframe(slice_changes(table.read(dates), recomputed))
    changed_dates = table.sizes_of(changes)
    table.replace(
        recomputed.filter(F.col("event_date").isin(*map(day_literal, changed_dates))),
        changed_dates,
    )
    return changes
