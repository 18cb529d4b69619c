"""Compact summaries of the event tables: daily user sketches and a user-level sample."""

from datetime import date

from pyspark.sql import DataFrame

from tallyline.analytics import estimates, sampling
from tallyline.operators.filters import filter_by_date_range
from tallyline.sources.inputs import enforce_input_schema
from tallyline.sources.publications import Publication
from tallyline.sources.tables import DayPartitioner, Table


def write_daily_sketches(
    feed: DataFrame,
    target: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> Table:
    """Write or overwrite each day's sketch in the inclusive date range, by default all days."""
    events = filter_by_date_range(
        enforce_input_schema(feed, "feed_actions"), start_date, end_date
    )
    table = Table(
        feed.sparkSession, target, estimates.DAILY_SKETCHES_SCHEMA, DayPartitioner()
    )
    table.replace(estimates.build_daily_sketches(events))
    return table


def write_user_sample(
    feed: DataFrame,
    messages: DataFrame,
    target: str,
    fraction: float = sampling.SAMPLE_FRACTION,
    seed: int = 0,
) -> Publication:
    """Write all rows of the sampled users. Named queries can use ``target`` as ``data_dir``."""
    tables = {"feed_actions": feed, "message_actions": messages}
    return Publication(feed.sparkSession, target).write(
        {
            f"{name}.parquet": sampling.sample_by_user(
                enforce_input_schema(events, name), fraction, seed
            )
            for name, events in tables.items()
        }
    )
