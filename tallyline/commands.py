"""Product analytics and page collection jobs. After a failure, rerun the same command."""

import inspect
import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.analytics.kpis import SUMMARY_TEMPLATE
from tallyline.analytics.sampling import SAMPLE_FRACTION
from tallyline.analytics.slices import SLICES
from tallyline.analytics.user_days import Received
from tallyline.catalog import get_named_queries
from tallyline.collector import games, run
from tallyline.collector.site import SiteConfig
from tallyline.collector.store import PageStore
from tallyline.jobs import daily_run, dashboard, kpi_report, slice_table, summaries
from tallyline.jobs.event_store import EventStore
from tallyline.jobs.export_ingest import ExportIngest, read_landing_stream
from tallyline.jobs.user_profiles import UserProfiles
from tallyline.models import box_scores, churn, likes, segments, wins
from tallyline.sources import page_folders
from tallyline.sources.database import Database, Split
from tallyline.sources.inputs import INPUT_SCHEMAS, register_views
from tallyline.sources.tables import DEFAULT_BUCKETS
from tallyline.streaming import conversations, counters, daily, events, frontier
from tallyline.streaming.arrivals import StreamJob, read_input_stream


@dataclass(frozen=True)
class StreamOptions:
    """Trigger interval in seconds (``every``; None runs once) and max files per micro-batch."""

    every: float | None = None
    files_per_batch: int | None = None


def list_queries(spark: SparkSession) -> None:
    """List the named queries."""
    for name, query_fn in sorted(get_named_queries().items()):
        print(f"{name:28}{inspect.getdoc(query_fn)}")


def _show_or_write(df: DataFrame, target: str | None) -> None:
    if target:
        df.write.parquet(target)
    else:
        df.show()


def query(
    spark: SparkSession, name: str, data: str, run_date: date, target: str | None = None
) -> None:
    """Run a named query and show the first rows, or write the full result to a new directory."""
    query_fn = get_named_queries()[name]
    kwargs = (
        {"run_date": run_date}
        if "run_date" in inspect.signature(query_fn).parameters
        else {}
    )
    _show_or_write(query_fn(spark, data, **kwargs), target)


def ask(spark: SparkSession, sql: str, data: str, target: str | None = None) -> None:
    """Run an ad hoc Spark SQL query on the input tables, and show or write the result."""
    register_views(spark, data)
    _show_or_write(spark.sql(sql), target)


def run_day(
    spark: SparkSession,
    feed_actions: DataFrame,
    message_actions: DataFrame,
    landing: str,
    target: str,
    run_date: date,
) -> None:
    """Ingest new exports, then write the last seven days of slices and the daily KPI report."""
    daily_summary = daily_run.run_day(
        feed_actions, message_actions, landing, target, run_date
    )
    daily_summary.orderBy("date").show()


def load_slices(
    spark: SparkSession,
    feed_actions: DataFrame,
    message_actions: DataFrame,
    target: str,
    run_date: date,
    received: Received = Received.LEGACY,
) -> None:
    """Load the day before the run date into the slice table."""
    table = slice_table.SliceTable(spark, target, received)
    slice_table.load_yesterday(feed_actions, message_actions, table, run_date)


def backfill_slices(
    spark: SparkSession,
    feed_actions: DataFrame,
    message_actions: DataFrame,
    target: str,
    first: date | None = None,
    last: date | None = None,
    resume_as: str | None = None,
    received: Received = Received.LEGACY,
) -> None:
    """Backfill the slice table for a date range, or for all dates."""
    if resume_as and not (first and last):
        raise ValueError("a backfill in steps needs its first and last day")
    table = slice_table.SliceTable(spark, target, received)
    if resume_as:
        slice_table.backfill_with_checkpoints(
            feed_actions, message_actions, table, first, last, resume_as
        )
    else:
        slice_table.backfill(feed_actions, message_actions, table, first, last)


def merge_late_slices(
    spark: SparkSession,
    feed_actions: DataFrame,
    message_actions: DataFrame,
    target: str,
    loaded_since: datetime,
    received: Received = Received.LEGACY,
) -> None:
    """Merge newly loaded events into the slice table and show counts by change type."""
    table = slice_table.SliceTable(spark, target, received)
    changes = slice_table.merge_late_events(
        feed_actions, message_actions, table, loaded_since
    )
    changes.groupBy("change_type").count().show()


def merge_deliveries(
    spark: SparkSession,
    event_store: str,
    target: str,
    received: Received = Received.LEGACY,
) -> None:
    """Merge new event store batches into the slice table and show counts by change type."""
    stores = [
        EventStore(spark, event_store, name)
        for name in ("feed_actions", "message_actions")
    ]
    changes = slice_table.merge_new_batches(
        *stores, slice_table.SliceTable(spark, target, received)
    )
    changes.groupBy("change_type").count().show()


def write_report(
    spark: SparkSession,
    feed_actions: DataFrame,
    target: str,
    run_date: date,
    template: str = SUMMARY_TEMPLATE,
) -> None:
    """Write the daily KPI report and print its summary."""
    report = kpi_report.write_report(feed_actions, target, run_date, template)
    for summary in report.read("summary").take(1):
        print(summary.text)


def refresh_dashboard(
    spark: SparkSession,
    feed_actions: DataFrame,
    target: str,
    run_date: date,
    cohort_date: date,
) -> None:
    """Rebuild the dashboard datasets."""
    dashboard.refresh(feed_actions, target, run_date, cohort_date)


def land_events(
    spark: SparkSession, kind: str, landing: str, delivery: str, target: str
) -> None:
    """Append a batch of raw events to the event store."""
    EventStore(spark, target, kind).land(delivery, spark.read.parquet(landing))


def ingest_exports(
    spark: SparkSession, landing: str, target: str, files_per_batch: int | None = None
) -> None:
    """Ingest new tab-separated feed exports and quarantine invalid lines."""
    ExportIngest(spark, target).catch_up(
        read_landing_stream(spark, landing, files_per_batch)
    )


def merge_profiles(
    spark: SparkSession,
    feed_actions: DataFrame,
    delivery: str,
    target: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge a batch of feed events into the user profile table."""
    UserProfiles(spark, target, buckets).merge(delivery, feed_actions)


def sketch_users(
    spark: SparkSession,
    feed_actions: DataFrame,
    target: str,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Write a distinct-user sketch for each day."""
    summaries.write_daily_sketches(feed_actions, target, first, last)


def sample_users(
    spark: SparkSession,
    feed_actions: DataFrame,
    message_actions: DataFrame,
    target: str,
    share: float = SAMPLE_FRACTION,
    seed: int = 0,
) -> None:
    """Write all events for a deterministic sample of users."""
    summaries.write_user_sample(feed_actions, message_actions, target, share, seed)


def _load_database_config(connection: str) -> Database:
    """Read settings from a JSON file to keep credentials out of process lists and shell history."""
    properties = json.loads(Path(connection).read_text())
    time_as_text = properties.pop("time_as_text", Database.time_as_text)
    return Database(properties.pop("url"), properties, time_as_text)


def extract_events(
    spark: SparkSession,
    connection: str,
    sql: str,
    kind: str,
    target: str,
    split: Sequence[str] | None = None,
) -> None:
    """Extract events from a database to a new Parquet directory."""
    partitioning = Split(split[0], *map(int, split[1:])) if split else None
    _load_database_config(connection).extract(
        spark, sql, INPUT_SCHEMAS[kind], partitioning
    ).write.parquet(target)


def upload_slices(
    spark: SparkSession,
    slices: str,
    first: date,
    last: date,
    connection: str,
    table: str,
) -> None:
    """Append a date range of the slice table to a database table."""
    slices_df = spark.read.parquet(slices).filter(
        F.col("event_date").between(first, last)
    )
    _load_database_config(connection).append(slices_df, table, SLICES)


def import_pages(
    spark: SparkSession, folders: str, store: str, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Import directories of HTML files into the page store."""
    PageStore(spark, store, buckets).import_pages(
        page_folders.read_pages(spark, folders)
    )


def export_pages(
    spark: SparkSession, store: str, folders: str, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Export the page store as directories of HTML files."""
    page_folders.write_pages(PageStore(spark, store, buckets).pages(), folders)


def collect_pages(
    spark: SparkSession,
    leagues: DataFrame,
    crawl_pages: DataFrame,
    store: str,
    target: str,
    site_prefix: str,
    seasons: Sequence[int] = (SiteConfig.seasons[0], SiteConfig.seasons[-1]),
    years: Sequence[int] = SiteConfig.years,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Store newly fetched schedules and box scores, and list the URLs left to fetch."""
    site = SiteConfig(
        site_prefix, seasons=range(seasons[0], seasons[1] + 1), years=tuple(years)
    )
    report = run.collect_pages(
        leagues, crawl_pages, PageStore(spark, store, buckets), site, target
    )
    report.read("page_counts").show()


def store_pages(
    spark: SparkSession,
    crawl_pages: DataFrame,
    store: str,
    collection: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Insert usable fetched pages whose keys are not yet in the collection."""
    PageStore(spark, store, buckets).offer(crawl_pages, collection)


def repair_pages(
    spark: SparkSession,
    crawl_pages: DataFrame,
    store: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Replace empty or truncated stored pages with complete fetches."""
    PageStore(spark, store, buckets).repair(crawl_pages)


def load_games(spark: SparkSession, page_store: DataFrame, target: str) -> None:
    """Rebuild the games table from the stored box scores."""
    games.load_games(page_store, target)


def backtest_wins(spark: SparkSession, game_results: DataFrame, target: str) -> None:
    """Backtest the win model season by season."""
    wins.backtest(game_results, target).read("quality").show()


def model_box_scores(
    spark: SparkSession, box_score_archive: DataFrame, target: str
) -> None:
    """Parse archived box scores, then select, train and evaluate the win model on those games."""
    box_scores.parse_and_backtest(box_score_archive, target).read("quality").orderBy(
        "season"
    ).show()


def train_gone_users(
    spark: SparkSession, feed_actions: DataFrame, target: str, week: date
) -> None:
    """Train the churn model and score the given week's users."""
    churn.train_and_evaluate(feed_actions, target, week).read("quality").show()


def train_likes(
    spark: SparkSession,
    feed_actions: DataFrame,
    target: str,
    cutoff: date,
    training_days: int = likes.TRAINING_DAYS,
) -> None:
    """Train the like prediction model and score views on or after the cutoff."""
    likes.train_and_test(feed_actions, target, cutoff, training_days).read(
        "quality"
    ).show()


def segment_users(
    spark: SparkSession,
    feed_actions: DataFrame,
    message_actions: DataFrame,
    target: str,
) -> None:
    """Fit the segmentation model and assign each user to a segment."""
    segments.segment_users(feed_actions, message_actions, target).read(
        "segments"
    ).show()


def _follow(job: StreamJob, pace: StreamOptions, **landing_dirs: str) -> None:
    """Run a streaming job on the named inputs' landing directories until it terminates."""
    streams = [
        read_input_stream(job.table.spark, path, name, pace.files_per_batch)
        for name, path in landing_dirs.items()
    ]
    trigger_interval = timedelta(seconds=pace.every) if pace.every else None
    job.start(reduce(daily.both_services, streams), trigger_interval).awaitTermination()


def stream_slices(
    spark: SparkSession,
    landing: str,
    message_landing: str,
    target: str,
    pace: StreamOptions,
    received: Received = Received.LEGACY,
) -> None:
    """Stream feed and message files into the slice table."""
    job = daily.DailySlices(spark, target, received)
    _follow(job, pace, feed_actions=landing, message_actions=message_landing)


def stream_kpis(
    spark: SparkSession, landing: str, target: str, pace: StreamOptions
) -> None:
    """Stream feed files into the daily KPI table."""
    _follow(daily.DailyKpis(spark, target), pace, feed_actions=landing)


def stream_flow(
    spark: SparkSession,
    landing: str,
    target: str,
    pace: StreamOptions,
    run_date: date | None = None,
) -> None:
    """Stream feed files into the weekly user flow; the default run date tracks the current date."""
    job = daily.WeeklyFlow(spark, target, lambda: run_date or date.today())
    _follow(job, pace, feed_actions=landing)


def stream_post_counters(
    spark: SparkSession,
    landing: str,
    target: str,
    pace: StreamOptions,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Update per-post totals from the feed stream."""
    _follow(counters.PostCounters(spark, target, buckets), pace, feed_actions=landing)


def stream_activity(
    spark: SparkSession, landing: str, target: str, pace: StreamOptions
) -> None:
    """Update hourly traffic per operating system from the feed stream."""
    _follow(counters.ActivityWindows(spark, target), pace, feed_actions=landing)


def stream_distinct_feed(
    spark: SparkSession, landing: str, target: str, pace: StreamOptions
) -> None:
    """Deduplicate events in the feed stream."""
    _follow(events.DeduplicatedFeed(spark, target), pace, feed_actions=landing)


def stream_liked_views(
    spark: SparkSession, landing: str, target: str, pace: StreamOptions
) -> None:
    """Join views to likes in the feed stream."""
    _follow(events.LikedViews(spark, target), pace, feed_actions=landing)


def stream_conversations(
    spark: SparkSession, landing: str, target: str, pace: StreamOptions
) -> None:
    """Group the message stream into conversations."""
    _follow(conversations.Conversations(spark, target), pace, message_actions=landing)


def stream_box_score_queue(
    spark: SparkSession,
    landing: str,
    page_store: DataFrame,
    target: str,
    site_prefix: str,
    pace: StreamOptions,
    years: Sequence[int] = SiteConfig.years,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Update the box score fetch queue from the stream of fetch logs."""
    site = SiteConfig(site_prefix, years=tuple(years))
    job = frontier.BoxScoreQueue(spark, target, page_store, site, buckets)
    _follow(job, pace, crawl_pages=landing)
