"""End-to-end daily pipeline: ingest exports, then write the week's slices and the KPI report."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.analytics.kpis import REPORT_DAYS
from tallyline.analytics.user_days import Received
from tallyline.functions import measures
from tallyline.jobs import kpi_report, slice_table
from tallyline.jobs.export_ingest import ExportIngest, read_landing_stream
from tallyline.jobs.slice_table import SliceTable
from tallyline.operators.filters import filter_by_date_range
from tallyline.plans.parallelism import run_concurrently
from tallyline.schemas import FEED_EVENT_SCHEMA
from tallyline.sources.inputs import enforce_input_schema


def run_day(
    feed: DataFrame,
    messages: DataFrame,
    landing: str,
    target: str,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest new exports, then build slices and the report for the seven days before ``run_date``.

    ``run_date`` defaults to today. Writes ``exports``, ``slices`` (with actual inbound message
    counts) and ``reports`` under ``target``. Each step is idempotent, so the job can be rerun
    after a failure. Returns one row per day with events, comparing the three steps' outputs.
    """
    spark, run_date = feed.sparkSession, run_date or date.today()
    feed, messages = enforce_input_schema(feed, "feed_actions"), enforce_input_schema(
        messages, "message_actions"
    )
    dates = [run_date - timedelta(days=offset) for offset in range(REPORT_DAYS, 0, -1)]

    ingest = ExportIngest(spark, f"{target}/exports")
    ingest.catch_up(read_landing_stream(spark, landing))
    exported = ingest.table.read(dates)
    recent_feed = filter_by_date_range(feed, dates[0], dates[-1])
    events = recent_feed.select(*FEED_EVENT_SCHEMA.names).union(
        exported.select(*FEED_EVENT_SCHEMA.names)
    )

    slices = SliceTable(spark, f"{target}/slices", Received.INBOUND)
    _, report = run_concurrently(
        spark,
        [
            lambda: slice_table.backfill(events, messages, slices, dates[0], dates[-1]),
            lambda: kpi_report.write_report(events, f"{target}/reports", run_date),
        ],
    )
    return _build_daily_comparison(exported, slices.read(dates), report.read("series"))


def _build_daily_comparison(
    exported: DataFrame, slices: DataFrame, series: DataFrame
) -> DataFrame:
    kpi_cols = ["dau", "likes", "views"]
    received_cols = ["messages_received", "users_received"]
    export_counts = exported.groupBy(F.to_date("time").alias("date")).agg(
        F.count("*").alias("exported")
    )
    series_by_date = series.withColumn("metric", F.lower("metric")).groupBy("date")
    metrics = series_by_date.pivot("metric", kpi_cols).agg(
        F.max(F.col("value").cast("long"))
    )
    return (
        slices.filter(F.col("dimension") == "os")
        .groupBy(F.col("event_date").alias("date"))
        .agg(*measures.sum_columns(*received_cols))
        .join(export_counts, "date", "left")
        .join(metrics, "date", "left")
        .fillna(0)
        .select("date", "exported", *kpi_cols, measures.ctr(), *received_cols)
    )
