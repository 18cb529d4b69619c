"""Batch jobs exposed as named queries over a directory of input tables.

Each query runs its job against a new scratch path on shared storage and returns the stored output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.analytics import estimates, sampling
from tallyline.defaults import COHORT_DATE, RUN_DATE
from tallyline.functions.calendar import day_literal, get_previous_day
from tallyline.jobs import dashboard, kpi_report, slice_table, summaries
from tallyline.jobs.deliveries import split_into_monthly_batches
from tallyline.jobs.user_profiles import UserProfiles
from tallyline.plans.lineage import checkpoint_dataframe, new_scratch_path
from tallyline.sources import exports
from tallyline.sources.inputs import load, load_events


def daily_slices_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly load twice to simulate a retry, and return the slice table."""
    table = slice_table.SliceTable(spark, new_scratch_path(spark, "slices"))
    feed, messages = load_events(spark, data_dir)
    slice_table.load_yesterday(feed, messages, table, run_date)
    slice_table.load_yesterday(feed, messages, table, run_date)
    return table.read()


def daily_slices_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history and return the slice table."""
    table = slice_table.SliceTable(spark, new_scratch_path(spark, "slices"))
    slice_table.backfill(*load_events(spark, data_dir), table)
    return table.read()


def daily_kpi_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the daily KPI report and return its summary text and chart points."""
    feed = load(spark, data_dir, "feed_actions")
    report = kpi_report.write_report(feed, new_scratch_path(spark, "reports"), run_date)
    return kpi_report.read_report_items(report)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    cohort_date: date = COHORT_DATE,
) -> DataFrame:
    """Refresh the dashboard and return the data points of all panels."""
    feed = load(spark, data_dir, "feed_actions")
    target = new_scratch_path(spark, "dashboard")
    return dashboard.combine_panel_points(
        dashboard.refresh(feed, target, run_date, cohort_date)
    )


def feed_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that fail validation, with their rejection reasons."""
    return exports.get_rejected_lines(load(spark, data_dir, "feed_export"))


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in monthly batches and return the user profile table."""
    profiles = UserProfiles(spark, new_scratch_path(spark, "users"))
    for batch_id, batch_df in split_into_monthly_batches(
        load(spark, data_dir, "feed_actions")
    ).items():
        profiles.merge(batch_id, batch_df)
    return profiles.read()


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active users from stored daily sketches."""
    feed = load(spark, data_dir, "feed_actions")
    target = new_scratch_path(spark, "sketches")
    return estimates.estimate_active_users(
        summaries.write_daily_sketches(feed, target).read()
    )


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% user sample and return the row counts for each sampled user."""
    sample = summaries.write_user_sample(
        *load_events(spark, data_dir), new_scratch_path(spark, "sample")
    )
    return sampling.count_rows_per_user(*load_events(spark, sample.path))
