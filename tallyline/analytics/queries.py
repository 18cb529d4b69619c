"""Named metric queries that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyline.analytics import (
    acquisition,
    audience,
    estimates,
    events,
    flow,
    kpis,
    messaging,
    posts,
    quality,
    sessions,
    user_days,
)
from tallyline.analytics.user_days import Received
from tallyline.defaults import COHORT_DATE, RUN_DATE
from tallyline.sources.inputs import load, load_events


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feed_actions")


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "message_actions")


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed events enriched with the month name and the user's age group."""
    return events.enrich_events(_load_feed(spark, data_dir))


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-limited preview of labelled feed events."""
    return events.preview_events(_load_feed(spark, data_dir))


def dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users of the feed."""
    return audience.count_daily_active_users(_load_feed(spark, data_dir))


def wau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly active users, ranked by descending user count."""
    return audience.count_weekly_active_users(_load_feed(spark, data_dir))


def mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active users, ranked by descending user count."""
    return audience.count_monthly_active_users(_load_feed(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users over trailing 1-, 7- and 30-day windows and cumulatively."""
    return audience.count_rolling_active_users(_load_feed(spark, data_dir))


def service_overlap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users of the feed only, messages only and both services."""
    return audience.compute_service_overlap(*load_events(spark, data_dir))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly audience by OS, gender and age group, with all subtotals."""
    return audience.build_audience_cube(_load_feed(spark, data_dir))


def post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, likes, click-through rate and reach per post, ranked by likes."""
    return posts.rank_posts(_load_feed(spark, data_dir))


def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five posts by likes."""
    return posts.get_top_posts(_load_feed(spark, data_dir))


def top_posts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five posts by likes, with their share of that day's likes."""
    return posts.top_posts_by_day(_load_feed(spark, data_dir))


def post_engagement_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views and likes by post age in days."""
    return posts.compute_engagement_decay(_load_feed(spark, data_dir))


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like to the user's latest view of the post as of the like, if any."""
    return posts.attribute_likes(_load_feed(spark, data_dir))


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's feed events into sessions."""
    return sessions.feed_sessions(_load_feed(spark, data_dir))


def user_flow(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count new, retained (``old``) and churned (``gone``) users per week."""
    return flow.user_flow(_load_feed(spark, data_dir), run_date)


def user_flow_wide(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Pivot the weekly user flow to one column per status, for a stacked chart."""
    return flow.pivot_user_flow(user_flow(spark, data_dir, run_date))


def user_active_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active weeks and longest weekly streak."""
    return flow.summarize_active_weeks(_load_feed(spark, data_dir))


def user_lifecycle_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly first-time, retained, reactivated and churned users by acquisition source."""
    return flow.compute_lifecycle_by_source(_load_feed(spark, data_dir))


def cohort_retention(
    spark: SparkSession, data_dir: str, cohort_date: date = COHORT_DATE
) -> DataFrame:
    """Compute one cohort's daily retention by source, as a percentage of each source's peak."""
    return acquisition.cohort_retention(_load_feed(spark, data_dir), cohort_date)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention curves for all daily cohorts by first-touch source."""
    return acquisition.retention_matrix(_load_feed(spark, data_dir))


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each funnel stage (view, like, message) by acquisition source."""
    return acquisition.build_activation_funnel(*load_events(spark, data_dir))


def feed_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, likes and profile attributes per user and day."""
    return user_days.build_feed_user_day(_load_feed(spark, data_dir))


def message_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and profile per sender and day, using the slice table's semantics."""
    return user_days.build_message_user_day(_load_messages(spark, data_dir))


def message_user_day_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual outbound and inbound messages per user and day."""
    return user_days.build_message_user_day(
        _load_messages(spark, data_dir), Received.INBOUND
    )


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feed and message activity on user, day and profile."""
    return user_days.join_user_days(
        feed_user_day(spark, data_dir), message_user_day(spark, data_dir)
    )


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's profile."""
    return user_days.build_profile_history(_load_feed(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and views per day."""
    return kpis.compute_daily_activity(_load_feed(spark, data_dir))


def trailing_kpis(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute DAU, likes, views and click-through rate for each of the last seven full days."""
    return kpis.trailing_kpis(_load_feed(spark, data_dir), run_date)


def kpi_series(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Unpivot the trailing KPIs into time series for the morning report's four charts."""
    return kpis.unpivot_kpis(trailing_kpis(spark, data_dir, run_date))


def kpi_report_text(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Render the morning report's KPI summary for the latest day."""
    return kpis.render_summary(trailing_kpis(spark, data_dir, run_date))


def kpi_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day and week-over-week ratios for the four daily KPIs."""
    return kpis.compute_period_change(
        kpis.compute_daily_kpis(_load_feed(spark, data_dir))
    )


def kpi_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly views and likes and flag anomalies against the baseline."""
    return kpis.detect_hourly_anomalies(_load_feed(spark, data_dir))


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that fail data quality checks, per load date."""
    return quality.audit_events(*load_events(spark, data_dir))


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving events that missed each day's report and load cutoffs."""
    return quality.count_late_rows(*load_events(spark, data_dir))


def message_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages in each direction per user pair."""
    return messaging.compute_pair_stats(_load_messages(spark, data_dir))


def message_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply counts and reply times per user."""
    return messaging.compute_reply_times(_load_messages(spark, data_dir))


def message_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the messaging graph."""
    return messaging.find_connected_components(_load_messages(spark, data_dir))


def message_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's influence score in the messaging graph."""
    return messaging.compute_influence_scores(_load_messages(spark, data_dir))


def approx_user_flow(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the weekly user flow with approximate counts."""
    return estimates.user_flow(_load_feed(spark, data_dir), run_date)


def approx_post_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reach of each post."""
    return estimates.estimate_post_coverage(_load_feed(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily views per active user."""
    return estimates.estimate_activity_quantiles(_load_feed(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and posts that dominate feed traffic."""
    return estimates.find_heavy_hitters(_load_feed(spark, data_dir))
