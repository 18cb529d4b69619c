"""Tests for the analytics metrics on datasets small enough to verify by hand."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyline.analytics import (
    acquisition,
    audience,
    events,
    flow,
    kpis,
    messaging,
    posts,
    sessions,
    user_days,
)
from tallyline.analytics.user_days import Received
from tallyline.operators.filters import filter_by_dates
from tallyline.plans import parallelism
from tallyline.sources.inputs import load
from tests import brute_force
from tests.building import make_timestamp, like, make_message, make_date, view
from tests.comparing import query_duckdb, assert_rows_equal

RUN_DATE = make_date("11-22")
YESTERDAY = make_date("11-21")


@pytest.fixture(scope="module")
def feed(build):
    """User 1 skips a week and changes profile, 3 has two sources, and 4 likes an unviewed post."""
    return build.feed(
        view(1, 10, "11-07 09:00"),
        like(1, 10, "11-07 09:01"),
        view(1, 11, "11-12 23:59:59"),
        view(1, 10, "11-21 08:00"),
        view(1, 11, "11-21 08:05", age=21, os="iOS"),
        view(2, 10, "11-07 10:00"),
        view(2, 11, "11-13 00:00"),
        view(3, 10, "11-06 12:00"),
        view(3, 11, "11-07 12:00"),
        like(3, 11, "11-07 12:01", source="organic"),
        like(4, 12, "11-21 23:59:59", gender=0, age=13, source="organic"),
        view(4, 10, "11-22 00:00", gender=0, age=13, source="organic"),
    )


@pytest.fixture(scope="module")
def messages(build):
    """User 1 messages one user twice, 5 only receives, and 6 receives only on an earlier day."""
    return build.messages(
        make_message(1, 4, "11-21 10:00"),
        make_message(1, 4, "11-21 10:01"),
        make_message(1, 5, "11-21 10:02"),
        make_message(4, 1, "11-21 11:00", gender=0, age=13),
        make_message(6, 4, "11-21 12:00", age=40, os="iOS"),
        make_message(4, 6, "11-20 12:00", gender=0, age=13),
    )


def test_weeks_are_sorted_by_active_users_descending(feed):
    expected = [
        (make_date("11-06"), 3, 1),
        (make_date("11-20"), 2, 2),
        (make_date("11-13"), 1, 3),
    ]
    assert audience.count_weekly_active_users(feed).collect() == expected


def test_ctr_is_null_for_post_without_views(feed):
    expected = [(10, 5, 1, 0.2, 4, 1), (11, 4, 1, 0.25, 3, 2), (12, 0, 1, None, 1, 3)]
    assert_rows_equal(posts.rank_posts(feed), expected)


def test_user_flow_counts_reactivated_users_as_new_and_omits_future_churn(feed):
    weeks = [
        (make_date("11-06"), None, 3, None),
        (make_date("11-13"), -2, None, 1),
        (make_date("11-20"), -1, 2, None),
    ]
    assert_rows_equal(flow.pivot_user_flow(flow.user_flow(feed, RUN_DATE)), weeks)
    assert_rows_equal(
        flow.pivot_user_flow(flow.user_flow(feed, make_date("12-24"))),
        [*weeks, (make_date("11-27"), -2, None, None)],
    )


def test_retention_counts_user_per_source_and_allows_negative_offsets(feed):
    ads = [("ads", 0, 100.0), ("ads", 5, 50.0), ("ads", 6, 50.0), ("ads", 14, 50.0)]
    organic = [("organic", -1, 50.0), ("organic", 0, 100.0)]
    assert_rows_equal(
        acquisition.cohort_retention(feed, make_date("11-07")), ads + organic
    )


def test_funnel_steps_must_occur_in_order(build):
    feed = build.feed(
        *(like(user, 1, "11-01 09:00") for user in (1, 2, 3)),
        *(view(user, 1, "11-01 10:00") for user in (2, 3, 4)),
        like(3, 2, "11-01 12:00"),
        like(4, 2, "11-01 10:00"),
    )
    messages = build.messages(
        make_message(3, 1, "11-01 11:00"), make_message(4, None, "11-01 10:00")
    )
    assert_rows_equal(
        acquisition.build_activation_funnel(feed, messages), [("ads", 4, 3, 2, 1)]
    )


def test_received_counts_in_legacy_and_inbound_modes(messages):
    def count_messages(received_mode):
        user_days_df = user_days.build_message_user_day(
            filter_by_dates(messages, [YESTERDAY]), received_mode
        )
        return user_days_df.select(
            "user_id",
            "messages_sent",
            "users_sent",
            "messages_received",
            "users_received",
        )

    assert_rows_equal(
        count_messages(Received.LEGACY),
        [(1, 3, 2, 3, 3), (4, 1, 1, 1, 1), (6, 1, 1, 0, 0)],
    )
    expected_inbound = [
        (1, 3, 2, 1, 1),
        (4, 1, 1, 3, 2),
        (5, 0, 0, 1, 1),
        (6, 1, 1, 0, 0),
    ]
    assert_rows_equal(count_messages(Received.INBOUND), expected_inbound)


def test_summary_reports_latest_complete_day(feed):
    kpis_df = kpis.trailing_kpis(feed, RUN_DATE)
    assert_rows_equal(kpis_df, [(YESTERDAY, 2, 1, 2, 0.5)])
    expected_text = (
        "Ключевые метрики за 2023-11-21:\nDAU: 2\nПросмотры: 2\nЛайки: 1\nCTR: 50.0000%"
    )
    assert_rows_equal(kpis.render_summary(kpis_df), [(YESTERDAY, expected_text)])
    assert kpis.render_summary(kpis.trailing_kpis(feed, make_date("12-24"))).isEmpty()


def test_empty_hour_and_traffic_spike_raise_alerts(build):
    baseline = [
        view(1, 1, f"11-0{day} {hour}:30")
        for day in range(1, 8)
        for hour in (10, 11, 12)
    ]
    feed = build.feed(
        *baseline, *[view(1, 1, "11-08 11:00")] * 2, *[view(1, 1, "11-08 12:00")] * 3
    )
    alerts_df = (
        kpis.detect_hourly_anomalies(feed)
        .filter("action = 'view' AND alert IS NOT NULL")
        .drop("action")
    )
    expected = [
        ("10:00", 0, 1, "low"),
        ("11:00", 2, 1, "normal"),
        ("12:00", 3, 1, "high"),
    ]
    assert_rows_equal(
        alerts_df,
        [(make_timestamp(f"11-08 {hour}"), *rest) for hour, *rest in expected],
    )


def test_session_ends_only_when_inactivity_exceeds_gap(build):
    times = [
        "11-01 23:20",
        "11-01 23:50",
        "11-01 23:50",
        "11-02 00:20",
        "11-02 00:50:01",
    ]
    feed = build.feed(
        *(view(1, post, time) for post, time in zip([7, 8, None, 7, 7], times))
    )
    first_session = (
        1,
        1,
        make_timestamp(times[0]),
        make_timestamp(times[3]),
        4,
        2,
        4,
        0,
    )
    assert_rows_equal(
        sessions.feed_sessions(feed),
        [
            first_session,
            (1, 2, make_timestamp(times[4]), make_timestamp(times[4]), 1, 1, 1, 0),
        ],
    )
    assert sessions.feed_sessions(feed, timedelta(0)).count() == 4


@pytest.mark.parametrize(
    "gap", [timedelta(0), timedelta(minutes=30), timedelta(days=2)]
)
def test_hot_key_handling_does_not_change_sessions(spark, awkward_dir, gap):
    feed = load(spark, awkward_dir, "feed_actions")
    assert_rows_equal(
        sessions.feed_sessions(feed, gap, hot_rows=12),
        sessions.feed_sessions(feed, gap),
    )


def test_sessionization_parallelism_scales_with_input_size(build, monkeypatch):
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 100)
    feed = build.feed(*(view(n % 1000, n, "11-01") for n in range(2000)))
    partition_totals_df = (
        sessions.feed_sessions(feed).groupBy(F.spark_partition_id()).sum("events")
    )
    event_counts = [count for _, count in partition_totals_df.collect()]
    assert sum(event_counts) == 2000 and max(event_counts) < 200


def test_skewed_time_bucket_stays_one_session_across_tasks(build, monkeypatch):
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 50)
    burst = [view(1, n % 200, f"11-01 10:{n % 30:02}") for n in range(600)]
    feed = build.feed(*burst, like(1, 7, "11-01 10:59"), view(1, None, "11-01 11:30"))
    first_session = (
        1,
        1,
        make_timestamp("11-01 10:00"),
        make_timestamp("11-01 10:59"),
        601,
        200,
        600,
        1,
    )
    second_session = (
        1,
        2,
        make_timestamp("11-01 11:30"),
        make_timestamp("11-01 11:30"),
        1,
        0,
        1,
        0,
    )
    assert_rows_equal(
        sessions.feed_sessions(feed, hot_rows=100), [first_session, second_session]
    )


def test_timestamp_tie_treats_higher_user_id_as_replier(build):
    messages = build.messages(
        make_message(2, 1, "11-01 10:00"),
        make_message(1, 2, "11-01 10:00"),
        make_message(1, 2, "11-03 10:00"),
        make_message(1, 2, "11-03 10:05"),
        make_message(1, 1, "11-03 10:06"),
    )
    assert_rows_equal(messaging.find_replies(messages), [(2, 1, 0), (1, 2, 2 * 86_400)])


def test_preview_is_subset_of_enriched_events(feed):
    assert events.preview_events(feed, 5).count() == 5
    assert (
        events.preview_events(feed, 5).exceptAll(events.enrich_events(feed)).isEmpty()
    )
    assert_rows_equal(events.preview_events(feed), events.enrich_events(feed))


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_connected_components_and_pagerank_match_brute_force(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    messages = load(spark, input_dir, "message_actions")
    edges = query_duckdb(input_dir, "SELECT user_id, receiver_id FROM message_actions")
    assert_rows_equal(
        messaging.find_connected_components(messages),
        brute_force.connected_components(edges),
    )
    valid_edges = [edge for edge in edges if None not in edge and edge[0] != edge[1]]
    assert_rows_equal(
        messaging.compute_influence_scores(messages),
        brute_force.page_rank(valid_edges, 10),
    )
