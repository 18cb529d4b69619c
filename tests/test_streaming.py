"""Test file-source streaming jobs, including late data and batch replay."""

import os
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tallyline.collector.site import SiteConfig
from tallyline.operators import joins
from tallyline.plans import parallelism
from tallyline.plans.lineage import staged
from tallyline.sources import tables
from tallyline.streaming.arrivals import read_input_stream
from tallyline.streaming.conversations import Conversations
from tallyline.streaming.counters import ActivityWindows, PostCounters
from tallyline.streaming.daily import DailyKpis, DailySlices, WeeklyFlow, both_services
from tallyline.streaming.events import DeduplicatedFeed, LikedViews
from tallyline.streaming.frontier import BoxScoreQueue
from tests.building import (
    SITE_PREFIX,
    SimulatedCrash,
    make_anchors,
    make_timestamp,
    list_data_files,
    make_fetch,
    like,
    make_message,
    make_date,
    view,
)
from tests.comparing import assert_rows_equal


def crash_and_resume(job, stream_df):
    """Crash the job after it writes a batch but before Spark commits it, then resume."""
    original_absorb = job.absorb

    def process_batch_and_crash(batch_df, batch_id):
        original_absorb(batch_df, batch_id)
        raise SimulatedCrash("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(job, "absorb", process_batch_and_crash)
        job.catch_up(stream_df)
    job.catch_up(stream_df)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that runs batches in order, replays the last and returns the job's output."""

    def run_batches(job, input_name, *batches):
        landing_dir = str(tmp_path / input_name)
        for batch_df in batches[:-1]:
            batch_df.write.parquet(landing_dir, "append")
            job.catch_up(read_input_stream(spark, landing_dir, input_name))
        batches[-1].write.parquet(landing_dir, "append")
        crash_and_resume(job, read_input_stream(spark, landing_dir, input_name))
        return job.result()

    return run_batches


def test_user_is_counted_once_across_batches(spark, build, deliver, target):
    first_df = build.feed(view(1, 1, "11-01"), like(None, 1, "11-02"), view(1, 1, None))
    late_df = build.feed(like(1, 1, "11-01"), view(2, 1, "11-01"))
    result_df = deliver(
        DailyKpis(spark, target), "feed_actions", first_df, build.feed(), late_df
    )
    assert_rows_equal(
        result_df,
        [(make_date("11-01"), 2, 1, 2, 0.5), (make_date("11-02"), 0, 1, 0, None)],
    )


def test_late_event_updates_its_week_and_the_next(spark, build, deliver, target):
    first_df = build.feed(view(1, 1, "11-06"), view(1, 1, "11-20"))
    late_df = build.feed(view(1, 1, "11-19"))
    job = WeeklyFlow(spark, target, lambda: make_date("11-22"))
    expected = [
        (make_date("11-06"), "new", 1),
        (make_date("11-13"), "old", 1),
        (make_date("11-20"), "old", 1),
    ]
    assert_rows_equal(deliver(job, "feed_actions", first_df, late_df), expected)

    job = WeeklyFlow(spark, target, lambda: make_date("12-20"))
    updated_df = deliver(job, "feed_actions", build.feed(view(2, 1, "12-18")))
    assert_rows_equal(
        updated_df,
        [*expected, (make_date("11-27"), "gone", -1), (make_date("12-18"), "new", 1)],
    )


def test_running_weekly_flow_handles_week_rollover(spark, build, tmp_path, target):
    landing_dir = str(tmp_path / "landing")
    clock = [make_date("11-08")]
    build.feed(view(1, 1, "11-08")).coalesce(1).write.parquet(landing_dir)
    job = WeeklyFlow(spark, target, lambda: clock[-1])
    query = job.start(
        read_input_stream(spark, landing_dir, "feed_actions"),
        every=timedelta(seconds=0.2),
    )
    try:
        query.processAllAvailable()
        clock.append(make_date("11-15"))
        build.feed(view(2, 1, "11-15")).coalesce(1).write.parquet(landing_dir, "append")
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        (make_date("11-06"), "new", 1),
        (make_date("11-13"), "new", 1),
        (make_date("11-13"), "gone", -1),
    ]
    assert_rows_equal(job.result(), expected)


def test_small_counter_batch_does_not_rewrite_existing_files(
    spark, build, deliver, target
):
    job = PostCounters(spark, target, buckets=2)
    deliver(
        job, "feed_actions", build.feed(*(view(1, post, "11-01") for post in range(20)))
    )
    initial_files = list_data_files(target)
    deliver(
        job, "feed_actions", build.feed(*(like(1, post, "11-02") for post in range(5)))
    )
    assert initial_files and initial_files < list_data_files(target)


def test_post_counters_add_each_batch_once(spark, build, deliver, target):
    first_df = build.feed(view(1, 1, "11-02"), like(1, None, None))
    second_df = build.feed(
        like(None, 1, "11-01"), view(1, 1, None), view(1, 2, "11-03")
    )
    expected = [
        (1, 2, 1, 0.5, make_timestamp("11-01"), make_timestamp("11-02")),
        (2, 1, 0, 0.0, make_timestamp("11-03"), make_timestamp("11-03")),
        (None, 0, 1, None, None, None),
    ]
    assert_rows_equal(
        deliver(PostCounters(spark, target), "feed_actions", first_df, second_df),
        expected,
    )


def test_window_length_need_not_be_multiple_of_slide(spark, build, deliver, target):
    job = ActivityWindows(
        spark, target, length=timedelta(minutes=45), slide=timedelta(minutes=30)
    )
    first_df = build.feed(view(1, 1, "11-02 00:15", os=None))
    late_df = build.feed(like(1, 1, "11-02 00:14:59", os=None))
    expected = [
        (make_timestamp("11-01 23:30"), make_timestamp("11-02 00:15"), None, 1, 0, 1),
        (make_timestamp("11-02 00:00"), make_timestamp("11-02 00:45"), None, 2, 1, 1),
    ]
    assert_rows_equal(deliver(job, "feed_actions", first_df, late_df), expected)


def test_redelivered_events_are_deduplicated(spark, build, deliver, target):
    existing_events = [view(1, 1, "11-01"), view(None, None, None)]
    new_event = view(1, 1, "11-01", os="android")
    redelivered_df = build.feed(
        *({**row, "loaded_at": make_timestamp("12-24")} for row in existing_events),
        new_event,
        new_event,
    )
    result_df = deliver(
        DeduplicatedFeed(spark, target),
        "feed_actions",
        build.feed(*existing_events, *existing_events),
        redelivered_df,
    )
    assert_rows_equal(
        result_df, build.feed(*existing_events, new_event).drop("loaded_at")
    )


@pytest.mark.parametrize("most_hashes", [0, joins.MAX_BROADCAST_HASHES])
def test_deduplication_parallelism_scales_with_batch_size(
    spark, build, target, monkeypatch, most_hashes
):
    def record_partition_sizes_and_add(batch_id, df, sizes):
        partition_sizes.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        original_add(batch_id, df, sizes)

    job = DeduplicatedFeed(spark, target)
    original_add, partition_sizes = job.table.add, []
    monkeypatch.setattr(job.table, "add", record_partition_sizes_and_add)
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", most_hashes)
    events = [view(None, None, None), *(view(n, n, "11-01") for n in range(1599))]
    job.absorb(job.prepare(build.feed(*events[:800], *events[:50])), "0")
    job.absorb(job.prepare(build.feed(*events, *events[-50:])), "1")
    assert_rows_equal(job.result(), build.feed(*events).drop("loaded_at"))
    assert sum(partition_sizes) == 1600 and max(partition_sizes) < 150


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower the large-batch thresholds and return the row count that fills one task per core."""
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    return 200 * spark.sparkContext.defaultParallelism


def test_large_batch_shuffles_once_and_splits_skewed_date(
    spark, build, target, monkeypatch, small_tasks
):
    def capture_plan_and_get_writer(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return DataFrameWriter(df)

    times = ["11-01", "11-02", "11-02", "11-02", None]
    feed_df = build.feed(
        *(view(1, post, times[post % 5]) for post in range(2 * small_tasks))
    )
    job, plans = DeduplicatedFeed(spark, target), []
    monkeypatch.setattr(type(feed_df), "write", property(capture_plan_and_get_writer))
    job.absorb(job.prepare(feed_df), "0")
    assert_rows_equal(job.result(), feed_df.drop("loaded_at"))
    assert len(re.findall(r"\bExchange ", "".join(plans))) == 1
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in list_data_files(target)
    ]
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    assert max(file_row_counts) < 150 and len(file_row_counts) < num_tasks + len(
        set(times)
    )


@pytest.mark.parametrize(
    "times",
    [
        [None],
        [
            None,
            make_timestamp("10-01 02:30"),
            make_timestamp("11-01"),
            make_timestamp("10-10").replace(1582),
        ],
    ],
    ids=["without time", "odd days"],
)
def test_large_batches_deduplicate_edge_case_events(
    spark, build, deliver, target, small_tasks, times
):
    def make_events(post_ids):
        rows = (
            view(None, post, None, os=os_name)
            for post in post_ids
            for os_name in (None, "", "iOS")
        )
        return [row | {"time": time} for row in rows for time in times]

    existing_events = make_events([None, -1])
    new_events = make_events(range(small_tasks // 2))
    first_df = build.feed(*existing_events, *existing_events[:1] * small_tasks)
    second_df = build.feed(*existing_events, *new_events, *new_events[:50])
    result_df = deliver(
        DeduplicatedFeed(spark, target),
        "feed_actions",
        first_df,
        build.feed(),
        second_df,
    )
    assert_rows_equal(
        result_df, build.feed(*existing_events, *new_events).drop("loaded_at")
    )


def test_views_and_likes_match_in_either_order_and_across_midnight(
    spark, build, deliver, target
):
    first_df = build.feed(
        like(1, 1, "11-02 00:10"),
        view(2, 1, "11-05 23:59"),
        view(3, 1, "11-09"),
        like(3, 1, "11-09"),
    )
    second_df = build.feed(
        view(1, 1, "11-01 23:40"),
        view(1, 1, "11-01 23:39:59"),
        view(1, 2, "11-01 23:50"),
        like(2, 1, "11-06 00:01"),
        like(3, 1, "11-09"),
    )
    expected = [
        (1, 1, make_timestamp("11-01 23:40"), make_timestamp("11-02 00:10"), 1800),
        (2, 1, make_timestamp("11-05 23:59"), make_timestamp("11-06 00:01"), 120),
        (3, 1, make_timestamp("11-09"), make_timestamp("11-09"), 0),
    ]
    assert_rows_equal(
        deliver(LikedViews(spark, target), "feed_actions", first_df, second_df),
        expected,
    )


def test_batch_without_adjacent_history_scans_views_and_likes_once(
    spark, build, target, monkeypatch
):
    def count_scans_and_stage(matches_df):
        scan_counts.append(
            matches_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        )
        return staged(matches_df)

    job = LikedViews(spark, target)
    scan_counts = []
    days = ["11-01", "11-09"]
    monkeypatch.setattr("tallyline.streaming.events.staged", count_scans_and_stage)
    for day in days:
        job.absorb(job.prepare(build.feed(view(1, 1, day), like(1, 1, day))), day)
    assert_rows_equal(
        job.result(),
        [(1, 1, make_timestamp(day), make_timestamp(day), 0) for day in days],
    )
    assert scan_counts == [2, 2]


def test_reaction_state_stays_sorted_by_action_after_compaction(
    spark, build, target, monkeypatch
):
    monkeypatch.setattr(tables, "FEW_BATCHES", 2)
    job = LikedViews(spark, target)
    for post in range(3):
        rows = (
            make_event(user, post, "11-01")
            for user in range(20)
            for make_event in (view, like)
        )
        job.absorb(job.prepare(build.feed(*rows)), str(post))
    files = list_data_files(f"{target}/_stream/reactions")
    assert {file.parent.name for file in files} == {"batch=(compacted)", "batch=2"}
    for file in files:
        actions = pq.ParquetFile(file).read()["action"].to_pylist()
        assert actions == sorted(actions)
    assert job.result().count() == 60


def test_invalid_and_duplicate_reactions_add_no_matches(spark, build, deliver, target):
    event_keys = [(1, 1, "11-01"), (None, 1, "11-01"), (1, None, "11-01"), (1, 1, None)]
    rows = [make_event(*key) for key in event_keys for make_event in (view, like)]
    rows += [view(1, 1, "11-01 00:01", action=action) for action in (None, "", "LIKE")]
    batches = build.feed(), build.feed(*rows, *rows), build.feed(*rows)
    result_df = deliver(LikedViews(spark, target), "feed_actions", *batches)
    assert_rows_equal(
        result_df, [(1, 1, make_timestamp("11-01"), make_timestamp("11-01"), 0)]
    )


def test_late_message_merges_two_conversations(spark, build, deliver, target):
    first_df = build.messages(
        make_message(1, 2, "11-01 23:20"),
        make_message(2, 1, "11-02 00:20"),
        make_message(3, 3, "11-01"),
    )
    result_df = deliver(
        Conversations(spark, target),
        "message_actions",
        first_df,
        build.messages(make_message(2, 1, "11-01 23:50")),
    )
    assert_rows_equal(
        result_df,
        [(1, 2, make_timestamp("11-01 23:20"), make_timestamp("11-02 00:20"), 1, 2)],
    )


def test_late_message_updates_multi_day_conversation(spark, build, deliver, target):
    messages = [
        make_message(1, 2, f"11-0{day} {hour}:00")
        for day in range(1, 7)
        for hour in ("04", "12", "20")
    ]
    job = Conversations(spark, target, gap=timedelta(hours=8))
    late_df = build.messages(make_message(2, 1, "11-02 12:30"))
    result_df = deliver(job, "message_actions", build.messages(*messages), late_df)
    assert_rows_equal(
        result_df,
        [(1, 2, make_timestamp("11-01 04:00"), make_timestamp("11-06 20:00"), 18, 1)],
    )


def test_box_score_queue_handles_out_of_order_fetches(spark, build, deliver, target):
    links = [
        f"/boxscores/{name}.html" for name in ("early", "later", "failed", "stored")
    ]
    first_df = build.fetches(
        make_fetch(5, "/A_1994.html", make_anchors(*links[1:])),
        make_fetch(6, links[0], "page"),
    )
    second_df = build.fetches(
        make_fetch(
            1, "/A_1994.html", make_anchors("/boxscores/pbp/failed.html", *links)
        ),
        make_fetch(7, links[1], "page"),
        make_fetch(8, links[2], "error", status=500),
        make_fetch(9, "/A_2000.html", make_anchors("/boxscores/unwanted.html")),
    )
    job = BoxScoreQueue(
        spark,
        target,
        build.pages(("scores", "stored.html", None, "")),
        SiteConfig(SITE_PREFIX),
    )
    expected = [
        (
            "failed.html",
            f"{SITE_PREFIX}/boxscores/pbp/failed.html",
            make_timestamp("12-01 00:01"),
        )
    ]
    assert_rows_equal(deliver(job, "crawl_pages", first_df, second_df), expected)


def test_running_stream_ingests_file_with_old_modification_time(
    spark, build, tmp_path, target
):
    landing_dir = tmp_path / "landing"
    staging_dir = tmp_path / "aside"
    for folder in (landing_dir, staging_dir):
        build.feed(view(1, 1, "11-01")).coalesce(1).write.parquet(str(folder))
    job = PostCounters(spark, target)
    query = job.start(
        read_input_stream(spark, str(landing_dir), "feed_actions"),
        every=timedelta(seconds=0.2),
    )
    try:
        query.processAllAvailable()
        (old_file,) = staging_dir.glob("*.parquet")
        os.utime(old_file, (1_000_000, 1_000_000))
        (landing_dir / "old.parquet").hardlink_to(old_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().first().views == 2
