"""Tests for batch jobs: input validation, idempotency and failure recovery."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tallyline.jobs import daily_run, dashboard, kpi_report, slice_table
from tallyline.jobs.deliveries import split_into_monthly_batches
from tallyline.jobs.event_store import EventStore
from tallyline.jobs.export_ingest import ExportIngest, read_landing_stream
from tallyline.jobs.user_profiles import UserProfiles
from tallyline.schemas import SchemaError
from tallyline.sources import exports
from tallyline.sources.files import Folder
from tallyline.sources.inputs import load
from tallyline.sources.tables import BatchLog, Table
from tests.building import (
    make_timestamp,
    list_data_files,
    like,
    make_message,
    make_date,
    stopping_at,
    view,
)
from tests.comparing import assert_rows_equal


def list_partition_files(target, day="*"):
    return set(Path(target).glob(f"event_date={day}/**/*.parquet"))


@pytest.fixture
def table(spark, target):
    return slice_table.SliceTable(spark, target)


@pytest.fixture(scope="module")
def events(build):
    feed = build.feed(
        view(1, 1, "11-01"), view(1, 1, "11-02"), like(2, 1, "11-03", os="iOS")
    )
    return feed, build.messages(make_message(1, 2, "11-02"))


def test_invalid_schemas_are_rejected_before_any_write(spark, events, table, target):
    feed, messages = events
    with pytest.raises(
        SchemaError, match="message_actions: column receiver_id is missing"
    ):
        slice_table.load_yesterday(
            feed, messages.drop("receiver_id"), table, make_date("11-03")
        )
    with pytest.raises(SchemaError, match="column time is string"):
        kpi_report.write_report(
            feed.withColumn("time", feed.os), target, make_date("11-03")
        )
    with pytest.raises(SchemaError, match="column post_id is missing"):
        EventStore(spark, f"{target}-events", "feed_actions").land("one", messages)
    assert not list(Path(target).parent.rglob("part-*"))


def test_daily_run_counts_exports_once_after_retry(spark, events, tmp_path, target):
    # The last line is deliberately malformed.
    lines = [
        f"7\t2\tview\t2023-{day} 10:00:00\t1\t20\t\tads"
        for day in ("11-03", "10-01", "xx")
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.tsv").write_text("\n".join(lines))

    def run_job():
        inputs = (df.drop("loaded_at") for df in events)
        return daily_run.run_day(
            *inputs, str(tmp_path / "landing"), target, make_date("11-09")
        )

    with stopping_at(kpi_report, "write_report"):
        run_job()
    assert_rows_equal(
        run_job(),
        [
            (make_date("11-02"), 0, 1, 0, 1, 0.0, 1, 1),
            (make_date("11-03"), 1, 2, 1, 1, 1.0, 0, 0),
        ],
    )
    quarantine = spark.read.parquet(f"{target}/exports/quarantine")
    assert_rows_equal(quarantine.select("reason"), [("bad_time",)])


def test_each_run_date_has_one_report(build, target):
    feed = build.feed(view(1, 1, "11-01"), like(1, 1, "11-02"))
    earlier = kpi_report.write_report(feed, target, make_date("11-02"))
    kpi_report.write_report(feed, target, make_date("11-03"))
    retried = kpi_report.write_report(
        feed, target, make_date("11-03"), "{likes} like, rate {ctr}"
    )
    assert_rows_equal(
        retried.read("summary"), [(make_date("11-02"), "1 like, rate n/a")]
    )
    assert (retried.read("series").count(), earlier.read("series").count()) == (8, 4)


def test_dashboard_refresh_overwrites_all_datasets(build, events, target):
    dashboard.refresh(events[0], target, make_date("11-08"), make_date("11-01"))
    feed = build.feed(view(None, 5, "11-07"), like(3, 5, "11-06"), like(3, 5, None))
    refreshed = dashboard.refresh(feed, target, make_date("11-08"), make_date("11-06"))
    assert_rows_equal(
        refreshed.read("dau"), [(make_date("11-06"), 1), (make_date("11-07"), 0)]
    )
    assert_rows_equal(refreshed.read("flow"), [(make_date("11-06"), None, 1, None)])
    assert_rows_equal(refreshed.read("posts"), [(5, 1, 2, 2.0, 1)])
    assert refreshed.read("preview").select("month_name", "age_group").count() == 3


def test_batch_is_stored_once_and_late_rows_land_in_event_date_partition(
    spark, build, target
):
    october = [view(1, 1, "10-31", loaded_at=make_timestamp("10-31 23:59:59"))] * 2
    november = [
        view(2, 1, time, loaded_at=make_timestamp("11-01"))
        for time in ("10-31", "11-01", None)
    ]
    batches = split_into_monthly_batches(build.feed(*november, *october))
    assert list(batches) == ["2023-10", "2023-11"]

    store = EventStore(spark, target, "feed_actions")
    store.land("2023-10", batches["2023-10"])
    with stopping_at(Table, "mark_applied"):
        store.land("2023-11", batches["2023-11"])
    for batch_id, batch_df in batches.items():
        store.land(batch_id, batch_df)
    stored = load(spark, target, "feed_actions")
    assert_rows_equal(stored.drop("event_date"), build.feed(*october, *november[:2]))
    assert_rows_equal(store.quarantine.read().drop("batch"), build.feed(november[2]))


def test_batch_is_scanned_once(spark, build, target):
    def count_row():
        rows_read.add(1)
        return True

    rows_read = spark.sparkContext.accumulator(0)
    batch_df = build.feed(view(1, 1, "10-31"), view(1, 1, "11-01"), view(1, 1, None))
    instrumented_df = batch_df.filter(
        F.udf(count_row, "boolean").asNondeterministic()()
    )
    EventStore(spark, target, "feed_actions").land("one", instrumented_df)
    assert rows_read.value == 3


@pytest.mark.parametrize(
    "times", [[], [None], ["11-01"], ["10-01 02:30", "11-01", None]]
)
def test_edge_case_batches_are_stored_unchanged(spark, build, target, times):
    rows = [
        view(user_id, None, time, os=None) for time in times for user_id in (1, 1, None)
    ]
    store = EventStore(spark, target, "feed_actions")
    batch_id = "a/b: 100%"
    store.land(batch_id, build.feed(*rows))
    expected = build.feed(*rows).withColumn("batch", F.lit(batch_id))
    assert_rows_equal(store.events.read(), expected.filter(F.isnotnull("time")))
    assert_rows_equal(store.quarantine.read(), expected.filter(F.isnull("time")))
    expected_partitions = [make_date(time) for time in times if time]
    assert (
        sorted(store.events.touched_by(batch_id))
        == store.events.partitions()
        == expected_partitions
    )
    assert not list(Path(target).glob("*/_changes/staged-*"))


def test_extreme_dates_are_partitioned_correctly(spark, build, target):
    times = [make_timestamp("10-10").replace(year) for year in (1, 999, 1582, 9999)]
    batch_df = build.feed(*(view(1, 1, None) | {"time": time} for time in times))
    store = EventStore(spark, target, "feed_actions")
    store.land("one", batch_df)
    assert store.events.partitions() == [time.date() for time in times]
    assert store.events.read().count() == 4


@pytest.mark.parametrize(
    "stop",
    [(Table, "sizes_of"), (Folder, "move", 2), (Table, "mark_applied")],
    ids=["drafted", "half moved", "moved"],
)
def test_retry_overwrites_interrupted_batch(spark, build, target, stop):
    def make_batch(user_id):
        return build.feed(
            *(view(user_id, 1, time) for time in ("10-31", "11-01", None))
        )

    store = EventStore(spark, target, "feed_actions")
    store.land("one", make_batch(1))
    with stopping_at(*stop):
        store.land("two", make_batch(2))
    assert load(spark, target, "feed_actions").filter(F.isnull("time")).isEmpty()
    store.land("two", make_batch(3))
    stored = store.events.read().union(store.quarantine.read())
    assert_rows_equal(stored.drop("batch"), make_batch(1).union(make_batch(3)))


def test_export_files_are_ingested_once_and_invalid_lines_quarantined(
    spark, tmp_path, target
):
    # The first lines of the second file are deliberately malformed.
    valid = "1\t2\tview\t2023-11-01 10:00:00\t1\t20\t\tads"
    landing = tmp_path / "landing"
    landing.mkdir()

    def ingest():
        job = ExportIngest(spark, target)
        job.catch_up(read_landing_stream(spark, str(landing)))
        return job

    (landing / "a 1%.tsv").write_text(f"{exports.HEADER}\n{valid}\n{valid}\n")
    ingest()
    (landing / "b.tsv").write_text(f"\n x{valid}\n{exports.HEADER}\n{valid}")
    with stopping_at(BatchLog, "add", call=2):
        ingest()
    ingest()
    job = ingest()
    event = (1, 2, "view", make_timestamp("11-01 10:00"), 1, 20, "", "ads")
    assert_rows_equal(
        job.result(), [(name, *event) for name in ("a 1%.tsv", "a 1%.tsv", "b.tsv")]
    )
    rejected = [("b.tsv", "field_count", ""), ("b.tsv", "bad_number", f" x{valid}")]
    assert_rows_equal(job.quarantine.read().drop("batch"), rejected)


@pytest.mark.parametrize("order", [("old", "new", "old"), ("new", "old")])
def test_profile_merge_is_independent_of_batch_order(spark, build, target, order):
    batches = {
        "old": build.feed(
            view(1, 1, "11-01", age=30, os="iOS"), view(1, 1, "11-02", age=29, os="iOS")
        ),
        "new": build.feed(
            view(1, 1, "11-03", age=None, gender=0), view(1, 1, "11-02", age=28)
        ),
    }
    profiles = UserProfiles(spark, target)
    for batch_id in order:
        files_before = list_data_files(target)
        profiles.merge(batch_id, batches[batch_id])
        assert files_before <= list_data_files(target)
    assert_rows_equal(
        profiles.read(),
        [
            (
                1,
                make_timestamp("11-01"),
                make_timestamp("11-03"),
                4,
                0,
                29,
                "Android",
                "ads",
            )
        ],
    )
