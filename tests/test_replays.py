"""Test that replaying tables file by file through streaming jobs matches single-batch results."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import pytest

from tallyline.analytics import sql
from tallyline.analytics.user_days import Received
from tallyline.collector.queries import SITE
from tallyline.defaults import RUN_DATE
from tallyline.sources import tables
from tallyline.sources.inputs import load
from tallyline.streaming.arrivals import read_input_stream
from tallyline.streaming.conversations import Conversations
from tallyline.streaming.counters import ActivityWindows, PostCounters
from tallyline.streaming.daily import DailyKpis, DailySlices, WeeklyFlow, both_services
from tallyline.streaming.events import DeduplicatedFeed, LikedViews
from tallyline.streaming.frontier import BoxScoreQueue
from tests.comparing import query_duckdb, assert_rows_equal

FEED = "feed_actions"
MESSAGES = "message_actions"
FETCHES = "crawl_pages"
# Each entry is (job factory, input names, equivalent batch SQL or None).
STREAMS = {
    "slices": (DailySlices, [FEED, MESSAGES], sql.DAILY_SLICES),
    "inbound slices": (
        partial(DailySlices, received=Received.INBOUND),
        [FEED, MESSAGES],
        sql.DAILY_SLICES_INBOUND,
    ),
    "kpis": (DailyKpis, [FEED], sql.DAILY_KPIS),
    "flow": (partial(WeeklyFlow, today=lambda: RUN_DATE), [FEED], sql.USER_FLOW),
    "post counters": (partial(PostCounters, buckets=2), [FEED], None),
    "activity": (ActivityWindows, [FEED], None),
    "distinct feed": (
        DeduplicatedFeed,
        [FEED],
        f"SELECT DISTINCT * EXCLUDE loaded_at FROM {FEED}",
    ),
    "liked views": (LikedViews, [FEED], None),
    "conversations": (Conversations, [MESSAGES], None),
    "queue": (partial(BoxScoreQueue, site=SITE, buckets=2), [FETCHES], None),
}


@pytest.fixture(scope="module")
def replays(spark, awkward_dir, tmp_path_factory):
    """Yield an (actual, expected) future per stream. Logs are compacted on the third batch."""
    landing_dir = tmp_path_factory.mktemp("landing")
    for name in (FEED, MESSAGES, FETCHES):
        load(spark, awkward_dir, name).repartition(3).write.parquet(
            f"{landing_dir}/{name}"
        )

    def replay(stream_name, files_per_batch):
        job_factory, input_names, _ = STREAMS[stream_name]
        job_kwargs = (
            {"store": load(spark, awkward_dir, "page_store")}
            if FETCHES in input_names
            else {}
        )
        job = job_factory(
            spark, f"{landing_dir}/tables/{stream_name}-{files_per_batch}", **job_kwargs
        )
        input_streams = (
            read_input_stream(spark, f"{landing_dir}/{name}", name, files_per_batch)
            for name in input_names
        )
        job.catch_up(reduce(both_services, input_streams))
        return job.result().collect()

    def compute_actual_and_expected(stream_name):
        reference_sql = STREAMS[stream_name][2]
        return replay(stream_name, 1), (
            query_duckdb(awkward_dir, reference_sql)
            if reference_sql
            else replay(stream_name, 3)
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(tables, "FEW_BATCHES", 2)
        yield {
            stream_name: pool.submit(compute_actual_and_expected, stream_name)
            for stream_name in STREAMS
        }


@pytest.mark.parametrize("stream", STREAMS)
def test_batching_and_compaction_preserve_results(replays, stream):
    actual, expected = replays[stream].result()
    assert expected
    assert_rows_equal(actual, expected)
