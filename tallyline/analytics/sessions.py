"""Sessionization of each user's feed events by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import measures
from tallyline.operators.filters import filter_not_null
from tallyline.operators.joins import HOT_KEY_ROWS, HotKeys
from tallyline.operators.timelines import (
    time_bounds_aggs,
    sessionize,
    session_time_bucket,
)
from tallyline.plans.lineage import checkpoint_dataframe
from tallyline.plans.parallelism import repartition_by_row_count

SESSION_GAP = timedelta(minutes=30)

_SALT_BUCKETS_PER_SLOT = 16


def feed_sessions(
    feed: DataFrame, gap: timedelta = SESSION_GAP, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return one row per session, numbered per user, splitting on inactivity longer than ``gap``.

    A regular user's events are shuffled once and sorted within a partition. To avoid skew, hot
    keys use a multi-stage plan that distributes their events across all tasks. The partition
    count scales with the input size.
    """
    events = filter_not_null(feed, "user_id", "time").select(
        "user_id",
        "post_id",
        F.col("time").alias("started_at"),
        F.col("time").alias("ended_at"),
        F.lit(1).alias("events"),
        measures.is_view().cast("int").alias("views"),
        measures.is_like().cast("int").alias("likes"),
    )
    hot_users = HotKeys.measure(events, "user_id", hot_rows)
    regular_events, hot_events = hot_users.split(events)
    sessions = _aggregate_sessions(
        sessionize(regular_events, ["user_id"], gap, "session_no", feed.count())
    )
    if not hot_users.count:
        return sessions
    return sessions.union(
        _aggregate_sessions(
            _sessionize_by_time_slot(hot_events, gap, hot_users.row_count)
        )
    )


def _sessionize_by_time_slot(
    events: DataFrame, gap: timedelta, row_count: int
) -> DataFrame:
    """Sessionize time slots, then join the session numbers back to the per-slot aggregates.

    Slots are salted by a hash of ``post_id`` so that a skewed slot is not joined in a single task.
    """
    salt = F.pmod(F.xxhash64("post_id"), F.lit(_SALT_BUCKETS_PER_SLOT))
    salted_events = events.withColumns(
        {"slot": session_time_bucket("started_at", gap), "lane": salt}
    )
    join_keys = ["user_id", "slot", "lane"]
    by_post = repartition_by_row_count(
        salted_events, row_count, *join_keys, "post_id"
    ).groupBy(*join_keys, "post_id")
    slot_posts = checkpoint_dataframe(
        by_post.agg(
            *time_bounds_aggs(), *measures.sum_columns("events", "views", "likes")
        )
    )
    slot_posts = repartition_by_row_count(slot_posts, row_count, *join_keys)
    slot_bounds = slot_posts.groupBy(*join_keys).agg(*time_bounds_aggs())
    session_numbers = sessionize(slot_bounds, ["user_id"], gap, "session_no", row_count)
    session_numbers = repartition_by_row_count(
        session_numbers.select(*join_keys, "session_no"), row_count, *join_keys
    )
    sessionized = slot_posts.join(session_numbers, join_keys)
    return repartition_by_row_count(
        sessionized, row_count, "user_id", "session_no", "post_id"
    )


def _aggregate_sessions(sessionized: DataFrame) -> DataFrame:
    return sessionized.groupBy("user_id", "session_no").agg(
        *time_bounds_aggs(),
        *measures.sum_columns("events"),
        F.count_distinct("post_id").alias("posts"),
        *measures.sum_columns("views", "likes"),
    )
