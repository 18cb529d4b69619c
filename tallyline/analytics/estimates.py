"""Approximate metrics from sketches, whose size does not grow with the number of users."""

from collections.abc import Mapping
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.analytics import flow
from tallyline.functions import measures
from tallyline.functions.calendar import month_start, week_start
from tallyline.operators.filters import filter_not_null
from tallyline.schemas import BINARY, DATE, LONG, make_schema

DAILY_SKETCHES_SCHEMA = make_schema(event_date=DATE, events=LONG, users=BINARY)
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# Counters per 1 / min_share. Keeps the frequent-items sketch error below min_share / 5.
_COUNTERS_PER_HEAVY_HITTER = 16
_MERGE_GROUPS = 256


def _user_sketch() -> Column:
    return F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K)


def user_flow(feed: DataFrame, run_date: date) -> DataFrame:
    """Estimate the weekly user flow with one HyperLogLog sketch per week and status."""
    statuses = flow.assign_user_statuses(flow.get_user_weeks(feed), run_date)
    return flow.count_statuses(statuses, F.hll_sketch_estimate(_user_sketch()))


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Return each day's event count and HyperLogLog user sketch, excluding null users."""
    by_date = filter_not_null(feed, "user_id", "time").groupBy(
        F.to_date("time").alias("event_date")
    )
    return by_date.agg(F.count("*").alias("events"), _user_sketch().alias("users"))


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to event counts and estimated users by day, week, month and overall."""
    day = F.col("event_date")
    starts = {
        "day": day,
        "week": week_start(day),
        "month": month_start(day),
        "all": F.lit(None),
    }
    periods = sketches.withColumns(
        {grain: start.cast("date") for grain, start in starts.items()}
    )
    return (
        periods.unpivot(sketches.columns, list(starts), "grain", "start")
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min(day)).alias("period_start"),
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        )
        .drop("start")
    )


def estimate_post_coverage(feed: DataFrame) -> DataFrame:
    """Return the exact event count and estimated distinct users for each post."""
    coverage = F.hll_sketch_estimate(_user_sketch()).alias("coverage")
    return feed.groupBy("post_id").agg(F.count("*").alias("events"), coverage)


def estimate_activity_quantiles(
    feed: DataFrame, quantiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Return each date's active user count and approximate quantiles of views per user."""
    user_days = filter_not_null(feed, "user_id", "time").groupBy(
        F.to_date("time").alias("date"), "user_id"
    )
    values = F.percentile_approx(
        "views", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        user_days.agg(measures.views())
        .groupBy("date")
        .agg(
            F.count("*").alias("users"),
            *(values[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all users and posts that account for at least ``min_share`` of feed rows.

    Items below half that share are never returned. A single pass builds one frequent-items sketch
    per task. The sketches are merged in two stages so that no task has to read all of them.
    """
    num_counters = F.lit(ceil(_COUNTERS_PER_HEAVY_HITTER / min_share))
    ids = feed.select(F.col("user_id").alias("user"), F.col("post_id").alias("post"))
    ids = filter_not_null(ids.unpivot([], None, "kind", "id"), "id")
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    grouped_ids = ids.withColumn("group", merge_group).groupBy("kind", "group")
    partial_sketches = grouped_ids.agg(
        F.call_function("approx_top_k_accumulate", F.col("id"), num_counters).alias(
            "sketch"
        ),
        F.count("*").alias("total_events"),
    )
    merged_sketches = partial_sketches.groupBy("kind").agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        *measures.sum_columns("total_events"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(ceil(2 / min_share))
    )
    return (
        merged_sketches.select("kind", F.inline(top_k), "total_events")
        .toDF("kind", "id", "events", "total_events")
        .filter(F.col("events") >= 0.75 * min_share * F.col("total_events"))
    )
