"""Exact active user counts.

Distinct counts shuffle on both period and user, so high-volume days and accounts do not cause
partition skew.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import measures
from tallyline.functions.calendar import month_name, month_start, week_start
from tallyline.functions.profiles import AgeGroups, gender_label
from tallyline.operators.filters import filter_not_null

CUBE_DIMENSIONS = ("os", "gender", "age_group")


def _count_active_users(feed: DataFrame, period: Column) -> DataFrame:
    return (
        filter_not_null(feed, "time")
        .groupBy(period)
        .agg(F.count_distinct("user_id").alias("users"))
    )


def _rank_periods_by_users(period_counts: DataFrame, period_col: str) -> DataFrame:
    """Rank periods by descending user count. Expects one row per calendar period."""
    rank = F.row_number().over(Window.orderBy(F.desc("users"), period_col))
    return period_counts.withColumn("ranking", rank.cast("long")).orderBy("ranking")


def count_daily_active_users(feed: DataFrame) -> DataFrame:
    """Count distinct ``users`` for each ``date`` in the feed, regardless of action."""
    return _count_active_users(feed, F.to_date("time").alias("date"))


def count_weekly_active_users(feed: DataFrame) -> DataFrame:
    """Count distinct ``users`` per calendar ``week`` (starting Monday), ranked highest first."""
    return _rank_periods_by_users(
        _count_active_users(feed, week_start("time").alias("week")), "week"
    )


def count_monthly_active_users(feed: DataFrame) -> DataFrame:
    """Count distinct ``users`` per calendar ``month``, with month names, ranked highest first."""
    monthly_counts = _count_active_users(feed, month_start("time").alias("month"))
    labeled = monthly_counts.select(
        "month", month_name("month").alias("month_name"), "users"
    )
    return _rank_periods_by_users(labeled, "month")


def count_rolling_active_users(
    feed: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Count daily, rolling-window and cumulative distinct users for each active date.

    ``stickiness`` is DAU divided by the longest window's count. An active day counts its user in a
    window until their next active day or until the window expires. Each count is therefore a
    running sum of +1/-1 deltas by date, which avoids exploding rows for every day of a window.
    """
    window_sizes = {"dau": 1, **{f"users_{days}d": days for days in window_days}}
    count_cols = [*window_sizes, "users_ever"]
    deltas_by_date = _build_rolling_count_deltas(feed, window_sizes).groupBy("date")
    daily_deltas = deltas_by_date.agg(*measures.sum_columns("entries", *count_cols))
    cumulative_window = Window.orderBy("date")
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_cols}
        )
        .filter(F.col("entries") > 0)
        .select("date", *count_cols)
        .withColumn(
            "stickiness", F.col("dau") / F.col(max(window_sizes, key=window_sizes.get))
        )
    )


def _build_rolling_count_deltas(
    feed: DataFrame, window_sizes: dict[str, int]
) -> DataFrame:
    """For each active user-day, emit one increment row plus one decrement row per window."""
    user_window = Window.partitionBy("user_id").orderBy("date")
    user_days = (
        filter_not_null(feed, "user_id", "time")
        .select("user_id", F.to_date("time").alias("date"))
        .distinct()
        .withColumn("is_first", F.lag("date").over(user_window).isNull().cast("int"))
        .withColumn("next", F.lead("date").over(user_window))
    )

    def build_delta(day: Column, **amounts: Column | int) -> Column:
        cols = [
            F.lit(amounts.get(c, 0)).alias(c)
            for c in ("entries", "users_ever", *window_sizes)
        ]
        return F.struct(day.alias("date"), *cols)

    increments = dict.fromkeys(window_sizes, 1)
    deltas = [
        build_delta(
            F.col("date"), entries=1, users_ever=F.col("is_first"), **increments
        )
    ]
    for name, size in window_sizes.items():
        deltas.append(
            build_delta(F.least("next", F.date_add("date", size)), **{name: -1})
        )
    return user_days.select(F.inline(F.array(*deltas)))


def compute_service_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count users per date who only used the feed, only sent messages, or did both."""

    def tag_activity(events: DataFrame, is_feed: bool) -> DataFrame:
        valid_events = filter_not_null(events, "user_id", "time")
        return valid_events.select(
            F.to_date("time").alias("date"), "user_id", F.lit(is_feed).alias("feed")
        )

    used_feed = F.col("read")
    sent_message = F.col("wrote")
    return (
        tag_activity(feed, True)
        .union(tag_activity(messages, False))
        .groupBy("date", "user_id")
        .agg(F.bool_or("feed").alias("read"), F.bool_or(~F.col("feed")).alias("wrote"))
        .groupBy("date")
        .agg(
            F.count_if(~sent_message).alias("feed_only"),
            F.count_if(~used_feed).alias("messages_only"),
            F.count_if(used_feed & sent_message).alias("both_services"),
            F.count("*").alias("users"),
        )
    )


def build_audience_cube(
    feed: DataFrame, age_groups: AgeGroups = AgeGroups()
) -> DataFrame:
    """Aggregate monthly users, views and likes for every subset of os, gender and age group.

    ``rolled_up`` is the grouping ID bitmask (os = 4, gender = 2, age group = 1) and distinguishes
    subtotals from null values. Events are pre-aggregated by user and month before being expanded
    into the eight grouping sets.
    """
    user_months = (
        filter_not_null(feed, "time")
        .groupBy(
            month_start("time").alias("month"),
            "os",
            gender_label(F.col("gender")).alias("gender"),
            age_groups.label(F.col("age")).alias("age_group"),
            "user_id",
        )
        .agg(measures.views(), measures.likes())
    )
    grouping_sets = [
        ["month", *dimensions]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dimensions in combinations(CUBE_DIMENSIONS, size)
    ]
    return (
        user_months.groupingSets(grouping_sets, "month", *CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count_distinct("user_id").alias("users"),
            *measures.sum_columns("views", "likes"),
        )
        .select("month", "rolled_up", *CUBE_DIMENSIONS, "users", "views", "likes")
    )
