"""Cohort retention and activation funnel metrics by acquisition source."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import measures
from tallyline.functions.calendar import day_literal
from tallyline.functions.profiles import first_touch_key
from tallyline.operators.filters import filter_not_null
from tallyline.operators.joins import HotKeys
from tallyline.plans.lineage import checkpoint_dataframe


def get_active_periods(feed: DataFrame, period: Column, period_name: str) -> DataFrame:
    """Return one row per user and active period, with the user's first-touch ``source``."""
    first_touches = (
        filter_not_null(feed, "user_id", "time")
        .groupBy("user_id", period.alias(period_name), "source")
        .agg(F.min("time").alias("first_time"))
        .groupBy("user_id", period_name)
        .agg(F.min(first_touch_key("first_time")).alias("claim"))
    )
    first_source = F.first("claim.source").over(
        Window.partitionBy("user_id").orderBy(period_name)
    )
    return first_touches.select("user_id", period_name, first_source.alias("source"))


def cohort_retention(
    feed: DataFrame, cohort_date: date, by: str = "source"
) -> DataFrame:
    """Compute dashboard retention: cohort activity per day offset as a percentage of its peak.

    A cohort member is a (user, ``by`` value) pair first seen on the cohort date. Each day, a member
    counts once per distinct ``by`` value its user had that day, and ``days`` is negative if the
    user was active earlier under another value. Neither applies to ``retention_matrix``.

    The feed is scanned once. Active days per user and value are shuffled as bitmaps, 64 days per
    ``block``, and expanded back into rows only for cohort members.
    """
    day_offset = F.datediff(F.to_date("time"), day_literal(cohort_date))
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(day_offset, F.lit(64))
    )
    blocks = filter_not_null(feed, "user_id", "time").groupBy(
        "user_id", by, F.floor(day_offset / 64).cast("int").alias("block")
    )
    is_first_block = F.col("block") == F.min("block").over(
        Window.partitionBy("user_id", by)
    )
    is_member = (
        is_first_block & (F.col("block") == 0) & (F.bit_get("bits", F.lit(0)) == 1)
    )
    peak_active = F.max("active").over(Window.partitionBy(by))
    return (
        blocks.agg(F.bit_or(day_bit).alias("bits"))
        .repartition("user_id")
        .withColumn("member", F.when(is_member, F.struct(by)))
        .withColumn(
            "members", F.collect_list("member").over(Window.partitionBy("user_id"))
        )
        .select(F.inline("members"), "block", "bits")
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.bit_get("bits", "place") == 1)
        .groupBy(by, (64 * F.col("block") + F.col("place")).alias("days"))
        .agg(F.count("*").alias("active"))
        .select(by, "days", (100 * F.col("active") / peak_active).alias("rate"))
    )


def retention_matrix(feed: DataFrame) -> DataFrame:
    """Compute the day-N retention percentage by first active date and first-touch source."""
    first_date = F.first("date").over(Window.partitionBy("user_id").orderBy("date"))
    cohort_window = Window.partitionBy("cohort_date", "source")
    return (
        get_active_periods(feed, F.to_date("time"), "date")
        .withColumn("cohort_date", first_date)
        .groupBy(
            "cohort_date", "source", F.datediff("date", "cohort_date").alias("days")
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", F.max("active_users").over(cohort_window))
        .withColumn("rate", 100 * F.col("active_users") / F.col("cohort_size"))
    )


def build_activation_funnel(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count users per first-touch source, in total and at each step: view, like, message.

    A step counts only if it occurs at or after the user first completed the previous step. One
    aggregate per user covers most cases; only users who liked before any view need a second lookup.
    """
    feed = filter_not_null(feed, "user_id", "time")
    users = checkpoint_dataframe(_get_first_funnel_events(feed))
    liked_before_view = F.col("first_like") < F.col("first_view")
    likes_after_view = _get_first_like_after_view(feed, users, wanted=liked_before_view)
    last_messages = messages.groupBy("user_id").agg(F.max("time").alias("last_message"))
    liked_at = F.when(~liked_before_view, F.col("first_like")).otherwise(
        F.col("later_like")
    )
    return (
        users.join(likes_after_view, "user_id", "left")
        .join(last_messages, "user_id", "left")
        .groupBy("source")
        .agg(
            F.count("*").alias("users"),
            F.count("first_view").alias("viewed"),
            F.count(liked_at).alias("liked"),
            F.count_if(F.col("last_message") >= liked_at).alias("messaged"),
        )
    )


def _get_first_funnel_events(feed: DataFrame) -> DataFrame:
    """Return each user's first-touch source, first view and like times, and like count."""
    event_time = F.col("time")
    return (
        feed.groupBy("user_id", "source")
        .agg(
            F.min(event_time).alias("first_time"),
            F.min(F.when(measures.is_view(), event_time)).alias("first_view"),
            F.min(F.when(measures.is_like(), event_time)).alias("first_like"),
            measures.likes(),
        )
        .groupBy("user_id")
        .agg(
            F.min(first_touch_key("first_time"))["source"].alias("source"),
            F.min("first_view").alias("first_view"),
            F.min("first_like").alias("first_like"),
            *measures.sum_columns("likes"),
        )
    )


def _get_first_like_after_view(
    feed: DataFrame, users: DataFrame, wanted: Column
) -> DataFrame:
    """Return the first like at or after the first view for each user matching ``wanted``.

    All hot user keys are salted, because likes from non-matching users also enter the join.
    """
    likes = feed.filter(measures.is_like()).select("user_id", "time").distinct()
    return (
        HotKeys.of_sizes(users.select("user_id", "likes"))
        .join(likes, users.filter(wanted).select("user_id", "first_view"))
        .filter(F.col("time") >= F.col("first_view"))
        .groupBy("user_id")
        .agg(F.min("time").alias("later_like"))
    )
