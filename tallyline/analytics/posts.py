"""Post performance metrics: totals, rankings, engagement decay and like attribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import measures
from tallyline.functions.calendar import seconds_between
from tallyline.operators.filters import filter_not_null
from tallyline.operators.ranking import get_top_n_rows, add_global_row_number
from tallyline.operators.timelines import asof_self_join

TOP_POSTS_LIMIT = 5

_BUCKETS_PER_DAY = 256


def compute_post_totals(feed: DataFrame) -> DataFrame:
    """Compute views, likes, CTR and distinct users (``coverage``) per post id, including null."""
    coverage = F.count_distinct("user_id").alias("coverage")
    posts = feed.groupBy("post_id").agg(measures.views(), measures.likes(), coverage)
    return posts.select("post_id", "views", "likes", measures.ctr(), "coverage")


def _order_by_likes_desc() -> list[Column]:
    return [F.desc("likes"), F.asc_nulls_last("post_id")]


def rank_posts(feed: DataFrame) -> DataFrame:
    """Return the output of ``compute_post_totals`` with a ``ranking`` by likes."""
    return add_global_row_number(
        compute_post_totals(feed), _order_by_likes_desc(), "ranking"
    )


def get_top_posts(feed: DataFrame, limit: int = TOP_POSTS_LIMIT) -> DataFrame:
    """Return the top ``limit`` rows of ``rank_posts`` without a global sort."""
    return get_top_n_rows(
        compute_post_totals(feed), _order_by_likes_desc(), limit, "ranking"
    )


def _aggregate_post_days(feed: DataFrame) -> DataFrame:
    post_days = filter_not_null(feed, "post_id", "time").groupBy(
        "post_id", F.to_date("time").alias("date")
    )
    return post_days.agg(measures.views(), measures.likes())


def top_posts_by_day(feed: DataFrame, limit: int = TOP_POSTS_LIMIT) -> DataFrame:
    """Return each day's top ``limit`` posts by likes, with their share of the day's likes.

    Posts are first ranked within hash buckets. Only each bucket's top posts and its like total
    reach the daily ranking, which bounds the size of each final window partition.
    """
    bucket_window = Window.partitionBy(
        "date", F.pmod(F.hash("post_id"), F.lit(_BUCKETS_PER_DAY))
    )
    candidates = (
        _aggregate_post_days(feed)
        .filter(F.col("likes") > 0)
        .withColumns(
            {
                "place": F.row_number().over(
                    bucket_window.orderBy(*_order_by_likes_desc())
                ),
                "heat_likes": F.sum("likes").over(bucket_window),
            }
        )
        .filter(F.col("place") <= limit)
    )
    date_window = Window.partitionBy("date")
    daily_likes = F.sum(F.when(F.col("place") == 1, F.col("heat_likes"))).over(
        date_window
    )
    return candidates.select(
        "date",
        F.row_number()
        .over(date_window.orderBy(*_order_by_likes_desc()))
        .alias("ranking"),
        "post_id",
        "likes",
        "views",
        (F.col("likes") / daily_likes).alias("like_share"),
    ).filter(F.col("ranking") <= limit)


def compute_engagement_decay(feed: DataFrame) -> DataFrame:
    """Aggregate post count, views, likes and CTR by days since each post's first event."""
    first_date = F.min("date").over(Window.partitionBy("post_id"))
    totals_by_age = (
        _aggregate_post_days(feed)
        .withColumn("age_days", F.datediff("date", first_date))
        .groupBy("age_days")
        .agg(F.count("*").alias("posts"), *measures.sum_columns("views", "likes"))
    )
    cumulative_window = Window.orderBy("age_days")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(
        F.sum("views").over(cumulative_window), F.sum("views").over(full_window)
    )
    return totals_by_age.select(
        "*", measures.ctr(), share.alias("cumulative_view_share")
    )


def filter_valid_reactions(feed: DataFrame) -> DataFrame:
    """Return views and likes with a non-null user, post and time."""
    required_cols = ["user_id", "post_id", "time"]
    valid_events = filter_not_null(feed, *required_cols).select(
        *required_cols, "action"
    )
    return valid_events.filter(measures.is_view() | measures.is_like())


def attribute_likes(feed: DataFrame) -> DataFrame:
    """Match each distinct like to the user's latest view of the post at or before it, if any."""
    joined = asof_self_join(
        filter_valid_reactions(feed),
        ["user_id", "post_id"],
        tie_break=measures.is_like(),
        marks={"view_time": measures.is_view()},
    )
    return joined.filter(measures.is_like()).select(
        "user_id",
        "post_id",
        F.col("time").alias("like_time"),
        "view_time",
        seconds_between("view_time", "time").alias("delay_seconds"),
    )
