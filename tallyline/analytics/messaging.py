"""Messaging metrics: user pair statistics, reply times, connected components and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.calendar import seconds_between
from tallyline.operators import graphs
from tallyline.operators.ranking import exact_median
from tallyline.operators.timelines import asof_self_join
from tallyline.plans.lineage import checkpoint_dataframe

PAIR_KEYS = ("user_a", "user_b")
PAGERANK_ITERATIONS = 10


def _exclude_self_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("user_id") != F.col("receiver_id"))


def _build_edges(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("user_id").alias("src"), F.col("receiver_id").alias("dst")
    )


def normalize_user_pairs(messages: DataFrame) -> DataFrame:
    """Key each message by (smaller id, larger id), with its ``time`` and ``from_a`` direction flag.

    Self-messages and messages with a null sender or receiver are dropped.
    """
    return _exclude_self_messages(messages).select(
        F.least("user_id", "receiver_id").alias("user_a"),
        F.greatest("user_id", "receiver_id").alias("user_b"),
        (F.col("user_id") < F.col("receiver_id")).alias("from_a"),
        "time",
    )


def compute_pair_stats(messages: DataFrame) -> DataFrame:
    """Compute message counts by direction, reciprocity, time range and active days per pair."""
    a_to_b = F.count_if("from_a")
    b_to_a = F.count_if(~F.col("from_a"))
    return (
        normalize_user_pairs(messages)
        .groupBy(*PAIR_KEYS)
        .agg(
            a_to_b.alias("a_to_b"),
            b_to_a.alias("b_to_a"),
            ((a_to_b > 0) & (b_to_a > 0)).alias("mutual"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count_distinct(F.to_date("time")).alias("active_days"),
        )
    )


def find_replies(messages: DataFrame) -> DataFrame:
    """Return messages that directly follow one from the other user, with the ``delay`` in seconds.

    Within a pair, messages are ordered by time, then by sender id. Duplicate rows count once.
    """
    from_a = F.col("from_a")
    joined = asof_self_join(
        normalize_user_pairs(messages),
        PAIR_KEYS,
        tie_break=~from_a,
        marks={"last_a": from_a, "last_b": ~from_a},
    )
    prev_time = F.greatest("last_a", "last_b")
    prev_from_b = F.col("last_b").eqNullSafe(prev_time)
    return joined.filter(prev_time.isNotNull() & (from_a == prev_from_b)).select(
        F.when(from_a, F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
        F.when(from_a, F.col("user_b")).otherwise(F.col("user_a")).alias("partner_id"),
        seconds_between(prev_time, "time").alias("delay"),
    )


def compute_reply_times(messages: DataFrame) -> DataFrame:
    """Compute reply count, distinct partners, and median and maximum delay per replying user."""
    replies = checkpoint_dataframe(find_replies(messages))
    user_stats = replies.groupBy("user_id").agg(
        F.count("*").alias("replies"),
        F.count_distinct("partner_id").alias("partners"),
        F.max("delay").alias("max_seconds"),
    )
    medians = exact_median(replies, "user_id", "delay", "median_seconds")
    return user_stats.join(medians, "user_id").select(
        "user_id", "replies", "partners", "median_seconds", "max_seconds"
    )


def find_connected_components(messages: DataFrame) -> DataFrame:
    """Assign each sender and receiver to a connected component of the message graph."""
    return graphs.connected_components(_build_edges(messages)).withColumnRenamed(
        "node", "user_id"
    )


def compute_influence_scores(
    messages: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each user's PageRank ``score``, treating each message to another user as an edge."""
    scores = graphs.page_rank(
        _build_edges(_exclude_self_messages(messages)), iterations
    )
    return scores.withColumnRenamed("node", "user_id")
