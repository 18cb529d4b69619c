"""Deterministic user sampling, for exploring per-user metrics on less data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.filters import filter_not_null

SAMPLE_FRACTION = 0.1

_HASH_BUCKETS = 2**52


def sample_by_user(
    events: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Return all rows for a sampled ``fraction`` of users.

    Membership depends only on a hash of the user ID and seed, so it is consistent across tables
    and stable as new rows arrive. A larger fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("a sample's share lies between 0 and 1")
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), F.col("user_id").cast("long")), F.lit(_HASH_BUCKETS)
    )
    return filter_not_null(events, "user_id").filter(
        bucket < int(fraction * _HASH_BUCKETS)
    )


def count_rows_per_user(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count feed rows and message rows per user."""
    events = feed.select("user_id", F.lit(True).alias("in_feed"))
    events = events.union(messages.select("user_id", F.lit(False)))
    return events.groupBy("user_id").agg(
        F.count_if("in_feed").alias("feed_rows"),
        F.count_if(~F.col("in_feed")).alias("message_rows"),
    )
