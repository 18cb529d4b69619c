"""What each user did on each day, in the feed and in messages.

Rows without time are dropped, a null ``user_id`` is one user, and repeated rows count. A user's
profile for a day is the largest gender, age and os of their rows, each taken on its own.

Both extracts go through *tallies*: partial sums that can be stored and added up again. The
streaming job keeps tallies instead of events and finishes them with the same code.
"""

from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import measures
from tallyline.functions.profiles import gender_label, max_columns
from tallyline.operators.filters import filter_not_null
from tallyline.operators.joins import join_null_safe

USER_DAY_KEYS = ("event_date", "user_id")
PROFILE_COLUMNS = ("gender", "age", "os")
MEASURE_COLUMNS = (
    "likes",
    "views",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)


class Received(Enum):
    """The two meanings of ``messages_received`` and ``users_received``."""

    #: The slice table's established meaning, kept so that its history stays comparable: both are
    #: the user's own number of rows as sender if anyone wrote to them that day, and otherwise 0.
    LEGACY = "legacy"
    #: The rows addressed to the user, and their distinct senders.
    INBOUND = "inbound"


def _with_event_date(events: DataFrame) -> DataFrame:
    return filter_not_null(events, "time").withColumn("event_date", F.to_date("time"))


def preaggregate_feed(feed: DataFrame) -> DataFrame:
    """Views and likes per user, day and os. With os as a key, events are hashed, not sorted."""
    by_system = _with_event_date(feed).groupBy(*USER_DAY_KEYS, "os")
    return by_system.agg(
        measures.views(), measures.likes(), *max_columns("gender", "age")
    )


def finalize_feed_aggregates(tallies: DataFrame) -> DataFrame:
    """``feed_user_day`` from any number of feed tallies."""
    users = tallies.groupBy("user_id", "event_date")
    users = users.agg(
        *measures.sum_columns("views", "likes"), *max_columns(*PROFILE_COLUMNS)
    )
    labelled = users.withColumn("gender", gender_label(F.col("gender")))
    return labelled.select(*USER_DAY_KEYS, "views", "likes", *PROFILE_COLUMNS)


def build_feed_user_day(feed: DataFrame) -> DataFrame:
    """Views, likes and profile per day and user with any feed row."""
    return finalize_feed_aggregates(preaggregate_feed(feed))


def merge_message_aggregates(tallies: DataFrame) -> DataFrame:
    """Reduce message tallies to one per sender, receiver and day."""
    pairs = tallies.groupBy("user_id", "receiver_id", "event_date")
    return pairs.agg(*measures.sum_columns("messages"), *max_columns(*PROFILE_COLUMNS))


def preaggregate_messages(messages: DataFrame) -> DataFrame:
    """The number of ``messages`` per sender, receiver and day; events are hashed, not sorted."""
    by_system = _with_event_date(messages).groupBy(*USER_DAY_KEYS, "receiver_id", "os")
    count = F.count("*").alias("messages")
    return merge_message_aggregates(by_system.agg(count, *max_columns("gender", "age")))


def finalize_message_aggregates(
    tallies: DataFrame, received: Received = Received.LEGACY
) -> DataFrame:
    """``message_user_day`` from tallies that hold each sender, receiver and day once.

    Each tally is credited to both its ends, so senders and receivers meet without a join.
    """
    as_sender = F.col("as_sender")
    messages = F.col("messages")
    addressed = F.isnotnull("receiver_id")
    signed = F.isnotnull("sender_id")
    ends = tallies.withColumnRenamed("user_id", "sender_id")
    ends = ends.withColumn("as_sender", F.explode(F.lit([True, False])))
    ends = ends.filter(as_sender | addressed)
    user = F.when(as_sender, F.col("sender_id")).otherwise(F.col("receiver_id"))
    users = ends.groupBy(user.alias("user_id"), "event_date").agg(
        measures.total(F.when(as_sender, messages)).alias("own_rows"),
        measures.total(F.when(as_sender & addressed, messages)).alias("messages_sent"),
        measures.total(F.when(~as_sender, messages)).alias("messages_received"),
        F.count_if(as_sender & addressed).alias("users_sent"),
        F.count_if(~as_sender & signed).alias("users_received"),
        *(
            F.max(F.when(as_sender, F.col(name))).alias(name)
            for name in PROFILE_COLUMNS
        ),
    )
    wrote = F.col("own_rows") > 0
    users = users.withColumn("gender", F.when(wrote, gender_label(F.col("gender"))))
    if received is Received.LEGACY:
        echo = F.when(F.col("messages_received") > 0, F.col("own_rows")).otherwise(0)
        users = users.filter(wrote).withColumns(
            {"messages_received": echo, "users_received": echo}
        )
    return users.select(
        *USER_DAY_KEYS,
        "messages_sent",
        "messages_received",
        "users_sent",
        "users_received",
        *PROFILE_COLUMNS,
    )


def build_message_user_day(
    messages: DataFrame, received: Received = Received.LEGACY
) -> DataFrame:
    """Messages and partners, out and in, and the profile per day and sender.

    With ``Received.INBOUND``, users who only receive have a row too, with a null profile.
    """
    return finalize_message_aggregates(preaggregate_messages(messages), received)


def join_user_days(feed_days: DataFrame, message_days: DataFrame) -> DataFrame:
    """Both extracts joined on day, user and profile; the measures of an absent side are null.

    A user whose profile differs between the two services on a day has two rows.
    """
    keys = [*USER_DAY_KEYS, *PROFILE_COLUMNS]
    return join_null_safe(feed_days, message_days, keys, "full").select(
        *keys, *MEASURE_COLUMNS
    )


def build_profile_history(feed: DataFrame) -> DataFrame:
    """Each user's profiles as dated versions: runs of active days with the same three values.

    ``valid_to`` is the first day of the next version, and null for the current one.
    """
    in_order = Window.partitionBy("user_id").orderBy("event_date")
    all_days = in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    profile = F.struct(*PROFILE_COLUMNS)
    days = build_feed_user_day(filter_not_null(feed, "user_id")).withColumns(
        {
            "day_no": F.row_number().over(in_order),
            "days": F.count("*").over(all_days),
            "changed": ~profile.eqNullSafe(F.lag(profile).over(in_order)),
        }
    )
    next_start = F.coalesce(F.lead("day_no").over(in_order), F.col("days") + 1)
    return days.filter("changed").select(
        "user_id",
        F.col("event_date").alias("valid_from"),
        F.lead("event_date").over(in_order).alias("valid_to"),
        *PROFILE_COLUMNS,
        (next_start - F.col("day_no")).alias("active_days"),
    )
