"""Daily and weekly tables with non-additive distinct counts.

Each job appends per-user aggregates to a batch log, then recomputes the affected periods from it.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.analytics import flow, user_days
from tallyline.analytics.slices import null_label_for, sum_slices
from tallyline.analytics.user_days import Received
from tallyline.functions import measures
from tallyline.functions.calendar import day_literal, get_week_start, week_start
from tallyline.functions.profiles import max_columns
from tallyline.jobs.slice_table import SliceTable
from tallyline.operators.filters import filter_not_null
from tallyline.schemas import DATE, DOUBLE, INT, LONG, STRING, make_schema
from tallyline.sources.tables import DayPartitioner, Table
from tallyline.streaming.arrivals import StreamJob, append_batch_to_log

KPIS_SCHEMA = make_schema(date=DATE, dau=LONG, likes=LONG, views=LONG, ctr=DOUBLE)
USER_FLOW_SCHEMA = make_schema(this_week=DATE, status=STRING, amount=LONG)

_USER_DAYS_SCHEMA = make_schema(date=DATE, user_id=LONG, likes=LONG, views=LONG)
_USER_WEEKS_SCHEMA = make_schema(week=DATE, user_id=LONG)
_ACTIVITY_COUNTS_SCHEMA = make_schema(
    event_date=DATE,
    user_id=LONG,
    receiver_id=LONG,
    gender=INT,
    age=INT,
    os=STRING,
    views=LONG,
    likes=LONG,
    messages=LONG,
)


class DailyKpis(StreamJob):
    """DAU, likes, views and click-through rate per day, from a stream of feed events."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(Table(spark, target, KPIS_SCHEMA, DayPartitioner("date")))
        self._user_days = self._memory(
            "user_days", _USER_DAYS_SCHEMA, DayPartitioner("date"), combine=self._add
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_not_null(stream_df, "time").select(
            F.to_date("time").alias("date"), "user_id", "action"
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        affected_days = self._user_days.sizes_of(batch_df)
        user_days_df = batch_df.groupBy("date", "user_id").agg(
            measures.likes(), measures.views()
        )
        append_batch_to_log(self._user_days, batch_id, user_days_df, affected_days)

        daily_kpis = self._user_days.read(affected_days).groupBy("date")
        daily_kpis = daily_kpis.agg(
            F.count_distinct("user_id").alias("dau"),
            *measures.sum_columns("likes", "views")
        )
        self.table.replace(daily_kpis.select("*", measures.ctr()))

    @staticmethod
    def _add(user_days_df: DataFrame) -> DataFrame:
        return user_days_df.groupBy("date", "user_id").agg(
            *measures.sum_columns("likes", "views")
        )


def both_services(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union feed and message events into one stream so the slice table has a single writer."""
    feed = feed.withColumn("in_feed", F.lit(True))
    messages = messages.withColumn("in_feed", F.lit(False))
    return feed.unionByName(messages, allowMissingColumns=True)


class DailySlices(StreamJob):
    """Maintains the slice table from a stream created by ``both_services``."""

    def __init__(
        self, spark: SparkSession, target: str, received: Received = Received.LEGACY
    ) -> None:
        super().__init__(SliceTable(spark, target, received))
        self._received = received
        self._tallies = self._memory(
            "tallies", _ACTIVITY_COUNTS_SCHEMA, DayPartitioner(), combine=self._add
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = filter_not_null(stream_df, "time").drop(
            "post_id", "source", "loaded_at"
        )
        return events_df.withColumn("event_date", F.to_date("time"))

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        affected_days = self._tallies.sizes_of(batch_df)
        feed_counts_df = user_days.preaggregate_feed(batch_df.filter(F.col("in_feed")))
        message_counts_df = user_days.preaggregate_messages(
            batch_df.filter(~F.col("in_feed"))
        )
        batch_counts_df = feed_counts_df.unionByName(
            message_counts_df, allowMissingColumns=True
        )
        append_batch_to_log(self._tallies, batch_id, batch_counts_df, affected_days)

        counts_df = self._tallies.read(affected_days)
        daily_feed_df = user_days.finalize_feed_aggregates(
            filter_not_null(counts_df, "views")
        )
        pair_counts_df = user_days.merge_message_aggregates(
            filter_not_null(counts_df, "messages")
        )
        daily_messages_df = user_days.finalize_message_aggregates(
            pair_counts_df, self._received
        )
        null_label = null_label_for(self._received)
        self.table.replace(
            sum_slices(daily_feed_df, daily_messages_df, null_label=null_label)
        )

    @staticmethod
    def _add(counts_df: DataFrame) -> DataFrame:
        """Merge partial counts, keeping the nulls that distinguish feed rows from message rows."""
        grouped = counts_df.groupBy(
            "event_date", "user_id", "receiver_id", "os", F.isnull("messages")
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("views", "likes", "messages"))
        return grouped.agg(*sum_exprs, *max_columns("gender", "age"))


class WeeklyFlow(StreamJob):
    """New, retained and churned users per week, from a stream of feed events.

    ``today`` is called on every batch to get the run date, so the job can run across weeks.
    """

    def __init__(
        self, spark: SparkSession, target: str, today: Callable[[], date] = date.today
    ) -> None:
        super().__init__(
            Table(spark, target, USER_FLOW_SCHEMA, DayPartitioner("this_week"))
        )
        self._user_weeks = self._memory(
            "user_weeks",
            _USER_WEEKS_SCHEMA,
            DayPartitioner("week"),
            combine=lambda df: df.distinct(),
        )
        self._today = today

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_not_null(stream_df, "user_id", "time")
        return valid_df.select(week_start("time").alias("week"), "user_id")

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        """Recompute the statuses that depend on new activity: those of its week and the next.

        Also backfills weeks that were skipped earlier because they had not started yet.
        """
        batch_weeks = self._user_weeks.sizes_of(batch_df)
        run_date = self._today()
        append_batch_to_log(
            self._user_weeks, batch_id, batch_df.distinct(), batch_weeks
        )
        expected_weeks = {week + flow.WEEK for week in self._user_weeks.partitions()}
        stale_weeks = {*batch_weeks, *(week + flow.WEEK for week in batch_weeks)}
        stale_weeks |= expected_weeks - (
            set(self.table.partitions()) - {get_week_start(run_date)}
        )

        user_weeks_df = self._user_weeks.current(
            stale_weeks | {week - flow.WEEK for week in stale_weeks}
        )
        statuses_df = flow.assign_user_statuses(user_weeks_df, run_date)
        statuses_df = statuses_df.filter(
            F.col("this_week").isin(*map(day_literal, stale_weeks))
        )
        self.table.replace(
            flow.count_statuses(statuses_df, F.count("*")), covering=stale_weeks
        )
