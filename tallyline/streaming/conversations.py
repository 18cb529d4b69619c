"""Incremental sessionization of messages into conversations between two users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.analytics.messaging import PAIR_KEYS, normalize_user_pairs
from tallyline.functions import measures
from tallyline.functions.calendar import interval
from tallyline.operators.timelines import (
    time_bounds_aggs,
    sessionize,
    session_time_bucket,
)
from tallyline.plans.lineage import staged
from tallyline.schemas import LONG, TIME, make_schema
from tallyline.sources.tables import DayPartitioner, Table
from tallyline.streaming.arrivals import StreamJob

CONVERSATIONS_SCHEMA = make_schema(
    user_a=LONG, user_b=LONG, started_at=TIME, ended_at=TIME, a_to_b=LONG, b_to_a=LONG
)


class Conversations(StreamJob):
    """Sessions per user pair, split on inactivity longer than ``gap`` and partitioned by end date.

    New messages and stored conversations are both treated as time intervals. Merging nearby
    intervals extends a conversation, or combines two when a late message closes the gap.
    """

    def __init__(
        self, spark: SparkSession, target: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(
            Table(
                spark,
                target,
                CONVERSATIONS_SCHEMA,
                DayPartitioner("end_date", of="ended_at"),
            )
        )
        self._gap = gap

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return normalize_user_pairs(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        by_bucket = batch_df.withColumn(
            "slot", session_time_bucket("time", self._gap)
        ).groupBy(*PAIR_KEYS, "slot")
        intervals_df = by_bucket.agg(
            *time_bounds_aggs("time", "time"),
            F.count_if("from_a").alias("a_to_b"),
            F.count_if(~F.col("from_a")).alias("b_to_a"),
        )
        with staged(intervals_df.drop("slot")) as new_df:
            affected_days = self._affected_days(new_df)
            self.table.rewrite(
                batch_id,
                affected_days,
                lambda existing_df: self._unite(existing_df.unionByName(new_df)),
            )

    def _affected_days(self, new_df: DataFrame) -> list[date]:
        """Return days within ``gap`` of a new message and end dates of sessions overlapping them."""
        gap = interval(self._gap)
        date_range = F.sequence(
            F.to_date(F.col("started_at") - gap), F.to_date(F.col("ended_at") + gap)
        )
        nearby_days = {
            day for (day,) in new_df.select(F.explode(date_range)).distinct().collect()
        }
        if not nearby_days:
            return []
        later_days = [
            day
            for day in set(self.table.partitions()) - nearby_days
            if day > min(nearby_days)
        ]
        by_end_date = self.table.read(later_days).groupBy(F.to_date("ended_at"))
        date_bounds = by_end_date.agg(F.to_date(F.min("started_at"))).collect()
        overlapping_partitions = [
            end
            for end, start in date_bounds
            if any(start <= day <= end for day in nearby_days)
        ]
        return [*nearby_days, *overlapping_partitions]

    def _unite(self, intervals_df: DataFrame) -> DataFrame:
        by_session = sessionize(intervals_df, PAIR_KEYS, self._gap, "number").groupBy(
            *PAIR_KEYS, "number"
        )
        return by_session.agg(
            *time_bounds_aggs(), *measures.sum_columns("a_to_b", "b_to_a")
        )
