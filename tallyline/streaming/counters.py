"""Streaming counters: each batch is pre-aggregated and added to the stored totals exactly once."""

from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import measures
from tallyline.functions.calendar import format_duration, slot_start
from tallyline.schemas import DOUBLE, LONG, STRING, TIME, make_schema
from tallyline.sources.tables import (
    DEFAULT_BUCKETS,
    BatchLog,
    DayPartitioner,
    HashPartitioner,
    Table,
)
from tallyline.streaming.arrivals import StreamJob, append_batch_to_log

POST_COUNTERS_SCHEMA = make_schema(
    post_id=LONG, views=LONG, likes=LONG, ctr=DOUBLE, first_time=TIME, last_time=TIME
)
ACTIVITY_WINDOWS_SCHEMA = make_schema(
    window_start=TIME, window_end=TIME, os=STRING, events=LONG, views=LONG, likes=LONG
)


class PostCounters(StreamJob):
    """Views, likes, CTR and first and last event time per post. Null post IDs form one group.

    Each batch appends only its partial aggregates; ``result`` merges them on read.
    """

    def __init__(
        self, spark: SparkSession, target: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        partitioner = HashPartitioner("post_id", buckets)
        super().__init__(
            BatchLog(
                spark, target, POST_COUNTERS_SCHEMA, partitioner, combine=self._add
            )
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("post_id", "action", "time")

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        counters_df = batch_df.groupBy("post_id").agg(
            measures.views(),
            measures.likes(),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        append_batch_to_log(
            self.table,
            batch_id,
            counters_df.select("*", measures.ctr()),
            self.table.sizes_of(batch_df),
        )

    def result(self) -> DataFrame:
        return self.table.current()

    @staticmethod
    def _add(counters_df: DataFrame) -> DataFrame:
        totals_df = counters_df.groupBy("post_id").agg(
            *measures.sum_columns("views", "likes"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        return totals_df.select("*", measures.ctr())


class ActivityWindows(StreamJob):
    """Event, view and like counts per OS, in sliding windows of ``length`` every ``slide``."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        length: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
    ) -> None:
        super().__init__(
            Table(
                spark,
                target,
                ACTIVITY_WINDOWS_SCHEMA,
                DayPartitioner(of="window_start"),
            )
        )
        self._length, self._slide = length, slide

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("time", "os", "action")

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        """Upsert window counts, pre-aggregating aligned panes to avoid copying rows per window."""
        microsecond = timedelta(microseconds=1)
        pane_duration = (
            gcd(self._length // microsecond, self._slide // microsecond) * microsecond
        )
        panes = batch_df.withColumn("pane", slot_start("time", pane_duration)).groupBy(
            "pane", "os"
        )
        panes = panes.agg(
            F.count("*").alias("events"), measures.views(), measures.likes()
        )
        sliding_window = F.window(
            "pane", format_duration(self._length), format_duration(self._slide)
        )
        windows_df = panes.withColumn("period", sliding_window)
        window_bounds = {
            "window_start": F.col("period.start"),
            "window_end": F.col("period.end"),
        }
        self.table.merge(batch_id, windows_df.withColumns(window_bounds), self._add)

    @staticmethod
    def _add(windows_df: DataFrame) -> DataFrame:
        by_window = windows_df.groupBy("window_start", "window_end", "os")
        return by_window.agg(*measures.sum_columns("events", "views", "likes"))
