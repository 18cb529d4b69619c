"""Streams that pass rows on: distinct feed events, and views matched with their likes."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.analytics.posts import filter_valid_reactions
from tallyline.functions import measures
from tallyline.functions.calendar import interval, seconds_between, slot_start
from tallyline.operators.joins import prefilter_by_join_keys
from tallyline.plans.lineage import staged
from tallyline.plans.parallelism import PartitionGroups, repartition_by_row_count
from tallyline.schemas import FEED_EVENT_SCHEMA, LONG, STRING, TIME, make_schema
from tallyline.sources.tables import BatchLog, DayPartitioner, PartitionSizes
from tallyline.streaming.arrivals import StreamJob, append_batch_to_log

LIKED_VIEWS_SCHEMA = make_schema(
    user_id=LONG, post_id=LONG, view_time=TIME, like_time=TIME, delay_seconds=LONG
)

_USER_POST_KEYS = ("user_id", "post_id")
_REACTIONS_SCHEMA = make_schema(user_id=LONG, post_id=LONG, action=STRING, time=TIME)


def _append_deduplicated(
    log: BatchLog, batch_id: str, batch_df: DataFrame
) -> PartitionSizes:
    """Append distinct rows not found in other batches. Duplicates always share a day partition.

    New and existing rows are deduplicated in one shuffle sized by row count. A large batch is
    written by the same tasks, unless existing rows dominate and that would produce small files.
    """
    partition_sizes = log.sizes_of(batch_df)
    columns = batch_df.columns
    batch_row_count = sum(partition_sizes.values())
    existing_df = (
        log.read(partition_sizes).filter(F.col("batch") != batch_id).select(*columns)
    )
    candidates_df = prefilter_by_join_keys(
        existing_df, batch_df, columns, batch_row_count
    )
    # Existing rows are distinct, so the batch's row count bounds the prefiltered row count.
    shuffle_sizes = Counter(partition_sizes) + Counter(
        log.sizes_of(existing_df) if candidates_df is existing_df else partition_sizes
    )
    partition_groups = (
        PartitionGroups(log.partitioning.value(), shuffle_sizes)
        if 2 * batch_row_count > shuffle_sizes.total()
        else None
    )
    combined_df = batch_df.withColumn("is_new", F.lit(True)).union(
        candidates_df.withColumn("is_new", F.lit(False))
    )
    combined_df = repartition_by_row_count(
        combined_df, shuffle_sizes.total(), *columns, stored_in=partition_groups
    )
    grouped = combined_df.groupBy(*combined_df.drop("is_new").columns)
    deduplicated_df = (
        grouped.agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    append_batch_to_log(log, batch_id, deduplicated_df, partition_sizes)
    return partition_sizes


class DeduplicatedFeed(StreamJob):
    """Deduplicates feed events, regardless of how often or how late they are redelivered."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(
            BatchLog(spark, target, FEED_EVENT_SCHEMA, DayPartitioner(of="time"))
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*FEED_EVENT_SCHEMA.names)

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        _append_deduplicated(self.table, batch_id, batch_df)


class LikedViews(StreamJob):
    """Joins views to likes up to ``within`` later on user and post, in any arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        within: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(
            BatchLog(spark, target, LIKED_VIEWS_SCHEMA, DayPartitioner(of="view_time"))
        )
        # Views and likes are read separately; sorting by action lets each scan skip Parquet pages.
        self._reactions = self._memory(
            "reactions",
            _REACTIONS_SCHEMA,
            DayPartitioner(of="time"),
            sorted_by=["action"],
        )
        self._within = within

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_reactions(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        """Emit each match in the batch where the second of its two events arrives."""
        # List partitions before appending the batch: if none is in range, Spark plans only one join.
        existing_days = self._reactions.partitions()
        affected_days = _append_deduplicated(self._reactions, batch_id, batch_df)
        search_range = self._within + timedelta(days=1)
        nearby_days = [
            day
            for day in existing_days
            if any(abs(day - batch_day) < search_range for batch_day in affected_days)
        ]
        is_new = F.col("batch") == batch_id
        new_df = self._reactions.read(affected_days).filter(is_new)
        existing_df = self._reactions.read(nearby_days).filter(~is_new)
        candidates_df = prefilter_by_join_keys(
            existing_df, new_df, _USER_POST_KEYS, sum(affected_days.values())
        )
        with staged(
            self._match(new_df, new_df.union(candidates_df)).union(
                self._match(candidates_df, new_df)
            )
        ) as matches_df:
            append_batch_to_log(self.table, batch_id, matches_df)

    def _match(self, view_source_df: DataFrame, like_source_df: DataFrame) -> DataFrame:
        """Range join each like to views, searching only its time bucket and the previous one."""
        bucket_width = max(self._within, timedelta(seconds=1))
        time_bucket = slot_start("time", bucket_width)
        candidate_buckets = F.explode(
            F.array("slot", F.col("slot") - interval(bucket_width))
        )
        views_df = view_source_df.filter(measures.is_view()).withColumn(
            "slot", time_bucket
        )
        likes_df = like_source_df.filter(measures.is_like()).withColumn(
            "slot", time_bucket
        )
        likes_df = likes_df.withColumn("slot", candidate_buckets)

        join_keys = [*_USER_POST_KEYS, "slot"]
        views_df = views_df.select(*join_keys, F.col("time").alias("view_time"))
        likes_df = likes_df.select(*join_keys, F.col("time").alias("like_time"))
        view_time = F.col("view_time")
        like_time = F.col("like_time")
        is_in_range = like_time.between(view_time, view_time + interval(self._within))
        matches_df = views_df.join(likes_df, join_keys).filter(is_in_range).drop("slot")
        return matches_df.withColumn(
            "delay_seconds", seconds_between(view_time, like_time)
        )
