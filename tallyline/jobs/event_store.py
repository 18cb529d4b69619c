"""Raw events partitioned by event date, so daily jobs read only the partitions they need."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.calendar import time_literal
from tallyline.plans.parallelism import run_concurrently
from tallyline.sources.inputs import (
    INPUT_SCHEMAS,
    LOAD_TIME_COLUMN,
    enforce_input_schema,
)
from tallyline.sources.tables import BatchLog, DayPartitioner


class EventStore:
    """The event table and quarantine table for one event type, stored under ``root``.

    Other jobs and named queries can read ``root`` as a regular data directory.
    """

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.name = name
        by_day = DayPartitioner(of="time")
        self.events = BatchLog(
            spark, f"{root}/{name}.parquet", INPUT_SCHEMAS[name], by_day
        )
        self.quarantine = BatchLog(
            spark, f"{root}/quarantine/{name}", INPUT_SCHEMAS[name], by_day
        )

    def land(self, batch_id: str, df: DataFrame) -> None:
        """Idempotently append a batch of unmodified rows, quarantining those with a null time.

        Each batch has its own files within a date partition, so late-arriving rows are added
        without rewriting the partition, and a retried batch overwrites only its own partial output.
        If the ``loaded_at`` column is missing, it is set to the current time.
        """
        if LOAD_TIME_COLUMN not in df.columns:
            df = df.withColumn(LOAD_TIME_COLUMN, time_literal(datetime.now()))
        df = enforce_input_schema(df, self.name)
        if self.events.has_applied(batch_id):
            return
        # Write the files for both tables in a single pass over the batch.
        with self.events.drafted(batch_id, df) as staged_batch:
            partition_sizes = self.events.sizes_of(staged_batch.read())
            quarantine_sizes = (
                {None: partition_sizes.pop(None)} if None in partition_sizes else {}
            )
            run_concurrently(
                df.sparkSession,
                [
                    lambda: self.events.take(batch_id, staged_batch, partition_sizes),
                    lambda: self.quarantine.take(
                        batch_id, staged_batch, quarantine_sizes
                    ),
                ],
            )
        self.events.mark_applied(batch_id, partition_sizes)

    def summary(self) -> DataFrame:
        """Return the row count, distinct user count and latest load time per event date.

        Quarantined rows are reported under a null ``event_date``.
        """
        all_events = self.events.read().union(self.quarantine.read())
        by_date = all_events.groupBy(
            F.lit(self.name).alias("table_name"), F.to_date("time").alias("event_date")
        )
        return by_date.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
