"""File stream readers and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tallyline.functions.calendar import format_duration
from tallyline.sources.inputs import INPUT_SCHEMAS
from tallyline.sources.tables import (
    BatchLog,
    DayPartitioner,
    HashPartitioner,
    PartitionSizes,
    Table,
)

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age."""
    reader = spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    input_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of the named input."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(INPUT_SCHEMAS[input_name])
        .parquet(input_dir)
    )


def append_batch_to_log(
    log: BatchLog,
    batch_id: str,
    df: DataFrame,
    partition_sizes: PartitionSizes | None = None,
) -> None:
    """Append a micro-batch and compact its partitions. Earlier batches are never replayed."""
    partition_sizes = log.sizes_of(df) if partition_sizes is None else partition_sizes
    log.add(batch_id, df, partition_sizes)
    log.compact(partition_sizes, is_final=lambda other_id: other_id != batch_id)


class StreamJob(ABC):
    """Base class for jobs that incrementally update ``table`` from a stream.

    The checkpoint and state tables are stored inside the table directory, hidden from readers,
    so all three are moved or reset together. Only one stream may write to a table.
    """

    def __init__(self, table: Table) -> None:
        self.table = table

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply filters and projections. Only those applied here are pushed down to the scan."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process a prepared micro-batch. Must be idempotent, as it is replayed after a failure."""

    def start(
        self, stream_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` by default."""
        trigger = (
            {"processingTime": format_duration(every)}
            if every
            else {"availableNow": True}
        )
        writer = self.prepare(stream_df).writeStream.trigger(**trigger)
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self.absorb(batch_df, str(batch_id))
        )
        return writer.option("checkpointLocation", self._own_path("checkpoint")).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read().drop("batch")

    def _memory(
        self,
        name: str,
        schema: StructType,
        partitioning: DayPartitioner | HashPartitioner,
        **options,
    ) -> BatchLog:
        return BatchLog(
            self.table.spark, self._own_path(name), schema, partitioning, **options
        )

    def _own_path(self, name: str) -> str:
        return f"{self.table.path}/_stream/{name}"
