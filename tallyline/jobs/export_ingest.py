"""Ingest each feed export file from a landing directory exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.urls import from_file_name
from tallyline.plans.lineage import staged
from tallyline.plans.parallelism import run_concurrently
from tallyline.schemas import FEED_EVENT_SCHEMA, STRING, extend_schema, make_schema
from tallyline.sources import exports
from tallyline.sources.tables import BatchLog, DayPartitioner, HashPartitioner
from tallyline.streaming.arrivals import (
    StreamJob,
    create_file_stream_reader,
    append_batch_to_log,
)

EXPORTED_EVENTS_SCHEMA = extend_schema(FEED_EVENT_SCHEMA, file_name=STRING)
REJECTED_LINES_SCHEMA = make_schema(file_name=STRING, reason=STRING, line=STRING)


def read_landing_stream(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the landing directory's text files as a stream of ``file_name`` and ``line`` rows."""
    lines = create_file_stream_reader(spark, files_per_batch).text(
        landing, lineSep="\n"
    )
    file_name = from_file_name(F.col("_metadata.file_name")).alias("file_name")
    return lines.select(file_name, F.col("value").alias("line"))


class ExportIngest(StreamJob):
    """Write valid lines to ``events``, partitioned by event date, and the rest to ``quarantine``.

    The stream checkpoint tracks processed files, so a rerun loads only new ones.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(
            BatchLog(
                spark,
                f"{target}/events",
                EXPORTED_EVENTS_SCHEMA,
                DayPartitioner(of="time"),
            )
        )
        self.quarantine = BatchLog(
            spark,
            f"{target}/quarantine",
            REJECTED_LINES_SCHEMA,
            HashPartitioner("reason", 1),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return exports.validate_lines(stream)

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        is_valid = F.isnull("reason")
        with staged(batch_df) as lines:
            run_concurrently(
                batch_df.sparkSession,
                [
                    lambda: append_batch_to_log(
                        self.table, batch_id, lines.filter(is_valid)
                    ),
                    lambda: append_batch_to_log(
                        self.quarantine, batch_id, lines.filter(~is_valid)
                    ),
                ],
            )

    def result(self) -> DataFrame:
        return self.table.read().select("file_name", *FEED_EVENT_SCHEMA.names)
