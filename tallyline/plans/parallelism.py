"""Parallelism utilities: shuffle sizing and reuse, scan repartitioning and concurrent writes."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

# Sorting or grouping this many narrow rows uses about 100 MB of memory.
ROWS_PER_TASK = 500_000
TASK_COLUMN = "_task"


@dataclass(frozen=True)
class PartitionGroups:
    """A partition ``value`` derived from the shuffle keys, such as a date, and row counts per value."""

    value: Column
    sizes: Mapping[object, int]

    def deal(self, df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
        """Split consecutive groups into evenly sized partitions, identified by ``TASK_COLUMN``.

        A row's offset in its group is the hash of its keys, so a large group spans many partitions.
        """
        sizes = list(self.sizes.values())
        boundaries = pa.table(
            {"_group": list(self.sizes), "_size": sizes, "_end": [*accumulate(sizes)]}
        )
        boundaries = F.broadcast(df.sparkSession.createDataFrame(boundaries))
        with_boundaries = df.join(
            boundaries, self.value.eqNullSafe(F.col("_group")), "left"
        )
        position = F.col("_end") - 1 - F.pmod(F.xxhash64(*keys), "_size")
        partition_id = (position * num_partitions / sum(sizes)).cast("int")
        return with_boundaries.select(
            *df.columns, partition_id.alias(TASK_COLUMN)
        ).repartitionById(num_partitions, TASK_COLUMN)


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: str, stored_in: PartitionGroups | None = None
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for up to ``row_count`` rows.

    Spark never exceeds the configured shuffle partition count on its own, so the data each task
    sorts or groups would grow with the input. Later steps on the same keys reuse this shuffle.

    If ``stored_in`` describes the output partitions, rows are distributed by those when that needs
    no extra memory. The write and any steps with ``TASK_COLUMN`` in their keys then reuse the shuffle.
    """
    if row_count <= ROWS_PER_TASK:
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = ceil(row_count / ROWS_PER_TASK)
    if stored_in and num_partitions > cores:
        # These tasks also sort for the write, so the partition count is doubled. Doubling must not
        # cross the bypass merge threshold, above which map tasks buffer rows in memory.
        conf = df.sparkSession.sparkContext.getConf()
        bypass_threshold = int(
            conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
        )
        if not num_partitions <= bypass_threshold < 2 * num_partitions:
            return stored_in.deal(df, 2 * num_partitions, *keys)
    return df.repartition(max(num_partitions, cores), *keys)


@contextmanager
def kept_by(scan: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Cache a scan partitioned and sorted by ``keys``, so repeated joins shuffle only the other side.

    Lineage is preserved, so cached blocks are recomputed after executor loss.
    """
    num_partitions = max(scan.rdd.getNumPartitions(), 1)
    partitioned_df = scan.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    try:
        yield partitioned_df.persist()
    finally:
        partitioned_df.unpersist()


def ensure_min_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores ahead of expensive per-row work.

    Pages compress so well that a file too small to split can still be slow to parse. An input
    with enough partitions is returned unchanged, so large tables are never shuffled for this.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently. All finish before the first failure is raised."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
