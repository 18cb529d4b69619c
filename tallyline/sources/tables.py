"""Typed, partitioned Parquet tables with writes that are safe to retry after a failure.

A table is a plain directory of Parquet files. Individual partitions are overwritten by Spark or
moved in from staging, so a job lists, reads or replaces only the partitions it affects. A table
supports one writer at a time, and only the writer should open it as a ``Table``.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.plans.lineage import staged
from tallyline.plans.parallelism import TASK_COLUMN, run_concurrently
from tallyline.schemas import (
    DATE,
    INT,
    STRING,
    SchemaError,
    conform_to_schema,
    extend_schema,
)
from tallyline.sources.files import Folder

Partition = date | int | None
PartitionSizes = dict[Partition, int]

DEFAULT_BUCKETS = 8
# A log partition is compacted above FEW_BATCHES if worthwhile, and always above MAX_BATCHES.
FEW_BATCHES = 8
MAX_BATCHES = 24

_METADATA_FILE = "_table.json"
_PENDING_FILE = "pending.json"
_COMMIT_MARKER_PREFIX = "applied-"
_COMPACTED = "(compacted)"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SINGLE_TASK_MAX_ROWS = 50_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayPartitioner:
    """Partitions by a date column, or by the date of the timestamp column ``of``."""

    name: str = "event_date"
    of: str | None = None

    kind = DATE
    parse = staticmethod(date.fromisoformat)

    def value(self) -> Column:
        return F.to_date(self.of or self.name)


@dataclass(frozen=True)
class HashPartitioner:
    """Partitions into a fixed number of buckets by hashing a key column."""

    key: str
    buckets: int = DEFAULT_BUCKETS

    name = "bucket"
    kind = INT
    parse = staticmethod(int)

    def value(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")


class Table:
    """A table at ``path``, created if missing or validated against the given schema and layout.

    ``subfolders`` lists subpartition columns. A write overwrites only the subpartitions that
    receive rows, which makes writing a named batch idempotent. ``settings`` define the semantics
    of the data and, like the schema, cannot change. New files are sorted by the ``sorted_by``
    columns, so filters on those columns can skip Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: DayPartitioner | HashPartitioner,
        subfolders: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning
        self._stored_schema = extend_schema(
            schema, **{partitioning.name: partitioning.kind}
        )
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._changes = Folder(spark, f"{self.path}/_changes")
        self._layout = [partitioning.name, *subfolders]
        self._sorted_by = sorted_by
        self._create_or_check(settings or {})
        self._finish_pending_change()

    def partitions(self) -> list[Partition]:
        """List the partitions that have a directory."""
        prefix = f"{self.partitioning.name}="
        raw_values = [
            name[len(prefix) :]
            for name in self._folder.names()
            if name.startswith(prefix)
        ]
        return [self._parse(raw_value) for raw_value in raw_values]

    def sizes_of(self, df: DataFrame) -> PartitionSizes:
        """Count the rows of ``df`` per target partition (day or bucket)."""
        return dict(df.groupBy(self.partitioning.value()).count().collect())

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        paths = [self.path]
        if partitions is not None:
            dir_names = sorted(
                {self._folder_name(partition) for partition in partitions}
            )
            paths = [
                f"{self.path}/{name}" for name in dir_names if self._folder.has(name)
            ]
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def replace(self, df: DataFrame, covering: Iterable[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df``, matching columns by name.

        Partitions in ``covering`` that receive no rows are truncated. ``df`` must not derive from
        the data it replaces, or a failure could cause data loss; use ``rewrite`` in that case.
        """
        with staged(
            conform_to_schema(df, self.schema, self.path), self._changes
        ) as staged_df:
            self._overwrite(staged_df, self.sizes_of(staged_df), covering)

    def rewrite(
        self,
        change: str,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite partitions by applying ``transform`` to their rows, once per change name.

        The output is fully staged before the table is modified. After a failure, the next writer
        to open the table completes the change from staging, so no rows are lost or duplicated.
        """
        self._finish_pending_change()
        if self.has_applied(change):
            return
        with self._changes.staging() as staging_dir:
            transformed_df = conform_to_schema(
                transform(self.read(partitions)), self.schema, self.path
            )
            output_df = transformed_df.withColumn(
                self.partitioning.name, self.partitioning.value()
            )
            sorted_df = output_df.sortWithinPartitions(self.partitioning.name)
            sorted_df.write.parquet(f"{self._changes.path}/{staging_dir}")
            covering = [self._format(partition) for partition in partitions]
            pending = {"change": change, "staged": staging_dir, "covering": covering}
            self._changes.create_text(_PENDING_FILE, json.dumps(pending))
            self._finish_pending_change()

    def merge(
        self, change: str, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``df`` once per change, using ``combine`` to reduce existing and new rows."""
        if self.has_applied(change):
            return
        with staged(
            conform_to_schema(df, self.schema, self.path), self._changes
        ) as updates_df:
            affected_partitions = self.sizes_of(updates_df)
            self.rewrite(
                change,
                affected_partitions,
                lambda existing_df: combine(existing_df.unionByName(updates_df)),
            )

    def has_applied(self, change: str) -> bool:
        """Return whether the named change has been committed."""
        return self._changes.has(self._receipt(change))

    def mark_applied(self, change: str, partitions: Iterable[Partition] = ()) -> None:
        """Mark a change made of idempotent writes as committed, recording its partitions."""
        commit_marker = {
            "change": change,
            "covering": list(map(self._format, partitions)),
        }
        self._changes.create_text(self._receipt(change), json.dumps(commit_marker))

    def applied_changes(self) -> list[str]:
        """List the names of all committed changes."""
        marker_names = (
            name
            for name in self._changes.names()
            if name.startswith(_COMMIT_MARKER_PREFIX)
        )
        return [
            unquote(name.removeprefix(_COMMIT_MARKER_PREFIX)) for name in marker_names
        ]

    def touched_by(self, change: str) -> list[Partition]:
        """Return a committed change's partitions, or all partitions if its marker is empty."""
        commit_marker = self._changes.read_text(self._receipt(change))
        if not commit_marker:
            return self.partitions()
        return list(map(self._parse, json.loads(commit_marker)["covering"]))

    def _create_or_check(self, settings: Mapping[str, str]) -> None:
        metadata = {
            "columns": self.schema.simpleString(),
            "partitioning": vars(self.partitioning),
            "folders": self._layout,
            **settings,
        }
        if self._folder.has(_METADATA_FILE):
            stored_metadata = json.loads(self._folder.read_text(_METADATA_FILE))
            if stored_metadata != metadata:
                raise SchemaError(
                    f"{self.path} was created as {stored_metadata}, not as {metadata}"
                )
        elif any(not name.startswith(("_", ".")) for name in self._folder.names()):
            raise SchemaError(
                f"{self.path} holds other data; choose an empty folder for the table"
            )
        else:
            self._folder.create_text(_METADATA_FILE, json.dumps(metadata))
            _log.info("%s: created", self.path)

    def _finish_pending_change(self) -> None:
        if not self._changes.has(_PENDING_FILE):
            return
        pending = json.loads(self._changes.read_text(_PENDING_FILE))
        staging_path = f"{self._changes.path}/{pending['staged']}"
        staged_df = self.spark.read.schema(self._stored_schema).parquet(staging_path)
        self._apply(staged_df, list(map(self._parse, pending["covering"])))
        self._changes.rename(_PENDING_FILE, self._receipt(pending["change"]))
        _log.info("%s: applied change %s", self.path, pending["change"])

    def _apply(self, df: DataFrame, covering: list[Partition]) -> None:
        self._overwrite(df.select(*self.schema.names), self.sizes_of(df), covering)

    def _overwrite(
        self,
        df: DataFrame,
        partition_sizes: PartitionSizes,
        covering: Iterable[Partition] = (),
    ) -> None:
        if partition_sizes:
            self._write(df, partition_sizes)
            _log.info(
                "%s: %d partitions are up to date", self.path, len(partition_sizes)
            )
        for name in map(self._folder_name, set(covering) - set(partition_sizes)):
            if self._folder.has(name):
                self.read([]).drop(*self._layout).write.parquet(
                    f"{self.path}/{name}", "overwrite"
                )

    def _write(
        self, df: DataFrame, partition_sizes: PartitionSizes | None = None
    ) -> None:
        """Write one file per partition if all are known to be small; otherwise rebalance by size.

        Data with a ``TASK_COLUMN`` is already repartitioned and is written without a shuffle.
        """
        partition_column = self.partitioning.name
        output_df = df.withColumn(partition_column, self.partitioning.value())
        if TASK_COLUMN in df.columns:
            output_df = output_df.drop(TASK_COLUMN)
        elif (
            partition_sizes is None
            or max(partition_sizes.values()) > _SINGLE_TASK_MAX_ROWS
        ):
            output_df = output_df.hint("rebalance", partition_column)
        else:
            num_tasks = min(
                len(partition_sizes), self.spark.sparkContext.defaultParallelism
            )
            output_df = output_df.repartition(num_tasks, partition_column)
        writer = self._writer(output_df, self._layout)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite"
        )

    def _writer(self, df: DataFrame, folders: Sequence[str]) -> DataFrameWriter:
        """Build a partitioned writer. Sorting by partition columns first avoids a second sort."""
        if self._sorted_by:
            df = df.sortWithinPartitions(*folders, *self._sorted_by)
        return df.write.partitionBy(*folders)

    def _folder_name(self, partition: Partition) -> str:
        return f"{self.partitioning.name}={self._format(partition)}"

    def _parse(self, text: str) -> Partition:
        return None if text == _NULL_PARTITION else self.partitioning.parse(text)

    @staticmethod
    def _format(partition: Partition) -> str:
        return _NULL_PARTITION if partition is None else str(partition)

    @staticmethod
    def _receipt(change: str) -> str:
        return _COMMIT_MARKER_PREFIX + quote(change, safe="")


class BatchLog(Table):
    """A table that appends named batches, so write cost depends only on the batch size.

    Each row has a ``batch`` column. If batches contain updates, ``combine`` reduces the rows to one
    per key: ``current`` merges on read, and ``compact`` persists the merged result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: DayPartitioner | HashPartitioner,
        subfolders: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self._combine = combine
        log_schema = extend_schema(schema, batch=STRING)
        subpartition_columns = [*subfolders, "batch"]
        super().__init__(
            spark,
            path,
            log_schema,
            partitioning,
            subpartition_columns,
            sorted_by=sorted_by,
        )

    def add(
        self, batch: str, df: DataFrame, partition_sizes: PartitionSizes | None = None
    ) -> None:
        """Append a batch, overwriting any previous attempt.

        ``df`` is evaluated once. Given ``partition_sizes`` (``sizes_of`` for ``df`` or its source),
        an empty batch triggers no Spark job and a small batch's partitions are written in parallel.
        """
        batch_df = conform_to_schema(
            df.withColumn("batch", F.lit(batch)), self.schema, self.path, (TASK_COLUMN,)
        )
        if partition_sizes is None:
            self._write(batch_df)
        else:
            self._overwrite(batch_df, partition_sizes)

    @contextmanager
    def drafted(self, batch: str, df: DataFrame) -> Iterator["BatchLog"]:
        """Yield a temporary staging log that contains only this batch and is hidden from readers."""
        with self._changes.staging() as staging_dir:
            staging_path = f"{self._changes.path}/{staging_dir}"
            subpartition_columns = self._layout[1:-1]
            table_args = self.schema, self.partitioning, subpartition_columns
            staging_log = BatchLog(
                self.spark, staging_path, *table_args, sorted_by=self._sorted_by
            )
            staging_log.add(batch, df)
            yield staging_log

    def take(
        self, batch: str, staging_log: "BatchLog", partition_sizes: PartitionSizes
    ) -> None:
        """Move the given partitions of a batch staged by ``drafted`` into this log.

        Where a previous attempt left files, the batch is overwritten instead of moved.
        """
        retry_sizes = {}
        for partition, row_count in partition_sizes.items():
            batch_dirs = staging_log._batch_folders(partition)
            if any(map(self._folder.has, batch_dirs)):
                retry_sizes[partition] = row_count
            else:
                for batch_dir in batch_dirs:
                    staging_log._folder.move(batch_dir, self._folder)
        self.add(batch, staging_log.read(retry_sizes), retry_sizes)
        _log.info(
            "%s: batch %s is in %d partitions", self.path, batch, len(partition_sizes)
        )

    def current(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Return the merged result of all batches."""
        return self._combined(self.read(partitions))

    def compact(
        self, partitions: Iterable[Partition], is_final: Callable[[str], bool]
    ) -> None:
        """Merge batches into one in each given partition that exceeds the compaction threshold.

        Only final batches are compacted, since the others may still be overwritten by a retry.
        """
        candidates = {
            partition: batches
            for partition in partitions
            if (batches := self._surplus_batches(partition))
        }
        if not candidates:
            return
        pending_batches = {
            name
            for batches in candidates.values()
            for name in batches
            if not is_final(name)
        }
        is_pending = F.col("batch").isin(*pending_batches - {_COMPACTED})

        def compact_batches(df: DataFrame) -> DataFrame:
            compacted_df = self._combined(df.filter(~is_pending)).withColumn(
                "batch", F.lit(_COMPACTED)
            )
            return compacted_df.unionByName(df.filter(is_pending))

        self.rewrite(f"compaction-{uuid.uuid4().hex}", candidates, compact_batches)

    def _combined(self, df: DataFrame) -> DataFrame:
        data_df = df.drop("batch")
        return self._combine(data_df).select(*data_df.columns)

    def _batch_folders(self, partition: Partition) -> list[str]:
        """List a partition's leaf directories, relative to the table root."""
        paths = [self._folder_name(partition)]
        for _ in self._layout[1:]:
            paths = [
                f"{path}/{name}" for path in paths for name in self._folder.names(path)
            ]
        return paths

    def _surplus_batches(self, partition: Partition) -> list[str]:
        """List a partition's batches if compaction is due. It pays off when no batch dominates."""
        partition_dir = Folder(
            self.spark, f"{self.path}/{self._folder_name(partition)}"
        )
        batch_dirs = [
            name for name in partition_dir.names() if name.startswith("batch=")
        ]
        if len(batch_dirs) <= FEW_BATCHES:
            return []
        batch_sizes = list(map(partition_dir.size_of, batch_dirs))
        should_compact = len(batch_dirs) > MAX_BATCHES or 2 * sum(
            batch_sizes
        ) >= 3 * max(batch_sizes)
        return [
            unquote(name.removeprefix("batch="))
            for name in batch_dirs
            if should_compact
        ]

    def _apply(self, df: DataFrame, covering: list[Partition]) -> None:
        """Overwrite each partition in full to remove the batches superseded by compaction."""
        partition_column, *subpartition_columns = self._layout

        def overwrite_partition(partition: Partition) -> None:
            value = F.lit(self._format(partition)).try_cast(self.partitioning.kind)
            partition_df = (
                df.filter(F.col(partition_column).eqNullSafe(value))
                .drop(partition_column)
                .hint("rebalance")
            )
            path = f"{self.path}/{self._folder_name(partition)}"
            writer = self._writer(partition_df, subpartition_columns).option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(path, "overwrite")

        run_concurrently(
            self.spark,
            [partial(overwrite_partition, partition) for partition in covering],
        )
