"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from math import ceil, prod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

import tallyline
from tallyline.plans.lineage import get_checkpoint_dir
from tallyline.sources.files import Folder

SLICE_BYTES = 2 << 20

Columns = Sequence[pa.Array | np.ndarray | Sequence]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under two slices, because a batch includes the row that pushes it over the limit.
_BATCH_BYTES = 3_900_000
_SUMS_PER_TASK = 1024
_SUM_BYTES_PER_TASK = 2 << 20
_CHUNK_BYTES = 64 << 10


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices with total size at most ``limit``; an oversized item gets its own."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        cutoff = cumulative_sizes[start] - sizes[start] + limit
        stop = max(
            int(np.searchsorted(cumulative_sizes, cutoff, side="right")), start + 1
        )
        yield slice(start, stop)
        start = stop


def slices(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices holding about ``max_bytes`` of string and binary data each.

    Python workers are reused across tasks, so unused memory is released to the OS after each slice.
    Arrow's default allocator would retain much of it.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    for row_slice in split_by_size(sizes, max_bytes):
        yield batch[row_slice]
        pa.default_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of slices to produce batches of output columns."""
    arrow_schema = _prepare_session(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice
            for batch in batches
            for batch_slice in slices(batch, slice_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to one slice at a time."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group to produce output columns. The caller must bound group sizes."""
    arrow_schema = _prepare_session(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    func: Callable[[pa.Array], Sequence], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column, treating null as empty."""
    (arrow_type,) = _prepare_session(
        SparkSession.active(), f"result {return_type}"
    ).types

    def run(texts: pa.Array) -> pa.Array:
        batches = slices(pa.record_batch([texts.fill_null("")], ["text"]))
        return pa.concat_arrays(
            [pa.array(func(batch["text"]), arrow_type) for batch in batches]
        )

    # Marked nondeterministic only so the optimizer won't evaluate it for both a filter and a projection.
    udf = F.arrow_udf(run, return_type).asNondeterministic()
    return lambda text: udf(text.cast("string"))


def aggregate_counts(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum integer counts over all rows; ``accumulate`` adds one slice into an array of ``shape``.

    Each task accumulates one array and emits it in small chunks, which are summed by offset.
    Only the total is collected, and never as one large value, which the JVM and Python would each
    copy several times. Integer arithmetic makes the result independent of the partitioning.
    """
    num_cells = prod(shape)
    chunk_cells = _CHUNK_BYTES // 8
    schema = "start long, sums binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(num_cells, np.int64)
        for batch in batches:
            accumulate(total.reshape(shape), batch)
        for start in range(0, num_cells, chunk_cells):
            if (chunk := total[start : start + chunk_cells]).any():
                yield [start], [chunk.tobytes()]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(int)
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["sums"]):
                totals[start] += np.frombuffer(chunk.as_buffer(), np.int64)
        return (([start], [chunk.tobytes()]) for start, chunk in totals.items())

    sums = map_partitions(df, count_partition, schema)
    num_branches = df.rdd.getNumPartitions()
    while num_branches > 1:
        num_branches = ceil(num_branches / _SUMS_PER_TASK)
        num_tasks = num_branches * max(ceil(8 * num_cells / _SUM_BYTES_PER_TASK), 1)
        sums = sums.withColumn("branch", F.spark_partition_id() % num_branches)
        partition_keys = ["start", "branch"] if num_tasks > 1 else []
        sums = map_partitions(
            sums.repartition(num_tasks, *partition_keys), merge_counts, schema
        )
    total = np.zeros(num_cells, np.int64)
    for start, chunk in sums.collect():
        total[start : start + chunk_cells] += np.frombuffer(chunk, np.int64)
    return total.reshape(shape)


def binary_to_matrix(
    values: pa.Array | pa.ChunkedArray, dtype: str, width: int
) -> np.ndarray:
    """Decode equal-length binary values into the rows of a matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(-1, width)


def _prepare_session(spark: SparkSession, schema: str) -> pa.Schema:
    """Configure the session for this module's tasks and convert a DDL schema to Arrow.

    Sets a small Arrow batch size limit unless the session already has one. Batch buffers are
    allocated off-heap, and executors retain their peak allocation.
    """
    _ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    return to_arrow_schema(DataType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch. Empty ``columns``, as from ``zip(*[])``, produce an empty batch."""
    columns = list(columns) or [[]] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


@cache
def _ship_library(context: SparkContext) -> None:
    """Send this library to the executors once, so that it need not be installed there."""
    package_dir = Path(tallyline.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, get_checkpoint_dir(spark))
    name = f"library-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    context.addPyFile(f"{folder.path}/{name}")
