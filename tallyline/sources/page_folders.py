"""Store pages as plain files: one directory per collection and one UTF-8 file per page.

Spark's built-in file sources skip empty files and cannot control output file names. Both matter
here: an empty file marks a failed fetch, and the file name is the page key. Tasks therefore list,
read and write files directly through Arrow, on any file system shared by all executors. The task
functions are self-contained, so executors do not need this package installed.
"""

import os
from collections.abc import Iterator
from itertools import batched
from zlib import crc32

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.urls import from_file_name, to_file_name
from tallyline.schemas import BINARY, extend_schema

Batches = Iterator[pa.RecordBatch]

# File names are limited to 255 bytes, so longer ones are split into tilde-suffixed subdirectories.
_NAME_SEGMENT_PATTERN = ".{240}(?=...)"
_CONTINUATION_MARKER = "~/"
_FILES_PER_BATCH = 256
_LISTING_TASKS_PER_FOLDER = 64


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(str(root).rstrip("/"))


def write_pages(pages_df: DataFrame, root: str) -> None:
    """Write each page's ``html`` to a file whose path is derived from its collection and key."""
    filesystem, base_path = resolve_filesystem(root)
    filesystem.create_dir(base_path)

    def write_batches(batches: Batches) -> Batches:
        for batch in batches:
            paths, contents = batch.to_pydict().values()
            for directory in {path.rpartition("/")[0] for path in paths}:
                filesystem.create_dir(directory)
            for path, content in zip(paths, contents):
                with filesystem.open_output_stream(path, compression=None) as file:
                    file.write(content)
            yield batch.select(["path"])

    file_name = F.regexp_replace(
        to_file_name(F.col("page_key")),
        _NAME_SEGMENT_PATTERN,
        f"$0{_CONTINUATION_MARKER}",
    )
    path = F.concat_ws(
        "/", F.lit(base_path), to_file_name(F.col("collection")), file_name
    )
    files_df = pages_df.select(path.alias("path"), F.col("html").cast("binary"))
    files_df.mapInArrow(write_batches, "path string").write.format("noop").mode(
        "append"
    ).save()


def list_pages(spark: SparkSession, root: str) -> DataFrame:
    """List each file's ``collection``, ``page_key`` and ``size_bytes`` without opening it."""
    return _list_files(spark, root).drop("path")


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Read files in parallel, returning the ``list_pages`` columns plus the full ``html``."""
    filesystem, _ = resolve_filesystem(root)

    def read_file(path: str) -> bytes:
        with filesystem.open_input_file(path) as file:
            return file.read()

    def read_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                contents = pa.array(
                    map(read_file, chunk["path"].to_pylist()), pa.binary()
                )
                yield chunk.append_column("html", contents)

    files_df = _list_files(spark, root).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    pages_df = files_df.mapInArrow(
        read_batches, extend_schema(files_df.schema, html=BINARY)
    ).drop("path")
    return pages_df.withColumn("html", F.make_valid_utf8(F.col("html").cast("string")))


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files, sharding each collection across tasks on mounted file systems.

    Metadata lookups dominate the cost, so each task iterates over a directory's entries but stats
    only those in its shard. On other file systems, Arrow lists each directory in a single task.
    """
    filesystem, base_path = resolve_filesystem(root)
    is_mounted = isinstance(filesystem, fs.LocalFileSystem)
    num_tasks = spark.sparkContext.defaultParallelism
    num_shards = min(num_tasks, _LISTING_TASKS_PER_FOLDER) if is_mounted else 1

    def list_local_files(
        directory: str, shard: int | None
    ) -> Iterator[tuple[str, int]]:
        with os.scandir(directory) as entries:
            for entry in entries:
                if shard not in (None, crc32(os.fsencode(entry.name)) % num_shards):
                    continue
                if entry.is_dir():
                    yield from list_local_files(entry.path, None)
                elif entry.is_file():
                    yield entry.path, entry.stat().st_size

    def list_remote_files(directory: str) -> Iterator[tuple[str, int]]:
        entries = filesystem.get_file_info(fs.FileSelector(directory, recursive=True))
        return ((entry.path, entry.size) for entry in entries if entry.is_file)

    def list_shards(batches: Batches) -> Batches:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            directory = collection_dirs[shard_id // num_shards]
            listing = (
                list_local_files(directory, shard_id % num_shards)
                if is_mounted
                else list_remote_files(directory)
            )
            for files in batched(listing, _FILES_PER_BATCH):
                yield pa.record_batch(
                    list(map(list, zip(*files))), ["path", "size_bytes"]
                )

    root_entries = filesystem.get_file_info(fs.FileSelector(base_path))
    collection_dirs = [entry.path for entry in root_entries if not entry.is_file]
    shards_df = spark.range(len(collection_dirs) * num_shards, numPartitions=num_tasks)
    path_parts = F.split(F.substr("path", F.lit(len(base_path) + 2)), "/", 2)
    return shards_df.mapInArrow(list_shards, "path string, size_bytes long").select(
        from_file_name(path_parts[0]).alias("collection"),
        from_file_name(F.replace(path_parts[1], F.lit(_CONTINUATION_MARKER))).alias(
            "page_key"
        ),
        "size_bytes",
        "path",
    )
