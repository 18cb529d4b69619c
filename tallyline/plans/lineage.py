"""Lineage truncation using shared storage, so that results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not base_dir and not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(base_dir or tempfile.mkdtemp(prefix="tallyline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage for reuse by downstream steps."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, giving later steps column pruning and accurate size statistics.

    The files are not cleaned up, so use this for tables that back a returned DataFrame and
    ``staged`` for all others.
    """
    return _round_trip_parquet(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def staged(rows: DataFrame, folder: Folder | None = None) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet for a ``with`` block, so long-running jobs do not accumulate files."""
    folder = folder or Folder(rows.sparkSession, get_checkpoint_dir(rows.sparkSession))
    with folder.staging() as staging_name:
        yield _round_trip_parquet(rows, f"{folder.path}/{staging_name}")


class Workspace(ExitStack):
    """Context manager that keeps multiple ``staged`` tables until its ``with`` block exits."""

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage a table in this workspace."""
        return self.enter_context(staged(rows))

    def advance(self, rows: DataFrame) -> DataFrame:
        """Stage a table, then delete all earlier ones. Intended for iterative algorithms."""
        with self.pop_all():
            return self.stage(rows)


def _round_trip_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
