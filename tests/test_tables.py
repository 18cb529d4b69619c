"""Test table schema enforcement, partition overwrites and idempotent writes after a crash."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyline.schemas import DATE, LONG, SchemaError, conform_to_schema, make_schema
from tallyline.sources import tables
from tallyline.sources.files import Folder
from tallyline.sources.tables import BatchLog, DayPartitioner, HashPartitioner, Table
from tests.building import list_data_files, make_date, stopping_at
from tests.comparing import assert_rows_equal

DAYS_SCHEMA = make_schema(event_date=DATE, n=LONG)
COUNTS_SCHEMA = make_schema(key=LONG, n=LONG)
FIRST = make_date("11-01")
SECOND = make_date("11-02")
THIRD = make_date("11-03")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_conform_to_schema_reorders_upcasts_and_reports_all_errors(build):
    df = build.table("extra string, n int, key long", [("x", 2, 1)])
    assert conform_to_schema(df, COUNTS_SCHEMA, "counts").dtypes == [
        ("key", "bigint"),
        ("n", "bigint"),
    ]
    with pytest.raises(
        SchemaError, match="counts: column key is missing; column n is string"
    ):
        conform_to_schema(build.table("n string", []), COUNTS_SCHEMA, "counts")


def test_new_table_is_empty_with_declared_schema(spark, target):
    table = Table(spark, target, DAYS_SCHEMA, DayPartitioner())
    for df in (table.read(), table.read([FIRST])):
        assert df.dtypes == [("event_date", "date"), ("n", "bigint")] and df.isEmpty()


def test_table_rejects_schema_or_partitioning_mismatch(spark, target):
    Table(spark, target, COUNTS_SCHEMA, HashPartitioner("key", 4))
    for schema, partitioner in (
        (COUNTS_SCHEMA, HashPartitioner("key", 5)),
        (make_schema(key=LONG), HashPartitioner("key", 4)),
    ):
        with pytest.raises(SchemaError, match="was created as"):
            Table(spark, target, schema, partitioner)


def test_table_rejects_directory_with_unrelated_data(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(SchemaError, match="holds other data"):
        Table(spark, str(tmp_path), DAYS_SCHEMA, DayPartitioner())


def test_replace_overwrites_only_affected_partitions(spark, build, target):
    table = Table(spark, target, DAYS_SCHEMA, DayPartitioner())
    table.replace(
        build.table(
            DAYS_SCHEMA, [(FIRST, 1), (SECOND, 2), (SECOND, 3), (THIRD, 4), (None, 5)]
        )
    )
    table.replace(
        build.table("n int, event_date date", [(9, SECOND)]), covering=[THIRD]
    )
    assert_rows_equal(table.read(), [(FIRST, 1), (SECOND, 9), (None, 5)])
    assert_rows_equal(table.read([None, THIRD, make_date("12-24")]), [(None, 5)])
    assert_rows_equal(
        spark.read.parquet(target).select(*DAYS_SCHEMA.names), table.read()
    )


def test_large_partition_is_written_by_multiple_tasks(spark, target):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    df = session.range(200_000).select(
        F.lit(FIRST).alias("event_date"), F.xxhash64("id").alias("n")
    )
    table = Table(session, target, DAYS_SCHEMA, DayPartitioner())
    table.replace(df)
    assert len(list(Path(target).glob("event_date=*/*.parquet"))) > 1
    assert table.read().count() == 200_000


def test_batch_writes_are_idempotent(spark, build, target):
    log = BatchLog(spark, target, DAYS_SCHEMA, DayPartitioner())
    for batch_id, n in (("007", 1), ("a/b", 2), ("a/b", 2)):
        log.add(batch_id, build.table(DAYS_SCHEMA, [(FIRST, n)]))
    assert_rows_equal(log.read(), [(FIRST, 1, "007"), (FIRST, 2, "a/b")])


@pytest.mark.parametrize(
    "stop",
    [(Folder, "create_text"), (Table, "_overwrite"), (Folder, "rename", 2)],
    ids=["staged", "announced", "published"],
)
def test_merge_is_applied_exactly_once_after_crash(spark, build, target, stop):
    def merge(change_id, rows):
        Table(spark, target, COUNTS_SCHEMA, HashPartitioner("key", 2)).merge(
            change_id, build.table(COUNTS_SCHEMA, rows), add_up
        )

    merge("one", [(1, 1), (2, 1), (None, 1)])
    with stopping_at(*stop):
        merge("two", [(1, 10), (3, 10)])
    merge("two", [(1, 10), (3, 10)])
    merge("one", [(1, 1), (2, 1), (None, 1)])
    result_df = Table(spark, target, COUNTS_SCHEMA, HashPartitioner("key", 2)).read()
    assert_rows_equal(result_df, [(1, 11), (2, 1), (3, 10), (None, 1)])


def test_rewrite_can_empty_partition_and_cleans_up_staging(spark, build, target):
    table = Table(spark, target, DAYS_SCHEMA, DayPartitioner())
    table.replace(build.table(DAYS_SCHEMA, [(FIRST, 1), (SECOND, 2), (THIRD, 1)]))
    table.rewrite("drop ones", [FIRST, SECOND], lambda rows: rows.filter("n > 1"))
    assert_rows_equal(table.read(), [(SECOND, 2), (THIRD, 1)])
    assert not list(Path(target).glob("_changes/staged-*"))


def test_compaction_bounds_file_count_per_partition(spark, build, target):
    log = BatchLog(spark, target, DAYS_SCHEMA, DayPartitioner())
    max_files_per_partition = 0
    for index in range(30):
        log.add(
            f"b/{index}",
            build.table(DAYS_SCHEMA, [(FIRST, index), (None, index)]),
            {FIRST: 1},
        )
        log.compact([FIRST, None], is_final=f"b/{index}".__ne__)
        max_files_per_partition = max(
            max_files_per_partition, len(list_data_files(target)) / 2
        )
    assert max_files_per_partition <= tables.FEW_BATCHES
    assert_rows_equal(
        log.current(), [(day, n) for day in (FIRST, None) for n in range(30)]
    )


@pytest.mark.parametrize(
    "stop",
    [(Folder, "create_text"), (BatchLog, "_apply"), (Folder, "rename", 2)],
    ids=["staged", "announced", "published"],
)
def test_interrupted_compaction_preserves_data_and_skips_uncommitted_batch(
    spark, build, target, monkeypatch, stop
):
    def open_log():
        return BatchLog(
            spark, target, COUNTS_SCHEMA, HashPartitioner("key", 1), combine=add_up
        )

    monkeypatch.setattr(tables, "FEW_BATCHES", 2)
    for batch_id in ("one", "two", "open"):
        open_log().add(batch_id, build.table(COUNTS_SCHEMA, [(1, 1), (None, 10)]))
    with stopping_at(*stop):
        open_log().compact([0], is_final=lambda batch_id: batch_id != "open")
    open_log().add("open", build.table(COUNTS_SCHEMA, [(1, 1), (None, 10)]))
    open_log().compact([0], is_final=lambda batch_id: batch_id != "open")
    assert_rows_equal(open_log().current(), [(1, 3), (None, 30)])
    assert open_log().read().count() == 4
