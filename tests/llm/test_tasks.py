"""Tests for the helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyline.llm import tasks
from tallyline.llm.corpus import bounded_sample
from tallyline.llm.linking import UnionFind, search_tiles
from tests import brute_force
from tests.comparing import assert_rows_equal


def test_slices_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["ab", None, "cd", "e" * 9, "", "f"]})
    chunks = [chunk["text"].to_pylist() for chunk in tasks.slices(batch, 4)]
    assert chunks == [["ab", None, "cd"], ["e" * 9], ["", "f"]]


def test_tree_aggregation_merges_counts_from_all_tasks(spark, monkeypatch):
    def accumulate(acc, batch):
        np.add.at(acc, batch["id"].to_numpy() % 3, 1)

    monkeypatch.setattr(tasks, "_SUMS_PER_TASK", 2)
    assert tasks.aggregate_counts(
        spark.range(100, numPartitions=9), accumulate, (3,)
    ).tolist() == [34, 33, 33]


def test_large_aggregate_is_exact_and_collected_in_small_chunks(spark, monkeypatch):
    def accumulate(acc, batch):
        ids = batch["id"].to_numpy()
        np.add.at(acc, (ids % 1001, ids % 500), ids - 2000)

    def collect_and_record_sizes(df):
        rows = original_collect(df)
        chunk_sizes.extend(len(row.sums) for row in rows)
        return rows

    input_df = spark.range(5000, numPartitions=5)
    expected = np.zeros((1001, 500), np.int64)
    accumulate(expected, pa.record_batch({"id": np.arange(5000)}))
    original_collect = type(input_df).collect
    chunk_sizes = []
    monkeypatch.setattr(type(input_df), "collect", collect_and_record_sizes)
    monkeypatch.setattr(tasks, "_SUMS_PER_TASK", 3)
    assert np.array_equal(
        tasks.aggregate_counts(input_df, accumulate, expected.shape), expected
    )
    assert max(chunk_sizes) < 100_000 and sum(chunk_sizes) <= expected.nbytes


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(5000, numPartitions=n), "id", 50) for n in (1, 7)
    )
    assert single_partition_df.count() == 50
    assert_rows_equal(single_partition_df, multi_partition_df)


def test_tiling_skewed_bucket_compares_each_pair_once(spark):
    def count_tile_rows(probes, entries):
        return [len(probes)], [len(entries)]

    bucket = F.when(F.col("id") < 900, 0).otherwise(F.col("id") % 10).alias("bucket")
    nodes_df = spark.range(1000).select(F.col("id").alias("node"), bucket)
    input_df = nodes_df.withColumn("is_probe", F.explode(F.lit([True, False])))
    tiles = search_tiles(
        input_df, count_tile_rows, "probes int, entries int", tile_rows=200
    ).collect()
    assert sum(probes * entries for probes, entries in tiles) == 910**2 + 9 * 10**2
    assert max(map(max, tiles)) < 250


def test_union_find_computes_connected_components():
    left, right = np.random.default_rng(0).integers(300, size=(2, 200))
    union_find = UnionFind(left, right)
    for indices in np.array_split(np.arange(200), 3):
        union_find.link(indices, indices)
    expected = brute_force.connected_components(
        list(zip(left.tolist(), right.tolist()))
    )
    assert_rows_equal(
        zip(union_find.nodes.tolist(), union_find.roots().tolist()),
        [row[:2] for row in expected],
    )
