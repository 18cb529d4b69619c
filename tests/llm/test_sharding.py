"""Tests for sharding with best-fit-decreasing bin packing."""

import random
from collections import defaultdict
from math import ceil, log2
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.llm import best_fit, queries
from tallyline.llm.sharding import shard_by_capacity, shard_evenly, write_shards
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS


def validate_and_get_shard_sizes(assignments_df):
    """Assert shards and slots are contiguous and duplicates co-located, then return shard sizes."""
    shards, shard_by_content = defaultdict(list), {}
    for row in assignments_df.collect():
        shards[row.shard].append(row)
        assert (
            shard_by_content.setdefault((row.size, row.text_crc32), row.shard)
            == row.shard
        )
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(row.slot for row in rows) == [*range(len(rows))]
        for rows in shards.values()
    )
    return [sum(row.size for row in shards[shard]) for shard in sorted(shards)]


def compute_sizes_and_checksums(texts):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    return [(doc_id, len(content) + 1, crc32(content)) for doc_id, content in encoded]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 120), max_size=200))
def test_best_fit_tree_matches_linear_search(sizes):
    free_space, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        if all(space < sizes[item] for space in free_space):
            free_space.append(max(100, sizes[item]))
        _, expected[item] = min(
            (space, n) for n, space in enumerate(free_space) if space >= sizes[item]
        )
        free_space[expected[item]] -= sizes[item]
    assert dict(enumerate(best_fit.best_fit_decreasing(sizes, 100))) == expected


def test_tree_stays_balanced():
    tree, rng = None, random.Random(0)
    for i in range(3000):
        tree = best_fit._insert(tree, (i, i))
    for capacity in rng.sample(range(3000), 2000):
        popped_key, tree = best_fit._pop_ceiling(tree, (capacity, 0))
        assert popped_key == (capacity, capacity)
    assert tree.height <= 1.45 * log2(1000)


def test_splits_corpus_into_sixteen_balanced_shards(spark, data_dir, corpus_texts):
    assignments_df = queries.document_shards(spark, data_dir)
    shard_sizes = validate_and_get_shard_sizes(assignments_df)
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.02 * min(shard_sizes)
    assert_rows_equal(
        assignments_df.select("doc_id", "size", "text_crc32"),
        compute_sizes_and_checksums(corpus_texts.items()),
    )


def test_parallel_bin_packing_uses_near_minimal_shard_count(spark):
    text = F.concat(F.hex("id"), F.repeat(F.lit("x"), F.pmod(F.hash("id"), F.lit(200))))
    docs_df = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assignments_df = shard_by_capacity(docs_df, 30_000, lane_items=400)
    shard_sizes = validate_and_get_shard_sizes(assignments_df)
    assert assignments_df.count() == 6000 and max(shard_sizes) <= 30_000
    assert len(shard_sizes) <= ceil(sum(shard_sizes) / 30_000) + 1


def test_isolates_hot_key_and_balances_remaining_shards(spark):
    docs_df = spark.range(36_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'same', hex(id)) AS text"
    )
    hot_size, *other_sizes = validate_and_get_shard_sizes(shard_evenly(docs_df, 5))
    assert (
        hot_size == 12_000 * 5
        and len(other_sizes) == 4
        and max(other_sizes) < 1.01 * min(other_sizes)
    )


def test_supports_custom_grouping_key(documents):
    rows = [
        (n, "x" * n, None, source)
        for n, source in enumerate([None, "a", "b", "a", None], 1)
    ]
    assignments_df = shard_by_capacity(documents(rows), 8, F.col("source"))
    members_df = assignments_df.groupBy("shard").agg(
        F.sort_array(F.collect_list("doc_id"))
    )
    assert sorted(ids for _, ids in members_df.collect()) == [[1, 5], [2, 4], [3]]


def test_shards_and_writes_edge_case_rows(spark, odd_docs, target):
    assignments_df = shard_evenly(odd_docs, 4)
    assert len(validate_and_get_shard_sizes(assignments_df)) == 4
    assert_rows_equal(
        assignments_df.select("doc_id", "size", "text_crc32"),
        compute_sizes_and_checksums(EDGE_CASE_TEXTS),
    )

    write_shards(odd_docs, assignments_df, target)
    assert_rows_equal(spark.read.parquet(target).drop("shard"), odd_docs.drop("shard"))
    files = map(pq.ParquetFile, sorted(Path(target).glob("shard=*/*.parquet")))
    written_ids = [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ]
    assert written_ids == [
        row.doc_id for row in assignments_df.orderBy("shard", "slot").collect()
    ]


def test_handles_empty_input(no_docs):
    assert shard_evenly(no_docs, 16).isEmpty()
