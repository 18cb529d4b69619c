"""Tests for exact deduplication based on content-defined chunking."""

import re
from hashlib import sha256

import pytest

from tallyline.llm import queries, sql
from tallyline.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.made_up import generate_text


def test_exact_duplicates_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), data_dir, sql.EXACT_COPIES
    )


@pytest.mark.parametrize("script", [{}, {code: code + 0x4E00 for code in range(128)}])
def test_chunks_reconstruct_text_and_are_stable_after_insertion(build, script):
    text = generate_text(1, 8000).translate(script)
    texts = [text, "new start" + text, ""]
    original, shifted, empty = build.evaluate("string", texts, ChunkingConfig().chunks)
    assert b"".join(original) == text.encode() and empty == []
    assert len(original) > 20 and len(set(original) - set(shifted)) <= 3


@pytest.mark.parametrize(
    "bits", [64, 1], ids=["distinct identifiers", "colliding identifiers"]
)
def test_duplicates_require_identical_chunk_sequences(documents, bits):
    texts = [
        "aaaabbbb",
        "aaaa bb\r\nbb",
        "bbbbaaaa",
        "aaaabbbbaaaa",
        "aaaabbbb\xa0",
        "AAAAbbbb",
    ]
    texts += [f"cccc{i:04}" for i in range(8)]
    config = ChunkingConfig(shortest=4, longest=4, anchor_bytes=0, identifier_bits=bits)
    result_df = find_exact_duplicates(documents(enumerate(texts)), config)
    expected = [(0, 1, 2), (1, 1, 2), *((n, n, 1) for n in range(2, len(texts)))]
    assert_rows_equal(result_df.select("doc_id", "keep_id", "group_size"), expected)


def test_edge_case_rows(odd_docs):
    result_df = find_exact_duplicates(odd_docs)
    expected = [(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True), (5, 5, 2, True)]
    expected += [(6, 5, 2, False), (7, 7, 2, True), (7, 7, 2, True)]
    expected += [(doc_id, doc_id, 1, True) for doc_id in (4, 8, 8, None, -9)]
    assert_rows_equal(
        result_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )
    normalized_texts = [
        re.sub("[ \t-\r]", "", row.text or "") for row in odd_docs.collect()
    ]
    assert_rows_equal(
        result_df.select("text_sha256"),
        [(sha256(t.encode()).hexdigest(),) for t in normalized_texts],
    )


def test_drop_duplicates_keeps_one_full_row_per_group(odd_docs):
    expected = odd_docs.where("doc_id IS NULL OR doc_id NOT IN (1, 2, 6)").distinct()
    assert_rows_equal(drop_exact_duplicates(odd_docs), expected)


def test_handles_skewed_duplicate_group(spark):
    docs_df = spark.range(36_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'same', hex(id)) AS text"
    )
    result_df = (
        find_exact_duplicates(docs_df)
        .where("group_size > 1")
        .groupBy("keep_id", "group_size")
        .count()
    )
    assert_rows_equal(result_df, [(1, 12_000, 12_000)])


def test_uses_only_native_spark_sql(documents, monkeypatch):
    docs_df = documents([(1, "a b"), (2, "ab")])
    for name in ("rdd", "mapInArrow", "mapInPandas", "toArrow", "toPandas"):
        monkeypatch.setattr(type(docs_df), name, None)
    assert_rows_equal(drop_exact_duplicates(docs_df).select("doc_id"), [(1,)])


def test_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).schema == no_docs.schema
    )
