"""Round-trip tests for the token store and its perfect hash index."""

from pathlib import Path
from zlib import crc32

import numpy as np
import pytest

from tallyline.llm import perfect_hash, queries
from tallyline.llm.token_store import TokenStore
from tallyline.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS


@pytest.mark.parametrize("size", [*range(1, 12), 1000, 60_000])
def test_hash_is_minimal_and_perfect(size):
    fingerprints = np.random.default_rng(size).integers(
        2**64, size=size, dtype=np.uint64
    )
    pilots = perfect_hash.find_pilots(fingerprints)[
        perfect_hash.compute_buckets(fingerprints, size)
    ]
    assert sorted(perfect_hash.compute_slots(fingerprints, pilots, size)) == list(
        range(size)
    )


def test_rejects_duplicate_fingerprints():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.array([5, 5], np.uint64))


def test_corpus_round_trips_in_doc_id_order(spark, data_dir, corpus_texts, plain_ids):
    expected, offset = [], 0
    for doc_id, text in sorted(corpus_texts.items()):
        ids = np.array([*plain_ids(text), 1], TOKEN_ID_DTYPE)
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert_rows_equal(queries.stored_tokens(spark, data_dir).drop("shard"), expected)


@pytest.mark.parametrize("end_id, id_type", [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_via_raw_files_and_key_lookup(
    spark, odd_docs, plain_ids, target, end_id, id_type
):
    vocabulary = Vocabulary.load(queries.TOKENIZER_FILE, end_id)
    TokenStore.write(odd_docs, vocabulary, target, docs_per_shard=3, keys_per_index=2)
    sorted_docs = sorted(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_TEXTS if doc_id is not None
    )
    encoded = [(doc_id, [*plain_ids(text), end_id]) for doc_id, text in sorted_docs]
    raw_bytes = b"".join(
        file.read_bytes() for file in sorted(Path(target).glob("shard-*"))
    )
    assert np.frombuffer(raw_bytes, id_type).tolist() == [
        i for _, ids in encoded for i in ids
    ]

    store = TokenStore.open(target)
    first_by_doc_id = dict(reversed(encoded))
    assert {
        doc_id: store.get(doc_id).tolist() for doc_id in first_by_doc_id
    } == first_by_doc_id
    assert all(store.get(missing_id) is None for missing_id in range(100, 400))
    subset_df = store.read(spark.range(-9, 400, 2).toDF("doc_id")).select(
        "doc_id", "ids"
    )
    assert_rows_equal(
        subset_df,
        [
            (n, np.array(ids, TOKEN_ID_DTYPE).tobytes())
            for n, ids in first_by_doc_id.items()
            if n % 2
        ],
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(odd_docs, vocabulary, target)


def test_handles_empty_input(no_docs, odd_docs, target):
    store = TokenStore.write(
        no_docs, Vocabulary.load(queries.TOKENIZER_FILE, 1), target
    )
    assert store.get(1) is None and store.read(odd_docs).isEmpty()
