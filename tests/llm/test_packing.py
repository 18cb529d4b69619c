"""Round-trip tests for tokenization and harmonic sequence packing."""

import os
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyline.llm import queries, tokenizing
from tallyline.llm.packing import (
    HarmonicPacking,
    Piece,
    pack_documents,
    build_padded_sequences,
)
from tallyline.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [*" \t\n\x0b\x1c\x85\xa0aZé1^.'ΣΑ🏀́", "'s", "<|endoftext|>", "word"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.TOKENIZER_FILE, end_id=2)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_cached_encoding_matches_tokenizer(vocabulary, plain_ids, texts):
    encoded = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    assert [ids.tolist() for ids in encoded] == [
        [*plain_ids(text), 2] for text in texts
    ]


def test_encoding_is_correct_after_cache_eviction(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 100)
    for text in (generate_text(1, 50), generate_text(2, 50)):
        assert vocabulary.encode(pa.array([text]))[0].tolist() == [*plain_ids(text), 2]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    filename = "byte_bpe_50k.json"
    text = "Two  words\n\nand more"
    expected = (
        Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))
        .encode(text)
        .ids
    )
    assert Vocabulary.load(filename, 0).encode(pa.array([text]))[0].tolist() == [
        *expected,
        0,
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 300)), st.integers(1, 12), st.sampled_from([0, 0.05, 1]))
def test_size_class_determines_pieces_per_sequence(lengths, num_classes, slack):
    documents = [Piece(doc_id, n, 0, np.arange(n)) for doc_id, n in enumerate(lengths)]
    sequences = list(HarmonicPacking(100, num_classes, slack).sequences(documents))
    for size_class, pieces in sequences[:-1]:
        sizes = [len(piece.ids) for piece in pieces]
        if size_class < num_classes:
            assert [100 // size for size in sizes] == [size_class] * size_class
            assert min(sizes) >= (1 - slack) * (100 // size_class)
        else:
            assert sum(sizes) == 100
    packed_tokens = [
        (p.doc_id, int(i)) for _, pieces in sequences for p in pieces for i in p.ids
    ]
    assert sorted(packed_tokens) == [
        (doc_id, i) for doc_id, n in enumerate(lengths) for i in range(n)
    ]


def test_packs_entire_corpus_with_low_padding(spark, data_dir, corpus_texts, plain_ids):
    encoded = {doc_id: [*plain_ids(text), 2] for doc_id, text in corpus_texts.items()}
    pieces = queries.packed_pieces(spark, data_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = encoded[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == crc32(
            np.array(ids[piece.start : doc_offsets[piece.doc_id]], TOKEN_ID_DTYPE)
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert (
        max(sequence_lengths.values()) <= 4096
        and np.mean(list(sequence_lengths.values())) > 0.98 * 4096
    )


def test_edge_case_rows_round_trip_through_padded_sequences(
    odd_docs, vocabulary, plain_ids
):
    sequences_df = build_padded_sequences(
        pack_documents(odd_docs.repartition(3), vocabulary), pad_id=70_000
    )
    actual = []
    for sequence in sequences_df.collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        num_tokens = sum(sequence.lengths)
        assert ids[num_tokens:] == [70_000] * (
            0 if num_tokens.bit_count() == 1 else 4096 - num_tokens
        )
        token_doc_ids = [
            doc_id
            for doc_id, n in zip(sequence.doc_ids, sequence.lengths)
            for _ in range(n)
        ]
        actual += zip(token_doc_ids, ids)
    expected = [
        (doc_id, i) for doc_id, text in EDGE_CASE_TEXTS for i in [*plain_ids(text), 2]
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_empty_input(no_docs, vocabulary):
    assert build_padded_sequences(pack_documents(no_docs, vocabulary), 0).isEmpty()
