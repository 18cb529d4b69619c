"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed, sparse, random *index vector*. Its *context vector* is the sum of its
neighbors' index vectors across the corpus, so words used in similar contexts get similar
vectors. Words are hashed into a fixed-size table, which bounds the model size for any vocabulary.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.corpus import select_texts
from tallyline.llm.numerics import splitmix64, normalize_rows
from tallyline.llm.tasks import aggregate_counts
from tallyline.plans.parallelism import ensure_min_parallelism

WORD_BITS = 15
VOCAB_SIZE = 1 << WORD_BITS
DIMENSIONS = 64
CONTEXT_WINDOW = 2

_NONZEROS = 4
_VECTOR_BATCH_SIZE = 1024
_BLANK, _LETTER, _SIGN = range(3)


def hash_words(batch: pa.Array) -> list[np.ndarray]:
    """Tokenize each text and hash its words to IDs below ``VOCAB_SIZE``.

    A word is a run of letters and digits, or a run of ASCII punctuation; case is preserved. Its
    ID is derived from the sum of its byte-bigram hashes.
    """
    encoded_texts = batch.cast(pa.binary()).to_pylist()
    text_bytes = np.frombuffer(b" ".join([b"", *encoded_texts, b""]), np.uint8)
    byte_classes = _build_byte_classes()[text_bytes]
    run_starts = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
    byte_pairs = text_bytes[:-1].astype(np.uint16) << 8
    byte_pairs[run_starts] = 0
    byte_pairs |= text_bytes[1:]
    is_word = byte_classes[run_starts + 1] != _BLANK
    word_hashes = np.add.reduceat(
        _build_byte_pair_hashes()[byte_pairs], run_starts, dtype=np.uint32
    )[is_word]
    text_ends = np.cumsum([len(text) + 1 for text in encoded_texts])
    word_ids = (word_hashes >> (32 - WORD_BITS)).astype(np.int32)
    return np.split(word_ids, np.searchsorted(run_starts[is_word], text_ends[:-1]))


@cache
def index_vectors() -> np.ndarray:
    """Return every word's index vector: all zeros except for a few entries of 1 or -1."""
    vectors = np.zeros((VOCAB_SIZE, DIMENSIONS), np.float32)
    for indices, signs in zip(*_build_index_entries()):
        vectors[np.arange(VOCAB_SIZE), indices] = signs
    return vectors


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector per word in a single pass over the corpus.

    The component common to all context vectors is subtracted. Each word's own index vector is
    then added, so that words with similar contexts stay distinct and unseen words are nonzero.
    """
    contexts = aggregate_counts(
        ensure_min_parallelism(select_texts(docs).select("text")),
        _accumulate_contexts,
        (VOCAB_SIZE, DIMENSIONS),
    )
    mean_direction = normalize_rows(contexts.sum(axis=0, keepdims=True))
    vectors = np.empty((VOCAB_SIZE, DIMENSIONS), np.float32)
    for start in range(0, VOCAB_SIZE, _VECTOR_BATCH_SIZE):
        rows = slice(start, start + _VECTOR_BATCH_SIZE)
        centered = normalize_rows(contexts[rows]) - mean_direction * contexts[rows].any(
            axis=1, keepdims=True
        )
        vectors[rows] = normalize_rows(
            centered + normalize_rows(index_vectors()[rows]) / 4
        )
    return vectors


def _accumulate_contexts(contexts: np.ndarray, batch: pa.RecordBatch) -> None:
    documents = hash_words(batch["text"])
    flat_contexts = contexts.reshape(-1)
    for distance in range(1, CONTEXT_WINDOW + 1):
        left_ids = np.concatenate(
            [word_ids[:-distance] for word_ids in documents], dtype=np.intp
        )
        right_ids = np.concatenate(
            [word_ids[distance:] for word_ids in documents], dtype=np.intp
        )
        for row_offsets, neighbor_ids in (
            (left_ids * DIMENSIONS, right_ids),
            (right_ids * DIMENSIONS, left_ids),
        ):
            for indices, signs in zip(*_build_index_entries()):
                np.add.at(
                    flat_contexts,
                    row_offsets + indices[neighbor_ids],
                    signs[neighbor_ids],
                )


@cache
def _build_index_entries() -> tuple[np.ndarray, np.ndarray]:
    """Return indices and signs of the nonzero index vector entries, one per band of dimensions."""
    random_bits = splitmix64(
        np.arange(1, _NONZEROS * VOCAB_SIZE + 1, dtype=np.uint64)
    ).reshape(_NONZEROS, VOCAB_SIZE)
    band_size = DIMENSIONS // _NONZEROS
    indices = (random_bits % band_size).astype(np.int64) + band_size * np.c_[:_NONZEROS]
    return indices, 1 - 2 * (random_bits >> 63).astype(np.int64)


@cache
def _build_byte_pair_hashes() -> np.ndarray:
    return (splitmix64(np.arange(1, (1 << 16) + 1, dtype=np.uint64)) >> 16).astype(
        np.uint32
    )


@cache
def _build_byte_classes() -> np.ndarray:
    def classify_byte(byte: bytes) -> int:
        return (
            _BLANK
            if byte.isspace()
            else _LETTER if byte.isalnum() or byte > b"\x7f" else _SIGN
        )

    return np.array([classify_byte(bytes([value])) for value in range(256)], np.uint8)
