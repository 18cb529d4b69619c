"""Unsupervised topic assignment: k-means clustering of bag-of-words document sketches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import text_hash, text_or_empty
from tallyline.llm.numerics import normalize_rows
from tallyline.llm.tasks import Columns, map_slices, binary_to_matrix, aggregate_counts
from tallyline.llm.word_vectors import DIMENSIONS, hash_words, index_vectors
from tallyline.plans.lineage import staged, materialize_to_parquet
from tallyline.plans.parallelism import ensure_min_parallelism

NUM_TOPICS = 8
NUM_ITERATIONS = 5

_LANGUAGE_SLOTS = 1024
_METADATA_SCHEMA = "doc_id long, text_hash long, source string, lang string"


def compute_document_facets(
    docs: DataFrame, topics: int = NUM_TOPICS, iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``source``, ``lang``, ``tokens`` and ``topic`` per row.

    ``tokens`` counts words and punctuation runs, plus one end-of-document token. Each text is
    read once and sketched as the sum of its distinct words' index vectors. Sketches are centered
    on their language's mean, so that topics span languages, then clustered by cosine similarity.
    Every iteration uses all documents. A null language is treated as a separate language.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
    )
    sketch_df = map_slices(
        ensure_min_parallelism(input_df),
        _compute_sketches,
        f"{_METADATA_SCHEMA}, tokens long, sketch binary",
    )
    language_slot = F.pmod(F.xxhash64("lang"), F.lit(_LANGUAGE_SLOTS))
    with staged(sketch_df.withColumn("slot", language_slot)) as sketches:
        language_means = _compute_language_means(sketches)
        centroids = normalize_rows(
            np.random.default_rng(0).normal(size=(topics, DIMENSIONS))
        )

        def center_sketches(batch: pa.RecordBatch) -> np.ndarray:
            return _decode_sketches(batch) - language_means[batch["slot"].to_numpy()]

        def accumulate_cluster_sums(
            cluster_sums: np.ndarray, batch: pa.RecordBatch
        ) -> None:
            vectors = center_sketches(batch)
            np.add.at(cluster_sums, (vectors @ centroids.T).argmax(axis=1), vectors)

        def assign_topics(batch: pa.RecordBatch) -> Columns:
            topic_ids = (center_sketches(batch) @ centroids.T).argmax(axis=1)
            return *batch.drop_columns(["sketch", "slot"]).columns, topic_ids

        for _ in range(iterations):
            cluster_sums = aggregate_counts(
                sketches.select("sketch", "slot"),
                accumulate_cluster_sums,
                centroids.shape,
            )
            centroids = np.where(
                cluster_sums.any(axis=1, keepdims=True),
                normalize_rows(cluster_sums),
                centroids,
            )
        return materialize_to_parquet(
            map_slices(
                sketches, assign_topics, f"{_METADATA_SCHEMA}, tokens long, topic int"
            ),
            "topics",
        )


def _compute_sketches(batch: pa.RecordBatch) -> Columns:
    documents = hash_words(batch["text"])
    doc_vectors = np.stack(
        [index_vectors()[_distinct(word_ids)].sum(axis=0) for word_ids in documents]
    )
    sketches = np.rint(127 * normalize_rows(doc_vectors)).astype(np.int8)
    token_counts = [len(word_ids) + 1 for word_ids in documents]
    return (
        *batch.drop_columns(["text"]).columns,
        token_counts,
        list(map(bytes, sketches)),
    )


def _distinct(word_ids: np.ndarray) -> np.ndarray:
    word_ids = np.sort(word_ids)
    return word_ids[np.diff(word_ids, prepend=-1) != 0]


def _decode_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return binary_to_matrix(batch["sketch"], "i1", DIMENSIONS).astype(np.int64)


def _compute_language_means(sketches: DataFrame) -> np.ndarray:
    def accumulate_language_sums(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors_with_count = np.pad(
            _decode_sketches(batch), ((0, 0), (0, 1)), constant_values=1
        )
        np.add.at(sums, batch["slot"].to_numpy(), vectors_with_count)

    sums = aggregate_counts(
        sketches.select("sketch", "slot"),
        accumulate_language_sums,
        (_LANGUAGE_SLOTS, DIMENSIONS + 1),
    )
    return np.rint(sums[:, :-1] / sums[:, -1:].clip(1)).astype(np.int64)
