"""Tests for the quality classifier and its word vectors."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyline.llm import quality, queries, word_vectors
from tallyline.llm.corpus import read_table
from tallyline.llm.quality import QualityModel
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return queries.quality_scores(spark, data_dir)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir, scores):
    labelled_df = scores.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = labelled_df.select("quality", "score", "predicted").collect()
    labels, probabilities, predicted = np.array(rows).T
    assert (labels == predicted).mean() > 0.95 and (
        (probabilities >= 0.3) == predicted
    ).all()
    assert brute_force.area_under_curve(zip(labels == 1, probabilities)) > 0.95
    assert np.mean((probabilities - labels) ** 2) < 0.03


def test_scores_depend_only_on_text_and_training_labels(
    spark, data_dir, corpus, scores, target
):
    texts_df = corpus.select("doc_id", "text")
    labels_df = queries.training_labels(spark, data_dir)
    QualityModel.fit(texts_df.repartition(3), labels_df).save(spark, target)
    renumbered_df = texts_df.withColumn("doc_id", -F.col("doc_id"))
    rescored_df = QualityModel.load(spark, target).classify(renumbered_df)
    assert_rows_equal(
        rescored_df.select(-F.col("doc_id"), "score"), scores.select("doc_id", "score")
    )
    assert labels_df.join(scores, "doc_id").filter("held_out").isEmpty()


def test_word_hashes_are_independent_of_position():
    texts = ["", "Über-all!!  a\nb", " ", "b!! a,Über", "a"]
    hashes_per_text = word_vectors.hash_words(pa.array(texts))
    pairs = {
        pair
        for text, hashes in zip(texts, hashes_per_text, strict=True)
        for pair in zip(re.findall(r"\w+|[^\w\s]+", text), hashes.tolist(), strict=True)
    }
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({word_hash for _, word_hash in pairs})
        == 7
    )


def test_words_in_similar_contexts_have_similar_vectors(documents):
    texts = [f"the small {pet} sleeps here" for pet in ("cat", "dog")] + [
        "we must run very fast"
    ]
    vectors = word_vectors.learn_word_vectors(documents(enumerate(texts)))
    cat, dog, run = vectors[word_vectors.hash_words(pa.array(["cat dog run"]))[0]]
    assert cat @ dog > 0.8 > 0.3 > cat @ run


def test_word_vector_training_has_bounded_peak_memory(documents):
    docs_df = documents([(1, generate_text(1, 50))])
    word_vectors.learn_word_vectors(docs_df)
    tracemalloc.start()
    try:
        vectors = word_vectors.learn_word_vectors(docs_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * vectors.nbytes


def test_pooling_is_independent_of_chunk_size(monkeypatch):
    texts = pa.array([generate_text(1, 500)])
    vectors = word_vectors.index_vectors()
    expected = quality.pool_word_vectors(texts, vectors)
    monkeypatch.setattr(quality, "_WORDS_AT_ONCE", 7)
    assert quality.pool_word_vectors(texts, vectors) == pytest.approx(
        expected, abs=1e-5
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-log_odds))
    assert quality.fit_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows_and_labels(build, documents, odd_docs):
    # Corrupt half of the texts to create low-quality examples.
    lengths = random.Random(0).choices(range(30, 90), k=60)
    texts = [
        generate_text(n, k).replace(" ", " " if n % 2 else "### ")
        for n, k in enumerate(lengths)
    ]
    docs_df = documents(enumerate(texts, start=100))
    labels = [(n, n % 2) for n in range(100, 150)]
    labels += [(100, 1), (1, None), (None, 1), (2, 7), (7, 1)]
    model = QualityModel.fit(
        docs_df.union(odd_docs), build.table(LABELS_SCHEMA, labels), max_examples=40
    )
    assert_rows_equal(model.accepted(docs_df), docs_df.filter("doc_id % 2 = 1"))
    scored_rows = model.classify(odd_docs).collect()
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2, 3)}) == 1


def test_handles_empty_corpus_and_labels(build, no_docs, odd_docs):
    model = QualityModel.fit(no_docs, build.table(LABELS_SCHEMA, []))
    assert model.classify(no_docs).isEmpty()
    assert_rows_equal(
        model.classify(odd_docs).select("score", "predicted").distinct(), [(0.5, 1)]
    )
