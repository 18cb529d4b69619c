"""A quality classifier: pooled word vectors, a two-layer network and a calibrated probability."""

import io
from array import array
from dataclasses import astuple, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import bounded_sample, select_texts
from tallyline.llm.numerics import Adam
from tallyline.llm.tasks import Columns, map_slices, make_text_udf
from tallyline.llm.word_vectors import DIMENSIONS, hash_words, learn_word_vectors
from tallyline.plans.parallelism import ensure_min_parallelism
from tallyline.sources.files import Folder

MIN_SCORE = 0.3
MAX_EXAMPLES = 40_000

_NUM_FEATURES = 2 * DIMENSIONS + 2
_WORDS_AT_ONCE = 2048
_EXAMPLE_BATCH_SIZE = 5000
_REPETITION_COSINE = 0.95
_HIDDEN_UNITS = 32
_STEPS, _BATCH, _RATE = 1000, 256, 0.01
# Weight decay is this value divided by the example count, so small datasets are regularised more.
_PRIOR_STRENGTH = 8.0
_CALIBRATION_FOLDS = 4
_TEMPERATURES = np.geomspace(0.25, 8, 101)
_MODEL_FILE = "quality.npz"


def pool_word_vectors(batch: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into a feature vector; all zeros for a text without words.

    The features are the mean and root mean square of each dimension, plus two repetition rates:
    the fractions of words with high cosine similarity to the word one and two positions ahead.
    """
    features = np.zeros((len(batch), _NUM_FEATURES))
    for row, words in zip(features, hash_words(batch)):
        for start in range(0, len(words), _WORDS_AT_ONCE):
            with_lookahead = word_vectors.take(
                words[start : start + _WORDS_AT_ONCE + 2], axis=0
            )
            vectors = with_lookahead[:_WORDS_AT_ONCE]
            ones = np.ones(len(vectors), np.float32)
            row[:DIMENSIONS] += ones @ vectors
            row[DIMENSIONS:-2] += ones @ np.square(vectors)
            for lag in (1, 2):
                cosines = np.vecdot(with_lookahead[:-lag], with_lookahead[lag:])[
                    :_WORDS_AT_ONCE
                ]
                row[-lag] += np.count_nonzero(cosines > _REPETITION_COSINE)
        row /= max(len(words), 1)
    features[:, DIMENSIONS:-2] **= 0.5
    # Each repetition feature summarises all dimensions, so scale it to match their total weight.
    features[:, -2:] *= DIMENSIONS**0.5
    return features.astype(np.float32)


@dataclass(frozen=True)
class Network:
    """An MLP with one ReLU hidden layer and a linear output giving the log-odds of label 1."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Train by minimising cross-entropy. With no examples, the network always outputs 0."""
        rng = np.random.default_rng(0)
        w1 = rng.normal(0, _NUM_FEATURES**-0.5, (_NUM_FEATURES, _HIDDEN_UNITS))
        weights = [w1, np.zeros(_HIDDEN_UNITS), np.zeros(_HIDDEN_UNITS), np.zeros(1)]
        if not len(labels):
            return cls(*weights)
        _, b1, w2, b2 = weights
        mean = features.mean(axis=0)
        scale = 3 * np.median(features.std(axis=0)) + 0.01
        weight_decay = _PRIOR_STRENGTH / len(labels)
        optimiser = Adam(weights)
        for step in range(_STEPS):
            rows = rng.integers(len(labels), size=_BATCH)
            inputs = (features[rows] - mean) / scale
            hidden = (inputs @ w1 + b1).clip(0)
            d_logits = (_sigmoid(hidden @ w2 + b2) - labels[rows]) / _BATCH
            d_hidden = np.outer(d_logits, w2) * (hidden > 0)
            gradients = [
                inputs.T @ d_hidden + weight_decay * w1,
                d_hidden.sum(axis=0),
                d_logits @ hidden + weight_decay * w2,
                d_logits.sum(keepdims=True),
            ]
            optimiser.step(gradients, _RATE * (1 - step / _STEPS))
        return cls(w1 / scale, b1 - mean @ w1 / scale, w2, b2)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row of features."""
        hidden = (features @ self.hidden_weights + self.hidden_bias).clip(0)
        return hidden @ self.output_weights + self.output_bias


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the temperature that minimises held-out log loss, shrunk towards 1 for small samples."""
    negative_margins = np.where(labels == 1, -logits, logits)
    losses = [
        np.logaddexp(0, negative_margins / t).sum() + np.log(t) ** 2
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


@dataclass(frozen=True)
class QualityModel:
    """Scores text quality using only word features."""

    word_vectors: np.ndarray
    network: Network
    temperature: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityModel":
        """Learn word vectors from all documents and train the network on the labelled ones.

        ``labels`` has ``doc_id`` and ``quality`` columns. At most ``max_examples`` are sampled by
        a hash of the id, which bounds the data broadcast and collected. Labels other than 0 and
        1 are ignored, and duplicate ids use the lowest label. The temperature is fitted on
        out-of-fold predictions. With no labels, every text scores 0.5.
        """
        word_vectors = learn_word_vectors(docs)
        features, targets = _collect_training_examples(
            select_texts(docs), labels, word_vectors, max_examples
        )
        folds = np.arange(len(targets)) % _CALIBRATION_FOLDS
        oof_logits = np.zeros(len(targets))
        for fold in range(_CALIBRATION_FOLDS):
            fold_model = Network.fit(features[folds != fold], targets[folds != fold])
            oof_logits[folds == fold] = fold_model.log_odds(features[folds == fold])
        return cls(
            word_vectors,
            Network.fit(features, targets),
            fit_temperature(oof_logits, targets),
        )

    def score(self, text: Column) -> Column:
        """Return the probability of label 1. Null, empty and blank texts get the same score."""

        def score_batch(batch: pa.Array) -> np.ndarray:
            logits = self.network.log_odds(pool_word_vectors(batch, self.word_vectors))
            return _sigmoid(logits / self.temperature)

        return make_text_udf(score_batch, "double")(text)

    def classify(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` for every row, regardless of its id."""
        scored = ensure_min_parallelism(select_texts(docs)).select(
            "doc_id", self.score(F.col("text")).alias("score")
        )
        return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows that score at least ``min_score``, keeping all columns."""
        return ensure_min_parallelism(docs).filter(
            self.score(F.col("text")) >= min_score
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        buffer = io.BytesIO()
        np.savez(buffer, self.word_vectors, self.temperature, *astuple(self.network))
        Folder(spark, path).write_bytes(_MODEL_FILE, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model."""
        buffer = io.BytesIO(Folder(spark, path).read_bytes(_MODEL_FILE))
        word_vectors, temperature, *weights = np.load(buffer).values()
        return cls(word_vectors, Network(*weights), float(temperature))


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, word_vectors: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample's features and labels, in an order independent of partitioning.

    Rows are fetched one partition at a time, so the JVM never holds the whole sample.
    """
    targets = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    targets = (
        targets.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality"))
    )
    targets = targets.toDF("doc_id", "label").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    labelled = docs.join(F.broadcast(bounded_sample(targets, "doc_id", size)), "doc_id")

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = pool_word_vectors(batch["text"], word_vectors)
        return batch["doc_id"], batch["label"], list(map(bytes, features))

    examples = map_slices(
        labelled, extract_features, "doc_id long, label int, features binary"
    )
    deduplicated = examples.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    repartitioned = deduplicated.repartition(max(ceil(size / _EXAMPLE_BATCH_SIZE), 1))
    ids = array("q")
    classes = array("i")
    buffer = bytearray()
    for doc_id, label, features in repartitioned.toLocalIterator():
        ids.append(doc_id)
        classes.append(label)
        buffer += features
    order = np.argsort(ids)
    return (
        np.frombuffer(buffer, "f4").reshape(-1, _NUM_FEATURES)[order],
        np.asarray(classes)[order],
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
