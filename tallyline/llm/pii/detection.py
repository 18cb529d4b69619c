"""Detect and mask PII in a corpus using a trained character-level tagger and fixed rules."""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import bounded_sample, select_texts, text_or_empty
from tallyline.llm.pii import rules
from tallyline.llm.pii.examples import (
    EXCERPTS_PER_TEXT,
    extract_excerpts,
    generate_training_batches,
)
from tallyline.llm.pii.network import Network
from tallyline.llm.pii.rules import PII_KINDS, Span
from tallyline.llm.pii.tagging import NUM_SYMBOLS, NUM_TAGS, predict_spans
from tallyline.llm.tasks import Columns, map_slices, make_text_udf
from tallyline.plans.parallelism import ensure_min_parallelism
from tallyline.sources.files import Folder

MAX_TRAINING_TEXTS = 4000
TRAINING_STEPS = 500

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
_MODEL_FILE = "tagger.npz"


@dataclass(frozen=True)
class Detector:
    """Detects PII with rules, plus a network for what they miss, such as national phone formats."""

    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        spans: Column | None = None,
        max_texts: int = MAX_TRAINING_TEXTS,
        steps: int = TRAINING_STEPS,
    ) -> "Detector":
        """Train on short excerpts of at most ``max_texts`` documents, sampled by a hash of the id.

        ``spans`` holds each document's labels as an array of (kind, start, end); nulls and
        unknown kinds are ignored. If omitted, the rules' candidate spans are used as weak labels,
        including card numbers that fail the Luhn check. With an empty corpus, training uses only
        synthetic values.
        """
        label_cols = [] if spans is None else [spans.alias("spans")]
        labelled = docs.select("doc_id", text_or_empty().alias("text"), *label_cols)
        sampled_ids = bounded_sample(docs.select("doc_id"), "doc_id", max_texts)
        sample = labelled.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        excerpts = map_slices(
            sample, _extract_batch_excerpts, "symbols binary, tags binary"
        )
        rows = (
            excerpts.distinct()
            .orderBy(*excerpts.columns)
            .take(max_texts * EXCERPTS_PER_TEXT)
        )
        examples = [
            tuple(np.frombuffer(field, np.uint8) for field in row) for row in rows
        ]
        network = Network.untrained(NUM_SYMBOLS, NUM_TAGS)
        network.train(
            generate_training_batches(examples or extract_excerpts("", [])), steps
        )
        return cls(network)

    def detect(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``spans``, sorted in ``PII_KINDS`` order, then by start.

        A span has ``kind``, ``start``, ``end`` and ``by_rule``. The network scans every character
        and adds plausible spans that do not overlap a rule match. Null or empty texts have no
        spans. Rows are processed independently, even if their ids are duplicated or null.
        """

        def detect_batch(batch: pa.Array) -> list[list[tuple]]:
            return self.spans_in(batch.to_pylist())

        spans = make_text_udf(detect_batch, _SPANS_SCHEMA)(F.col("text"))
        return ensure_min_parallelism(select_texts(docs)).select(
            "doc_id", spans.alias("spans")
        )

    def masked(self, text: Column) -> Column:
        """Replace each span, or group of overlapping spans, with a placeholder such as [EMAIL]."""

        def mask_batch(batch: pa.Array) -> list[str]:
            texts = batch.to_pylist()
            return list(map(_mask_spans, texts, self.spans_in(texts)))

        return make_text_udf(mask_batch, "string")(text)

    def spans_in(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return the same spans as ``detect`` for in-memory texts."""
        return list(map(_combine, texts, predict_spans(self.network, texts)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        buffer = io.BytesIO()
        np.savez(buffer, **self.network._asdict())
        Folder(spark, path).write_bytes(_MODEL_FILE, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load a saved model."""
        return cls(
            Network(**np.load(io.BytesIO(Folder(spark, path).read_bytes(_MODEL_FILE))))
        )


def _extract_batch_excerpts(batch: pa.RecordBatch) -> Columns:
    excerpts = []
    for row in batch.to_pylist():
        if "spans" in row:
            labels = (
                Span(*map(span.get, Span._fields))
                for span in row["spans"] or []
                if span
            )
            spans = [
                span for span in labels if span.kind in PII_KINDS and None not in span
            ]
        else:
            spans = rules.find_candidate_spans(row["text"])
        excerpts += [
            tuple(map(bytes, excerpt))
            for excerpt in extract_excerpts(row["text"], spans)
        ]
    return list(zip(*excerpts))


def _combine(text: str, tagged: list[Span]) -> list[tuple[str, int, int, bool]]:
    rule_spans = rules.find_validated_spans(text)
    spans = [(*span, True) for span in rule_spans]
    if tagged:
        covered = np.zeros(len(text), bool)
        for span in rule_spans:
            covered[span.start : span.end] = True
        for kind, start, end in tagged:
            splits_word = (
                text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
            )
            is_eligible = not splits_word and not covered[start:end].any()
            if is_eligible and rules.is_plausible(kind, text[start:end]):
                spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
