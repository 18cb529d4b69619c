"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.llm import queries
from tallyline.llm.pii import rules, tagging
from tallyline.llm.pii.detection import Detector
from tallyline.llm.pii.examples import generate_synthetic_value
from tallyline.llm.pii.network import Network, viterbi_decode
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [*"@.-+_ (é0", "a", "a@b.c", "1.2", "256", "0255", "+1 555", "12345"]
FRAGMENTS += ["4111111111111111"]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(
            sum(map(int, str(digit << position % 2)))
            for position, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(corpus):
    return Detector.fit(corpus)


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_linear_time_rules_match_reference_patterns(text):
    assert rules.find_validated_spans(text) == reference_spans(text)


def test_rules_do_not_hang_on_long_character_runs():
    text = "a" * 500_000 + " " + "7" * 500_000 + ".1.1.1 x@y.example"
    assert rules.find_validated_spans(text) == [("email", len(text) - 11, len(text))]


def test_corpus_output_includes_all_rule_spans_and_none_for_clean_text(
    spark, data_dir, corpus_texts
):
    rows = queries.personal_data(spark, data_dir).collect()
    assert len(rows) == len(corpus_texts)
    for row in rows:
        text = corpus_texts[row.doc_id]
        spans = reference_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            [s[0] for s in spans].count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert spans or re.search("[0-9]{16}", text) or not row.spans


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(w + rng.normal(0, 0.05, w.shape) for w in Network.untrained(6, 3))
    )
    symbols = rng.integers(6, size=(5, 4))
    tags = rng.integers(3, size=(5, 4))
    loss, gradients = network.loss_and_gradients(symbols, tags)
    for name, weights, gradient in zip(Network._fields, network, gradients):
        delta = rng.normal(0, 1e-7, weights.shape)
        perturbed_loss, _ = network._replace(
            **{name: weights + delta}
        ).loss_and_gradients(symbols, tags)
        assert perturbed_loss - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_viterbi_decode_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 2, 5])
    scores = rng.normal(size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    expected = []
    for emissions in np.split(scores, lengths.cumsum()[:-1]):
        paths = product(range(3), repeat=len(emissions))
        expected += max(
            paths,
            key=lambda p: emissions[range(len(p)), p].sum()
            + transitions[(0, *p), (*p, 0)].sum(),
        )
    assert viterbi_decode(scores, lengths, transitions).tolist() == expected


def test_detects_unseen_pii_and_ignores_hard_negatives(detector):
    rng = Random(99)
    cases = [
        (kind, generate_synthetic_value(kind, rng))
        for kind in (*rules.PII_KINDS, None) * 200
    ]
    texts = [
        f"{generate_text(n, 30)} {value} {generate_text(-n, 9)}"
        for n, (_, value) in enumerate(cases)
    ]
    is_correct = [
        [(kind, text[start:end]) for kind, start, end, _ in spans]
        == [case] * bool(case[0])
        for case, text, spans in zip(cases, texts, detector.spans_in(texts))
    ]
    *recalls, specificity = np.reshape(is_correct, (200, 5)).mean(axis=0)
    assert min(recalls) > 0.9 and specificity > 0.99


def test_span_crossing_window_boundary_is_detected_once(detector):
    value = "(212) 555-0147"
    starts = range(tagging.STRIDE - 20, tagging.STRIDE + 5)
    texts = [
        f"{generate_text(1, 99)[: start - 1]} {value} {generate_text(2, 60)}"
        for start in starts
    ]
    assert detector.spans_in(texts) == [
        [("phone", n, n + len(value), False)] for n in starts
    ]


def test_learns_new_format_from_custom_labels(build):
    rng = Random(0)

    def make_labelled_row(doc_id):
        prefix = generate_text(doc_id, 20)
        value = "{}~{}~{}".format(*rng.sample(range(100, 999), 3))
        spans = [("phone", len(prefix) + 1, len(prefix) + 12)]
        spans += [None, ("name", 0, 1), ("ip", None, 1)]
        return doc_id, f"{prefix} {value} {generate_text(-doc_id, 20)}", spans

    schema = "doc_id long, text string, marks array<struct<kind: string, start: int, end: int>>"
    docs_df = build.table(
        schema, [*map(make_labelled_row, range(200)), (None, None, None)]
    )
    _, text, (span, *_) = make_labelled_row(777)
    assert Detector.fit(docs_df, F.col("marks"), steps=120).spans_in([text]) == [
        [(*span, False)]
    ]


def test_handles_edge_case_rows_and_pii_at_end_of_long_text(
    detector, documents, odd_docs
):
    long_text = "🏀" + generate_text(1, 100_000) + " 212-555-0147"
    result_df = detector.detect(odd_docs.union(documents([(10, long_text)])))
    expected = [(doc_id, 0) for doc_id, _ in EDGE_CASE_TEXTS] + [(10, 1)]
    assert_rows_equal(result_df.select("doc_id", F.size("spans")), expected)
    end = len(long_text)
    assert_rows_equal(
        result_df.select(F.inline("spans")), [("phone", end - 12, end, False)]
    )


def test_reloaded_detector_masks_pii(spark, build, detector, target):
    detector.save(spark, target)
    texts = [
        "write to a.b@mail.example or call (212) 555-0147 now",
        "at x@10.0.0.1 only",
        None,
    ]
    masked = build.evaluate("string", texts, Detector.load(spark, target).masked)
    assert masked == ["write to [EMAIL] or call [PHONE] now", "at [EMAIL] only", ""]


def test_handles_empty_input(no_docs):
    assert Detector.fit(no_docs, steps=2).detect(no_docs).isEmpty()
