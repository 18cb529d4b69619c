"""Tests for raking to target marginals and for the topic assignment used as one marginal."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import queries
from tallyline.llm.mixing import TemperatureSampling, sample_mixture, mix_documents
from tallyline.llm.raking import Cells, Marginal, allocate_capped_quotas, rake
from tallyline.llm.topics import compute_document_facets
from tests.comparing import assert_rows_equal

DOCUMENTS_SCHEMA = (
    "doc_id long, tokens long, source string, lang string, probability string"
)


def shares(mixture_df, facet, weight):
    token_totals = dict(
        mixture_df.groupBy(facet).agg(F.sum(F.col("tokens") * weight)).collect()
    )
    return {
        value: tokens / sum(token_totals.values())
        for value, tokens in token_totals.items()
    }


def compute_raked_rates(cells, marginal):
    def sum_sampled_tokens(factors):
        return np.bincount(cells.contexts, cells.drawn(factors), len(factors))

    return (
        cells.drawn(rake(sum_sampled_tokens, [marginal], len(marginal.values)))
        / cells.tokens
    )


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    cells = Cells(rows, columns, tokens, np.array([50.0, 150]))
    rates = compute_raked_rates(cells, Marginal(np.arange(2), np.array([100.0, 100])))
    assert np.bincount(rows, tokens * rates) == pytest.approx([50, 150])
    assert np.bincount(columns, tokens * rates) == pytest.approx([100, 100])
    assert rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])


@pytest.mark.parametrize("seed", range(10))
def test_raking_recovers_known_probabilities_with_saturated_cells(seed):
    rng = np.random.default_rng(seed)
    rows, columns = np.divmod(np.arange(200), 5)
    tokens = rng.integers(1, 1000, 200)
    expected = (rng.uniform(0.1, 1, 40)[rows] * np.linspace(0.2, 2, 5)[columns]).clip(
        max=1
    )
    cells = Cells(rows, columns, tokens, np.bincount(rows, tokens * expected))
    marginal = Marginal(np.arange(5), np.bincount(columns, tokens * expected))
    assert expected.max() == 1 and compute_raked_rates(
        cells, marginal
    ) == pytest.approx(expected)


def test_quota_is_capped_and_shortfall_is_redistributed():
    quotas = allocate_capped_quotas(
        np.array([10.0, 500, 500, 500]), np.array([2.0, 1, 2, 0]), 310
    )
    assert quotas == pytest.approx([10, 100, 200, 0])


def test_sample_matches_explicit_weights_despite_source_skew(build):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["a", "a", None, "unlisted"]
    languages = ["en", "en", "de"]
    rows = [
        (n, rng.randint(1, 99), rng.choice(sources), rng.choice(languages))
        for n in range(40_000)
    ]
    targets = {"source": {"hot": 2, "a": 2, None: 1}, "lang": TemperatureSampling(0)}
    mixture_df = sample_mixture(build.table(DOCUMENTS_SCHEMA, rows), targets, 0.3)
    for weight, tolerance in (
        (F.col("probability"), 1e-6),
        (F.col("kept").cast("int"), 0.02),
    ):
        expected = {"hot": 0.4, "a": 0.4, None: 0.2, "unlisted": 0}
        assert shares(mixture_df, "source", weight) == pytest.approx(
            expected, abs=tolerance
        )
        assert shares(mixture_df, "lang", weight) == pytest.approx(
            {"en": 0.5, "de": 0.5}, abs=tolerance
        )
    assert shares(mixture_df, "kept", 1)[True] == pytest.approx(0.3, abs=0.01)
    assert_rows_equal(
        sample_mixture(
            build.table(DOCUMENTS_SCHEMA, rows).repartition(5), targets, 0.3
        ),
        mixture_df,
    )


def test_first_target_takes_precedence_on_conflict(build):
    docs_df = build.table(
        DOCUMENTS_SCHEMA,
        [(1, 100, "a", "en"), (2, 100, "b", "de"), (3, None, "b", "de")],
    )
    mixture_df = sample_mixture(
        docs_df, {"source": {"a": 1, "b": 3}, "lang": {"en": 3, "de": 1}}, 0.4
    )
    assert_rows_equal(
        mixture_df.select("doc_id", "probability"), [(1, 0.2), (2, 0.6), (3, 0.6)]
    )
    with pytest.raises(ValueError, match="more than 1 contexts"):
        sample_mixture(
            docs_df,
            {"source": TemperatureSampling(1), "lang": TemperatureSampling(1)},
            0.5,
            max_contexts=1,
        )


def test_single_facet_with_value_below_quota(build):
    docs_df = build.table(
        DOCUMENTS_SCHEMA, [(1, 10, "a"), (2, 500, "b"), (3, 490, None), (4, -5, "c")]
    )
    mixture_df = sample_mixture(
        docs_df, {"source": TemperatureSampling(0)}, 0.5
    ).select("doc_id", "probability")
    assert_rows_equal(mixture_df, [(1, 1.0), (2, 0.49), (3, 0.5), (4, 0.0)])


def test_distributed_raking_matches_local_for_high_cardinality_source(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "1 + pmod(hash(id), 99) AS tokens",
        "if(id % 3 = 0, NULL, pmod(hash(id, 1), 1500)) AS source",
        "pmod(hash(id, 2), 5) < 2 AS lang",
    )
    targets = {"source": TemperatureSampling(0.9), "lang": TemperatureSampling(0)}
    mixture_df = sample_mixture(docs_df, targets, 0.4, local_cells=100)
    assert shares(mixture_df, "lang", F.col("probability")) == pytest.approx(
        {True: 0.5, False: 0.5}
    )
    assert_rows_equal(mixture_df, sample_mixture(docs_df, targets, 0.4))


def test_corpus_mixture_matches_all_three_marginals(spark, data_dir, corpus):
    mixture_df = queries.mixed_sample(spark, data_dir)
    assert_rows_equal(mixture_df.select("doc_id"), corpus.select("doc_id"))
    for facet, target in queries.MIX_TARGETS.items():
        weights = {
            value: share**target.exponent
            for value, share in shares(mixture_df, facet, 1).items()
        }
        expected = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert shares(mixture_df, facet, F.col("probability")) == pytest.approx(
            expected, abs=1e-6
        )


def test_topics_cluster_by_subject_not_language(documents):
    rng = random.Random(1)

    def make_text(subject, language):
        stems = rng.choices([subject, language], k=200)
        return " ".join(f"{stem}{rng.randrange(40)}" for stem in stems)

    groups = [
        (subject, language) for subject in ("ball", "bank") for language in ("en", "de")
    ]
    docs_df = documents(
        (n, make_text(*groups[n % 4]), groups[n % 4][1]) for n in range(80)
    )
    result_df = (
        compute_document_facets(docs_df, topics=2)
        .select(F.col("doc_id") % 4 < 2, "topic")
        .distinct()
    )
    assert sorted(topic for _, topic in result_df.collect()) == [0, 1]


@pytest.mark.parametrize("share", [0, 1])
def test_edge_case_rows(odd_docs, share):
    expected = odd_docs.distinct() if share else []
    assert_rows_equal(mix_documents(odd_docs, queries.MIX_TARGETS, share), expected)


def test_empty_input(no_docs):
    assert mix_documents(no_docs, queries.MIX_TARGETS, 0.5).isEmpty()
