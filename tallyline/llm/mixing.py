"""Sampling a corpus to target shares of several facets at once, such as source, language and topic.

Tokens are summed per *cell*, a combination of facet values. Iterative proportional fitting rakes
the cells' weights, one facet after another, until all marginals meet their targets. A cell's
weight is then the probability of sampling each of its documents.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import skew_aware_join, filter_kept_documents
from tallyline.llm.raking import Cells, Marginal, allocate_capped_quotas, rake
from tallyline.llm.tasks import Columns, map_slices, aggregate_counts
from tallyline.llm.topics import compute_document_facets
from tallyline.operators.joins import join_null_safe
from tallyline.plans.lineage import Workspace, materialize_to_parquet

MAX_LOCAL_CELLS = 500_000
MAX_CONTEXTS = 500_000

_RANDOM_BITS = 53
# Expected tokens are summed as whole parts of the corpus, which no partitioning rounds differently.
_PARTS = 2**60


@dataclass(frozen=True)
class TemperatureSampling:
    """Shares in proportion to a power of the tokens at hand: 1 keeps the mix, 0 makes it equal."""

    exponent: float


# Explicit weights by value need not add up to 1, and values that are not listed get nothing.
Target = Mapping[object, float] | TemperatureSampling


def sample_mixture(
    rows: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    seed: int = 0,
    local_cells: int = MAX_LOCAL_CELLS,
    max_contexts: int = MAX_CONTEXTS,
) -> DataFrame:
    """Give every row a ``probability`` and draw whether it is ``kept``; both replace such columns.

    Rows have ``doc_id``, ``tokens`` and a column for each facet in ``targets``. The sample is
    expected to hold ``token_share`` of all tokens. No row is taken twice: a value with too few
    tokens gives them all, and the others make up the rest. If targets contradict each other, the
    first facet's is met. Null is a facet value like any other, and null or negative tokens count
    as none. The draw depends only on id and seed, so rows of one id and cell share their fate.

    The first facet may have any number of values. Up to ``local_cells`` cells are collected to
    spare each sweep its job; more stay on the cluster, with the same result. The other facets'
    combinations are broadcast, so more than ``max_contexts`` of them are refused.
    """
    if not targets or not 0 <= token_share <= 1:
        raise ValueError("a mix needs at least one facet and a token share from 0 to 1")
    (first, *others), (lead_target, *other_targets) = targets.keys(), targets.values()
    keyed = rows.drop("probability", "kept").select(
        F.struct("*").alias("row"),
        F.struct(F.col(first).alias("value")).alias("lead"),
        F.struct(*others or [F.lit(0)]).alias("context"),
    )
    tokens = F.sum(F.greatest(F.col("row.tokens").cast("long"), F.lit(0))).alias(
        "tokens"
    )
    with Workspace() as space:
        cells = space.stage(keyed.groupBy("lead", "context").agg(tokens))
        is_small = cells.count() <= local_cells
        contexts, sizes = _collect_contexts(cells, max_contexts)
        total = int(sizes.sum())
        leads = space.advance(
            _with_target_weights(_aggregate_primary_facet(cells, contexts), lead_target)
        )
        leads = _with_quotas(leads, token_share * total)
        margins = [
            _build_marginal(values, sizes, target, token_share * total)
            for values, target in zip(contexts.flatten(), other_targets)
        ]
        factors = rake(
            _make_expected_tokens_fn(leads, total, is_small), margins, len(contexts)
        )
        scales = materialize_to_parquet(
            _compute_scale_factors(leads, factors), "mix-scales"
        )
    if is_small:
        keyed = keyed.join(F.broadcast(scales), "lead")
    else:
        keyed = skew_aware_join(keyed, scales, "lead")
    keyed = _with_context_column(keyed, contexts, "factor", factors)
    probability = F.least(F.col("scale") * F.col("factor"), F.lit(1.0))
    hashed = F.xxhash64(F.col("row.doc_id").cast("long"), F.lit(f"mix {seed}"))
    kept = (
        F.shiftrightunsigned(hashed, 64 - _RANDOM_BITS) / 2.0**_RANDOM_BITS
        < probability
    )
    return keyed.select("row.*", probability.alias("probability"), kept.alias("kept"))


def mix_documents(
    docs: DataFrame, targets: Mapping[str, Target], token_share: float, seed: int = 0
) -> DataFrame:
    """The documents, with all their columns, that ``mix`` keeps; repeated rows come once.

    The facets can be ``source``, ``lang`` and ``topic``, as ``describe_documents`` gives them.
    """
    return filter_kept_documents(
        docs, sample_mixture(compute_document_facets(docs), targets, token_share, seed)
    )


def _collect_contexts(cells: DataFrame, most: int) -> tuple[pa.StructArray, np.ndarray]:
    """The combinations of all facets but the first, and the tokens of each."""
    found = (
        cells.groupBy("context")
        .sum("tokens")
        .orderBy("context")
        .limit(most + 1)
        .toArrow()
    )
    if len(found) > most:
        raise ValueError(
            f"the later facets have more than {most} contexts; put the widest first"
        )
    return found[0].combine_chunks(), found[1].to_numpy()


def _with_context_column(
    rows: DataFrame, contexts: pa.StructArray, name: str, values: np.ndarray
) -> DataFrame:
    table = rows.sparkSession.createDataFrame(
        pa.table({"context": contexts, name: values})
    )
    return rows.join(F.broadcast(table), "context")


def _aggregate_primary_facet(cells: DataFrame, contexts: pa.StructArray) -> DataFrame:
    """Per ``value`` of the first facet, the tokens ``available`` and at most a cell per context."""
    numbered = _with_context_column(cells, contexts, "number", np.arange(len(contexts)))
    return numbered.groupBy(F.col("lead.value").alias("value")).agg(
        F.sum("tokens").alias("available"),
        F.sort_array(F.collect_list(F.struct("number", "tokens"))).alias("cells"),
    )


def _with_target_weights(leads: DataFrame, target: Target) -> DataFrame:
    if isinstance(target, TemperatureSampling):
        return leads.withColumn(
            "weight", F.greatest("available", F.lit(1)) ** target.exponent
        )
    weights = [(value, float(weight)) for value, weight in target.items()]
    listed = leads.sparkSession.createDataFrame(
        weights, _build_facet_schema(leads, "weight")
    )
    return join_null_safe(leads, listed, ["value"], "left").fillna({"weight": 0.0})


def _with_quotas(leads: DataFrame, budget: float) -> DataFrame:
    """``quotas_within`` for a table: the level rises until no further value falls short."""
    available = F.col("available")
    weight = F.greatest("weight", F.lit(0.0))
    level, known = 0.0, None
    while True:
        is_short = level * weight > available
        short, given, pull = leads.agg(
            F.count_if(is_short),
            F.sum(F.when(is_short, available).otherwise(0)),
            F.sum(F.when(~is_short, weight)),
        ).first()
        if short == known or not pull:
            return leads.select(
                "value", "cells", F.least(level * weight, available).alias("quota")
            )
        level = max(level, (budget - given) / pull)
        known = short


def _build_marginal(
    values: pa.Array, tokens: np.ndarray, target: Target, budget: float
) -> Marginal:
    coded = values.dictionary_encode(null_encoding="encode")
    numbers = coded.indices.to_numpy()
    available = np.bincount(numbers, tokens)
    if isinstance(target, TemperatureSampling):
        weights = available.clip(1) ** target.exponent
    else:
        weights = np.array(
            [target.get(value, 0.0) for value in coded.dictionary.to_pylist()]
        )
    return Marginal(numbers, allocate_capped_quotas(available, weights.clip(0), budget))


def _make_expected_tokens_fn(
    leads: DataFrame, total: int, is_small: bool
) -> Callable[[np.ndarray], np.ndarray]:
    """The function from the contexts' factors to the tokens that each context then gives."""
    part = max(total, 1) / _PARTS
    collected = leads.drop("value").toArrow().to_batches() if is_small else []

    def add(factors: np.ndarray, sums: np.ndarray, batch: pa.RecordBatch) -> None:
        cells = _build_cells(batch)
        np.add.at(
            sums, cells.contexts, np.rint(cells.drawn(factors) / part).astype(np.int64)
        )

    def draw(factors: np.ndarray) -> np.ndarray:
        if not is_small:
            return part * aggregate_counts(
                leads.drop("value"), partial(add, factors), factors.shape
            )
        sums = np.zeros(len(factors), np.int64)
        for batch in collected:
            add(factors, sums, batch)
        return part * sums

    return draw


def _compute_scale_factors(leads: DataFrame, factors: np.ndarray) -> DataFrame:
    def work(batch: pa.RecordBatch) -> Columns:
        return batch["value"], _build_cells(batch).scales(factors)

    scaled = map_slices(leads, work, _build_facet_schema(leads, "scale"))
    return scaled.select(F.struct("value").alias("lead"), "scale")


def _build_cells(leads: pa.RecordBatch) -> Cells:
    contexts, tokens = (
        field.to_numpy() for field in leads["cells"].flatten().flatten()
    )
    rows = np.arange(len(leads)).repeat(leads["cells"].value_lengths())
    return Cells(rows, contexts, tokens, leads["quota"].to_numpy())


def _build_facet_schema(leads: DataFrame, number: str) -> str:
    return f"value {leads.schema['value'].dataType.simpleString()}, {number} double"
