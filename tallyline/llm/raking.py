"""Iterative proportional fitting (Deming and Stephan, 1940) for tables with very many rows.

A row is a value of the primary facet, such as one of millions of sources. A column, or *context*,
is a combination of the other facets' values. A cell's sampling probability is its row scale times
its context factor, capped at 1. Given the factors, each row's scale can be computed independently,
so an iteration is a single pass over the rows that returns one sum per context.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 500
_TOLERANCE = 1e-9
_MIN_FACTOR = 1e-12


class Marginal(NamedTuple):
    """Target marginal for one facet: each context's value index, and each value's quota."""

    values: np.ndarray
    quotas: np.ndarray


class Cells(NamedTuple):
    """A batch of complete rows: each cell's row, context and token count, and each row's quota."""

    rows: np.ndarray
    contexts: np.ndarray
    tokens: np.ndarray
    quotas: np.ndarray

    def scales(self, factors: np.ndarray) -> np.ndarray:
        """Return the scale that brings each row as close to its quota as possible."""
        return _compute_water_filling_levels(
            self.rows, self.tokens, self.tokens * factors[self.contexts], self.quotas
        )

    def drawn(self, factors: np.ndarray) -> np.ndarray:
        """Return the expected number of tokens sampled from each cell, given the context factors."""
        return self.tokens * (
            self.scales(factors)[self.rows] * factors[self.contexts]
        ).clip(max=1)


def rake(
    compute_totals: Callable[[np.ndarray], np.ndarray],
    marginals: Sequence[Marginal],
    num_contexts: int,
) -> np.ndarray:
    """Fit the context factors. ``compute_totals`` sums ``Cells.drawn`` by context over all rows.

    Iteration stops when the factors converge, meeting the quotas as closely as the rows allow.
    """
    factors = np.ones(num_contexts)
    for values, quotas in marginals:
        factors *= quotas[values] > 0
    min_factors = _MIN_FACTOR * factors
    for _ in range(_MAX_SWEEPS if marginals and factors.any() else 0):
        prev_factors = factors
        totals = compute_totals(factors)
        for values, quotas in reversed(marginals):
            sums = np.bincount(values, totals, len(quotas))
            ratios = np.divide(quotas, sums, out=np.ones(len(sums)), where=sums > 0)[
                values
            ]
            factors = factors * ratios
            totals = totals * ratios
        factors = np.maximum(factors / factors.max(), min_factors)
        if np.allclose(factors, prev_factors, rtol=_TOLERANCE, atol=0):
            break
    return factors


def allocate_capped_quotas(
    available: np.ndarray, weights: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget in proportion to the weights, capping each quota at its available amount."""
    (level,) = _compute_water_filling_levels(
        np.zeros(len(weights), np.intp), available, weights, np.array([budget])
    )
    return np.minimum(level * weights, available)


def _compute_water_filling_levels(
    groups: np.ndarray, available: np.ndarray, weights: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Return each group's allocation per unit of weight after capping its saturated members."""
    levels = np.zeros(len(budgets))
    is_capped = np.zeros(len(groups), bool)
    while True:
        remaining = budgets - np.bincount(groups, available * is_capped, len(budgets))
        uncapped_weight = np.bincount(groups, weights * ~is_capped, len(budgets))
        levels = np.maximum(
            levels, remaining / np.where(uncapped_weight > 0, uncapped_weight, np.inf)
        )
        exceeds_cap = levels[groups] * weights > available
        if np.array_equal(exceeds_cap, is_capped):
            return levels
        is_capped = exceeds_cap
