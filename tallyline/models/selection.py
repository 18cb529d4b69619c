"""Feature selection and model fitting, using only periods before the one being predicted.

A ridge fit and its squared error depend on the data only through its Gram matrix (the sums of
pairwise column products). One pass computes that matrix per period. Evaluating a feature subset
or fitting another period's model then takes a few small matrices instead of another scan.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.models.logistic import LogisticModel
from tallyline.schemas import BOOLEAN, DOUBLE, INT, STRING, make_schema

SELECTION_SCHEMA = make_schema(
    step=INT, feature=STRING, brier_score=DOUBLE, gain=DOUBLE, selected=BOOLEAN
)
MAX_PREDICTORS = 6

# Ridge penalty strength, expressed as a number of pseudo-observations with zero effect.
_PRIOR_ROWS = 30
# Approximate reduction in the sum of squared errors that an uninformative predictor gets by chance.
_NOISE_GAIN_THRESHOLD = 0.5


class Step(NamedTuple):
    """A selection step: the added ``feature``, its validation error and whether it is selected."""

    step: int
    feature: str
    brier_score: float
    gain: float
    selected: bool


@dataclass(frozen=True)
class Evidence:
    """Per-period Gram matrices over an intercept, the ``candidates`` and a label, in that order."""

    candidates: Sequence[str]
    sums: Mapping[int, np.ndarray]

    @classmethod
    def gather(
        cls,
        examples: DataFrame,
        candidates: Sequence[str],
        label_col: str,
        period_col: str,
    ) -> "Evidence":
        """Compute the Gram matrices in one pass. The named columns must not contain nulls."""
        num_columns = len(candidates) + 2

        def compute_partial_grams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                periods, *values = (column.to_numpy() for column in batch.columns)
                matrix = np.column_stack([np.ones(len(batch)), *values])
                for period in np.unique(periods):
                    rows = matrix[periods == period]
                    totals[period] = totals.get(period, 0) + (rows.T @ rows).ravel()
            for period, total in totals.items():
                arrays = [np.full(len(total), period), np.arange(len(total)), total]
                yield pa.record_batch(arrays, ["period", "cell", "product"])

        numeric_columns = [
            F.col(name).cast("double") for name in (*candidates, label_col)
        ]
        gram_entries = (
            examples.select(F.col(period_col).cast("long"), *numeric_columns)
            .mapInArrow(compute_partial_grams, "period long, cell long, product double")
            .groupBy("period", "cell")
            .sum("product")
        )
        gram_matrices = {}
        for period, flat_index, total in sorted(gram_entries.collect()):
            gram_matrices.setdefault(period, np.zeros((num_columns, num_columns))).flat[
                flat_index
            ] = total
        return cls(candidates, gram_matrices)

    def before(self, cutoff: int) -> "Evidence":
        """Return a copy containing only the periods before ``cutoff``."""
        return replace(
            self,
            sums={
                period: gram for period, gram in self.sums.items() if period < cutoff
            },
        )

    def select_forward(
        self, candidates: Sequence[str] | None = None, max_steps: int | None = None
    ) -> list[Step]:
        """Run forward selection, greedily adding the candidate with the lowest validation error.

        At least one is selected, and more only where their gain exceeds the noise threshold.
        Returns no steps if there are fewer than two periods, since nothing can be validated.
        """
        if len(self.sums) < 2:
            return []
        candidates = candidates or self.candidates
        chosen, errors = [], [self._held_out_error([])]
        for _ in candidates[:max_steps]:
            candidate_errors = {
                name: self._held_out_error([*chosen, name])
                for name in candidates
                if name not in chosen
            }
            chosen.append(min(candidate_errors, key=candidate_errors.get))
            errors.append(min(candidate_errors.values()))
        best_step = min(
            range(1, len(errors)),
            key=lambda step: errors[step] + step * _NOISE_GAIN_THRESHOLD,
        )
        scores = (errors / sum(list(self.sums.values())[1:])[0, 0]).tolist()
        return [
            Step(
                step,
                name,
                scores[step],
                scores[step - 1] - scores[step],
                step <= best_step,
            )
            for step, name in enumerate(chosen, start=1)
        ]

    def best_model(self, candidates: Sequence[str] | None = None) -> LogisticModel:
        """Fit a model on the selected candidates, or on all of them if there is only one period."""
        steps = self.select_forward(candidates, MAX_PREDICTORS)
        selected = [step.feature for step in steps if step.selected]
        return self.model(selected or candidates or self.candidates)

    def model(self, predictors: Sequence[str]) -> LogisticModel:
        """Fit log-odds by linear discriminant analysis: ridge weights over residual variance."""
        gram = sum(self.sums.values(), np.zeros((len(self.candidates) + 2,) * 2))
        num_rows, num_positive = gram[0, 0], gram[0, -1]
        prior_log_odds = float(
            np.log((num_positive + 1) / (num_rows - num_positive + 1))
        )
        if num_positive in (0, num_rows):
            return LogisticModel(prior_log_odds, dict.fromkeys(predictors, 0.0))
        indices = self._places(predictors)
        residual = _residual_weights(gram, indices)
        variance = (residual @ gram @ residual + _PRIOR_ROWS / 4) / (
            num_rows + _PRIOR_ROWS
        )
        weights = residual[indices] / variance
        midpoint = (
            gram[-1, indices] / num_positive
            + (gram[0] - gram[-1])[indices] / (num_rows - num_positive)
        ) / 2
        intercept = prior_log_odds - float(weights @ midpoint)
        return LogisticModel(intercept, dict(zip(predictors, weights.tolist())))

    def _held_out_error(self, predictors: Sequence[str]) -> float:
        """Return the sum of squared errors under expanding-window validation by period."""
        error, (train_gram, *validation_grams), indices = (
            0.0,
            self.sums.values(),
            self._places(predictors),
        )
        for validation_gram in validation_grams:
            residual = _residual_weights(train_gram, indices)
            error += residual @ validation_gram @ residual
            train_gram = train_gram + validation_gram
        return error

    def _places(self, predictors: Sequence[str]) -> list[int]:
        return [1 + self.candidates.index(name) for name in predictors]


def _residual_weights(gram: np.ndarray, predictor_indices: list[int]) -> np.ndarray:
    """Return column weights, label included, whose dot product with a row is its ridge residual."""
    indices = [0, *predictor_indices]
    normal_matrix = gram[indices][:, indices]
    variances = (
        normal_matrix.diagonal() / gram[0, 0] - (normal_matrix[0] / gram[0, 0]) ** 2
    )
    penalties = np.where(variances > 1e-12, _PRIOR_ROWS * variances, 1)
    penalties[0] = 0
    residual = np.zeros(len(gram))
    residual[indices] = np.linalg.solve(
        normal_matrix + np.diag(penalties), gram[indices, -1]
    )
    residual[-1] = -1
    return residual
