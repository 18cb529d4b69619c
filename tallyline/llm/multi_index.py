"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Vectors are split into two subvectors, each with its own codebook, and a pair of centroids defines
a *cell*. Two codebooks of a few thousand centroids thus partition the space into millions of cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice
from math import ceil

import numpy as np

from tallyline.llm.numerics import centroid_distances, normalize_rows

VECTOR_BATCH_SIZE = 1024

_LLOYD_ITERATIONS = 10
_CALIBRATION_PAIRS = 2048


@dataclass(frozen=True)
class MultiIndex:
    """Two equal-sized codebooks and the stopping criteria for a search.

    A search probes at most ``visits`` cells and stops early at the first whose distance exceeds
    the nearest cell's by more than ``margin``. Vectors far from a cell boundary thus probe few cells.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int = 1
    margin: float = np.inf

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_centroids: int,
        min_cosine: float,
        target_recall: float,
    ) -> "MultiIndex":
        """Train codebooks on unit vectors and calibrate the stopping criteria to the target recall.

        Recall is measured on worst-case pairs: sampled vectors and synthetic neighbors with a
        similarity of exactly ``min_cosine``. More similar pairs have higher recall.
        """
        rng = np.random.default_rng(0)
        codebook_size = min(num_centroids, len(sample))
        index = cls(
            tuple(
                _k_means(subvectors, codebook_size, rng)
                for subvectors in _split_subvectors(sample)
            )
        )
        left = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
        right = _generate_synthetic_neighbors(left, sample, min_cosine, rng)
        assigned_cells = index.cells(left)[:, 0], index.cells(right)[:, 0]
        margins = np.full(len(left), np.inf)
        for num_probes, probes in enumerate(
            zip(index.traverse(right), index.traverse(left)), start=1
        ):
            for (cells, distance_gaps), target_cells in zip(probes, assigned_cells):
                margins = np.minimum(
                    margins, np.where(cells == target_cells, distance_gaps, np.inf)
                )
            if np.isinf(margins).mean() <= (1 - target_recall) / 4:
                break
        margin = np.sort(margins)[ceil(target_recall * len(margins)) - 1]
        return replace(index, visits=num_probes, margin=float(margin))

    @property
    def side(self) -> int:
        """The side length of the square cell grid; cell ``c`` is in row ``c // side``."""
        return len(self.codebooks[0])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells each vector probes. Its nearest cell comes first and pads unused slots."""
        probes = islice(self.traverse(vectors), self.visits)
        cells, distance_gaps = (np.stack(arrays, axis=1) for arrays in zip(*probes))
        return np.where(distance_gaps <= self.margin, cells, cells[:, :1])

    def traverse(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each vector's cells in distance order, with the distance gap to its nearest cell.

        Implements the multi-sequence algorithm. With both codebooks sorted by squared distance,
        each row's first unvisited column is a candidate, and the nearest candidate is selected.
        After ``n`` steps, only the first ``n + 1`` rows need to be considered.
        """
        distances = list(
            map(centroid_distances, _split_subvectors(vectors), self.codebooks)
        )
        row_order, col_order = (np.argsort(dists, axis=1) for dists in distances)
        row_dists, col_dists = (np.sort(dists, axis=1) for dists in distances)
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        candidate_dists = row_dists + col_dists[:, :1]
        next_col = np.zeros(row_dists.shape, np.int32)
        vec_idx = np.arange(len(vectors))
        min_dists = candidate_dists[:, 0].copy()
        for step in range(self.side**2):
            row = candidate_dists[:, : step + 1].argmin(axis=1)
            col = next_col[vec_idx, row]
            yield row_order[vec_idx, row] * self.side + col_order[
                vec_idx, col
            ], candidate_dists[vec_idx, row] - min_dists
            next_col[vec_idx, row] += 1
            candidate_dists[vec_idx, row] = (
                row_dists[vec_idx, row] + col_dists[vec_idx, col + 1]
            )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _k_means(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_centroids, replace=False)]
    batches = np.array_split(points, len(points) // VECTOR_BATCH_SIZE + 1)
    for _ in range(_LLOYD_ITERATIONS):
        labels = np.concatenate(
            [centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=num_centroids)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _generate_synthetic_neighbors(
    vectors: np.ndarray, sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector by a fixed angle toward an equal mix of a sampled vector and noise."""
    directions = sample[rng.integers(len(sample), size=len(vectors))]
    directions = directions + normalize_rows(rng.normal(size=vectors.shape))
    directions = normalize_rows(
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * directions
