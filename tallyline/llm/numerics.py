"""Numerical utilities shared by several models."""

from collections.abc import Sequence

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in float64, avoiding overflow and underflow. Zero rows are unchanged."""
    max_abs = np.abs(vectors.astype(np.float64)).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return pairwise squared point-to-centroid distances, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weight arrays in place."""

    def __init__(self, weights: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step to each weight array."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
