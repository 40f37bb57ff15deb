"""Sparse logistic regression trained with FTRL-Proximal.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


class FtrlProximal:
    """An online learner with the per-coordinate learning rate ``alpha / (beta + sqrt(n[i]))``.

    ``n`` accumulates a coordinate's squared gradients, and ``z`` its gradients minus the proximal
    term for its previous weights. A weight is exactly 0 while ``|z| <= l1``.
    """

    def __init__(self, size: int, alpha: float, beta: float, l1: float, l2: float):
        self._alpha = alpha
        self._beta = beta
        self._l1 = l1
        self._l2 = l2
        self._z = np.zeros(size, np.float32)
        self._n = np.zeros(size, np.float32)

    def weights(self) -> np.ndarray:
        """Return the current weights of all coordinates."""
        return self._solve(self._z, np.sqrt(self._n))

    def learn(self, features: np.ndarray, values: np.ndarray, label: float) -> None:
        """Update the model on one example. The indices in ``features`` must be distinct."""
        z, n = self._z[features], self._n[features]
        sqrt_n = np.sqrt(n)
        weights = self._solve(z, sqrt_n)
        gradient = (sigmoid(weights @ values) - label) * values
        n += gradient * gradient
        self._z[features] = z + gradient - (np.sqrt(n) - sqrt_n) / self._alpha * weights
        self._n[features] = n

    def _solve(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self._l1, self._l1)
        return -soft_thresholded / ((self._beta + sqrt_n) / self._alpha + self._l2)
