"""Sparse hashed text features and an FTRL-Proximal optimizer for training on them."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np

from tripdock.llm.words import find_run_boundaries


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``r`` spans ``bounds[r]:bounds[r + 1]`` of ``features`` and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, occurrences: Iterable[tuple[np.ndarray, np.ndarray]], n_rows: int
    ) -> Self:
        """Count features per row from pairs of row index and feature index arrays."""
        keys = np.concatenate(
            [rows << 32 | features.view(np.int64) for rows, features in occurrences]
        )
        keys.sort()
        run_bounds = find_run_boundaries(keys)
        keys = keys[run_bounds[:-1]]
        bounds = np.searchsorted(keys, np.arange(n_rows + 1) << 32)
        return cls(
            bounds, keys.astype(np.int32), np.diff(run_bounds).astype(np.float32)
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.features[start:end], self.values[start:end])
            for start, end in pairwise(self.bounds)
        )

    def with_values(self, values: np.ndarray) -> Self:
        return replace(self, values=values)

    def without_zeros(self) -> Self:
        nonzero = np.flatnonzero(self.values)
        return type(self)(
            nonzero.searchsorted(self.bounds),
            self.features[nonzero],
            self.values[nonzero],
        )

    def normalized(self) -> Self:
        """Scale each row to unit L2 norm."""
        norms = np.sqrt(self._row_sums(self.values**2))
        return self.with_values(self.values / np.repeat(norms, np.diff(self.bounds)))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a weight matrix with one row per feature."""
        return self._row_sums(
            weights.take(self.features, axis=0) * self.values[:, None]
        )

    def _row_sums(self, terms: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.bounds) - 1, *terms.shape[1:]), terms.dtype)
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        sums[nonempty_rows] = np.add.reduceat(terms, self.bounds[nonempty_rows])
        return sums


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimizer for logistic loss (McMahan et al., KDD 2013).

    Each weight's learning rate is ``alpha / (beta + sqrt(n))``, where ``n`` is the sum of its
    squared gradients. A weight is exactly zero until its accumulated gradient exceeds ``l1`` in
    magnitude.
    """

    alpha: float
    beta: float
    l1: float
    l2: float

    def fit(
        self, examples: Iterable[tuple], n_features: int, n_outputs: int
    ) -> np.ndarray:
        """Run one update per (distinct features, values, target) example and return the weights."""
        state = np.zeros((n_features, 2, n_outputs), np.float32)
        for features, values, target in examples:
            active_state = state.take(features, axis=0)
            z, sqrt_n = active_state.transpose(1, 2, 0).copy()
            weights = self._weights(z, sqrt_n)
            gradient = np.outer(
                margins_to_probabilities(weights @ values) - target, values
            )
            new_sqrt_n = np.sqrt(sqrt_n**2 + gradient**2)
            z += gradient - (new_sqrt_n - sqrt_n) / self.alpha * weights
            state[features] = np.stack([z, new_sqrt_n]).transpose(2, 0, 1)
        return self._weights(state[:, 0], state[:, 1])

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Apply softmax over the last axis, or the sigmoid if that axis has size 1."""
    if margins.shape[-1] == 1:
        return np.exp(-np.logaddexp(0, -margins))
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)
