"""A factorization machine (Rendle 2010) for binary classification on sparse rows.

Each feature has a linear weight and a small latent factor vector, and each pairwise interaction is
the dot product of two such vectors. The sum over all pairs is half of (the square of the sum - the
sum of the squares), so the cost per row is linear rather than quadratic in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from plumbline.llm.support.arrays import counts_to_offsets, concat_ranges, run_offsets


class SparseRows(NamedTuple):
    """CSR matrix: row i's `features` and `values` start at `offsets[i]`. Rows must be non-empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        sizes = np.diff(self.offsets)[row_indices]
        entries = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            counts_to_offsets(sizes), self.features[entries], self.values[entries]
        )


@dataclass(frozen=True)
class Machine:
    """A factorization machine with one `parameters` column per feature: weight, then factors."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rank: int, seed: int) -> "Machine":
        """Initialize zero weights and small random factors, as zero factors get no gradient."""
        factors = np.random.default_rng(seed).normal(0, 0.03, (rank, n_features))
        return cls(np.vstack([np.zeros(n_features), factors]).astype(np.float32))

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and the gradient of the summed log loss for each."""
        margins, terms, sums = self._forward(rows)
        sizes = np.diff(rows.offsets)
        grads = np.repeat(sums, sizes, axis=1) - terms
        grads[0] = 1.0
        grads *= np.repeat(probabilities(margins) - labels, sizes) * rows.values
        order = np.argsort(rows.features, kind="stable")
        starts = run_offsets(rows.features[order])[:-1]
        return rows.features[order[starts]], np.add.reduceat(
            grads[:, order], starts, axis=1
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, rows.offsets[:-1], axis=1)
        squares = np.add.reduceat(terms[1:] ** 2, rows.offsets[:-1], axis=1)
        return sum((sums[1:] ** 2 - squares) / 2, sums[0].astype(float)), terms, sums


class Learner(NamedTuple):
    """AdaGrad optimizer state: model parameters and their accumulated squared gradients."""

    parameters: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, model: Machine) -> "Learner":
        """Create the initial state. Accumulators start at 1 to limit a rare word's first update."""
        return cls(model.parameters, np.ones_like(model.parameters))

    def after(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        batches: list,
        learning_rate: float,
        l2_penalty: float,
    ) -> "Learner":
        """Return a new state after one AdaGrad step per mini-batch of row indices."""
        parameters = self.parameters.copy()
        accumulators = self.squares.copy()
        for batch in batches:
            active, gradient = Machine(parameters).gradient(
                rows.take(batch), labels[batch]
            )
            active_params = parameters[:, active]
            gradient += l2_penalty * active_params
            accumulators[:, active] = sum_squares = (
                accumulators[:, active] + gradient**2
            )
            parameters[:, active] = active_params - learning_rate * gradient / np.sqrt(
                sum_squares
            )
        return Learner(parameters, accumulators)


def probabilities(margins: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function, using tanh to avoid overflow."""
    return (1 + np.tanh(margins / 2)) / 2
