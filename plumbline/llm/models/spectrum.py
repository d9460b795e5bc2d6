"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing (Parlett 1980).

By Sylvester's law of inertia, V - sI = LDL' has as many positive pivots as V has eigenvalues above
s. Bisecting on that count isolates the k-th eigenvalue, Rayleigh quotient iteration converges to it
cubically, and two more counts certify that the result is the k-th. Counts are computed after an
orthogonal reduction to tridiagonal form, where LDL' needs no pivoting and only d steps.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Inertia:
    """A symmetric tridiagonal matrix, stored as its `diagonal` and its subdiagonal's `squares`."""

    diagonal: list[float]
    squares: list[float]

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Inertia":
        """Tridiagonalize a symmetric matrix by Householder reflections, preserving eigenvalues."""
        diagonal, squares = [float(matrix[0, 0])], [0.0]
        while len(matrix) > 1:
            reflector = matrix[1:, 0].copy()
            matrix = matrix[1:, 1:]
            squares.append(float(reflector @ reflector))
            if squares[-1] > 0:
                reflector[0] += np.copysign(np.sqrt(squares[-1]), reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = matrix @ reflector
                update_vectors = np.array(
                    [reflector, 2 * (product - (reflector @ product) * reflector)]
                )
                matrix = matrix - update_vectors.T @ update_vectors[::-1]
            diagonal.append(float(matrix[0, 0]))
        return cls(diagonal, squares)

    def above(self, shift: float) -> int:
        """Count the eigenvalues above `shift` from the positive pivots of the shifted LDL'."""
        count, pivot = 0, 1.0
        for entry, square in zip(self.diagonal, self.squares):
            pivot = entry - shift - square / pivot or -(_EPSILON**2)
            count += pivot > 0
        return count


def leading_eigenpairs(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` largest eigenvalues, descending, and their unit eigenvectors as rows.

    Numerically zero eigenvalues are omitted. Repeated eigenvalues get orthogonal eigenvectors.
    The largest-magnitude entry of each eigenvector is positive.
    """
    dim = len(covariance)
    norm = np.abs(covariance).sum(axis=1).max(initial=0.0)
    values, vectors = [], np.zeros((0, dim))
    if norm > 0:
        matrix = covariance / norm
        tol = 8 * dim * _EPSILON
        inertia = Inertia.of(matrix)
        for i in range(1, min(k, inertia.above(8 * tol)) + 1):
            value, vector = _compute_eigenpair(matrix, inertia, i, vectors, tol)
            values.append(value * norm)
            vectors = np.vstack(
                [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
            )
    return np.array(values), vectors


def _compute_eigenpair(
    matrix: np.ndarray, inertia: Inertia, k: int, prev_vectors: np.ndarray, tol: float
) -> tuple[float, np.ndarray]:
    """Return the k-th eigenpair of a matrix of norm at most 1, given the preceding eigenvectors."""

    def bisect(low: float, high: float) -> tuple[float, float]:
        mid = (low + high) / 2
        return (mid, high) if inertia.above(mid) >= k else (low, mid)

    low, high = 0.0, 1.0 + tol
    while inertia.above(low) - inertia.above(high) > 1 and high - low > tol:
        low, high = bisect(low, high)

    vector = np.random.default_rng(k).normal(size=len(matrix))
    value, has_converged = 0.0, False
    for _ in range(_MAX_ITERATIONS):
        # A Rayleigh quotient outside the bracket tends to another eigenvalue, so use the midpoint.
        low, high = bisect(low, high)
        vector = _inverse_iteration_step(
            matrix, value if low < value < high else (low + high) / 2, vector
        )
        for _ in range(2):
            vector -= prev_vectors.T @ (prev_vectors @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        # One more iteration after the residual meets the tolerance leaves only rounding error.
        prev_converged = has_converged
        has_converged = np.linalg.norm(matrix @ vector - value * vector) <= tol
        is_certified = (
            inertia.above(value + 2 * tol) < k <= inertia.above(value - 2 * tol)
        )
        if prev_converged and has_converged and is_certified:
            return value, vector
    raise ArithmeticError(f"eigenvalue {k} could not be certified")


def _inverse_iteration_step(
    matrix: np.ndarray, shift: float, vector: np.ndarray
) -> np.ndarray:
    try:
        return np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        # The shift equals an eigenvalue to machine precision, so perturb it and retry.
        return _inverse_iteration_step(matrix, shift + _EPSILON, vector)
