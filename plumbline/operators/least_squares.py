"""Least squares from the triangular factor in `Moments`, with downdates for feature removal.

All operations are orthogonal transformations of a p by p matrix, so results are as accurate as a QR
solve on the full dataset.
"""

from dataclasses import dataclass, replace

import numpy as np

from plumbline.operators.moments import Moments

# Singular values of the standardized features below this fraction of the largest count as zero.
RANK_CUTOFF = 1e-12

# Approximate rounding error of a result, relative to the magnitude of its inputs.
_ROUNDING_TOLERANCE = 1e-14

# Maximum cancellation (five digits) allowed in downdates before the fit is solved from scratch.
_MAX_CANCELLATION = 1e5


@dataclass(frozen=True)
class Solution:
    """The minimum-norm least-squares fit of the moments' last column on the other columns.

    The columns of `basis` whiten the features (uncorrelated, unit variance), and `scores` are the
    target's covariances with the whitened features. The columns of `redundant` are an orthonormal
    basis for the null space: combinations of non-constant features that yield a constant.
    `unexplained` is the mean squared error.
    """

    basis: np.ndarray
    scores: np.ndarray
    redundant: np.ndarray
    unexplained: float
    fresh_norms: np.ndarray

    @classmethod
    def of(cls, moments: Moments, alpha: float = 0.0) -> "Solution":
        """Solve by SVD. With a nonzero `alpha`, `unexplained` includes the ridge penalty."""
        has_variance = moments.deviations[:-1] > 0
        scales = np.hypot(_column_scales(moments)[:-1], np.sqrt(alpha))[has_variance]
        features = moments.root[:, :-1][:, has_variance] / scales
        target = moments.root[:, -1]
        if alpha:
            features = np.vstack([features, np.diag(np.sqrt(alpha) / scales)])
            target = np.pad(target, (0, len(scales)))

        u, s, vt = np.linalg.svd(features, full_matrices=len(features) < len(scales))
        rank = int(np.sum(s > RANK_CUTOFF * s.max(initial=1.0)))
        u, s = u[:, :rank], s[:rank]
        basis = np.zeros((len(has_variance), rank))
        basis[has_variance] = vt[:rank].T / scales[:, None] / s

        # Independent features must keep exact zeros, as small scales would amplify rounding error.
        tol = min(_ROUNDING_TOLERANCE * s.max(initial=1.0) / s.min(initial=1.0), 1e-6)
        is_collinear = np.linalg.norm(vt[rank:], axis=0) > tol
        null_space = np.zeros((len(has_variance), len(scales) - rank))
        null_vectors, _ = np.linalg.qr((vt[rank:] / scales).T[is_collinear])
        null_space[np.flatnonzero(has_variance)[is_collinear]] = null_vectors
        basis -= null_space @ (null_space.T @ basis)

        scores = target @ u
        mse = float(np.sum((target - u @ scores) ** 2))
        return cls(basis, scores, null_space, mse, _row_norms(basis))

    @property
    def weights(self) -> np.ndarray:
        """The weight of each feature; 0 for constant features."""
        return self.basis @ self.scores

    @property
    def rank(self) -> int:
        """The number of linearly independent features."""
        return len(self.scores)

    def is_perfect(self, moments: Moments) -> bool:
        """Return whether the residuals of the fit to these moments are within rounding error."""
        input_magnitude = np.append(np.abs(self.weights), 1.0) @ _column_scales(moments)
        return bool(np.sqrt(self.unexplained) <= _ROUNDING_TOLERANCE * input_magnitude)

    def without(self, feature_idx: int) -> "Solution | None":
        """Return the fit without a feature, or None if the downdate would lose precision.

        This takes O(p^2) time, compared with O(p^3) for a full solve.
        """
        null_space_norm = np.linalg.norm(self.redundant[feature_idx])
        if null_space_norm > 1e-3:
            reduced = self._handed_over(feature_idx)
        elif null_space_norm > RANK_CUTOFF:
            return None
        else:
            reduced = self._held_at_zero(feature_idx)
        basis, null_space, initial_norms = (
            np.delete(array, feature_idx, axis=0)
            for array in (reduced.basis, reduced.redundant, self.fresh_norms)
        )
        if np.any(initial_norms > _MAX_CANCELLATION * _row_norms(basis)):
            return None
        return replace(
            reduced, basis=basis, redundant=null_space, fresh_norms=initial_norms
        )

    def _handed_over(self, feature_idx: int) -> "Solution":
        """Redistribute a feature's weight to collinear features without changing predictions."""
        row = self.redundant[feature_idx]
        basis = self.basis - np.outer(
            self.redundant @ row / (row @ row), self.basis[feature_idx]
        )
        return replace(
            self, basis=basis, redundant=_project_orthogonal(self.redundant, row)
        )

    def _held_at_zero(self, feature_idx: int) -> "Solution":
        """Constrain a feature's weight to zero by removing the basis direction that uses it."""
        row = self.basis[feature_idx]
        if not row.any():
            return self
        return replace(
            self,
            basis=_project_orthogonal(self.basis, row),
            scores=_project_orthogonal(self.scores, row),
            unexplained=self.unexplained
            + float((row @ self.scores) ** 2 / (row @ row)),
        )


def _column_scales(moments: Moments) -> np.ndarray:
    """Return each column's standard deviation, inflated if a large offset has reduced precision."""
    stddevs = moments.deviations
    return np.clip(np.abs(moments.means) / 1024, stddevs, 1e6 * stddevs)


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _project_orthogonal(vectors: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the vectors' coordinates in the orthogonal complement of `direction`.

    Uses a single Householder reflection.
    """
    reflector = direction / np.linalg.norm(direction)
    reflector[-1] += np.copysign(1.0, reflector[-1])
    update = np.multiply.outer(vectors @ reflector / abs(reflector[-1]), reflector[:-1])
    return np.subtract(vectors[..., :-1], update, out=update)
