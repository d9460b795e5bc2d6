"""Exact lasso solver using feature-sign search (Lee et al. 2007) on the factor in `Moments`.

Given the active set and the signs of its weights, the lasso is a least-squares problem. The search
adds the feature with the largest absolute gradient and removes any whose weight would change sign.
Active features are stored as an orthonormal basis and their covariance matrix is never formed. This
preserves precision for nearly collinear features and makes adding one O(p^2) rather than O(p^3).
"""

from dataclasses import dataclass

import numpy as np

from plumbline.operators.moments import Moments

# Diagonal jitter, relative to each feature's standard deviation, that prevents linear dependence.
_RIDGE_JITTER = 1e-11

# Rounding error allowed in a gradient, relative to the magnitude of its inputs.
_ROUNDING_TOLERANCE = 1e-13


def solve_lasso(moments: Moments, alpha: float) -> np.ndarray:
    """Return the weights minimizing MSE/2 + alpha * sum(|w|), with the last column as target."""
    stddevs = moments.deviations[:-1]
    features = np.vstack([moments.root[:, :-1], np.diag(_RIDGE_JITTER * stddevs)])
    target = np.pad(moments.root[:, -1], (0, len(stddevs)))
    weights, signs = np.zeros((2, len(stddevs)))
    active_set = _ActiveSet.of(features, [])
    for _ in range(100 * (len(stddevs) + 1)):
        candidate = active_set.solve(target, alpha * signs)
        sign_changes = np.flatnonzero(candidate * signs < 0)
        if sign_changes.size:
            step_sizes = weights[sign_changes] / (
                weights[sign_changes] - candidate[sign_changes]
            )
            weights += step_sizes.min() * (candidate - weights)
            leaving_idx = sign_changes[step_sizes.argmin()]
            weights[leaving_idx] = signs[leaving_idx] = 0.0
            active_set = _ActiveSet.of(features, np.flatnonzero(signs).tolist())
            continue
        weights = candidate
        neg_gradient = (target - features @ weights) @ features
        tol = (
            _ROUNDING_TOLERANCE
            * stddevs
            * (moments.deviations[-1] + stddevs @ np.abs(weights))
        )
        violations = np.where(signs != 0, 0.0, np.abs(neg_gradient) - alpha - tol)
        if violations.max() <= 0:
            return weights
        entering_idx = int(violations.argmax())
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
        active_set = active_set.adding(entering_idx, features[:, entering_idx])
    raise ArithmeticError(f"the lasso with alpha {alpha} did not converge")


@dataclass(frozen=True)
class _ActiveSet:
    """QR factorization of the features at indices `members`: `axes` is Q and `basis` is R^-1."""

    members: list[int]
    axes: np.ndarray
    basis: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, members: list[int]) -> "_ActiveSet":
        q, r = np.linalg.qr(features[:, members])
        return cls(members, q, np.linalg.inv(r))

    def adding(self, feature_idx: int, feature: np.ndarray) -> "_ActiveSet":
        """Return the set extended by one Gram-Schmidt step, reorthogonalizing for stability."""
        coefficients = np.zeros(len(self.members))
        for _ in range(2):
            projection = feature @ self.axes
            coefficients = coefficients + projection
            feature = feature - self.axes @ projection
        norm = np.linalg.norm(feature)
        basis = np.pad(self.basis, (0, 1))
        basis[:, -1] = np.append(-self.basis @ coefficients, 1.0) / norm
        axes = np.column_stack([self.axes, feature / norm])
        return _ActiveSet([*self.members, feature_idx], axes, basis)

    def solve(self, target: np.ndarray, penalty_gradient: np.ndarray) -> np.ndarray:
        """Return the optimal weights for the penalty gradient, with 0 for inactive features."""
        weights = np.zeros(len(penalty_gradient))
        scores = target @ self.axes - penalty_gradient[self.members] @ self.basis
        weights[self.members] = self.basis @ scores
        return weights
