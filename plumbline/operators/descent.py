"""Gradient-based solvers for linear models with too many features for a p x p matrix.

The overhead of a distributed pass far exceeds its arithmetic, so every pass evaluates several
points: a block of conjugate directions for least squares and ridge, or several step lengths of a
quasi-Newton line search for the lasso and the Tweedie family.
"""

import logging
import warnings
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from plumbline.operators.design import Design, ElasticNetPenalty
from plumbline.operators.deviance import Deviance, validate_target, starting_point
from plumbline.operators.least_squares import Solution
from plumbline.operators.moments import Moments

log = logging.getLogger(__name__)

# Maximum conjugate directions per pass, further capped by the bytes sent to each task.
DIRECTIONS = 16
MAX_DIRECTION_BYTES = 32 * 2**20

# Number of past steps that L-BFGS stores, and the step lengths it evaluates in a single pass.
LBFGS_HISTORY_SIZE = 20
_STEP_LENGTHS = np.array([2.0, 1.0, 0.5, 0.125])

_Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class ConvergenceWarning(UserWarning):
    """A fit did not converge. The resulting model has no coefficients and predicts null."""


class FitResult(NamedTuple):
    """Optimizer result. Both intercept and weights are None if the fit did not converge."""

    intercept: float | None
    weights: list[float] | None
    passes: int


@dataclass(frozen=True)
class DescentOptimizer:
    """Minimizes half the mean Tweedie deviance + l2/2 * sum(w^2) + l1 * sum(|w|).

    At `power` 0 the first term is SSE/(2n). The intercept is not penalized. If the least-squares
    solution is not unique, the one with minimum norm on standardized features is returned. With
    more features than rows, a near-zero penalty may need more than `max_passes`.
    """

    power: float = 0.0
    l2: float = 0.0
    l1: float = 0.0
    tolerance: float = 1e-10
    max_passes: int = 500

    @property
    def penalty(self) -> ElasticNetPenalty:
        """The combined L2 and L1 penalty on the weights."""
        return ElasticNetPenalty(self.l2, self.l1)

    def fit(self, design: Design | None, whitening: Moments | None = None) -> FitResult:
        """Search for the weights, and issue a `ConvergenceWarning` if they are not found.

        The features' moments, where affordable, rid a search without `l1` of their collinearity.
        """
        if design is None:
            return FitResult(None, None, 0)
        if design.indicators and (self.power or not any(self.penalty)):
            raise ValueError(
                "indicators can be set apart only for squared errors with a penalty"
            )
        validate_target(self.power, design.spread.lowest[-1])
        if self.power or self.l1:
            point, passes = self._by_quasi_newton(
                design, None if self.l1 else whitening
            )
        else:
            point, passes = self._by_conjugate_gradients(design)
        if point is None:
            message = f"{self} found no minimizer in {passes} passes"
            warnings.warn(message, ConvergenceWarning, stacklevel=2)
            return FitResult(None, None, passes)
        weights = design.all_weights(point, self.penalty)
        log.info("fitted %d weights in %d passes", len(weights), passes)
        intercept = point[0] - design.spread.means[:-1] @ point[1:]
        return FitResult(float(intercept), (weights + 0.0).tolist(), passes)

    def _by_conjugate_gradients(self, design: Design) -> tuple[np.ndarray | None, int]:
        """Run breakdown-free block conjugate gradients (Ji and Li 2017) on standardized features.

        Only the first residual belongs to the fit. The others are random probes that let the solver
        resolve several near-collinearities at once, such as those among sets of indicators.
        """
        # Centering determines the intercept, unless it is confounded with absorbed indicators.
        scales = np.append(
            1.0 if design.indicators else 0.0, _feature_scales(design, self.l2)
        )
        block_size = min(DIRECTIONS, max(1, MAX_DIRECTION_BYTES // scales.nbytes))
        target_mean = design.spread.means[-1]
        start = np.append(target_mean, 0 * scales[1:])
        loss_fn = partial(_loss, 0.0, target_mean)

        def apply_hessian(directions: np.ndarray) -> np.ndarray:
            points = directions * scales
            _, gradients = design.evaluate(points, _zero_target_loss, self.penalty)
            gradients[:, 1:] += self.l2 * points[:, 1:]
            return gradients * scales

        _, (gradient,) = design.evaluate(
            np.zeros((1, len(scales))), loss_fn, self.penalty
        )
        rhs = -gradient * scales
        if not rhs.any():
            return start, 1
        probes = np.random.default_rng(0).normal(size=(block_size, len(scales)))
        residuals = np.vstack([rhs, apply_hessian(probes)[1:]])
        passes = 2
        residuals /= np.linalg.norm(residuals, axis=1, keepdims=True)

        solution, directions = 0 * scales, _orthonormal_basis(residuals)
        # Errors in all other weights propagate to the absorbed ones, so take one extra step.
        extra_steps = 1 if design.indicators else 0
        while passes < self.max_passes and len(directions):
            if np.linalg.norm(residuals[0]) <= self.tolerance:
                if not extra_steps:
                    break
                extra_steps -= 1
            hvps = apply_hessian(directions)
            passes = passes + 1
            inverse = np.linalg.pinv(hvps @ directions.T, 1e-14, hermitian=True)
            steps = residuals @ directions.T @ inverse
            solution += steps[0] @ directions
            residuals -= steps @ hvps
            directions = _orthonormal_basis(
                residuals - residuals @ hvps.T @ inverse @ directions
            )
        if np.linalg.norm(residuals[0]) > self.tolerance:
            return None, passes
        return start + np.linalg.norm(rhs) * solution * scales, passes

    def _by_quasi_newton(
        self, design: Design, whitening: Moments | None
    ) -> tuple[np.ndarray | None, int]:
        """Run `_minimize`, preconditioned so that the initial curvature is about 1."""
        mean = design.spread.means[-1]
        stddev = np.sqrt(design.spread.variances[-1])
        if self.power and not mean and not stddev:
            return None, 0
        level, scale = starting_point(self.power, mean, stddev)
        curvature = Deviance.at(
            self.power, np.array([level]), np.array([mean])
        ).expected[0]
        if whitening:
            basis = np.pad(
                Solution.of(whitening, self.l2 / curvature).basis, ((1, 0), (1, 0))
            )
            basis[0, 0] = 1.0
            to_params, precondition, l1 = (
                partial(_right_multiply, basis.T),
                partial(_right_multiply, basis),
                0 * basis[0],
            )
        else:
            scales = np.append(1.0, _feature_scales(design, self.l2 / curvature))
            to_params = precondition = partial(np.multiply, scales)
            l1 = np.append(0.0, self.l1 / curvature * scales[1:])

        def objective(coordinates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            points = to_params(coordinates)
            loss_fn = partial(_loss, self.power, level)
            losses, gradients = design.evaluate(points, loss_fn, self.penalty)
            losses += self.l2 / 2 * np.sum(points[:, 1:] ** 2, axis=1)
            gradients[:, 1:] += self.l2 * points[:, 1:]
            return losses / curvature, precondition(gradients) / curvature

        with np.errstate(all="ignore"):
            solution, passes = _minimize(
                objective, l1, self.tolerance * scale, self.max_passes
            )
        if solution is None:
            return None, passes
        point = to_params(solution)
        point[0] += level
        near_zero = partial(_below, np.sqrt(self.tolerance) * scale)
        if self.power < 0 and design.evaluate(point[None], near_zero)[0].any():
            return None, passes + 1
        return point, passes


def _minimize(
    objective: _Objective, l1: np.ndarray, tolerance: float, max_passes: int
) -> tuple[np.ndarray | None, int]:
    """Minimize from 0 with OWL-QN (Andrew and Gao 2007), which is plain L-BFGS without `l1`.

    Converges once the next step, an estimate of the distance to the optimum, is within `tolerance`.
    """
    point = np.zeros(len(l1))
    (loss,), (gradient,) = objective(point[None])
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step_scale = 1.0
    for passes in range(1, max_passes):
        grad_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_grad = np.where(point == 0, grad_at_zero, gradient + l1 * np.sign(point))
        orthant = np.where(point == 0, -np.sign(pseudo_grad), np.sign(point))
        direction = -_apply_inverse_hessian(
            history, pseudo_grad, free=(l1 == 0) | (orthant != 0)
        )
        if np.abs(direction).max() <= tolerance:
            return point, passes

        trials = point + np.outer(step_scale * _STEP_LENGTHS, direction)
        trials[(l1 > 0) & (np.sign(trials) != orthant)] = 0.0
        losses, gradients = objective(trials)
        # Near the optimum, rounding error masks the change in loss, so estimate it from gradients.
        estimates = np.sum((gradients + gradient) * (trials - point), axis=1) / 2
        deltas = np.where(
            np.abs(losses - loss) < 1e-10 * abs(loss), estimates, losses - loss
        )
        deltas += (np.abs(trials) - np.abs(point)) @ l1
        meets_armijo = np.isfinite(estimates) & (
            deltas < 1e-4 * ((trials - point) @ pseudo_grad)
        )
        if not meets_armijo.any():
            step_scale /= 32
            if step_scale < 1e-12:
                return None, passes + 1
            # Reset the history, as curvature from other orthants can stall the search permanently.
            if step_scale < 1e-3 and l1.any() and history:
                history = deque(maxlen=LBFGS_HISTORY_SIZE)
                step_scale = 1.0
            continue
        best = np.where(meets_armijo, deltas, np.inf).argmin()
        history.append((trials[best] - point, gradients[best] - gradient))
        point = trials[best]
        loss = losses[best]
        gradient = gradients[best]
        step_scale = 1.0
    return None, max_passes


def _apply_inverse_hessian(
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    gradient: np.ndarray,
    free: np.ndarray,
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion (Nocedal 1980) to the `free` gradient coordinates."""
    pairs = [(step * free, grad_diff * free) for step, grad_diff in history]
    pairs = [
        (s, y)
        for s, y in pairs
        if s @ y > 1e-10 * np.linalg.norm(s) * np.linalg.norm(y)
    ]
    result, alphas = gradient * free, []
    for step, grad_diff in reversed(pairs):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    for step, grad_diff in pairs[-1:]:
        result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in pairs:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result


def _feature_scales(design: Design, ridge: float) -> np.ndarray:
    """Return the scale that gives each feature unit curvature, or 0 for a constant feature."""
    variances = design.spread.variances[:-1]
    return (variances > 0) / np.sqrt(np.where(variances > 0, variances + ridge, 1.0))


def _orthonormal_basis(rows: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the row space, dropping directions that are rounding noise."""
    _, singular_values, basis = np.linalg.svd(rows, full_matrices=False)
    return basis[singular_values > max(1e-12 * singular_values[0], 1e-15)]


def _right_multiply(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return rows @ matrix


def _loss(
    power: float, level: float, change: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and its derivative at the linear predictor `level + change`.

    For squared error, the target is shifted instead to preserve precision when `level` is large.
    """
    if power == 0:
        return Deviance.at(power, change, target - level)[:2]
    return Deviance.at(power, level + change, target)[:2]


def _zero_target_loss(
    eta: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared loss against 0, whose gradient is the covariance times the weights."""
    return eta**2 / 2, eta


def _below(
    limit: float, eta: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return eta <= limit, 0 * eta
