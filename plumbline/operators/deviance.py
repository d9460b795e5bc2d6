"""The Tweedie deviance of a batch of rows, as a function of their linear predictor."""

from typing import NamedTuple

import numpy as np

IDENTITY, LOG = "identity", "log"


def get_link_function(power: float) -> str:
    """Return the identity link for a variance power <= 0, or the log link for a power >= 1."""
    if 0 < power < 1:
        raise ValueError(f"the variance power is at most 0 or at least 1, got {power}")
    return LOG if power > 0 else IDENTITY


def validate_target(power: float, min_target: float) -> None:
    """Raise ValueError if the minimum target is outside the distribution's support."""
    if (power > 0 and min_target < 0) or (power >= 2 and min_target == 0):
        raise ValueError(
            f"variance power {power} does not allow a target of {min_target}"
        )


def starting_point(power: float, mean: float, stddev: float) -> tuple[float, float]:
    """Return the solver's initial constant predictor and the scale of a large change to it."""
    if power > 0:
        return float(np.log(mean)) if mean > 0 else 0.0, 1.0
    if power < 0:
        return (max(mean, stddev / 10),) * 2
    return mean, stddev


class Deviance(NamedTuple):
    """Per-row half deviance (up to a constant), derivative, and observed and expected curvature."""

    loss: np.ndarray
    slope: np.ndarray
    observed: np.ndarray
    expected: np.ndarray

    @classmethod
    def at(
        cls,
        power: float,
        eta: np.ndarray,
        y_sum: np.ndarray,
        n: np.ndarray | float = 1.0,
    ) -> "Deviance":
        """Evaluate at predictor `eta`, where each row aggregates `n` targets that sum to `y_sum`.

        For negative powers, a non-positive mean is clamped to 0. This keeps the loss smooth, so
        the optimizer can cross the boundary and recover.
        """
        if power == 0:
            derivative = n * eta - y_sum
            curvature = np.broadcast_to(n, eta.shape)
            return cls(derivative**2 / (2 * n), derivative, curvature, curvature)
        with np.errstate(all="ignore"):
            log_mean, log_deriv = eta, 1.0
            if power < 0:
                log_mean, log_deriv = np.log(np.maximum(eta, 0)), np.where(
                    eta > 0, 1 / eta, 0
                )
            a = n * np.exp((2 - power) * log_mean)
            b = y_sum * np.exp((1 - power) * log_mean)
            mean_term = n * eta if power == 2 else a / (2 - power)
            y_term = y_sum * eta if power == 1 else b / (1 - power)
            observed = ((2 if power > 0 else 1) - power) * (a - b) + b
            deriv_sq = log_deriv**2
            return cls(
                mean_term - y_term,
                (a - b) * log_deriv,
                observed * deriv_sq,
                a * deriv_sq,
            )
