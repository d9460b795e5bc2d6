"""Tweedie generalized linear models: normal, Poisson, gamma and intermediate distributions.

MLlib also supports this family, but scales its penalty differently and fits one model at a time.
Here each Newton step is a single pass of matrix products shared by all models being fitted. The
iterative solver uses quasi-Newton steps instead, which cost O(p) rather than O(p^2) per row.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from plumbline.functions.columns import column, double_sql, quoted
from plumbline.operators.descent import ConvergenceWarning, DescentOptimizer
from plumbline.operators.deviance import (
    LOG,
    Deviance,
    validate_target,
    get_link_function,
    starting_point,
)
from plumbline.operators.least_squares import Solution
from plumbline.operators.regression import (
    DIRECT,
    LeastSquares,
    LinearModel,
    Regressor,
    is_iterative,
)
from plumbline.operators.summaries import (
    batch_to_matrix,
    summarize_table,
    estimate_task_count,
)
from plumbline.operators.training import TrainingSet
from plumbline.sources.scratch import staged


@dataclass
class Tweedie(Regressor):
    """Tweedie regressor that minimizes half the mean deviance plus alpha/2 * sum(w^2).

    `power` must be at most 0 (identity link) or at least 1 (log link). For a negative power, the
    predicted mean must be positive on every row.

    The direct solver runs up to `max_steps` Newton steps. The iterative solver runs up to
    `max_passes` passes and whitens the features using their moments, so collinearity does not slow
    convergence. Disable `whiten` if even a single p x p matrix is too expensive.
    """

    power: float = 0.0
    alpha: float = 1.0
    max_steps: int = 60
    solver: str = DIRECT
    max_passes: int = DescentOptimizer.max_passes
    whiten: bool = True

    def __post_init__(self) -> None:
        super().__post_init__()
        get_link_function(self.power)

    def solve(self, training: TrainingSet) -> LinearModel:
        if is_iterative(self.solver):
            optimizer = DescentOptimizer(
                self.power, self.alpha, max_passes=self.max_passes
            )
            whitening_moments = training.moments if self.whiten and self.power else None
            result = optimizer.fit(training.design, whitening_moments)
            return LinearModel.of(
                training.features, result, get_link_function(self.power)
            )
        if self.power == 0:
            return LeastSquares(alpha=self.alpha).solve(training)
        return fit_tweedie_models(training, [self])[0]


def fit_tweedie_models(
    training: TrainingSet, estimators: Sequence[Tweedie], pool: bool = False
) -> list[LinearModel]:
    """Fit multiple Tweedie models, sharing Newton passes over a staged projection of the data.

    `pool` pre-aggregates rows with identical features. This requires a shuffle, so it is only
    worthwhile when many rows share the same feature values.
    """
    fits = {
        i: _NewtonFit(estimator, training)
        for i, estimator in enumerate(estimators)
        if estimator.power != 0 and not is_iterative(estimator.solver)
    }
    if any(fit.is_running for fit in fits.values()):
        centered_df = staged(_centered_rows(training, pool))
        num_tasks = estimate_task_count(centered_df)
        while active_fits := [fit for fit in fits.values() if fit.is_running]:
            for fit, sums in zip(
                active_fits,
                _deviance_sums(centered_df, num_tasks, active_fits),
                strict=True,
            ):
                fit.step(sums)
    return [
        fits[i].model() if i in fits else e.solve(training)
        for i, e in enumerate(estimators)
    ]


def _centered_rows(training: TrainingSet, pool: bool) -> DataFrame:
    """Return the centered features with their row count, target sum and target minimum."""
    target = column(training.target).cast("double")
    centered_cols = [
        expr(f"double({quoted(name)}) - {double_sql(mean)}").alias(f"x{i}")
        for i, (name, mean) in enumerate(
            zip(training.features, training.moments.means.tolist())
        )
    ]
    if not pool:
        return training.rows.select(
            *centered_cols,
            lit(1).alias("n"),
            target.alias("total"),
            target.alias("lowest"),
        )
    return training.rows.groupBy(*centered_cols).agg(
        count("*").alias("n"),
        F.sum(target).alias("total"),
        F.min(target).alias("lowest"),
    )


class _Sums(NamedTuple):
    """Half the deviance (up to a constant) and its derivatives at a fit's current coefficients."""

    loss: float
    gradient: np.ndarray
    hessians: np.ndarray
    lowest: float
    lowest_eta: float

    def merge(self, other: "_Sums") -> "_Sums":
        with np.errstate(all="ignore"):
            return _Sums(
                *map(np.add, self[:3], other[:3]), *map(min, self[3:], other[3:])
            )


def _deviance_sums(
    centered_df: DataFrame, num_tasks: int, fits: Sequence["_NewtonFit"]
) -> list[_Sums]:
    """Aggregate the loss, gradient and Hessians for all fits in a single pass.

    Rows are whitened before multiplication to preserve precision for nearly collinear features.
    """
    basis = fits[0].axes
    fit_params = [(f.estimator.power, f.point, f.curvatures) for f in fits]

    def summarize_batch(batch: pa.RecordBatch) -> Iterator[list[_Sums]]:
        *features, n, target_sum, target_min = batch_to_matrix(batch)
        whitened = basis.T @ [np.ones(len(n)), *features]
        batch_sums = []
        with np.errstate(all="ignore"):
            for power, coefficients, curvatures in fit_params:
                eta = coefficients @ whitened
                deviance = Deviance.at(power, eta, target_sum, n)
                hessians = np.array(
                    [
                        whitened * getattr(deviance, kind) @ whitened.T
                        for kind in curvatures
                    ]
                )
                gradient = whitened @ deviance.slope
                batch_sums.append(
                    _Sums(
                        deviance.loss.sum(),
                        gradient,
                        hessians,
                        target_min.min(),
                        eta.min(),
                    )
                )
        yield batch_sums

    return summarize_table(
        centered_df,
        summarize_batch,
        lambda a, b: list(map(_Sums.merge, a, b)),
        num_tasks,
    )


class _NewtonFit:
    """Newton solver state for one model, in dimensionless whitened coordinates."""

    def __init__(self, estimator: Tweedie, training: TrainingSet):
        self.estimator = estimator
        self.training = training
        self.link = get_link_function(estimator.power)
        target_mean = training.moments.means[-1]
        target_std = training.moments.deviations[-1]
        self.axes = np.pad(Solution.of(training.moments).basis, ((1, 0), (1, 0)))
        self.penalty = estimator.alpha * self.axes.T @ self.axes
        self.axes[0, 0] = 1.0
        # Skip an all-zero target, for which the intercept would diverge to negative infinity.
        self.is_running = target_mean != 0 or target_std > 0
        self.has_converged = False
        self.point = np.zeros(self.axes.shape[1])
        self.point[0], self.scale = starting_point(
            estimator.power, target_mean, target_std
        )
        if estimator.power < 0:
            self.curvatures = ["observed", "expected"]
        else:
            # For power > 2 the observed curvature can be negative, so use the expected curvature.
            self.curvatures = ["observed" if estimator.power <= 2 else "expected"]
        self.best_point = self.point
        self.best_loss = np.inf
        self.steps = 0

    def step(self, sums: _Sums) -> None:
        """Take a Newton step, or halve the previous step if it increased the loss."""
        power = self.estimator.power
        n = self.training.moments.n
        validate_target(power, sums.lowest)
        self.steps += 1
        self.is_running = self.steps < self.estimator.max_steps

        loss = sums.loss / n + self.point @ self.penalty @ self.point / 2
        if not loss <= self.best_loss + 1e-10 * (1 + abs(self.best_loss)):
            self.point = (self.point + self.best_point) / 2
            return
        self.best_point, self.best_loss = self.point, loss

        # Zero curvature in any direction means the loss decreases indefinitely along it.
        hessians = sums.hessians / n + self.penalty
        valid_hessians = [
            h for h in hessians if np.linalg.eigvalsh(h)[0] > 1e-12 * abs(h[0, 0])
        ]
        if not valid_hessians:
            self.is_running = False
            return
        gradient = sums.gradient / n + self.penalty @ self.point
        newton_step = np.linalg.solve(valid_hessians[0], gradient)
        self.point = self.point - newton_step
        # Exact Newton steps converge quadratically: the error is about the last step squared.
        if np.abs(newton_step).max() < self.scale * (1e-6 if power <= 2 else 1e-9):
            # A mean still approaching the boundary at 0 will be within a few step sizes of it.
            is_interior = (
                self.link == LOG or sums.lowest_eta > 100 * np.abs(newton_step).max()
            )
            self.is_running, self.has_converged = False, is_interior

    def model(self) -> LinearModel:
        """Return the fitted model, or warn and return an unfitted one if convergence failed."""
        features = self.training.features
        moments = self.training.moments
        if not self.has_converged:
            warnings.warn(
                f"the Tweedie fit with power {self.estimator.power} and alpha"
                f" {self.estimator.alpha} found no minimizer in {self.steps} steps",
                ConvergenceWarning,
                stacklevel=2,
            )
            return LinearModel.unfitted(features, self.link)
        centered_intercept, *weights = (self.axes @ self.point).tolist()
        intercept = centered_intercept - float(moments.means[:-1] @ weights)
        return LinearModel(dict(zip(features, weights)), intercept, self.link)
