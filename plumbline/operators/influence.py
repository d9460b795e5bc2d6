"""Influence diagnostics and heteroscedasticity-robust standard errors for least-squares fits.

Classical standard errors assume constant error variance, which does not hold for tips or home
values: their variance grows with their magnitude. Robust errors and influence diagnostics both need
each row's *leverage*, the weight of its own target in its prediction. That is the row's squared
norm in the whitened coordinates from the QR solve. One pass after fitting is therefore enough, with
no inverse of X'X, no n by n hat matrix and no leave-one-out refits.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from plumbline.functions.vectors import double_array_sql
from plumbline.operators.least_squares import Solution
from plumbline.operators.moments import Moments
from plumbline.operators.regression import (
    PREDICTION,
    Estimates,
    LinearModel,
    build_coefficient_table,
)
from plumbline.operators.summaries import summarize_table
from plumbline.operators.training import TrainingSet
from plumbline.session import configure_worker_pythonpath

# A row whose leverage is this close to 1 is fitted exactly, regardless of its target.
_UNIT_LEVERAGE_TOLERANCE = 1e-9

_INFLUENCE_COLUMNS = ("leverage", "studentized", "cooks_distance")


def robust_coefficient_summary(training: TrainingSet) -> DataFrame:
    """Return `coefficient_summary` with the HC3 standard errors of MacKinnon and White (1985).

    They take one extra pass and remain valid under heteroscedasticity. Rows with leverage 1 do not
    contribute to them.
    """
    moments = training.moments
    if (fit := Estimates.of(moments)) and fit.variance > 0:
        whitening = _Whitening(moments.n, moments.means, Solution.of(moments))

        def compute_r_factor(*blocks: np.ndarray) -> np.ndarray:
            return np.linalg.qr(np.vstack(blocks), mode="r")

        def summarize_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            design, _, loo_residuals = whitening.place(batch[0])
            yield compute_r_factor(design * np.nan_to_num(loo_residuals)[:, None])

        arrays_df = training.rows.selectExpr(
            f"{double_array_sql(training.columns)} AS row"
        )
        r_factor = summarize_table(arrays_df, summarize_batch, compute_r_factor)
        fit = replace(
            fit, errors=fit.errors @ r_factor.T / np.sqrt(moments.n * fit.variance)
        )
    return build_coefficient_table(training, fit)


def with_influence(training: TrainingSet) -> DataFrame:
    """Return the training rows with their least-squares `yhat` and three influence measures.

    `leverage` sums to the number of independent terms. `studentized` is the residual (predicted
    minus actual) in standard errors of the leave-one-out fit. `cooks_distance` measures how much
    all predictions would change if the row were removed. The last two are null for rows with
    leverage 1, and when the fit (for `studentized`, the leave-one-out fit) has no residual error.
    """
    moments = training.moments
    solution = Solution.of(training.moments)
    whitening = _Whitening(moments.n, moments.means, solution)
    n_terms = solution.rank + 1
    sse = _sse_or_nan(moments, solution)
    dof = moments.n - n_terms
    configure_worker_pythonpath(training.rows.sparkSession)

    @arrow_udf(", ".join(f"{name} double" for name in _INFLUENCE_COLUMNS))
    def compute_influence(rows: pa.Array) -> pa.Array:
        _, leverage, loo_residuals = whitening.place(rows)
        sse_frac = loo_residuals**2 * (1 - leverage) / sse
        loo_sse_frac = np.where(
            (sse_frac < 1 - _UNIT_LEVERAGE_TOLERANCE) & (dof > 1), 1 - sse_frac, np.nan
        )
        studentized = np.sign(loo_residuals) * np.sqrt(
            (dof - 1) * sse_frac / loo_sse_frac
        )
        cooks_d = loo_residuals**2 * leverage * dof / (n_terms * sse)
        arrays = [
            pa.array(values, from_pandas=True)
            for values in (leverage, studentized, cooks_d)
        ]
        return pa.StructArray.from_arrays(arrays, _INFLUENCE_COLUMNS)

    measures = compute_influence(expr(double_array_sql(training.columns)))
    model = LinearModel.through_means(moments, training.features, solution.weights)
    exprs = {PREDICTION: model.prediction()} | {
        name: measures[name] for name in _INFLUENCE_COLUMNS
    }
    return training.rows.withColumns(exprs)


@dataclass(frozen=True)
class _Whitening:
    """The row count, column means and solution that executors need to whiten rows."""

    n: int
    means: np.ndarray
    solution: Solution

    def place(self, rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the whitened design matrix, and each row's leverage and leave-one-out residual."""
        centered = (
            np.asarray(rows.flatten()).reshape(len(rows), len(self.means)) - self.means
        )
        whitened = centered[:, :-1] @ self.solution.basis
        design = np.column_stack([np.ones(len(rows)), whitened])
        leverage = np.minimum(np.einsum("ij,ij->i", design, design) / self.n, 1.0)
        loo_divisor = np.where(
            leverage < 1 - _UNIT_LEVERAGE_TOLERANCE, 1 - leverage, np.nan
        )
        return (
            design,
            leverage,
            (whitened @ self.solution.scores - centered[:, -1]) / loo_divisor,
        )


def _sse_or_nan(moments: Moments, solution: Solution) -> float:
    """Return the sum of squared errors, or NaN if the fit is exact up to rounding error."""
    is_exact_fit = moments.n <= solution.rank + 1 or solution.is_perfect(moments)
    return np.nan if is_exact_fit else moments.n * solution.unexplained
