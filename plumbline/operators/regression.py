"""Linear models with squared error loss, and base classes for regressors and their models.

The default `DIRECT` solver uses Spark to reduce the rows to a triangular factor in one pass, leaving
a p-by-p system. The `ITERATIVE` solver takes many passes but builds no p-by-p matrix, which suits
thousands of features. Every model has an unpenalized intercept. When the weights are not unique,
least squares returns the minimum-norm solution, so a constant feature gets weight 0.
"""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, when

from plumbline.functions.columns import (
    Names,
    as_name_list,
    column,
    double_sql,
    finite_sql,
    sum_sql,
)
from plumbline.functions.probability import student_t_p_value
from plumbline.functions.statistics import PERFECT_FIT_TOLERANCE, regression_moments
from plumbline.operators.descent import DescentOptimizer, FitResult
from plumbline.operators.deviance import IDENTITY, LOG
from plumbline.operators.feature_sign import solve_lasso
from plumbline.operators.least_squares import Solution
from plumbline.operators.missing import filter_complete_rows
from plumbline.operators.moments import Moments
from plumbline.operators.schema import require_columns
from plumbline.operators.stages import FittedStage, Stage
from plumbline.operators.training import TrainingSet
from plumbline.sources.tables import create_small_table

PREDICTION = "yhat"
INTERCEPT = "intercept"
DIRECT, ITERATIVE = "direct", "iterative"


@dataclass
class RegressionModel(FittedStage):
    """A fitted regressor with one coefficient per feature. They are either all set or all None."""

    coefficients: dict[str, float | None]

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances (absolute coefficients), used to rank features for elimination."""
        return {name: abs(weight or 0.0) for name, weight in self.coefficients.items()}

    @abstractmethod
    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add the prediction as the column `output`; null where a feature is missing."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.coefficients)
        return self.predict(dataset, PREDICTION)


@dataclass
class LinearModel(RegressionModel):
    """A linear model with weights by feature name. All parameters are None if no data was fitted."""

    intercept: float | None
    link: str = IDENTITY

    @classmethod
    def unfitted(cls, features: Sequence[str], link: str = IDENTITY) -> "LinearModel":
        """Create a model that always predicts null."""
        return cls(dict.fromkeys(features), None, link)

    @classmethod
    def of(
        cls, features: Sequence[str], fit: FitResult, link: str = IDENTITY
    ) -> "LinearModel":
        """Create a model from an iterative fit, or an unfitted model if there is no solution."""
        if fit.weights is None:
            return cls.unfitted(features, link)
        return cls(dict(zip(features, fit.weights, strict=True)), fit.intercept, link)

    @classmethod
    def through_means(
        cls, moments: Moments, features: Sequence[str], weights: np.ndarray
    ) -> "LinearModel":
        """Create a model with these weights and zero mean residual on the moments' last column."""
        if moments.n == 0:
            return cls.unfitted(features)
        means = moments.means[[moments.places[name] for name in features]]
        intercept = float(moments.means[-1] - weights @ means)
        return cls(dict(zip(features, (weights + 0.0).tolist())), intercept)

    @property
    def terms(self) -> list[tuple[str, float | None]]:
        """The (name, coefficient) pairs for the intercept followed by each feature."""
        return [(INTERCEPT, self.intercept), *self.coefficients.items()]

    def prediction(self) -> Column:
        """Return an expression for the predicted mean; null where a feature is missing."""
        terms = [
            f"{double_sql(w)} * {finite_sql(name)}"
            for name, w in self.coefficients.items()
        ]
        linear_predictor = expr(
            f"{double_sql(self.intercept)} + {sum_sql(terms or ['0D'])}"
        )
        return exp(linear_predictor) if self.link == LOG else linear_predictor

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        return df.withColumn(output, self.prediction())


@dataclass
class Regressor(Stage):
    """Base estimator that predicts `target` from `features`, fitted on rows where none is missing.

    Operators that accept an estimator call `solve` directly, so its columns need not be set.
    """

    features: Names = ()
    target: str = ""

    @abstractmethod
    def solve(self, training: TrainingSet) -> RegressionModel:
        """Fit the training set's target on its features."""

    def refitter(
        self, training: TrainingSet
    ) -> Callable[[Sequence[str]], RegressionModel]:
        """Return a function that fits a feature subset and may reuse work from its previous call."""
        return lambda features: self.solve(training.keeping(features))

    def _fit(self, dataset: DataFrame) -> RegressionModel:
        return self.solve(
            TrainingSet.of(dataset, as_name_list(self.features), self.target)
        )


def is_iterative(solver: str) -> bool:
    """Validate the `solver` name and return whether it is the iterative solver."""
    if solver not in (DIRECT, ITERATIVE):
        raise ValueError(f"the solver is {DIRECT!r} or {ITERATIVE!r}, got {solver!r}")
    return solver == ITERATIVE


@dataclass
class MeanBaseline(Regressor):
    """Baseline regressor that always predicts the target mean."""

    def solve(self, training: TrainingSet) -> LinearModel:
        weights = np.zeros(len(training.features))
        return LinearModel.through_means(training.moments, training.features, weights)


@dataclass
class LeastSquares(Regressor):
    """Minimizes SSE/(2n) + alpha/2 * sum(w^2): ordinary least squares, or ridge if `alpha` > 0."""

    alpha: float = 0.0
    solver: str = DIRECT

    def solve(self, training: TrainingSet) -> LinearModel:
        if is_iterative(self.solver):
            return LinearModel.of(
                training.features, DescentOptimizer(l2=self.alpha).fit(training.design)
            )
        return self.refitter(training)(training.features)

    def refitter(self, training: TrainingSet) -> Callable[[Sequence[str]], LinearModel]:
        """Return a refit function. The direct solver updates incrementally if one feature is dropped."""
        if is_iterative(self.solver):
            return super().refitter(training)
        moments, previous, solution = training.moments, [], None

        def refit(features: Sequence[str]) -> LinearModel:
            nonlocal previous, solution
            drop_idx = next(
                (
                    i
                    for i, (a, b) in enumerate(zip(previous, [*features, None]))
                    if a != b
                ),
                0,
            )
            is_update = previous[:drop_idx] + previous[drop_idx + 1 :] == list(features)
            solution = solution.without(drop_idx) if is_update else None
            if solution is None:
                solution = Solution.of(training.keeping(features).moments, self.alpha)
            previous = list(features)
            return LinearModel.through_means(moments, features, solution.weights)

        return refit


@dataclass
class Lasso(Regressor):
    """Minimizes SSE/(2n) + alpha * sum(|w|), which sets the weights of weak features to exactly 0.

    The direct solver uses feature-sign search (Lee et al. 2007), which finds the exact minimizer
    even for nearly collinear features, where coordinate descent converges slowly.
    """

    alpha: float = 1.0
    solver: str = DIRECT

    def solve(self, training: TrainingSet) -> LinearModel:
        if is_iterative(self.solver):
            return LinearModel.of(
                training.features, DescentOptimizer(l1=self.alpha).fit(training.design)
            )
        weights = solve_lasso(training.moments, self.alpha)
        return LinearModel.through_means(training.moments, training.features, weights)


@dataclass(frozen=True)
class Estimates:
    """Least-squares estimates (`values`) of the intercept and weights, with their uncertainty.

    `errors @ errors.T` is their classical covariance matrix, based on the residual `variance` and
    its `degrees` of freedom. Constant features are excluded from the fit and have all-zero entries.
    """

    values: np.ndarray
    errors: np.ndarray
    variance: float
    degrees: int

    @classmethod
    def of(cls, moments: Moments) -> "Estimates | None":
        """Compute the estimates; None if the terms are collinear or leave no degrees of freedom."""
        solution = Solution.of(moments)
        n_fitted = int(np.sum(moments.deviations[:-1] > 0))
        dof = moments.n - n_fitted - 1
        if dof <= 0 or solution.rank < n_fitted:
            return None
        mse = 0.0 if solution.is_perfect(moments) else solution.unexplained
        cov_factor = np.pad(solution.basis, ((1, 0), (1, 0)))
        cov_factor[0] = [1.0, *(-moments.means[:-1] @ solution.basis)]
        intercept = moments.means[-1] - moments.means[:-1] @ solution.weights
        return cls(
            np.append(intercept, solution.weights) + 0.0,
            cov_factor * np.sqrt(mse / dof),
            moments.n * mse / dof,
            dof,
        )

    @property
    def std_errors(self) -> np.ndarray:
        """The standard error of each estimate."""
        return np.linalg.norm(self.errors, axis=1)

    def combined(self, matrix: np.ndarray) -> "Estimates":
        """Return estimates for linear combinations of the terms, one per row of `matrix`."""
        return Estimates(
            matrix @ self.values, matrix @ self.errors, self.variance, self.degrees
        )


def coefficient_summary(training: TrainingSet) -> DataFrame:
    """Summarize the OLS fit per term: n, coefficient, std_error, t_stat and two-sided p_value.

    A constant feature gets coefficient 0 and null statistics. If the other terms are collinear or
    leave no degrees of freedom, only n is populated. p-values below 1e-9 are reported as 0.
    """
    return build_coefficient_table(training, Estimates.of(training.moments))


def build_coefficient_table(training: TrainingSet, fit: Estimates | None) -> DataFrame:
    """Build a table of the given estimates per term, with the `coefficient_summary` schema."""
    moments = training.moments
    terms = [INTERCEPT, *training.features]
    rows = [(term, moments.n, None, None, None, None) for term in terms]
    if fit:
        is_fitted = [True, *(moments.deviations[:-1] > 0)]
        term_stats = zip(terms, fit.values.tolist(), fit.std_errors.tolist(), is_fitted)
        rows = [
            (
                term,
                moments.n,
                coef,
                stderr if fitted else None,
                *_t_test(coef, stderr, fit.degrees),
            )
            for term, coef, stderr, fitted in term_stats
        ]
    return create_small_table(
        training.rows.sparkSession,
        rows,
        "term string, n bigint, coefficient double, std_error double, t_stat double,"
        " p_value double",
    )


def _t_test(
    coefficient: float, stderr: float, dof: int
) -> tuple[float | None, float | None]:
    if stderr == 0:
        return None, None
    p_value = student_t_p_value(coefficient / stderr, dof)
    return coefficient / stderr, p_value if p_value >= 1e-9 else 0.0


def with_linear_fit(moments: DataFrame) -> DataFrame:
    """Add slope, intercept and the in-sample sse, ess and tss to a table of `regression_moments`.

    A constant x gets slope 0. An sse within rounding error of zero is reported as 0.
    """
    sxx = col("sxx")
    syy = col("syy")
    sxy = col("sxy")
    slope = when(sxx > 0, sxy / sxx).when(col("n") > 0, 0.0)
    explained = when(slope * sxy >= (1 - PERFECT_FIT_TOLERANCE) * syy, syy).otherwise(
        slope * sxy
    )
    return moments.withColumns(
        {
            "slope": slope,
            "intercept": col("mean_y") - slope * col("mean_x"),
            "sse": syy - explained,
            "ess": explained,
            "tss": syy,
        }
    )


def fit_lines(df: DataFrame, x: str, y: str, by: Names = ()) -> DataFrame:
    """Fit a simple linear regression of y on x per group, using rows where both are finite.

    Returns the `with_linear_fit` columns plus min_x, max_x, min_y and max_y. This is a regular
    aggregation, so large groups are partially aggregated before the shuffle and streaming works.
    """
    values = {"x": column(x).cast("double"), "y": column(y).cast("double")}
    min_max_aggs = [
        agg_fn(value).alias(f"{name}_{axis}")
        for axis, value in values.items()
        for name, agg_fn in (("min", F.min), ("max", F.max))
    ]
    groups = filter_complete_rows(df, [x, y]).groupBy(*map(column, as_name_list(by)))
    return with_linear_fit(
        groups.agg(*regression_moments(*values.values()), *min_max_aggs)
    )
