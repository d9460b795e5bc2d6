"""Test influence measures and robust standard errors against leave-one-out refits."""

import numpy as np
import pytest

from plumbline.operators.influence import robust_coefficient_summary, with_influence
from plumbline.operators.regression import coefficient_summary
from plumbline.operators.training import TrainingSet
from tests.support import assert_close, by_key, physical_plan, settings

MEASURES = ["leverage", "studentized", "cooks_distance"]


@pytest.fixture
def fanning(numbers):
    """Build a cubic in the uncentered year with heteroscedastic noise.

    Return the training set, an equivalent well-conditioned design matrix and the target.
    """
    rng = np.random.default_rng(0)
    year = rng.integers(2009, 2018, 120)
    y = 0.1 * (year - 2013) ** 3 + rng.normal(size=120) * (year - 2008) ** 2
    df = numbers(a=year, b=year**2, c=year**3, same=[7] * 120, y=y)
    return (
        TrainingSet.of(df, ["a", "b", "c", "same"], "y"),
        np.vander(year - 2013.0, 4),
        y,
    )


def leave_one_out_coefficients(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.array(
        [np.linalg.lstsq(x[mask], y[mask])[0] for mask in ~np.eye(len(y), dtype=bool)]
    )


def test_influence_matches_leave_one_out_refits(fanning):
    training, x, y = fanning

    influence_df = with_influence(training)

    actual = by_key(influence_df)
    fitted = x @ np.linalg.lstsq(x, y)[0]
    variance = np.sum((fitted - y) ** 2) / (120 - 4)
    for i, weights in enumerate(leave_one_out_coefficients(x, y)):
        residuals = x @ weights - y
        loo_x = np.delete(x, i, 0)
        loo_variance = np.sum(np.delete(residuals, i) ** 2) / (119 - 4)
        std_error = np.sqrt(
            loo_variance * (1 + x[i] @ np.linalg.solve(loo_x.T @ loo_x, x[i]))
        )
        cooks_distance = np.sum((x @ weights - fitted) ** 2) / (4 * variance)
        leverage = x[i] @ np.linalg.solve(x.T @ x, x[i])
        assert_close(
            actual.loc[i, MEASURES],
            [leverage, residuals[i] / std_error, cooks_distance],
            rtol=1e-5,
        )
    plan = physical_plan(influence_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_robust_standard_errors_match_leave_one_out_refits(spark, fanning, batch_rows):
    training, x, y = fanning

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = robust_coefficient_summary(training).toPandas()

    def uncenter(weights: np.ndarray) -> np.ndarray:
        return np.polynomial.Polynomial(weights[::-1])(
            np.polynomial.Polynomial([-2013, 1])
        ).coef

    deltas = [
        uncenter(weights - np.linalg.lstsq(x, y)[0])
        for weights in leave_one_out_coefficients(x, y)
    ]
    assert_close(actual.std_error, [*np.linalg.norm(deltas, axis=0), None], rtol=1e-6)
    assert actual.coefficient.equals(
        coefficient_summary(training).toPandas().coefficient
    )


def test_singleton_indicator_row_has_unit_leverage_and_other_measures_null(numbers):
    df = numbers(flag=[1, 0, 0, 0], twin=[2, 0, 0, 0], y=[9, 1, 2, 6])

    actual = by_key(with_influence(TrainingSet.of(df, ["flag", "twin"], "y")))
    std_errors = (
        robust_coefficient_summary(TrainingSet.of(df, ["flag"], "y"))
        .toPandas()
        .std_error
    )

    assert_close(actual.loc[0, MEASURES], [1, None, None])
    assert_close(actual.leverage.sum(), 2)
    assert_close(std_errors, [np.sqrt(14) / 2] * 2)


@pytest.mark.parametrize("n", [0, 1, 2, 5])
def test_perfect_fit_reports_only_leverage(numbers, n):
    training = TrainingSet.of(numbers(x=[*range(n), None], y=range(n + 1)), ["x"], "y")

    actual = by_key(with_influence(training))

    assert len(actual) == n and actual[MEASURES[1:]].isna().all(axis=None)
    assert_close(actual.leverage.sum(), min(n, 2))
    assert robust_coefficient_summary(training).toPandas().t_stat.isna().all()
