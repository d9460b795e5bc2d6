"""Test the regression estimators and the feature selectors built on them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression

from plumbline.operators.moments import Moments
from plumbline.operators.regression import (
    Lasso,
    LeastSquares,
    MeanBaseline,
    coefficient_summary,
    fit_lines,
)
from plumbline.operators.selection import (
    eliminate_features,
    score_features,
    select_k_best,
    selected_features,
)
from plumbline.operators.tall_qr import Factor
from plumbline.operators.training import TrainingSet
from plumbline.operators.tweedie import ConvergenceWarning, Tweedie
from tests import brute_force
from tests.support import assert_close, by_key, collect_column


def get_term_values(model) -> list:
    return [value for _, value in model.terms]


@pytest.fixture
def line(numbers) -> TrainingSet:
    df = numbers(x=[1, 2, 3, 4, 5, None, 6], y=[2, 4, 5, 4, 5, 1, np.nan])
    return TrainingSet.of(df, ["x"], "y")


@pytest.mark.parametrize(
    ("estimator", "expected"),
    [
        (MeanBaseline(), [4, 0]),
        (LeastSquares(), [2.2, 0.6]),
        (Lasso(alpha=0.2), [2.5, 0.5]),
        (Lasso(alpha=2), [4, 0]),
        (Tweedie(), [2.8, 0.4]),
    ],
)
def test_single_feature_fit_matches_hand_computed_coefficients(
    line, estimator, expected
):
    assert_close(get_term_values(estimator.solve(line)), expected)


def test_least_squares_returns_minimum_norm_solution_for_collinear_features(numbers):
    rng = np.random.default_rng(2)
    x = pd.DataFrame(
        {"a": rng.normal(size=50), "b": rng.normal(0, 100, 50), "same": 0.1}
    )
    x["sum"], y = 3 * x.a + x.b, x.a + rng.normal(size=50)

    model = LeastSquares(list(x), "y").fit(numbers(**x, y=y))

    intercept, weights = brute_force.least_squares(x, y)
    assert_close(get_term_values(model), [intercept, *weights])
    assert model.coefficients["same"] == 0


@pytest.mark.parametrize("seed", range(40))
def test_lasso_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rng.choice([3, 8, 200]), 12))
    x[:, 1] = x[:, 0] + rng.choice([0, 1e-6, 1e-3]) * x[:, 1]
    x[:, 2], x[:, 3] = x[:, 4] - x[:, 5], 0
    data = np.column_stack(
        [x * 10.0 ** rng.integers(-2, 3, 12), x @ rng.normal(size=12)]
    )
    covariance = np.cov(data.T, ddof=0)
    alpha = 10.0 ** rng.integers(-4, 1)
    moments = Moments.of((*"abcdefghijkl", "y"), Factor.of(data).reduced())

    model = Lasso(alpha=alpha).solve(
        TrainingSet(None, moments.columns[:-1], "y", moments)
    )

    weights = np.array(get_term_values(model)[1:])
    neg_gradient = covariance[-1, :-1] - covariance[:-1, :-1] @ weights
    assert_close(
        neg_gradient[weights != 0], alpha * np.sign(weights[weights != 0]), atol=1e-7
    )
    assert np.abs(neg_gradient).max() <= alpha + 1e-7


def test_coefficient_summary_matches_mllib(numbers):
    rng = np.random.default_rng(4)
    a, b = rng.normal(5, 1, 30), rng.normal(size=30)
    df = numbers(a=a, b=b, y=a / 2 + rng.normal(size=30))

    result = by_key(coefficient_summary(TrainingSet.of(df, ["a", "b"], "y")))

    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    summary = LinearRegression(labelCol="y", solver="normal").fit(assembled_df).summary
    assert_close(result.std_error, summary.coefficientStandardErrors)
    assert_close(result.t_stat, summary.tValues)
    assert_close(result.p_value, summary.pValues)


@pytest.mark.parametrize(
    ("b", "expected"),
    [
        ([2, 4, 6, 8], [None, None, None, None]),
        ([1, 0, 7, None], [None, None, None, None]),
        ([1, 0, 7, 2], [2, 0, None, None]),
    ],
    ids=["dependent", "no_freedom", "perfect"],
)
def test_coefficient_summary_returns_null_for_undefined_statistics(
    numbers, b, expected
):
    training_set = TrainingSet.of(
        numbers(a=[1, 2, 3, 4], b=b, y=[3, 5, 7, 9]), ["a", "b"], "y"
    )

    assert_close(
        by_key(coefficient_summary(training_set)).loc["a", "coefficient":], expected
    )


def test_fits_regression_line_per_group(numbers):
    df = numbers(
        g=[1, 1, 1, None, None, 2], x=[0.1, 0.1, 0.1, 0.1, 0.7, 5], y=[1, 2, 6, 1, 4, 9]
    )

    lines = by_key(fit_lines(df, "x", "y", by="g"))

    assert_close(lines[["slope", "intercept"]], [[0, 3], [0, 9], [5, 0.5]])
    assert_close(lines.sse, [14, 0, 0], atol=0)


@pytest.mark.parametrize("power", [1, 1.5, 2, 3])
def test_tweedie_log_link_matches_mllib(numbers, power):
    rng = np.random.default_rng(8)
    a = rng.normal(100, 5, 300)
    b = rng.integers(0, 3, 300)
    df = numbers(a=a, b=b, y=rng.gamma(5, np.exp(0.08 * a - 0.3 * b - 7)))

    model = Tweedie(["a", "b"], "y", power, alpha=0).fit(df)

    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    expected = GeneralizedLinearRegression(
        labelCol="y", family="tweedie", variancePower=power, linkPower=0.0, tol=1e-10
    ).fit(assembled_df)
    assert_close(
        get_term_values(model), [expected.intercept, *expected.coefficients], rtol=1e-7
    )
    assert_close(
        by_key(model.transform(df)).yhat,
        by_key(expected.transform(assembled_df)).prediction,
    )


def test_tweedie_log_link_converges_despite_overshoot_and_collinearity(numbers):
    x = pd.DataFrame({"a": [*np.linspace(0, 1, 999), 400], "same": 1})
    x["twin"], y = x.a, pd.Series([*np.arange(999) % 3, 1e6])

    model = Tweedie(list(x), "y", power=1, alpha=0).fit(numbers(**x, y=y))

    intercept, *weights = get_term_values(model)
    assert_close(
        brute_force.tweedie_gradient(x, y, intercept, weights, 1, 0), 0, atol=1e-4
    )
    assert_close(weights, [weights[0], 0, weights[0]])


@pytest.mark.parametrize(
    "y", [[0, 0, 0, 0], [0, 0, 1, 2]], ids=["all_zero", "separated"]
)
def test_tweedie_warns_and_predicts_null_when_no_minimizer_exists(numbers, y):
    df = numbers(x=[0, 0, 1, 1], y=y)

    with pytest.warns(ConvergenceWarning):
        model = Tweedie(["x"], "y", power=1, alpha=0).fit(df)

    assert collect_column(model.transform(df), "yhat") == [None] * 4


def test_tweedie_rejects_invalid_target_or_power(numbers):
    with pytest.raises(ValueError, match="does not allow a target of -1"):
        Tweedie(["x"], "y", power=1.5).fit(numbers(x=[1, 2], y=[-1, 5]))
    with pytest.raises(ValueError, match="0 or at least 1"):
        Tweedie(power=0.5)


def test_k_best_keeps_redundant_feature_and_elimination_drops_it(numbers):
    df = numbers(
        x1=[-1, -1, -1, -1, 1, 1, 1, 1],
        x2=[-3, -3, -1, -1, 1, 1, 3, 3],
        x3=[-1, 1, -1, 1, -1, 1, -1, 1],
        y=[3.75, 8.75, 5.25, 8.25, 11.75, 14.75, 11.25, 16.25],
    )
    training_set, _ = TrainingSet.of(df, ["x1", "x2", "x3"], "y").scaled()

    assert_close(
        by_key(select_k_best(training_set, 2)).f_score,
        [17.043478, 10.42562, 1.910448],
        1e-6,
    )
    assert selected_features(select_k_best(training_set, 2)) == ["x1", "x2"]
    assert selected_features(eliminate_features(training_set, 2)) == ["x1", "x3"]
    for estimator in (LeastSquares(), Tweedie(power=1, alpha=0)):
        assert list(by_key(eliminate_features(training_set, 1, estimator)).ranking) == [
            1,
            3,
            2,
        ]


def test_selectors_break_ties_by_name_and_rank_undefined_scores_last(numbers):
    x, y = [1, 2, 4, 3], [1, 2, 3, 4]
    df = numbers(same=[0.1] * 4, b=x, a=x, perfect=y, y=y)

    scores = by_key(score_features(df, ["same", "b", "a", "perfect"], "y", k=2))
    ranking_df = eliminate_features(TrainingSet.of(df, ["b", "a", "same"], "y"), keep=1)

    assert scores.score_rank.to_dict() == {"perfect": 1, "a": 2, "b": 3, "same": 4}
    assert_close(scores.f_score[["perfect", "same"]], [np.inf, None])
    assert by_key(ranking_df).ranking.to_dict() == {"a": 1, "b": 2, "same": 3}


def test_tweedie_negative_power_does_not_converge_when_optimal_mean_reaches_zero(
    numbers,
):
    df = numbers(x=[0, 1, 2, 3, 4], y=[-9, 0, 1, 8, 20])

    with pytest.warns(ConvergenceWarning):
        model = Tweedie(["x"], "y", power=-1, alpha=0).fit(df)

    assert get_term_values(model) == [None, None]


def test_tweedie_negative_power_matches_brute_force_without_pooling(numbers):
    x = pd.DataFrame({"x": np.linspace(-1, 1, 50)})
    y = 6 + 3 * x.x + np.random.default_rng(0).normal(0, 3, 50)

    model = Tweedie(["x"], "y", power=-0.7, alpha=0.3).fit(numbers(x=x.x, y=y))

    assert y.min() < 0
    assert_close(
        get_term_values(model),
        brute_force.linear_tweedie(x, y, -0.7, 0.3)[0],
        atol=1e-6,
    )
