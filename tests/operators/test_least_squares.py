"""Test least squares accuracy on nearly collinear terms and detection of rank deficiency."""

import numpy as np
import pandas as pd
import pytest

from plumbline.operators.evaluation import compute_model_error_sums
from plumbline.operators.feature_sign import solve_lasso
from plumbline.operators.least_squares import Solution
from plumbline.operators.moments import Moments
from plumbline.operators.polynomials import polynomial_trend, with_interactions
from plumbline.operators.regression import Lasso, LeastSquares, coefficient_summary
from plumbline.operators.selection import Elimination
from plumbline.operators.tall_qr import Factor
from plumbline.operators.training import TrainingSet
from plumbline.operators.tweedie import Tweedie
from tests import brute_force
from tests.support import assert_close, by_key, settings

STATISTICS = ["coefficient", "std_error", "ess_added", "f_added"]


def make_cubic_year_data(
    start_year: int, n: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Generate years from `start_year` through 2017 and a noisy target that is cubic in the year."""
    rng = np.random.default_rng(1)
    year = rng.integers(start_year, 2018, n)
    return year, 0.1 * (year - 2013) ** 3 - (year - 2013) + rng.normal(size=n)


def compute_moments(values: np.ndarray) -> Moments:
    return Moments.of(
        [f"x{i:02d}" for i in range(values.shape[1])], Factor.of(values).reduced()
    )


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_least_squares_fits_uncentered_cubic_over_nine_years(
    spark, numbers, batch_rows
):
    year, y = make_cubic_year_data(2009)
    df = numbers(a=year, b=year**2, c=year**3, y=y)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        training = TrainingSet.of(df, list("abc"), "y")
        actual = coefficient_summary(training).toPandas()

    expected = brute_force.exact_least_squares(
        [(year**k).tolist() for k in (1, 2, 3)], y
    )
    assert_close(actual[STATISTICS[:2]], expected[STATISTICS[:2]], rtol=1e-7)
    model = LeastSquares().solve(training)
    centered = np.vander(year - 2013, 4)
    weights, (sse,), *_ = np.linalg.lstsq(centered, y)
    assert_close(compute_model_error_sums(training, model).sse, sse)
    assert_close(by_key(model.transform(df)).yhat, centered @ weights, atol=1e-5)


def test_lasso_with_negligible_penalty_fits_uncentered_cubic(numbers):
    year, y = make_cubic_year_data(2009)

    model = Lasso(list("abc"), "y", alpha=1e-20).fit(
        numbers(a=year, b=year**2, c=year**3, y=y)
    )

    expected = brute_force.exact_least_squares(
        [(year**k).tolist() for k in (1, 2, 3)], y
    )
    assert_close([weight for _, weight in model.terms], expected.coefficient, rtol=1e-6)


@pytest.mark.parametrize("seed", range(40))
def test_lasso_satisfies_kkt_conditions_on_collinear_features_with_mixed_scales(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rng.choice([6, 25, 300]), 25))
    x[:, 1] = x[:, 0] + rng.choice([0, 1e-7, 1e-3]) * x[:, 1]
    x[:, 2], x[:, 3], x[:, 6] = x[:, 4] - x[:, 5], 7, x[:, 4]
    y = x @ rng.normal(size=25) + rng.normal(size=len(x))
    alpha = 10.0 ** rng.integers(-5, 1)
    x *= 10.0 ** rng.integers(-1, 2, 25)

    weights = solve_lasso(compute_moments(np.column_stack([x, y])), alpha)

    centered = x - x.mean(axis=0)
    subgradient = (y - centered @ weights) @ centered / len(x) / alpha
    assert np.abs(subgradient).max() <= 1 + 1e-5
    assert_close(subgradient[weights != 0], np.sign(weights[weights != 0]), atol=1e-5)


def test_log_link_model_fits_uncentered_quartic(numbers):
    year, y = make_cubic_year_data(2009)
    df = numbers(a=year, b=year**2, c=year**3, d=year**4, y=np.exp(y / 3))

    model = Tweedie(list("abcd"), "y", power=2, alpha=0).fit(df)

    centered = pd.DataFrame({k: (year - 2013) ** k for k in range(1, 5)})
    _, weights = brute_force.tweedie(centered, pd.Series(np.exp(y / 3)), 2)
    assert_close(model.coefficients["d"], weights[-1], rtol=1e-4, atol=0)


@pytest.mark.parametrize("case", ["three_years", "rounded_sum", "many_flags"])
def test_linearly_dependent_terms_yield_null_coefficients(spark, case):
    exprs_by_case = {
        "three_years": ["2015D + id % 3 AS a", "a * a AS b", "a * b AS c"],
        "rounded_sum": ["1e6 + rand(1) AS a", "rand(2) / 3 AS b", "0.1D * a + b AS c"],
        "many_flags": [
            "double(id % 3 = 0) AS a",
            "double(id % 3 = 1) AS b",
            "1 - a - b AS c",
        ],
    }
    df = spark.range(400_000).selectExpr(*exprs_by_case[case], "rand(3) AS y")

    actual = coefficient_summary(TrainingSet.of(df, list("abc"), "y")).toPandas()

    assert actual.coefficient.isna().all() and (actual.n == 400_000).all()


@pytest.mark.parametrize("first", [1850, 2013])
def test_quartic_trend_matches_rational_arithmetic(numbers, first):
    year, y = make_cubic_year_data(first, 300)
    area = np.random.default_rng(2).integers(500, 5000, 300)
    df = numbers(area=[np.nan, *area], year=[0, *year], y=[1, *(y + area / 100)])

    actual = polynomial_trend(df, "y", "year", 4, ["area"]).toPandas()

    assert list(actual.term) == [
        "intercept",
        "area",
        "year",
        "year^2",
        "year^3",
        "year^4",
    ]
    terms = [area.tolist(), *[(year**k).tolist() for k in range(1, 5)]]
    assert_close(
        actual[STATISTICS],
        brute_force.exact_least_squares(terms, y + area / 100),
        1e-7,
        0,
    )


@pytest.mark.parametrize(
    ("area", "year", "expected"),
    [
        ([1, 5, 2, 7, 3], [1, 2, 3, 4, 5], [1, 0, None]),
        ([1, 5, 2, 7, 3], [1, 2, 1, 2, 1], [None] * 3),
        ([4, 4, 4, 4, 4], [1, 2, 3, 4, 5], [None] * 3),
        ([1, 5, 2, 7, None], [1, 2, 3, 4, 5], [None] * 3),
    ],
    ids=["perfect", "two_years", "constant_control", "no_freedom"],
)
def test_degenerate_trends_return_null_for_undefined_statistics(
    numbers, area, year, expected
):
    df = numbers(area=area, year=year, y=np.square(year))

    quadratic_term = by_key(polynomial_trend(df, "y", "year", 2, ["area"])).loc[
        "year^2"
    ]

    assert_close(quadratic_term[["coefficient", "std_error", "f_added"]], expected)


@pytest.mark.parametrize("seed", range(30))
def test_incremental_feature_removal_matches_full_refit(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rng.choice([6, 15, 300]), 15))
    x[:, 1] = x[:, 0] + rng.choice([0, 1e-3]) * x[:, 1]
    x[:, 2], x[:, 3], x[:, 6] = x[:, 4] - x[:, 5], 7, x[:, 4]
    x *= 10.0 ** rng.integers(-1, 2, 15)
    solution = Solution.of(compute_moments(x))
    num_updates = 0

    while x.shape[1] > 2:
        drop_index = rng.integers(x.shape[1] - 1)
        x = np.delete(x, drop_index, axis=1)
        updated = solution.without(drop_index)
        solution = updated or Solution.of(compute_moments(x))
        num_updates = num_updates + (updated is not None)

        centered = (x - x.mean(axis=0)) * (np.ptp(x, axis=0) > 0)
        weights = np.linalg.lstsq(centered[:, :-1], centered[:, -1], rcond=1e-11)[0]
        assert_close(solution.weights, weights, atol=1e-8 * np.abs(weights).max())
        assert_close(
            solution.unexplained, np.var(centered[:, :-1] @ weights - centered[:, -1])
        )
    assert num_updates >= 10


def test_feature_elimination_treats_interactions_as_regular_features(numbers):
    rng = np.random.default_rng(3)
    x = pd.DataFrame({"b": rng.normal(5, 2, 300), "a": rng.lognormal(size=300)})
    x["flag"], x["same"] = np.arange(300) % 2 * 0.3 + 0.1, 0.1
    y = x.a * x.b + 3 * x.flag + rng.normal(size=300)
    standardized, _ = TrainingSet.of(numbers(**x, y=y), list(x), "y").scaled()

    training, _ = with_interactions(standardized).scaled()
    actual = by_key(Elimination.of(training, 3).ranking(with_r2=True))

    z = brute_force.z_scores(x)
    interactions = {f"{u}*{v}": (z[u] * z[v]).round(12) for u in x for v in x if u <= v}
    terms = brute_force.z_scores(z.assign(**interactions))
    assert_close(
        actual[["ranking", "coefficient"]],
        brute_force.recursive_feature_elimination(terms, y, 3),
    )
    for row in actual.itertuples():
        selected_terms = terms[actual.index[actual.ranking <= row.ranking]]
        explained = selected_terms @ brute_force.least_squares(selected_terms, y)[1]
        assert_close(row.r2, explained.var() / y.var())
    assert_close(by_key(training.rows)[list(terms)], terms)
