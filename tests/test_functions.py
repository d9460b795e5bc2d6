"""Tests for scalar column expressions and probability distribution functions."""

import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest

from plumbline.functions import scalar
from plumbline.functions.probability import (
    NORMAL_LIMIT,
    normal_cdf,
    normal_cdf_array,
    normal_quantile,
    normal_quantile_argument,
    student_t_p_value,
)
from tests.support import assert_close, collect_column


def evaluate(df, expression) -> list:
    return collect_column(df.withColumn("result", expression), "result")


def test_rounded_ratio_uses_floating_point_half_even_rounding(numbers):
    df = numbers(a=[1.015, 2.675, 0.125, 1, 1, np.inf], b=[1, 1, 1, 0, np.inf, 1])

    assert evaluate(df, scalar.rounded_ratio("a", "b")) == [
        1.01,
        2.68,
        0.12,
        None,
        None,
        None,
    ]


def test_value_per_year(numbers):
    df = numbers(
        value=[5, 7, 9, 1e6], built=[2015, 2015, 2017, date.today().year - 2000]
    )

    assert evaluate(df, scalar.value_per_year("value", "built", 2017))[:3] == [
        2,
        4,
        None,
    ]
    assert evaluate(df, scalar.value_per_year("value", "built"))[3] == 500


def test_polynomial_terms_are_named_after_their_factors(numbers):
    terms = scalar.polynomial_features(["a", "b"], 3)

    row = numbers(a=[2], b=[3]).withColumns(terms).select(*terms).first()

    assert list(terms) == [
        "a",
        "b",
        "a_sq",
        "a_b",
        "b_sq",
        "a_pow3",
        "a_sq_b",
        "a_b_sq",
        "b_pow3",
    ]
    assert list(row) == [2, 3, 4, 6, 9, 8, 12, 18, 27]
    with pytest.raises(ValueError, match="both be named 'a_b'"):
        scalar.polynomial_features(["a", "b", "a_b"], 2)


def test_normal_quantile_matches_stdlib_inverse_cdf(numbers):
    lower_tail = np.geomspace(2e-7, 0.5, 200)
    probabilities = [*lower_tail, *(1 - lower_tail)]

    df = numbers(p=[*probabilities, 0, 1, None]).withColumn(
        "x", normal_quantile_argument("p")
    )
    z_scores = evaluate(df, normal_quantile("p", "x"))

    assert_close(
        z_scores[:-3],
        [NormalDist().inv_cdf(p) for p in probabilities],
        rtol=1e-14,
        atol=0,
    )
    assert z_scores[-3:] == [-NORMAL_LIMIT, NORMAL_LIMIT, None]


def test_normal_cdf_matches_erfc_formula(numbers):
    z_scores = np.linspace(-9, 9, 1441)
    df = numbers(z=[*z_scores, -1e300, np.inf, np.nan, None])

    actual = evaluate(df, normal_cdf(df.z))

    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in z_scores]
    assert_close(
        [actual[:-4], normal_cdf_array(z_scores)], [expected] * 2, rtol=0, atol=1e-15
    )
    assert actual[-4:] == [0, 1, None, None]


@pytest.mark.parametrize("t", [1e-9, 0.3, 2, 6, 30])
def test_small_p_values_are_accurate_to_12_digits_at_extreme_degrees_of_freedom(t):
    assert_close(
        student_t_p_value(t, 1), 2 / math.pi * math.atan(1 / t), rtol=1e-12, atol=0
    )
    assert_close(
        student_t_p_value(t, 10**20), math.erfc(t / math.sqrt(2)), rtol=1e-12, atol=0
    )


@pytest.mark.parametrize("t", [0, 1e-9, -0.3, 1, 1.75, -2.5, 6, 40])
def test_p_values_match_closed_forms(t):
    assert_close(student_t_p_value(t, 1), 1 - 2 / math.pi * math.atan(abs(t)))
    for dof in (2, 30, 20_000, 1_000_000, 1_000_002):
        # For even degrees of freedom, the CDF is a finite series.
        k = np.arange(1, dof // 2)
        series = 1 + np.cumprod((2 * k - 1) / (2 * k) * dof / (dof + t * t)).sum()
        expected = 1 - abs(t) / math.sqrt(dof + t * t) * series
        assert_close(student_t_p_value(t, dof), expected, atol=1e-9)
    assert_close(
        student_t_p_value(t, 10**12), math.erfc(abs(t) / math.sqrt(2)), atol=1e-30
    )
