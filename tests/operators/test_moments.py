"""Test that moments match pandas for any Arrow batch size, including on ill-conditioned columns."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from plumbline.operators import moments
from plumbline.operators.pairs import feature_pairs, subset_correlations
from plumbline.operators.profiling import profile_features
from plumbline.operators.selection import score_features
from tests.support import assert_close, by_key, settings


@pytest.fixture(params=[7, 10_000], autouse=True)
def any_batch_size(request, spark):
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": request.param}
    ):
        yield


@pytest.fixture
def frame() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    a = rng.integers(-50, 50, 400)
    return pd.DataFrame(
        {"a": a, "b": a + rng.normal(0, 30, 400), "c": rng.lognormal(size=400)}
    )


def compute_correlation(df, x_col="x", y_col="y"):
    return moments.correlations(df, [(x_col, y_col)]).first().r


def test_correlation_uses_pairwise_complete_rows(numbers, frame):
    masked_pdf = frame.mask(np.random.default_rng(6).random(frame.shape) < 0.3)

    correlations_df = moments.correlation_tests(numbers(**masked_pdf), list("abc"))

    result = by_key(correlations_df, "feature_a", "feature_b")
    for pair in combinations("abc", 2):
        n = len(masked_pdf.dropna(subset=list(pair)))
        r = masked_pdf.corr().loc[pair]
        assert_close(result.loc[pair], [n, r, r * np.sqrt((n - 2) / (1 - r * r))])


def test_correlation_is_invariant_to_large_offset(numbers, frame):
    shifted_df = numbers(x=frame.a + 1e15, y=frame.b)

    assert_close(compute_correlation(shifted_df), frame.a.corr(frame.b))


@pytest.mark.parametrize("extreme", [1e18, 1e300])
def test_correlation_ignores_extreme_values_in_incomplete_rows(numbers, frame, extreme):
    is_incomplete = frame.index % 5 == 0
    df = numbers(
        x=np.where(is_incomplete, extreme, frame.a), y=frame.b.mask(is_incomplete)
    )

    assert_close(compute_correlation(df), frame.a[~is_incomplete].corr(frame.b))


def test_correlation_is_null_when_column_is_constant_on_complete_rows(numbers, frame):
    is_incomplete = frame.index % 3 == 0

    assert (
        compute_correlation(
            numbers(x=frame.c.where(is_incomplete, 0.1), y=frame.b.mask(is_incomplete))
        )
        is None
    )


def test_correlations_include_pair_with_no_complete_rows(numbers):
    result = moments.correlations(numbers(x=[1, None], y=[np.inf, 2]), [("x", "y")])

    assert [tuple(row) for row in result.collect()] == [("x", "y", 0, None)]


def test_means_and_covariance_match_pandas(numbers, frame):
    frame["same"] = 0.1

    result = moments.collect_moments(numbers(**frame), list(frame))

    assert result.n == 400
    assert_close(result.means, frame.mean())
    assert_close(result.covariance, frame.cov(ddof=0))
    assert result.means[-1] == 0.1 and not result.covariance[-1].any()


def test_single_column_yields_no_pairs(numbers):
    assert moments.correlation_tests(numbers(x=[1, 2]), ["x"]).count() == 0


def test_collect_moments_raises_when_squares_overflow(numbers):
    with pytest.raises(OverflowError, match=r"\['x'\] hold values too large"):
        moments.collect_moments(numbers(x=[1, 1e200, 3], y=[1, 2, 3]), ["x", "y"])


@pytest.mark.parametrize("unit", [1e-300, 1e306])
def test_correlation_is_scale_invariant(numbers, frame, unit):
    assert_close(
        compute_correlation(numbers(x=frame.a * unit, y=frame.b)), frame.a.corr(frame.b)
    )


def test_correlation_and_f_score_do_not_overflow_on_extreme_outlier(numbers, frame):
    frame.loc[123, "c"] = 1e200
    df = numbers(b=frame.b, c=frame.c)
    r = frame.b.corr(frame.c / 1e200)

    reports = [
        moments.correlation_tests(df, ["b", "c"]),
        feature_pairs(df, profile_features(df, ["b", "c"])),
        subset_correlations(df, ["b", "c"], min_size=2),
    ]

    assert_close([report.first().r for report in reports], [r] * 3)
    assert_close(
        score_features(df, ["c"], "b", 1).first().f_score, r * r / (1 - r * r) * 398
    )
