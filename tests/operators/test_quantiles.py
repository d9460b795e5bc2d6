"""Test exact quantiles against NumPy on distributions that stress the bucket search."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.operators import quantiles as module
from plumbline.operators.grouped_quantiles import grouped_quantiles
from plumbline.operators.quantiles import (
    is_near_quantiles,
    is_near_quantile_grid,
    quantiles,
    search_ranks,
)
from plumbline.sources.tables import create_small_table
from tests import brute_force
from tests.support import assert_close, by_key

RNG = np.random.default_rng(1)
DISTRIBUTIONS = {
    "signed": RNG.normal(size=4000),
    "long_tail": RNG.lognormal(12, 2, 4000),
    "far_from_zero": 1e12 + RNG.normal(size=4000),
    "neighboring_doubles": 1 + RNG.integers(900, size=4000) * 2.0**-52,
    "all_magnitudes": RNG.choice([-1, 1], 4000) * 10.0 ** RNG.uniform(-320, 308, 4000),
    "one_hot_value": np.where(RNG.random(4000) < 0.4, 5.0, RNG.normal(5, 1e-3, 4000)),
}
PROBABILITIES = [0, 0.001, 0.25, 0.5, 0.75, 0.9, 1]


@pytest.fixture(params=[module.MAX_PARTS, 64])
def any_budget(request, monkeypatch):
    """Run with default and low limits; low limits force the extra passes a huge table needs."""
    monkeypatch.setattr(module, "MAX_PARTS", request.param)
    monkeypatch.setattr(module, "FEW_VALUES", request.param * 16)


def test_quartiles_are_interpolated_and_ignore_missing_values(numbers):
    df = numbers(x=[10, 1, None, 3, np.nan, 2, np.inf], nothing=[None] * 7)

    assert quantiles(df, ["x", "nothing"]) == {
        "x": [1.75, 2.5, 4.75],
        "nothing": [None] * 3,
    }


def test_rank_search_returns_exact_values_at_requested_ranks(numbers, any_budget):
    ranks = [0, 1, 999, 1000, 2500, 3999]

    results = search_ranks(
        numbers(**DISTRIBUTIONS).drop("id"),
        is_near_quantiles([r / 3999 for r in ranks]),
    )

    for result, values in zip(results, DISTRIBUTIONS.values(), strict=True):
        assert [result.at(rank) for rank in ranks] == np.sort(values)[ranks].tolist()


def test_rank_search_preserves_bigint_precision(spark, any_budget):
    df = create_small_table(spark, [(2**62 + i,) for i in range(500)], "x bigint")

    (result,) = search_ranks(df, is_near_quantiles([123 / 499]))

    assert result.at(123) == 2**62 + 123
    with pytest.raises(LookupError, match="rank 300 was not searched for"):
        result.at(300)


def test_rank_search_collects_only_buckets_at_requested_ranks(numbers, any_budget):
    results = search_ranks(
        numbers(**DISTRIBUTIONS).drop("id"), is_near_quantile_grid(40)
    )

    for result, values in zip(results, DISTRIBUTIONS.values(), strict=True):
        assert len(result.buckets) <= 3 * 41
        probabilities = np.arange(41) / 40
        assert_close(
            [result.quantile(p) for p in probabilities],
            np.quantile(values, probabilities),
            1e-11,
            0,
        )


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40))
def test_quantiles_match_numpy_for_arbitrary_doubles(numbers, values):
    result = quantiles(numbers(x=values), ["x"], PROBABILITIES)["x"]

    assert_close(
        result, np.quantile(values, PROBABILITIES), atol=1e-13 * max(map(abs, values))
    )


def test_tolerance_bounds_rank_error_regardless_of_partitioning(numbers):
    df = numbers(**DISTRIBUTIONS)

    result = quantiles(df, list(DISTRIBUTIONS), PROBABILITIES, tolerance=0.01)

    assert result == quantiles(
        df.repartition(3), list(DISTRIBUTIONS), PROBABILITIES, tolerance=0.01
    )
    for name, estimates in result.items():
        assert estimates == sorted(estimates)
        for p, estimate in zip(PROBABILITIES, estimates):
            assert brute_force.is_near_quantile(
                pd.Series(DISTRIBUTIONS[name]), estimate, p, error=0.01
            )


def test_grouped_quantiles_handle_skew_small_groups_and_null_keys(
    numbers, any_budget, any_join
):
    groups = np.where(RNG.random(4000) < 0.4, 0, RNG.integers(1, 900, 4000)).astype(
        float
    )
    groups[:50] = np.nan
    values = np.where(
        groups == 0, 1e6 + DISTRIBUTIONS["signed"], DISTRIBUTIONS["signed"].round(1)
    )
    df = numbers(g=[None if np.isnan(g) else g for g in groups], x=values)

    result = by_key(grouped_quantiles(df, "g", "id", "x", {"q1": 0.25, "q3": 0.75}))

    expected = pd.Series(values).groupby(groups, dropna=False).describe()
    assert_close(result, expected[["count", "25%", "75%"]], rtol=1e-15, atol=1e-15)


@pytest.mark.parametrize("error", [0, 2.0**40, -(2.0**64)])
def test_rank_search_is_exact_regardless_of_initial_estimate_error(spark, error):
    randint = np.random.default_rng(2).integers
    # Half of the values are so close together that many round to the same double.
    values = sorted(
        [
            *randint(-(2**63), 0, 1000).tolist(),
            *(2**62 + randint(0, 5000, 1001)).tolist(),
        ]
    )
    df = create_small_table(spark, [(value,) for value in values], "x long")
    ranks = {0.25: 500, 0.75: 1500}

    estimates = {p: values[rank] + error for p, rank in ranks.items()}
    results = module.search_ranks_from_estimates(df, df["x"], estimates)

    for p, rank in ranks.items():
        assert (results[p].n, results[p].at(rank)) == (len(values), values[rank])
