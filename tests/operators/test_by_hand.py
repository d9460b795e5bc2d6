"""Test joins, profiles, metric tables and pair plots against hand-computed results."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from plumbline.functions.scalar import clip, log_scale
from plumbline.operators import evaluation, pairs
from plumbline.operators.profiling import profile_columns, profile_features
from plumbline.operators.relational import outer_join_tables, lookup, union_tables
from plumbline.operators.report import get_report_builders
from plumbline.operators.tweedie import Tweedie
from plumbline.sources.tables import create_small_table
from tests.support import assert_close, by_key, collect_column


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def sides(spark):
    left_df = create_small_table(
        spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")], "k int, x string"
    )
    return left_df, create_small_table(
        spark, [(7.0, 1), (None, 2), (9.0, 4)], "y double, k int"
    )


def test_lookup_distinguishes_null_value_from_unmatched_key(sides):
    expected = [(1, "a", 7, True), (2, "b", None, True), (3, "c", None, False)]

    assert collect_sorted_rows(lookup(*sides, "k", "found")) == [
        *expected,
        (None, "d", None, False),
    ]


def test_outer_join_keeps_unmatched_rows(sides):
    assert collect_sorted_rows(outer_join_tables(dict(zip("lr", sides)), "k")) == [
        (1, "a", 7, True, True),
        (2, "b", None, True, True),
        (3, "c", None, True, False),
        (4, None, 9, False, True),
        (None, "d", None, True, False),
    ]


def test_union_matches_columns_by_name_and_keeps_duplicates(sides):
    union_df = union_tables(*sides, sides[1]).where("k = 1")

    assert collect_sorted_rows(union_df) == [(1, "a", None), (1, None, 7), (1, None, 7)]


def test_column_profile_counts_nan_and_infinity_as_missing(spark):
    rows = [(1.0, ""), (1.0, "a"), (math.nan, "A"), (math.inf, None), (None, "a")]

    profile = profile_columns(create_small_table(spark, rows, "x double, s string"))

    expected = [("s", 2, "string", 5, 2, 1, 4, 3), ("x", 1, "double", 5, 2, 3, 2, 1)]
    assert collect_sorted_rows(profile) == expected


def test_clip_preserves_nan_and_log_scale_requires_positive_values(numbers):
    df = numbers(x=[1000, 0.1, 0, -5, math.inf, None, math.nan])
    df = df.withColumns({"clipped": clip(col("x"), -1.0, 1.0), "log": log_scale("x")})

    *clipped, last = collect_column(df, "clipped")
    assert clipped == [1, 0.1, 0, -1, 1, None] and math.isnan(last)
    assert collect_column(df, "log") == [3, -1, *[None] * 5]


@pytest.fixture(scope="module")
def sums(numbers):
    """Return the sums for errors 1, -1, 1, -1 and a target mean of 4: SSE=4, ESS=16, TSS=20."""
    return evaluation.compute_error_sums(
        numbers(y=[1, 3, 5, 7, None], yhat=[2, 2, 6, 6, 9]), "y"
    )


def test_baseline_comparison(sums):
    actual = by_key(evaluation.baseline_comparison(sums)).loc[["SSE", "MSE", "RMSE"]]

    assert_close(
        actual, [[4, 20, True, 0.8], [1, 5, True, 0.8], [1, 5**0.5, True, 0.8]]
    )


def test_error_and_significance_tables(sums):
    errors, significance = map(by_key, evaluation.metric_tables(sums))

    for name, model, baseline in [("SSE", 4, 20), ("MSE", 1, 5), ("RMSE", 1, 5**0.5)]:
        expected = [[model, model - baseline, None], [None, None, baseline]]
        assert_close(errors.loc[[name, f"{name}_baseline"]], expected)
    for name, model, baseline in [("ESS", 16, 0), ("TSS", 20, 20), ("R^2", 0.8, 0)]:
        expected = [[model, None], [None, baseline]]
        assert_close(significance.loc[[name, f"{name}_baseline"]], expected)


def test_baseline_errors_are_stable_with_large_offset(numbers):
    actual = evaluation.baseline_errors(
        numbers(y=1e15 + np.tile([1, 3, 5, 7], 101)), "y"
    ).first()

    assert actual.baseline == 1e15 + 4
    assert_close([actual.n, actual.sse, actual.mse], [404, 2020, 5])


def test_log_link_error_sums_are_computed_from_predictions(numbers):
    df = numbers(x=[0, 0, 1, 1], y=[1, 3, 5, 7])

    actual = evaluation.compute_estimator_error_sums(
        df, "x", "y", {"poisson": Tweedie(power=1, alpha=0)}
    )

    assert_close(actual.first()[1:], [4, 4, 16, 20])


@pytest.fixture(scope="module")
def plotted(numbers):
    """Return a DataFrame with one binary and two quantitative features, and its profile."""
    df = numbers(c=[0] * 5 + [1] * 5, q=range(10), w=range(9, -1, -1))
    return df, profile_features(df, ["q", "c", "w"])


def test_feature_pairs_list_categorical_feature_first(plotted):
    actual = by_key(pairs.feature_pairs(*plotted), "feature_a", "feature_b")

    r = 12.5 / math.sqrt(2.5 * 82.5)
    assert list(actual.index) == [("c", "q"), ("c", "w"), ("q", "w")]
    assert_close(actual, [[True, 10, r], [True, 10, -r], [False, 10, -1]])


def test_scatter_tables_count_rows_per_cell(plotted):
    counts = pairs.scatter_counts(*plotted, bins=3).where("quant_feature = 'q'")
    grid = pairs.scatter_grid(plotted[0], "q", "w", bins=3)

    assert [row[2:] for row in collect_sorted_rows(counts)] == [
        (0, 0, 3),
        (0, 1, 2),
        (1, 1, 1),
        (1, 2, 4),
    ]
    cells = [(0, 2, 3), (1, 1, 2), (1, 2, 1), (2, 0, 3), (2, 1, 1)]
    assert collect_sorted_rows(grid) == [(x, y, 3 * x, 3 * y, n) for x, y, n in cells]


def test_regression_bands_use_standard_error_of_fitted_mean(plotted):
    bands = pairs.regression_bands(pairs.level_statistics(*plotted)).where(
        "quant_feature = 'q'"
    )

    # SSE is 20 with 8 degrees of freedom, and each level's mean is estimated from 5 rows.
    margin = 1.96 * math.sqrt(20 / 8 / 5)
    expected = [
        [c, 10, 5, mean, mean - margin, mean + margin] for c, mean in [(0, 2), (1, 7)]
    ]
    assert_close([row[2:] for row in collect_sorted_rows(bands)], expected)


def test_joint_and_marginal_counts(plotted):
    actual = pairs.joint_distribution(
        *plotted, pairs.level_statistics(*plotted), bins=3
    )

    cells = [("cat_margin", c, None, 5) for c in (0, 1)]
    cells += [
        ("joint", 0, 0, 3),
        ("joint", 0, 1, 2),
        ("joint", 1, 1, 1),
        ("joint", 1, 2, 4),
    ]
    cells += [("quant_margin", None, index, n) for index, n in enumerate([3, 3, 4])]
    rows = collect_sorted_rows(actual.where("quant_feature = 'q'"))
    assert [row[2:] for row in rows] == [(*cell, cell[-1] / 10) for cell in cells]


def test_pair_grid_has_histograms_on_diagonal(plotted):
    assert collect_sorted_rows(pairs.pair_grid(*plotted, bins=2)) == [
        *[("q", "q", 0, 0, 5), ("q", "q", 1, 1, 5)],
        *[("q", "w", 0, 1, 5), ("q", "w", 1, 0, 5)],
        *[("w", "w", 0, 0, 5), ("w", "w", 1, 1, 5)],
    ]


def test_report_supports_forty_features_with_small_subsets(numbers):
    pdf = pd.DataFrame(np.random.default_rng(0).normal(size=(30, 40))).add_prefix("m")
    pdf["m0"] = pdf["m0"] > 0

    builders = get_report_builders(numbers(**pdf), list(pdf), min_size=2, max_size=3)

    subsets = builders.pop("subset_correlations")().toArrow().to_pylist()
    actual = {tuple(row.values())[:4]: row["r"] for row in subsets}
    r = pdf.corr().to_dict()
    expected = {
        (",".join(subset), size, a, b): r[a][b]
        for size in (2, 3)
        for subset in combinations(pdf, size)
        for a, b in combinations(subset, 2)
    }
    assert len(subsets) == len(expected)
    assert_close([actual[key] for key in expected], list(expected.values()))
    assert all(build_section().count() for build_section in builders.values())
