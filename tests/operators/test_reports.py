"""Test regression error reports and plot data on small, hand-checkable inputs."""

import numpy as np
import pandas as pd
import pytest

from plumbline.operators import diagnostics, distributions, evaluation, pairs
from plumbline.operators.profiling import profile_features
from plumbline.operators.scaling import StandardScaler
from tests import brute_force
from tests.support import assert_close, by_key


@pytest.fixture
def predictions(numbers):
    return evaluation.build_prediction_table(
        numbers(x=[1, 2, 3, 4, 5], y=[2, 4, 5, 4, 5]), "x", "y"
    )


def test_prediction_table_residuals_and_error_metrics(predictions):
    predictions_pdf = by_key(predictions)
    errors = evaluation.regression_errors(predictions, "y").first()

    assert_close(predictions_pdf.residual, [0.8, -0.6, -1, 0.6, 0.2])
    assert_close(predictions_pdf.residual_baseline_sq, [4, 0, 1, 0, 1])
    assert_close([errors.sse, errors.ess, errors.tss, errors.mse], [2.4, 3.6, 6, 0.48])
    assert errors.verdict == "Better than baseline"
    baseline_df = evaluation.baseline_errors(predictions, "y")
    assert_close(baseline_df.drop("baseline").first(), [5, 6, 1.2, 1.2**0.5])


def test_r2_variants_and_explained_variance_differ_for_biased_model(numbers):
    df = numbers(y=[1, 2, 3, 4, None], yhat=[2, 4, 6, np.inf, 1])

    errors = evaluation.regression_errors(df, "y").first()

    assert_close(
        [errors.r2_explained, errors.r2_standard, errors.explained_variance],
        [10, -6, 0],
    )
    assert (errors.n, errors.verdict, errors.is_better) == (
        3,
        "Worse than baseline",
        False,
    )


def test_mean_prediction_matches_baseline(numbers):
    errors = evaluation.regression_errors(
        numbers(y=[0.1, 0.2, 0.6], yhat=[0.3] * 3), "y"
    ).first()

    assert (errors.verdict, errors.r2_standard) == ("Same as baseline", 0)


def test_r2_is_null_for_constant_target(numbers):
    df = numbers(y=[0.1] * 999, yhat=range(999))

    errors = evaluation.regression_errors(df, "y").first()

    assert (errors.tss, errors.r2_standard, errors.explained_variance) == (
        0,
        None,
        None,
    )


def test_diagnostics_infer_bin_ranges(predictions):
    profile = by_key(
        diagnostics.residual_profile(predictions, "y", ["x"], bins=2), "bin"
    )
    curve = by_key(diagnostics.fit_curve(predictions, "x", "y", bins=2))

    assert_close(
        profile[["n", "min_residual", "max_residual"]], [[2, -0.8, 0.6], [3, -0.6, 1]]
    )
    assert_close(curve, [[2, 1.5, 3, 3.1, 4], [3, 4, 14 / 3, 4.6, 4]])


def test_histograms_keep_empty_bins_and_center_constant_columns(numbers):
    df = numbers(x=[1, 2, 3, 10], same=[7] * 4, huge=[1e300] * 4, none=[None] * 4)

    counts = by_key(
        distributions.histograms(df, ["x", "same", "huge", "none"]), "feature", "bin"
    )

    assert counts.n.groupby("feature").agg(list).to_dict() == {
        "x": [2, 1, 0, 0, 1],
        "same": [0, 0, 4, 0, 0],
        "huge": [0, 0, 4, 0, 0],
    }
    assert_close(counts.bin_low["same"], [6.5, 6.7, 6.9, 7.1, 7.3])


def test_linear_scaler_preserves_distribution_shape(numbers):
    df = numbers(x=[1, 2.5, 3, 3, 10, None])

    effect = by_key(distributions.scaling_effect(df, "x", StandardScaler(), bins=5))

    assert list(effect.n_original) == list(effect.n_scaled) == [2, 2, 0, 0, 1]


def test_box_plot_whisker_includes_value_on_iqr_fence(numbers):
    box_stats = distributions.box_statistics(numbers(x=[-9, 2, 3, 4, 7]), ["x"]).first()

    assert tuple(box_stats) == ("x", 5, 2, 3, 4, 2, 7, 1, 0)


def test_density_stays_within_tolerance_when_grid_misses_peak(numbers):
    values = pd.Series([*np.random.default_rng(9).normal(size=20_000), -411, 300])

    curve = by_key(distributions.density_curves(numbers(x=values), ["x"]), "point_no")

    expected = brute_force.density(values).density
    assert_close(curve.density, expected, atol=1e-3 * expected.max())


def test_regression_lines_and_marginal_densities_use_pairwise_complete_rows(numbers):
    level = pd.Series([0, 1, 2] * 4 + [np.nan, 5])
    size = pd.Series([*range(12), 1000, np.nan])
    df = numbers(level=level, size=size)
    features = profile_features(df, ["level", "size"])

    (line,) = pairs.fit_pair_lines(pairs.level_statistics(df, features)).collect()
    marginals = by_key(pairs.margin_densities(df, features), "layer", "point_no")

    assert line[:3] == ("level", "size", 12)
    assert_close(line[3:], [1, 4.5])
    for layer, values in {"cat_margin": level[:12], "quant_margin": size[:12]}.items():
        assert_close(marginals.density[layer], brute_force.density(values).density)


def test_subset_correlations_respect_size_limits(numbers):
    df = numbers(a=[1, 2, 3], b=[1, 3, 2], c=[3, 2, 1])

    correlations = by_key(
        pairs.subset_correlations(df, list("abc"), min_size=2, max_size=2)
    ).r

    assert correlations.to_dict() == pytest.approx({"a,b": 0.5, "a,c": -1, "b,c": -0.5})
