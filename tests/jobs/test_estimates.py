"""Tests that jobs using approximate algorithms stay within their error bounds."""

from plumbline.plans import cleaning, exploration, profiling
from plumbline.sources.store import Store
from tests import brute_force
from tests.support import assert_close, by_key


def test_approx_column_summary_is_within_error_bounds(spark, tables):
    result = by_key(profiling.approx_column_summary(spark, tables.folder))

    roll = tables.frame("properties_2017")
    assert len(result) == 11
    for name, row in result.iterrows():
        values = roll[name]
        exact = values.agg(["count", "mean", "min", "max"])
        assert_close(row[["n", "mean", "min_value", "max_value"]], exact)
        assert abs(row.n_distinct - values.nunique()) <= 0.02 * values.nunique()
        for quartile, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert brute_force.is_near_quantile(values, row[quartile], p)


def test_approx_outlier_filter_keeps_exactly_the_rows_within_bounds(
    spark, tables, tmp_path
):
    steps = by_key(cleaning.approx_outlier_fences(spark, tables.folder, tmp_path))

    df = tables.frame("properties_2017")
    assert tuple(steps.column_name) == cleaning.OUTLIER_COLUMNS
    for step in steps.itertuples():
        values = df[step.column_name]
        iqr_margin = 1.5 * (step.q3 - step.q1)
        assert brute_force.is_near_quantile(values, step.q1, 0.25)
        assert brute_force.is_near_quantile(values, step.q3, 0.75)
        df = df[(values > step.q1 - iqr_margin) & (values < step.q3 + iqr_margin)]
        assert (step.n_in, step.n_kept) == (len(values), len(df))
    assert list(by_key(Store(spark, tmp_path).read("survivors")).index) == list(
        df.index
    )


def test_density_curves_match_exact_kde(spark, tables):
    result = by_key(
        exploration.density_curves(spark, tables.folder), "feature", "point_no"
    )

    for name in ("total_bill", "tip"):
        curve = result.loc[name]
        exact = brute_force.density(tables.frame("tips")[name])
        assert_close(curve[["x", "bandwidth"]], exact[["x", "bandwidth"]])
        assert_close(curve.density, exact.density, atol=1e-5 * exact.density.max())
