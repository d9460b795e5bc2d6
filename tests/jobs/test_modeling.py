"""Tests for modeling jobs whose expected results cannot be expressed in SQL."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from plumbline.functions.probability import student_t_p_value
from plumbline.plans import modeling
from plumbline.plans.inputs import AREA, ASSESSED_VALUE
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table
from tests import brute_force, made_up_tables
from tests.support import assert_close, by_key

TIP_FEATURES = ["total_bill", "guests"]


def usable_bills(tables) -> pd.DataFrame:
    return tables.frame("tips").dropna(subset=TIP_FEATURES).query("tip >= 0")


def test_ols_summary_reports_classical_standard_errors(spark, tables):
    result = by_key(modeling.ols_coefficient_summary(spark, tables.folder))

    df = tables.frame("appraisals").dropna()
    y = df.pop("appraised_value")
    x = df.loc[:, df.nunique() > 1]
    intercept, weights = brute_force.least_squares(x, y)
    dof = len(x) - x.shape[1] - 1
    residual_var = ((intercept + x @ weights - y) ** 2).sum() / dof
    x_pinv = np.linalg.pinv(x - x.mean())
    x_pinv = np.vstack([1 / len(x) - x.mean().to_numpy() @ x_pinv, x_pinv])
    fitted = result.loc[["intercept", *x.columns]]
    assert set(result.n) == {len(x)}
    assert_close(fitted.coefficient, [intercept, *weights], rtol=1e-7)
    assert_close(
        fitted.std_error, np.sqrt(residual_var * (x_pinv**2).sum(axis=1)), rtol=1e-7
    )
    assert_close(fitted.t_stat, fitted.coefficient / fitted.std_error)
    assert_close(fitted.p_value, [student_t_p_value(t, dof) for t in fitted.t_stat])
    assert_close(result.loc["m40"], [len(x), 0, np.nan, np.nan, np.nan], atol=0)


def test_lasso_coefficients_match_reference_for_each_alpha(spark, tables):
    result = by_key(
        modeling.lasso_coefficients(spark, tables.folder), "alpha", "term"
    ).coefficient

    df = tables.frame("appraisals").dropna()
    y = df.pop("appraised_value")
    for alpha in (1, 100, 1000, 10000):
        expected = brute_force.lasso(brute_force.z_scores(df), y, alpha)
        assert_close(result.loc[alpha], [y.mean(), *expected], rtol=1e-7)
        assert list(result.loc[alpha][expected.index] == 0) == list(expected == 0)


def test_tweedie_coefficients_minimize_penalized_deviance(spark, tables):
    result = by_key(modeling.tweedie_coefficients(spark, tables.folder), "term")

    bills = usable_bills(tables)
    x = brute_force.z_scores(bills[TIP_FEATURES])
    fits = result.groupby(["variance_power", "alpha"]).coefficient
    assert list(fits.groups) == [
        (power, alpha) for power in (0, 1, 1.5) for alpha in (0, 1)
    ]
    for (power, alpha), coefficients in fits:
        gradient = brute_force.tweedie_gradient(
            x,
            bills.tip,
            coefficients["intercept"],
            coefficients[TIP_FEATURES],
            power,
            alpha,
        )
        assert_close(gradient, 0, atol=1e-9)


def test_polynomial_regression_trains_on_earlier_model_years(spark, tables):
    result = by_key(
        modeling.polynomial_regression(spark, tables.folder), "degree", "split"
    )

    df = tables.frame("vehicles").dropna(subset=["displ", "cyl", "hwy", "model_year"])
    is_train = df.model_year < 2017
    for degree in (1, 2, 3):
        powers = [
            (i, j) for i in range(degree + 1) for j in range(degree + 1 - i) if i + j
        ]
        x = pd.DataFrame({f"{i}{j}": df.displ**i * df.cyl**j for i, j in powers})
        intercept, weights = brute_force.least_squares(x[is_train], df.hwy[is_train])
        for split, mask in (("train", is_train), ("test", ~is_train)):
            rmse = brute_force.rmse(df.hwy[mask], intercept + x[mask] @ weights)
            r2 = 1 - rmse**2 / df.hwy[mask].var(ddof=0)
            assert_close(result.loc[degree, split], [mask.sum(), rmse, r2])


def test_model_comparison_selects_lowest_validation_rmse(spark, tables):
    result = by_key(
        modeling.model_comparison(spark, tables.folder), "split", "model_name"
    )

    bills = usable_bills(tables).dropna(subset="paid_at")
    split = np.select(
        [bills.paid_at < "2018-04-15", bills.paid_at < "2018-06-01"],
        ["train", "validate"],
        "test",
    )
    x = brute_force.z_scores(bills[TIP_FEATURES], bills[TIP_FEATURES][split == "train"])
    train = x[split == "train"], bills.tip[split == "train"]
    ols = brute_force.least_squares(*train)
    tweedie = brute_force.tweedie(*train, power=1.5)
    predictions = {
        "baseline": train[1].mean(),
        "ols": ols[0] + x @ ols[1],
        "lasso": train[1].mean() + x @ brute_force.lasso(*train, alpha=1),
        "tweedie": np.exp(tweedie[0] + x @ tweedie[1]),
    }
    rmse = (pd.DataFrame(predictions).sub(bills.tip, axis=0) ** 2).groupby(
        split
    ).mean() ** 0.5
    assert_close(result.rmse, rmse.stack().sort_index())
    best_model = rmse.loc["validate"].idxmin()
    assert list(result.index[result.is_chosen]) == [
        (name, best_model) for name in rmse.index
    ]


def test_saved_model_scores_every_parcel(spark, tables, tmp_path):
    result = by_key(modeling.score_with_saved_model(spark, tables.folder, tmp_path))

    roll = tables.frame("properties_2017")
    x = roll[["bedroomcnt", "bathroomcnt", AREA]]
    is_train = roll.assessmentyear < 2017
    x = x.fillna(x[is_train].mode().min())
    fit_mask = is_train & roll[ASSESSED_VALUE].notna()
    intercept, weights = brute_force.least_squares(
        x[fit_mask], roll[ASSESSED_VALUE][fit_mask]
    )
    assert_close(result.yhat, intercept + x @ weights, atol=1e-5)
    assert_close(result.residual, result.yhat - roll[ASSESSED_VALUE])

    model = Store(spark, tmp_path).load_model("model", PipelineModel)
    with pytest.raises(ValueError, match=r"lacks the columns \['bathroomcnt'\]"):
        model.transform(
            read_table(spark, tables.folder, "properties_2017").drop("bathroomcnt")
        )


def test_saved_model_scores_new_data_without_retraining(spark, awkward, tmp_path):
    before = by_key(modeling.score_with_saved_model(spark, awkward.folder, tmp_path))
    new_tables = {"properties_2017": made_up_tables.awkward()["properties_2017"][:20]}
    made_up_tables.write_all(new_tables, tmp_path / "new")

    after = modeling.score_with_saved_model(
        spark, str(tmp_path / "new"), tmp_path, retrain=False
    )

    assert by_key(after).equals(before.loc[by_key(new_tables["properties_2017"]).index])
