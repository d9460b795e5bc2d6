"""Tests for estimator reports, model selection and the side outputs that jobs persist."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from plumbline.operators.missing import ModeImputerModel
from plumbline.plans import cleaning, evaluation, exploration, modeling, selection
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table
from tests import brute_force
from tests.support import assert_close, by_key


def regression_metrics(y: pd.Series, yhat: pd.Series) -> pd.Series:
    metrics = {}
    for suffix, predicted in (("", yhat), ("_baseline", 0 * y + y.mean())):
        sse = ((predicted - y) ** 2).sum()
        ess = ((predicted - y.mean()) ** 2).sum()
        tss = ((y - y.mean()) ** 2).sum()
        mse = sse / len(y)
        stats = {
            "SSE": sse,
            "MSE": mse,
            "RMSE": mse**0.5,
            "ESS": ess,
            "TSS": tss,
            "R^2": ess / tss,
        }
        metrics |= {name + suffix: value for name, value in stats.items()}
    return pd.Series(metrics).sort_index()


def tip_metrics(tables) -> dict[str, pd.Series]:
    bills = tables.frame("tips").dropna(subset=["total_bill", "tip"])
    x = bills.total_bill - bills.total_bill.mean()
    y = bills.tip
    cov_xy, var_x = (x * y).mean(), (x * x).mean()
    shrunk_cov = np.sign(cov_xy) * max(abs(cov_xy) - 1, 0)
    slopes = {
        "ols": cov_xy / var_x,
        "lasso": shrunk_cov / var_x,
        "tweedie": cov_xy / (var_x + 1),
    }
    return {
        name: regression_metrics(y, y.mean() + slope * x)
        for name, slope in slopes.items()
    }


def read_stored_metrics(spark, output_dir) -> pd.Series:
    dfs = [
        by_key(Store(spark, output_dir).read(t), "metric")
        for t in ("errors", "significance")
    ]
    assert [len(df) for df in dfs] == [6, 6] and "RMSE_baseline" in dfs[0].index
    return pd.concat([df.filter(regex="^model|^baseline").sum(axis=1) for df in dfs])


def test_report_contains_all_metrics_for_each_estimator(spark, tables):
    result = by_key(
        evaluation.estimator_metrics_report(spark, tables.folder), "estimator", "metric"
    )

    for name, expected in tip_metrics(tables).items():
        assert_close(result.metric_value[name], expected)
        deltas = [
            expected[m] - expected[f"{m}_baseline"] for m in ("MSE", "RMSE", "SSE")
        ]
        assert_close(result.error_delta[name].dropna(), deltas)


def test_metric_reports_persist_error_and_significance_tables(spark, awkward, tmp_path):
    evaluation.tip_metrics_report(spark, awkward.folder, tmp_path / "ols")
    evaluation.estimator_metrics_report(
        spark, awkward.folder, tmp_path / "lasso", "lasso"
    )

    for name in ("ols", "lasso"):
        stored = read_stored_metrics(spark, tmp_path / name)
        assert_close(stored.sort_index(), tip_metrics(awkward)[name])


def test_joint_distribution_persists_fitted_lines_and_marginal_densities(
    spark, awkward, tmp_path
):
    exploration.joint_distribution(spark, awkward.folder, tmp_path)

    store = Store(spark, tmp_path)
    key_cols = ("cat_feature", "quant_feature")
    df = awkward.frame("vehicles")[["cyl", "hwy"]].dropna()
    fitted_line = by_key(store.read("fitted_lines"), *key_cols).loc["cyl", "hwy"]
    assert_close(fitted_line, [len(df), *np.polyfit(df.cyl, df.hwy, 1)])
    curves = by_key(store.read("margin_densities"), *key_cols, "layer", "x").density[
        "cyl", "hwy"
    ]
    for layer, values in (("cat_margin", df.cyl), ("quant_margin", df.hwy)):
        expected = brute_force.density(values).density
        assert_close(curves[layer], expected, atol=1e-3 * expected.max())


def test_saved_imputer_uses_training_set_modes(spark, tables, tmp_path):
    cleaning.impute_train_mode(spark, tables.folder, tmp_path)

    modes = Store(spark, tmp_path).load_model("imputer", ModeImputerModel).modes
    train = tables.frame("properties_2017").query("assessmentyear < 2017")
    assert len(modes) == 4 and modes == {
        name: train[name].mode().min() for name in modes
    }


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_kbest_returns_top_three_features_per_target(spark, tables):
    result = by_key(
        selection.kbest_sorted_scores(spark, tables.folder), "target", "score_rank"
    )

    df = tables.frame("appraisals").astype(float)
    df -= df.median()
    for target in df:
        scores = brute_force.f_scores(df.drop(columns=target), df[target])
        ranked = scores.mask(scores.abs() > 1e13, np.inf).sort_values(
            ascending=False, kind="stable"
        )
        assert result.feature[target].tolist() == ranked.index[:3].tolist()
        assert_close(result.f_score[target], ranked[:3], rtol=1e-6)
    single_target_df = selection.kbest_sorted_scores(
        spark, tables.folder, target="m07", k=2
    )
    assert [row.feature for row in single_target_df.collect()] == result.feature[
        "m07"
    ].tolist()[:2]


@pytest.mark.filterwarnings("ignore::plumbline.operators.tweedie.ConvergenceWarning")
def test_negative_power_tweedie_matches_direct_search(spark, tables):
    result = modeling.tweedie_negative_power(spark, tables.folder)

    bills = tables.frame("tips").dropna(subset=["total_bill", "guests", "tip"])
    x = brute_force.z_scores(bills[["total_bill", "guests"]])
    for (power, alpha), fit in by_key(result, "term").groupby(
        ["variance_power", "alpha"]
    ):
        coefficients, deviance = brute_force.linear_tweedie(x, bills.tip, power, alpha)
        feasible_mask = (
            1 if (coefficients[0] + x @ coefficients[1:]).min() > 1e-6 else np.nan
        )
        assert_close(
            fit.coefficient[["intercept", *x]], feasible_mask * coefficients, atol=1e-5
        )
        assert_close(fit.mean_deviance, [feasible_mask * deviance] * 3, rtol=1e-6)


def test_appraisal_model_is_selected_on_validation_set_and_reloads(
    spark, tables, tmp_path
):
    result = by_key(
        selection.train_appraisal_value_model(spark, tables.folder, tmp_path)
    )

    x = tables.frame("appraisals").dropna(subset="appraised_value")
    y = x.pop("appraised_value")
    is_train = result.split == "train"
    is_val = result.split == "validate"
    assert result.split.value_counts().to_dict() == brute_force.split_sizes(len(x))
    x = x.fillna(x[is_train].mode().min()).fillna(0)
    x = brute_force.z_scores(x, x[is_train])
    ranking = brute_force.recursive_feature_elimination(
        x[is_train], y[is_train], 1
    ).ranking
    preds = {}
    for n_features in range(1, 41):
        features = sorted(ranking.index[ranking <= n_features])
        intercept, weights = brute_force.least_squares(
            x.loc[is_train, features], y[is_train]
        )
        preds[",".join(features)] = intercept + x[features] @ weights
    rmse = pd.Series(
        {subset: brute_force.rmse(y[is_val], yhat) for subset, yhat in preds.items()}
    )
    best_subset = rmse.index[rmse <= rmse.min() * (1 + 1e-9)][0]
    assert set(result.features) == {best_subset}
    assert_close(result.yhat, preds[best_subset], rtol=1e-6)
    assert_close(result.yhat_baseline, [y[is_train].mean()] * len(y))

    store = Store(spark, tmp_path)
    expected = [
        is_val.sum(),
        rmse[best_subset],
        brute_force.rmse(y[is_val], y[is_train].mean()),
    ]
    assert_close(by_key(store.read("errors")).loc["validate"], expected, rtol=1e-6)
    model = store.load_model("model", PipelineModel)
    rescored_df = model.transform(read_table(spark, tables.folder, "appraisals"))
    assert_close(
        by_key(rescored_df.select("parcelid", "yhat")).yhat[result.index], result.yhat
    )
