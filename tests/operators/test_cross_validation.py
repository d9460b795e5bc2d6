"""Test that folds are balanced and deterministic, and that predictions are out-of-fold."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

from plumbline.operators.cross_validation import CrossValidation
from plumbline.operators.regression import Lasso, LeastSquares
from plumbline.operators.splits import k_fold_split
from plumbline.operators.training import TrainingSet
from plumbline.operators.tweedie import Tweedie
from tests import brute_force
from tests.support import assert_close, by_key


@pytest.mark.parametrize(
    ("n", "folds"), [(0, 2), (3, 5), (5, 5), (1003, 5), (50_001, 7)]
)
def test_fold_sizes_differ_by_at_most_one(spark, n, folds):
    assignments = by_key(k_fold_split(spark.range(n), "id", folds)).fold

    sizes = assignments.value_counts().reindex(range(1, folds + 1), fill_value=0)
    assert sizes.sum() == n and sizes.max() - sizes.min() <= 1


def test_folds_depend_only_on_key_and_seed(spark):
    df = spark.range(500)

    first, second = (
        by_key(k_fold_split(input_df, "id", 4)) for input_df in (df, df.repartition(3))
    )

    assert first.equals(second) and not first.equals(
        by_key(k_fold_split(df, "id", 4, seed=1))
    )


def test_linear_candidates_match_out_of_fold_reference_fits(numbers):
    rng = np.random.default_rng(0)
    x = pd.DataFrame({"a": rng.normal(1e6, 1, 90), "b": rng.normal(size=90)})
    y = pd.Series(rng.gamma(20, np.exp(x.a - 1e6)))
    folds_df = numbers(**x, y=y).selectExpr("*", "int(id % 3 + 1) AS fold").coalesce(2)
    candidates = {"gamma": Tweedie(power=2, alpha=0), "ridge": LeastSquares(alpha=0.5)}

    cv = CrossValidation.of(TrainingSet.of(folds_df, ["a", "b"], "y"), 3, candidates)

    predictions = by_key(cv.predictions("name"), "name", "id").yhat
    errors = by_key(cv.errors("name"), "name", "fold").rmse
    for fold in (1, 2, 3):
        holdout = x.index % 3 + 1 == fold
        z = brute_force.z_scores(x, x[~holdout])
        intercept, weights = brute_force.ridge(
            z[~holdout].to_numpy(), y[~holdout].to_numpy(), 0.5 * 60
        )
        assert_close(
            predictions["ridge"][holdout], intercept + z[holdout] @ weights, atol=1e-6
        )
        intercept, weights = brute_force.tweedie(z[~holdout], y[~holdout], 2)
        assert_close(
            predictions["gamma"][holdout], np.exp(intercept + z[holdout] @ weights)
        )
        for name in candidates:
            assert_close(
                errors[name, fold],
                brute_force.rmse(y[holdout], predictions[name][holdout]),
            )
    assert cv.chosen == "gamma"


def test_last_candidate_is_selected_on_tie(numbers):
    folds_df = numbers(x=[1, 2, 3, 4], y=[1, 2, 4, 3]).selectExpr(
        "*", "int(id % 2 + 1) AS fold"
    )
    candidates = {alpha: Lasso(alpha=alpha) for alpha in (50, 60)}

    assert (
        CrossValidation.of(TrainingSet.of(folds_df, ["x"], "y"), 2, candidates).chosen
        == 60
    )


def test_mllib_candidates_are_validated_with_native_ones_and_accept_unscaled_rows(
    numbers,
):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"x": rng.integers(0, 3, 90) + 1e6, "fold": np.arange(90) % 3 + 1}
    )
    pdf["y"] = 10 * (pdf.x % 2) + rng.normal(size=90)
    folds_df = (
        numbers(x=pdf.x, y=pdf.y).selectExpr("*", "int(id % 3 + 1) AS fold").coalesce(2)
    )
    candidates = {
        "tree": DecisionTreeRegressor(),
        "mllib": LinearRegression(),
        "ours": None,
    }

    cv = CrossValidation.of(TrainingSet.of(folds_df, ["x"], "y"), 3, candidates)

    predictions = by_key(cv.predictions("name"), "name", "id")
    errors = by_key(cv.errors("name"), "name", "fold").rmse
    for fold, holdout in pdf.groupby("fold"):
        means = holdout.x.map(pdf.drop(holdout.index).groupby("x").y.mean())
        assert_close(predictions.yhat["tree"][holdout.index], means)
        assert_close(errors["tree", fold], brute_force.rmse(holdout.y, means))
    assert_close(predictions.loc["mllib"], predictions.loc["ours"], atol=1e-6)
    assert_close(errors["mllib"], errors["ours"])
    assert cv.chosen == "tree"
    refit_predictions = by_key(cv.refit().transform(folds_df)).yhat
    assert_close(refit_predictions, pdf.groupby("x").y.transform("mean"))


class LeakyRegressor(Estimator):
    """Estimator that leaks the target as its prediction when y < 3 and predicts null otherwise."""

    def _fit(self, dataset):
        prediction = "IF(_row._raw.y < 3, _row._raw.y, NULL) AS prediction"
        return SQLTransformer(statement=f"SELECT *, {prediction} FROM __THIS__")


def test_candidate_with_null_predictions_is_not_selected(numbers):
    folds_df = numbers(x=[1, 2, 3, 4], y=[1, 2, 4, 3]).selectExpr(
        "*", "int(id % 2 + 1) AS fold"
    )
    candidates = {"line": LeastSquares(), "peeking": LeakyRegressor()}

    cv = CrossValidation.of(TrainingSet.of(folds_df, ["x"], "y"), 2, candidates)

    errors = by_key(cv.errors("name")).loc["peeking"]
    assert cv.chosen == "line" and list(errors.n) == [2, 2] and errors.rmse.isna().all()
