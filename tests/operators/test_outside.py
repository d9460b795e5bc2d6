"""Test that MLlib and custom estimators are interchangeable with the built-in regressors."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    IsotonicRegression,
    LinearRegression,
)

from plumbline.operators.evaluation import (
    compute_estimator_error_sums,
    build_prediction_table,
)
from plumbline.operators.outside import MLlibRegressor, as_regressor
from plumbline.operators.regression import LeastSquares
from plumbline.operators.schema import mark_categorical
from plumbline.operators.selection import eliminate_features, eliminate_on_validation
from plumbline.operators.training import TrainingSet
from plumbline.sources.scratch import staged
from tests.support import assert_close, by_key, collect_column

# "features" and "prediction" collide with MLlib's default column names.
FEATURES = ["a.b", "features", "prediction", "noise"]


class LastFeatureRegressor(Estimator):
    """Stub estimator that predicts the last feature and uses feature indices as importances."""

    def _fit(self, dataset):
        model = LastFeatureModel()
        model.featureImportances = range(len(dataset.first().features))
        return model


class LastFeatureModel(Model):
    def _transform(self, dataset):
        last_index = len(self.featureImportances) - 1
        return dataset.withColumn("prediction", vector_to_array("features")[last_index])


@pytest.fixture
def df(numbers):
    rng = np.random.default_rng(0)
    x = pd.DataFrame(rng.normal(size=(300, 4)), columns=FEATURES)
    return numbers(
        **x, label=x @ [3, -2, 0.5, 0] + rng.normal(size=300), bowl=x.noise**2
    )


def test_mllib_linear_regression_matches_builtin_rankings_and_predictions(df):
    training_set = TrainingSet.of(df, FEATURES, "label")
    mllib_estimator = LinearRegression(solver="normal")
    estimators = {"ours": LeastSquares(), "theirs": mllib_estimator}

    rankings = [
        by_key(eliminate_features(training_set, 2, estimator))
        for estimator in estimators.values()
    ]
    predictions = by_key(
        build_prediction_table(df, FEATURES, "label", estimators), "estimator", "id"
    )
    error_sums = by_key(compute_estimator_error_sums(df, FEATURES, "label", estimators))

    assert rankings[1].ranking.to_dict() == {
        "a.b": 1,
        "features": 1,
        "prediction": 2,
        "noise": 3,
    }
    assert_close(*rankings)
    assert_close(predictions.loc["theirs"], predictions.loc["ours"])
    assert_close(error_sums.loc["theirs"], error_sums.loc["ours"])


def test_mllib_error_sums_match_builtin_with_100_features(numbers):
    pdf = pd.DataFrame(np.random.default_rng(1).normal(size=(300, 101))).add_prefix("x")
    estimators = {"ours": LeastSquares(), "theirs": LinearRegression()}

    error_sums = by_key(
        compute_estimator_error_sums(
            staged(numbers(**pdf)), list(pdf)[:-1], "x100", estimators
        )
    )

    assert_close(error_sums.loc["theirs"], error_sums.loc["ours"])


def test_decision_tree_selects_nonlinear_feature(df):
    splits = [
        TrainingSet.of(df.where(f"id % 2 = {i}"), FEATURES, "bowl") for i in range(2)
    ]
    tree = DecisionTreeRegressor(
        maxDepth=3, featuresCol="x", labelCol="y", predictionCol="p"
    )

    model = eliminate_on_validation(*splits, tree)

    assert model.coefficients == {"noise": None} and model.importances == {"noise": 1}


def test_custom_estimator_supports_ranking_and_prediction(df):
    ranking = by_key(
        eliminate_features(
            TrainingSet.of(df, FEATURES, "label"), 2, LastFeatureRegressor()
        )
    )
    predictions = by_key(
        build_prediction_table(df, FEATURES, "label", LastFeatureRegressor())
    )

    assert (
        list(ranking.ranking[FEATURES]) == [3, 2, 1, 1]
        and ranking.coefficient.isna().all()
    )
    assert_close(predictions.yhat, predictions.noise)
    assert_close(predictions.yhat_baseline, predictions.label.mean())


def test_reloaded_pipeline_and_model_predict_null_for_missing_features(
    numbers, tmp_path
):
    stage = MLlibRegressor(["x"], "y", DecisionTreeRegressor(maxDepth=1))
    Pipeline(stages=[stage]).save(f"{tmp_path}/stage")
    train_df = numbers(x=[1, 2, 8, 9, None], y=[1, 3, 10, 12, 99])
    Pipeline.load(f"{tmp_path}/stage").fit(train_df).save(f"{tmp_path}/model")
    test_df = mark_categorical(numbers(x=[0, 20, None, np.inf], code=range(4)), "code")

    scored_df = PipelineModel.load(f"{tmp_path}/model").transform(test_df)

    assert collect_column(scored_df, "yhat") == [2, 11, None, None]
    assert scored_df.drop("yhat").schema == test_df.schema
    assert (
        collect_column(stage.fit(train_df.where("false")).transform(test_df), "yhat")
        == [None] * 4
    )


def test_unsupported_estimators_raise_type_error(df):
    with pytest.raises(TypeError, match="has no coefficients or importances"):
        eliminate_features(
            TrainingSet.of(df, FEATURES, "label"), 3, IsotonicRegression()
        )
    with pytest.raises(TypeError, match="expected a pyspark.ml estimator"):
        as_regressor("ols")
