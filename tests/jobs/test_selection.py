"""Tests for the feature selection jobs that cannot be expressed in SQL."""

from functools import partial

import numpy as np
import pandas as pd

from plumbline.operators.quantile_scaling import QuantileScaler
from plumbline.operators.regression import Lasso
from plumbline.operators.scaling import MinMaxScaler
from plumbline.operators.splits import train_test_split
from plumbline.plans import selection
from plumbline.sources.store import Store
from tests import brute_force
from tests.support import assert_close, by_key


def train_rows(spark, pdf: pd.DataFrame, target: str, stratify=()):
    """Drop rows with missing or infinite values and return the training split's features and target."""
    pdf = pdf.replace([np.inf, -np.inf], np.nan).dropna()
    keys_df = spark.createDataFrame(pdf[list(stratify)].astype(int).reset_index())
    split = by_key(train_test_split(keys_df, pdf.index.name, stratify=stratify)).split
    train = pdf[split == "train"]
    return train.drop(columns=target), train[target]


def assert_best_are_selected(result: pd.DataFrame, flag_col: str, x, y, k: int) -> None:
    scores = brute_force.f_scores(x, y)
    assert set(result.n_train) == {len(x)}
    assert_close(result.f_score, scores)
    assert set(result.index[result[flag_col]]) == set(scores.nlargest(k).index)


def test_kbest_selects_top_district_features(spark, tables):
    result = by_key(selection.kbest_district_features(spark, tables.folder))

    x, y = train_rows(spark, tables.frame("districts"), "fertility")
    assert_best_are_selected(result, "selected", x, y, k=3)
    assert list(result.score_rank) == list(result.f_score.rank(ascending=False))


def test_kbest_supports_custom_target_and_nonlinear_scaler(spark, awkward):
    result = selection.kbest_district_features(
        spark,
        awkward.folder,
        target="education",
        k=1,
        scaler=QuantileScaler(),
        stratify=True,
    )

    x, y = train_rows(
        spark, awkward.frame("districts"), "education", stratify=["education"]
    )
    scaled = x.apply(lambda values: brute_force.quantile_transform(values, values))
    assert_best_are_selected(by_key(result), "selected", scaled, y, k=1)


def test_rfe_district_features_matches_reference(spark, tables):
    result = by_key(selection.rfe_district_features(spark, tables.folder))

    x, y = train_rows(spark, tables.frame("districts"), "fertility")
    assert set(result.pop("n_train")) == {len(x)}
    assert_close(
        result,
        brute_force.recursive_feature_elimination(brute_force.z_scores(x), y, keep=3),
    )


def test_rfe_supports_custom_estimator_and_scaler(spark, awkward):
    result = selection.rfe_district_features(
        spark, awkward.folder, keep=2, estimator=Lasso(alpha=0.1), scaler=MinMaxScaler()
    )

    x, y = train_rows(spark, awkward.frame("districts"), "fertility")
    scaled = (x - x.mean()) / (x.max() - x.min())
    fit = partial(brute_force.lasso, alpha=0.1)
    assert_close(
        by_key(result.drop("n_train")),
        brute_force.recursive_feature_elimination(scaled, y, 2, fit),
    )


def test_both_district_selectors_rank_every_feature(spark, tables):
    result = by_key(selection.compare_district_selectors(spark, tables.folder))

    x, y = train_rows(spark, tables.frame("districts"), "fertility")
    assert_close(result.score_rank, brute_force.f_scores(x, y).rank(ascending=False))
    assert_close(
        result.rfe_rank,
        brute_force.recursive_feature_elimination(
            brute_force.z_scores(x), y, 1
        ).ranking,
    )


def test_both_tip_selectors_use_same_training_split(spark, tables):
    result = by_key(selection.compare_tip_selectors(spark, tables.folder))

    bills = tables.frame("tips")[["tip", "total_bill", "guests"]]
    bills["tip_percentage"] = (bills.tip / bills.total_bill).round(2)
    bills["price_per_person"] = (bills.total_bill / bills.guests).round(2)
    x, y = train_rows(spark, bills, "tip")
    assert_best_are_selected(result, "by_score", x, y, k=2)
    is_selected = (
        brute_force.recursive_feature_elimination(
            brute_force.z_scores(x), y, keep=2
        ).ranking
        == 1
    )
    assert list(result.by_elimination) == list(is_selected)


def test_kbest_selects_top_tip_features_with_indicators(spark, tables):
    result = by_key(selection.kbest_tip_indicators(spark, tables.folder))

    tips = tables.frame("tips")
    indicators = {
        "smoker": (tips.smoker == "Yes") * 1,
        "dinner": (tips.meal == "Dinner") * 1,
    }
    x, y = train_rows(
        spark, tips[["tip", "total_bill", "guests"]].assign(**indicators), "tip"
    )
    assert_best_are_selected(result, "selected", x, y, k=3)


def test_kbest_with_split_stratified_by_target(spark, tables):
    result = by_key(selection.kbest_stratified(spark, tables.folder))

    vehicles = tables.frame("vehicles")[["cyl", "displ", "model_year", "cty", "hwy"]]
    x, y = train_rows(spark, vehicles, "cyl", stratify=["cyl"])
    assert_best_are_selected(result, "selected", x, y, k=2)


def test_rfe_ranking_matches_reference_for_each_scaler(spark, tables):
    result = by_key(
        selection.rfe_ranking(spark, tables.folder), "scaler", "feature"
    ).ranking

    x = tables.frame("appraisals").dropna()
    y = x.pop("appraised_value")
    scales = {
        "standard": x.std(ddof=0) * (x.nunique() > 1),
        "min_max": x.max() - x.min(),
        "robust": x.quantile(0.75) - x.quantile(0.25),
    }
    for name, scale in scales.items():
        expected = brute_force.recursive_feature_elimination(
            x / scale.replace(0, 1), y, keep=1
        )
        assert list(result[name]) == list(expected.ranking)


def test_rfe_with_lasso_matches_reference(spark, tables):
    result = by_key(selection.rfe_with_lasso(spark, tables.folder))

    x = tables.frame("appraisals").dropna()
    y = x.pop("appraised_value")
    fit = partial(brute_force.lasso, alpha=1000)
    assert_close(
        result,
        brute_force.recursive_feature_elimination(brute_force.z_scores(x), y, 5, fit),
    )


def test_projected_table_preserves_source_column_order(spark, awkward, tmp_path):
    selection.project_best_features(spark, awkward.folder, tmp_path)

    top_features = by_key(awkward.defined("f_scores")).query("score_rank <= 3").index
    stored_df = Store(spark, tmp_path).read("best_features")
    assert stored_df.columns == ["parcelid", *top_features, "appraised_value"]
