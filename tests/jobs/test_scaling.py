"""Tests for scaling jobs whose expected results cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from plumbline.operators.quantile_scaling import QuantileScalerModel
from plumbline.plans import scaling
from plumbline.plans.inputs import AREA, LOT_SIZE, ASSESSED_VALUE
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table
from tests import brute_force
from tests.support import assert_close, by_key


def test_quantile_normal_scaling_matches_reference_and_saved_scaler(
    spark, tables, tmp_path
):
    result = by_key(scaling.quantile_normal_scaling(spark, tables.folder, tmp_path))

    roll = tables.frame("properties_2017")
    train = roll.query("assessmentyear < 2017")
    for name, output in {
        AREA: "area_scaled",
        ASSESSED_VALUE: "tax_value_scaled",
    }.items():
        ranks = brute_force.quantile_transform(roll[name], train[name])
        assert_close(result[output], brute_force.normal_scores(ranks))
    loaded_scaler = Store(spark, tmp_path).load_model("scaler", QuantileScalerModel)
    rescaled_df = loaded_scaler.transform(
        read_table(spark, tables.folder, "properties_2017")
    )
    assert by_key(rescaled_df)[result.columns].equals(result)


def test_approx_quantile_scaling_is_within_error_bounds(spark, tables):
    result = by_key(scaling.approx_quantile_scaling(spark, tables.folder))

    roll = tables.frame("properties_2017")
    for name, output in zip(
        [ASSESSED_VALUE, "taxamount", LOT_SIZE], result.columns, strict=True
    ):
        assert result[output].isna().equals(roll[name].isna())
        train = roll.query("assessmentyear < 2017")[name].dropna().sort_values()
        values = roll[name].dropna().sort_values()
        ranks = result[output][values.index]
        tolerance = 0.003 + 1 / len(train)
        assert ranks.is_monotonic_increasing and ranks.between(0, 1).all()
        assert (
            ranks >= train.searchsorted(values, "left") / len(train) - tolerance
        ).all()
        assert (
            ranks <= train.searchsorted(values, "right") / len(train) + tolerance
        ).all()


def test_box_cox_power_maximizes_training_likelihood(spark, tables):
    result = by_key(scaling.box_cox_scaling(spark, tables.folder))

    roll = tables.frame("properties_2017")
    values, (power,) = roll[ASSESSED_VALUE].where(roll[ASSESSED_VALUE] > 0), set(
        result.power_lambda
    )
    assert brute_force.is_best_power(
        brute_force.box_cox, values[roll.assessmentyear < 2017], power
    )
    assert_close(result.transformed, brute_force.box_cox(values, power))


def test_yeo_johnson_scaling_deduplicates_valuations(spark, tables):
    result = by_key(scaling.yeo_johnson_scaling(spark, tables.folder))

    valuations = tables.frame("valuations").groupby(level=0).head(1)
    actual = valuations.tax_value.where(valuations.tax_value != 0)
    relative_errors, (power,) = (valuations.estimate - actual) / actual, set(
        result.power_lambda
    )
    assert brute_force.is_best_power(brute_force.yeo_johnson, relative_errors, power)
    assert_close(result.transformed, brute_force.yeo_johnson(relative_errors, power))


def test_tip_splits_add_min_max_scaled_columns_fitted_on_training_set(spark, tables):
    result = by_key(scaling.scale_tip_splits(spark, tables.folder))

    bills = tables.frame("tips")[["tip", "total_bill", "guests"]]
    assert result.split.value_counts().to_dict() == brute_force.split_sizes(
        len(bills), 12, 12
    )
    assert result[bills.columns].equals(bills)
    train = bills[result.split == "train"]
    assert_close(
        result.filter(like="_scaled"),
        (bills - train.min()) / (train.max() - train.min()),
    )


def test_scaling_comparison_bins_raw_and_scaled_values(spark, tables):
    result = by_key(scaling.scaling_comparison(spark, tables.folder))

    areas = tables.frame("properties_2017")[AREA].dropna()
    scores = brute_force.normal_scores(brute_force.quantile_transform(areas, areas))
    raw_bins = scores.groupby(brute_force.assign_bins(areas, 10))
    scaled_bins = scores.groupby(brute_force.assign_bins(scores, 10))
    counts = (
        pd.concat([raw_bins.size(), scaled_bins.size()], axis=1)
        .reindex(range(10))
        .fillna(0)
    )
    assert_close(result, counts.join(raw_bins.agg(["min", "max"])))


def test_only_quantile_scaler_changes_distribution_shape(spark, awkward):
    result = by_key(
        scaling.tip_scaler_comparison(spark, awkward.folder), "scaler", "bin"
    )

    splits = by_key(scaling.scale_tip_splits(spark, awkward.folder))
    amounts = splits.query("split == 'train'").total_bill.dropna()
    scores = brute_force.normal_scores(brute_force.quantile_transform(amounts, amounts))
    for scaler, counts in result.n_scaled.groupby("scaler"):
        reference_values = scores if scaler == "quantile_normal" else amounts
        assert list(counts) == list(
            np.bincount(brute_force.assign_bins(reference_values, 10))
        )
