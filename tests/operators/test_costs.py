"""Test that operators stay within the number of input scans given in the design notes."""

import pytest
from pyspark.ml.regression import LinearRegression

from plumbline.operators import (
    distributions,
    evaluation,
    influence,
    pairs,
    profiling,
    selection,
)
from plumbline.operators.cross_validation import CrossValidation
from plumbline.operators.missing import ModeImputer
from plumbline.operators.outliers import OutlierFilter, remove_outliers_by_group
from plumbline.operators.polynomials import with_interactions
from plumbline.operators.power_scaling import PowerScaler
from plumbline.operators.quantile_scaling import QuantileScaler
from plumbline.operators.regression import ITERATIVE, Lasso, LeastSquares, fit_lines
from plumbline.operators.scaling import MinMaxScaler, RobustScaler, StandardScaler
from plumbline.operators.splits import stable_split, three_way_split
from plumbline.operators.training import TrainingSet
from plumbline.operators.tweedie import Tweedie, fit_tweedie_models
from plumbline.plans.homes import prepare_and_split
from plumbline.plans.modeling import default_estimators

ROWS = 60_000
FEW_VALUED = ["a", "b"]
CONTINUOUS = ["c", "d", "e", "f"]
FEATURES = FEW_VALUED + CONTINUOUS
SCALERS = dict(
    zip("abcd", [MinMaxScaler(), StandardScaler(), RobustScaler(), QuantileScaler()])
)


def training(df) -> TrainingSet:
    return TrainingSet.of(df, FEATURES, "y").scaled()[0]


def filter_group_outliers(df):
    with_area_df = df.selectExpr("*", "IF(id < 40000, 0, id % 100) AS area")
    return remove_outliers_by_group(with_area_df, CONTINUOUS[:2], "area", "id")


def eliminate_with_mllib(df):
    return selection.eliminate_features(
        TrainingSet.of(df, FEATURES, "y"), 4, LinearRegression()
    )


def cross_validate(df, other=Lasso):
    training_set = TrainingSet.of(
        df.selectExpr("*", "id % 5 + 1 AS fold"), FEATURES, "y"
    )
    return CrossValidation.of(
        training_set, 5, {"ols": LeastSquares(), "other": other()}
    ).refit()


def to_homes_schema(df):
    return df.selectExpr(
        *[
            "id AS parcelid",
            "a AS bedrooms",
            "b AS bathrooms",
            "rint(3000 * c) AS area",
        ],
        *[
            "d AS tax_value",
            "rint(1900 + 100 * e) AS year_built",
            "f AS taxamount",
            "a AS fips",
        ],
    )


WORKLOADS = {
    "metrics": (
        1,
        lambda df: evaluation.regression_errors(df, "y", "c", "a", "d").collect(),
    ),
    "line": (
        1,
        lambda df: evaluation.stacked_metrics(fit_lines(df, "c", "y")).collect(),
    ),
    "min_max": (1, MinMaxScaler(FEATURES).fit),
    "standard": (1, StandardScaler(FEATURES).fit),
    "robust": (2, RobustScaler(FEATURES).fit),
    "knots": (2, QuantileScaler(FEATURES).fit),
    "approximate_knots": (1, QuantileScaler(FEATURES, tolerance=0.001).fit),
    "power": (3, PowerScaler(FEATURES).fit),
    "modes": (1, ModeImputer(FEATURES).fit),
    "fences": (2 + 2 * 2, OutlierFilter(FEW_VALUED + CONTINUOUS[:2]).fit),
    "pooled_fences": (
        1 + 2 * 2,
        OutlierFilter(FEW_VALUED + CONTINUOUS[:2], pooled=2).fit,
    ),
    "fences_with_a_large_group": (3, lambda df: filter_group_outliers(df).count()),
    "scaler_comparison": (
        4,
        lambda df: distributions.scaling_effects(df, "c", SCALERS).collect(),
    ),
    "wrangling": (9, lambda df: prepare_and_split(to_homes_schema(df)).count()),
    "estimators": (
        1,
        lambda df: evaluation.compute_estimator_error_sums(
            df, "c", "y", default_estimators()
        ),
    ),
    "strongest": (
        1,
        lambda df: selection.top_features_per_target(df, FEATURES, FEATURES, 2),
    ),
    "approximate_fences": (4, OutlierFilter(CONTINUOUS, tolerance=0.0005).fit),
    "exact_split": (1, lambda df: three_way_split(df, "id")),
    "stable_split": (0, lambda df: stable_split(df, "id")),
    "f_scores": (1, lambda df: selection.score_features(df, FEATURES, "y", 2)),
    "elimination": (
        1,
        lambda df: selection.eliminate_features(training(df), 1, Lasso()),
    ),
    "tweedie": (
        2,
        lambda df: fit_tweedie_models(training(df), [Tweedie(power=p) for p in (1, 2)]),
    ),
    "iterative": (1, LeastSquares(FEATURES, "y", solver=ITERATIVE).fit),
    "outside_elimination": (1, eliminate_with_mllib),
    "interactions": (
        2,
        lambda df: selection.Elimination.of(with_interactions(training(df)), 1),
    ),
    "cross_validation": (1, cross_validate),
    "outside_cross_validation": (1, lambda df: cross_validate(df, LinearRegression)),
    "robust_errors": (2, lambda df: influence.robust_coefficient_summary(training(df))),
    "influence": (2, lambda df: influence.with_influence(training(df)).toArrow()),
    "histograms": (2, lambda df: distributions.histograms(df, FEATURES).collect()),
    "boxes": (3, lambda df: distributions.box_statistics(df, FEATURES).collect()),
    "densities": (2, lambda df: distributions.density_curves(df, FEATURES).collect()),
    "subsets": (1, lambda df: pairs.subset_correlations(df, FEATURES).collect()),
    "kinds": (1, lambda df: profiling.profile_features(df, FEATURES)),
    "sketches": (
        1,
        lambda df: profiling.describe_approximately(df, FEATURES).collect(),
    ),
}


@pytest.mark.parametrize("name", WORKLOADS)
def test_input_scan_count(spark, name):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(ROWS).selectExpr(
        "id",
        *[
            f"double(id % {i}) AS {column}"
            for i, column in enumerate(FEW_VALUED, start=4)
        ],
        *[f"rand({i}) AS {column}" for i, column in enumerate([*CONTINUOUS, "y"])],
    )
    expected_scans, run_workload = WORKLOADS[name]

    run_workload(df.mapInArrow(count_rows, df.schema))

    assert rows_read.value == expected_scans * ROWS
