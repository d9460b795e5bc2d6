"""Test scalers against hand-computed values and brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from plumbline.operators import quantile_scaling
from plumbline.operators.missing import ModeImputer, ModeImputerModel
from plumbline.operators.outliers import OutlierFilter
from plumbline.operators.power_scaling import (
    BOX_COX,
    YEO_JOHNSON,
    PowerScaler,
    PowerScalerModel,
)
from plumbline.operators.quantile_scaling import NORMAL, UNIFORM, QuantileScaler
from plumbline.operators.regression import LeastSquares
from plumbline.operators.scaling import (
    MinMaxScaler,
    RobustScaler,
    StandardScaler,
    with_suffix,
)
from tests import brute_force
from tests.support import (
    assert_close,
    by_key,
    physical_plan,
    create_parquet_table,
    collect_column,
)

NORMAL_SCORE_LIMIT = 5.199338
LINEAR_SCALERS = [
    MinMaxScaler(),
    MinMaxScaler(target_range=(-1, 1)),
    StandardScaler(),
    RobustScaler(),
]
RNG = np.random.default_rng(3)


@pytest.mark.parametrize(
    ("scaler", "expected", "constant"),
    [
        (LINEAR_SCALERS[0], [0, 1 / 9, 2 / 9, 1, 11 / 18, 2], 0),
        (LINEAR_SCALERS[1], [-1, -7 / 9, -5 / 9, 1, 2 / 9, 3], -1),
        (
            LINEAR_SCALERS[2],
            [-0.848528, -0.565685, -0.282843, 1.697056, 0.707107, 4.242641],
            0,
        ),
        (LINEAR_SCALERS[3], [-0.5, -1 / 6, 1 / 6, 2.5, 4 / 3, 5.5], 0),
        (QuantileScaler(), [0, 1 / 3, 2 / 3, 1, 5 / 6, 1], 0),
        (
            QuantileScaler((), NORMAL),
            [
                -NORMAL_SCORE_LIMIT,
                -0.430727,
                0.430727,
                NORMAL_SCORE_LIMIT,
                0.967422,
                NORMAL_SCORE_LIMIT,
            ],
            -NORMAL_SCORE_LIMIT,
        ),
    ],
)
def test_scalers_handle_seen_unseen_constant_and_missing_values(
    numbers, scaler, expected, constant
):
    train_df = numbers(
        **{"x.y": [1, 2, 3, 10, np.inf], "same": [0.1] * 5, "none": [np.nan] * 5}
    )
    test_df = numbers(
        **{"x.y": [1, 2, 3, 10, 6.5, 19, np.nan], "same": [0.1] * 7, "none": [1] * 7}
    )

    scaled_df = scaler.on(["x.y", "same", "none"]).fit(train_df).transform(test_df)

    assert scaled_df.columns == test_df.columns
    *non_null_values, missing_value = collect_column(scaled_df, "x.y")
    assert_close(non_null_values, expected, atol=1e-6)
    assert missing_value is None
    assert collect_column(scaled_df, "same") == [constant] * 7
    assert collect_column(scaled_df, "none") == [None] * 7


@pytest.mark.parametrize("scaler", LINEAR_SCALERS)
def test_linear_inverse_transform_restores_values_outside_training_range(
    numbers, scaler
):
    model = scaler.on(with_suffix(["x"])).fit(numbers(x=[1, 2, 3, 10]))

    scaled_df = model.transform(numbers(x=[-50, 2.5, 1e6, None])).drop("x")

    assert_close(
        collect_column(model.inverse_transform(scaled_df), "x"), [-50, 2.5, 1e6, None]
    )


@pytest.fixture(params=["expressions", "matrix"])
def any_knot_search(request, monkeypatch):
    if request.param == "matrix":
        monkeypatch.setattr(quantile_scaling, "MAX_EXPRESSION_COLUMNS", 0)


def save_and_reload(model, directory):
    model.save(str(directory / "scaler"))
    return type(model).load(str(directory / "scaler"))


@pytest.mark.parametrize("distribution", [UNIFORM, NORMAL])
def test_reloaded_quantile_scaler_restores_values_clipped_to_training_range(
    numbers, tmp_path, any_knot_search, distribution
):
    x_train = np.round(np.random.default_rng(1).lognormal(3, 1, 3000)) - 20
    values = [
        *x_train[:200],
        *np.linspace(x_train.min() - 5, x_train.max() + 5, 200),
        None,
        np.inf,
    ]
    scaler = QuantileScaler(with_suffix(["x", "same", "none"]), distribution)
    model = scaler.fit(numbers(x=x_train, same=[7] * 3000, none=[None] * 3000))

    scaled_df = model.transform(numbers(x=values, same=values, none=values)).drop(
        "x", "same", "none"
    )
    restored = by_key(save_and_reload(model, tmp_path).inverse_transform(scaled_df))

    assert_close(
        restored.x, [*np.clip(values[:-2], x_train.min(), x_train.max()), None, None]
    )
    assert_close(restored[["same", "none"]], [[7, None]] * 400 + [[None, None]] * 2)


def test_quantile_inverse_transform_clips_to_boundary_knots(numbers, any_knot_search):
    train_df = numbers(x=[1, 2, 3, 10])
    scaled_df = numbers(
        x=[-9, -NORMAL_SCORE_LIMIT, 0, 0.5, 1, NORMAL_SCORE_LIMIT, np.nan]
    )

    uniform_model, normal_model = (
        QuantileScaler(["x"], dist).fit(train_df) for dist in (UNIFORM, NORMAL)
    )

    assert collect_column(uniform_model.inverse_transform(scaled_df), "x") == [
        1,
        1,
        1,
        2.5,
        10,
        10,
        None,
    ]
    expected = [1, 1, 2.5, 3.520711687, 6.668239667, 10, None]
    assert_close(
        collect_column(normal_model.inverse_transform(scaled_df), "x"),
        expected,
        rtol=1e-9,
        atol=0,
    )


@pytest.mark.parametrize("method", [BOX_COX, YEO_JOHNSON])
@pytest.mark.parametrize("power", [-1.5, 0, 1e-9, 0.5, 2, 3.25, None])
def test_reloaded_power_scaler_restores_original_values(
    numbers, tmp_path, method, power
):
    values = pd.Series([-300, -1e-9, 0, 1e-3, 0.5, 1, 70, None])
    model = PowerScalerModel({"x": "y"}, {"x": power}, method)

    scaled_df = model.transform(numbers(x=values)).drop("x")
    restored = collect_column(
        save_and_reload(model, tmp_path).inverse_transform(scaled_df), "x"
    )

    is_defined = ((values > 0) | (method == YEO_JOHNSON)) & (power is not None)
    assert_close(restored, values.where(is_defined), rtol=1e-6, atol=0)


def test_power_inverse_transform_returns_null_outside_its_domain(numbers):
    model = PowerScalerModel({"x": "x"}, {"x": -0.5}, BOX_COX)

    assert_close(
        collect_column(model.inverse_transform(numbers(x=[1, 2, 3])), "x"),
        [4, None, None],
    )


@pytest.mark.parametrize("distribution", [UNIFORM, NORMAL])
def test_quantile_scaler_is_consistent_for_wide_and_narrow_inputs(
    spark, tmp_path, distribution
):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.lognormal(0, 1, (2500, 300)) - 1).add_prefix("c.")
    pdf = pdf.round(dict.fromkeys(pdf.columns[::2], 0)).mask(
        rng.random(pdf.shape) < 0.1
    )
    df = create_parquet_table(spark, pdf, tmp_path)
    subset_cols = list(pdf.columns[-4:])

    scaled_df = (
        QuantileScaler(list(pdf), distribution).fit(df.where("id < 2000")).transform(df)
    )

    assert physical_plan(scaled_df).count("ArrowEvalPython") == 1
    result = by_key(scaled_df)
    uniform_scores = pdf.apply(lambda c: brute_force.quantile_transform(c, c[:2000]))
    expected = (
        uniform_scores
        if distribution == UNIFORM
        else uniform_scores.apply(brute_force.normal_scores)
    )
    assert_close(result, expected)
    subset_scaled_df = (
        QuantileScaler(subset_cols, distribution)
        .fit(df.where("id < 2000"))
        .transform(df)
    )
    assert_close(
        result[subset_cols],
        by_key(subset_scaled_df)[subset_cols],
        rtol=1e-15 * (distribution == NORMAL),
        atol=0,
    )


def test_linear_scalers_handle_wide_tables(spark, tmp_path):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.normal(1e6, 3, (200, 300))).add_prefix("c.").assign(same=0.1)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.1).assign(none=np.nan)
    df = create_parquet_table(spark, pdf, tmp_path)

    standard_model, min_max_model = (
        scaler_cls(list(pdf)).fit(df) for scaler_cls in (StandardScaler, MinMaxScaler)
    )

    assert_close(by_key(standard_model.transform(df)), brute_force.z_scores(pdf))
    assert_close(list(min_max_model.centers.values()), pdf.min(), rtol=0, atol=0)
    assert set(StandardScaler(list(pdf)).fit(df.where("false")).centers.values()) == {
        None
    }


def test_quantile_scaler_maps_repeated_knots_to_average_rank(numbers):
    model = QuantileScaler(["x"]).fit(numbers(x=[-4, -4, -0.0, 0, 0, 2, 2, 4, 4]))

    uniform_scores = collect_column(
        model.transform(numbers(x=[-9, -4, -2, -0.0, 0, 1, 2, 3, 4])), "x"
    )

    assert [8 * score for score in uniform_scores] == [
        0,
        0,
        1.5,
        3,
        3,
        4.5,
        5.5,
        6.5,
        8,
    ]


def test_normal_score_codegen_stays_within_jit_limit_after_filter(spark):
    columns = list("abcdef")
    df = (
        spark.range(50)
        .selectExpr(*[f"nullif(sqrt(id + {i}), 3)" for i in range(6)])
        .toDF(*columns)
    )

    scaled_df = (
        QuantileScaler(columns, NORMAL).fit(df).transform(df).where("a > 0 AND f < 2")
    )

    assert physical_plan(scaled_df).count("bucketizer") == len(columns)
    stages = scaled_df._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        < 8000
    )


@pytest.mark.parametrize(
    ("method", "values"),
    [
        (BOX_COX, RNG.gamma(2, 1, 50_000)),
        (BOX_COX, 1 / RNG.normal(1, 0.1, 500)),
        (BOX_COX, [*RNG.gamma(2, 1, 500), 1e200]),
        (BOX_COX, [1, 1, 1, 1, 1, 0.9]),
        (YEO_JOHNSON, RNG.gamma(2, 1, 50_000) - 2),
        (YEO_JOHNSON, -RNG.lognormal(5, 1, 500)),
        (YEO_JOHNSON, [*RNG.normal(0, 0.1, 500), 1e9, -1e3]),
    ],
)
def test_fitted_power_maximizes_likelihood(numbers, method, values):
    power = PowerScaler(["x"], method).fit(numbers(x=values)).powers["x"]

    transform = brute_force.box_cox if method == BOX_COX else brute_force.yeo_johnson
    assert brute_force.is_best_power(transform, pd.Series(values), power)


def test_box_cox_power_is_none_with_fewer_than_two_positive_values(numbers):
    df = numbers(one=[-1, 0, 2], x=[1, 10, 100], none=[None] * 3)

    powers = PowerScaler(["one", "x", "none"], BOX_COX).fit(df).powers

    assert powers == {"one": None, "x": 0, "none": None}


@pytest.mark.parametrize(
    ("method", "power", "expected"),
    [
        (BOX_COX, 0, [None, None, np.log(2)]),
        (YEO_JOHNSON, 0, [-4, 0, np.log(3)]),
        (YEO_JOHNSON, 2, [-np.log(3), 0, 4]),
    ],
)
def test_power_transform_handles_logarithmic_special_cases(
    numbers, method, power, expected
):
    model = PowerScalerModel({"x": "x"}, {"x": power}, method)

    assert_close(collect_column(model.transform(numbers(x=[-2, 0, 2])), "x"), expected)


def test_all_stages_fit_save_and_load_in_spark_pipeline(numbers, tmp_path):
    df = numbers(a=[1, 2, None, 4, 8, 9], b=[3, 1, 4, 1, 5, 9], y=[2, 7, 1, 8, 2, 8])
    stages = [
        ModeImputer(["a"]),
        OutlierFilter(["b"]),
        PowerScaler(["a"]),
        QuantileScaler(["b"], NORMAL),
        RobustScaler(["a", "b"]),
        LeastSquares(["a", "b"], "y"),
    ]
    model = Pipeline(stages=stages).fit(df)
    model.save(str(tmp_path / "model"))

    reloaded = PipelineModel.load(str(tmp_path / "model"))

    assert reloaded.stages == model.stages
    predictions = by_key(reloaded.transform(df))
    assert_close(predictions.yhat.mean(), predictions.y.mean())


def test_save_rejects_existing_path_and_load_rejects_wrong_class(numbers, tmp_path):
    model = MinMaxScaler(["x"]).fit(numbers(x=[1, 2]))
    path = str(tmp_path / "scaler")
    model.save(path)

    with pytest.raises(FileExistsError):
        model.save(path)
    with pytest.raises(TypeError, match="holds a .*LinearScalerModel"):
        ModeImputerModel.load(path)


@pytest.mark.parametrize(
    ("method", "outliers"), [(BOX_COX, (1e-300, 1e-100)), (YEO_JOHNSON, (1e300, 1e100))]
)
def test_fitted_power_stays_accurate_with_extreme_outlier(numbers, method, outliers):
    inliers = np.random.default_rng(0).gamma(50, size=50_000).round()
    columns = {
        f"x{i}": pd.Series([*inliers, outlier]) for i, outlier in enumerate(outliers)
    }
    transform = brute_force.box_cox if method == BOX_COX else brute_force.yeo_johnson

    powers = PowerScaler(list(columns), method).fit(numbers(**columns)).powers

    assert all(
        brute_force.is_best_power(transform, columns[name], powers[name])
        for name in columns
    )


def test_reloaded_unfitted_pipeline_gives_same_predictions(numbers, tmp_path):
    df = numbers(x=[1, None, 3, 4, 4], y=[2, 1, 5, 9, 8])
    scaler = MinMaxScaler(["x"], target_range=(-1, 1))
    pipeline = Pipeline(
        stages=[ModeImputer(["x"]), scaler, LeastSquares(["x"], "y", alpha=0.5)]
    )

    pipeline.save(str(tmp_path / "pipeline"))

    reloaded = Pipeline.load(str(tmp_path / "pipeline"))
    assert_close(
        *[
            collect_column(estimator.fit(df).transform(df), "yhat")
            for estimator in (reloaded, pipeline)
        ]
    )
