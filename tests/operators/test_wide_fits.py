"""Tests that iterative solvers match direct ones on dense and sparse data without a Gram matrix."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from plumbline.operators.descent import ConvergenceWarning
from plumbline.operators.design import Design
from plumbline.operators.encoding import CategoryEncoder
from plumbline.operators.missing import filter_complete_rows
from plumbline.operators.regression import ITERATIVE, Lasso, LeastSquares
from plumbline.operators.training import TrainingSet
from plumbline.operators.tweedie import Tweedie
from plumbline.operators.vector_regression import VectorRegression
from plumbline.sources.scratch import staged
from plumbline.sources.tables import create_small_table
from tests import brute_force
from tests.operators.test_regressors import get_term_values
from tests.support import (
    assert_close,
    by_key,
    settings,
    create_parquet_table,
    traffic,
    collect_column,
)

ARRAY_SCHEMA = "id int, features array<float>, y double"


@pytest.fixture(autouse=True)
def two_partitions(spark):
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 2}):
        yield


@pytest.fixture
def frame() -> pd.DataFrame:
    """Features on very different scales: one with a large offset, one constant and two sparse."""
    rng = np.random.default_rng(0)
    x = pd.DataFrame(rng.normal(size=(400, 5)), columns=list("abcde"))
    x[["d", "e"]] *= rng.random((400, 2)) < 0.3
    y = rng.gamma(9, np.exp(x @ [0.2, -0.1, 0.05, 0.2, 0]))
    return x.assign(b=1e6 + x.b, c=1e-3 * (x.c + x.a), same=0.1, y=y)


def test_iterative_fit_on_2000_features_matches_numpy_with_low_driver_memory(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    x = pd.DataFrame(
        rng.normal(size=(5000, 2000)) * rng.uniform(0.5, 2, 2000) + 50
    ).add_prefix("x")
    y = x.iloc[:, ::50] @ rng.normal(size=40) + rng.normal(size=5000)
    df = create_parquet_table(spark, x.assign(y=y), tmp_path, parts=2)
    training = TrainingSet.of(df, list(x), "y")

    with traffic(spark) as metrics:
        assert training.design.spread.n == 5000
        tracemalloc.start()
        ols_model = LeastSquares(solver=ITERATIVE).solve(training)
        lasso_model = Lasso(alpha=0.05, solver=ITERATIVE).solve(training)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()

    intercept, weights = brute_force.ridge(x.to_numpy(), y.to_numpy(), 0)
    assert_close(get_term_values(ols_model), [intercept, *weights], atol=1e-6)
    intercept, *weights = get_term_values(lasso_model)
    brute_force.assert_lasso_optimum(x, y, intercept, weights, 0.05, within=1e-8)
    assert 30 < np.count_nonzero(weights) < 200
    matrix_bytes = 8 * 2000**2
    assert max(peak_bytes, metrics.largest_result) < matrix_bytes / 6
    assert_close(
        by_key(lasso_model.transform(df).select("id", "yhat")).yhat,
        intercept + x @ weights,
    )


def test_direct_fit_on_900_features_excludes_incomplete_rows(spark, tmp_path):
    pdf = pd.DataFrame(np.random.default_rng(2).normal(size=(1500, 901))).add_prefix(
        "x"
    )
    pdf.iloc[0, 0], pdf.iloc[1, 400], pdf.iloc[2, 899] = np.nan, -np.inf, np.nan
    df = create_parquet_table(spark, pdf, tmp_path)
    x = pdf.iloc[3:, :-1]

    model = LeastSquares(list(x), "x900").fit(df)

    assert filter_complete_rows(df, list(pdf)).count() == len(x)
    intercept, weights = brute_force.least_squares(x, pdf.x900[3:])
    assert_close(get_term_values(model), [intercept, *weights])


def test_filter_complete_rows_on_wide_table_supports_rename_and_join(spark):
    columns = [f"c{i}" for i in range(150)]
    df = spark.range(9).selectExpr(
        *[f"nullif(double(id), {i - 145}) AS c{i}" for i in range(150)]
    )

    renamed_df = filter_complete_rows(staged(df), columns).toDF(
        *map(str.upper, columns)
    )

    assert len(renamed_df.join(spark.range(8).toDF("C0"), "C0").collect()) == 3


@pytest.mark.parametrize(
    ("kind", "options"),
    [
        (LeastSquares, {}),
        (LeastSquares, {"alpha": 0.3}),
        (Lasso, {"alpha": 0.2}),
        (Tweedie, {"power": 0}),
        (Tweedie, {"power": 1, "alpha": 0}),
        (Tweedie, {"power": 1.5, "alpha": 0.1, "whiten": False}),
        (Tweedie, {"power": 3, "alpha": 0}),
        (Tweedie, {"power": -1, "alpha": 0.5}),
    ],
)
def test_iterative_solver_matches_direct_solver(numbers, frame, kind, options):
    training = TrainingSet.of(numbers(**frame), list(frame)[:-1], "y")

    direct = kind(**options)
    iterative = kind(**options, solver=ITERATIVE)

    assert_close(
        get_term_values(iterative.solve(training)),
        get_term_values(direct.solve(training)),
        rtol=1e-6,
    )


def test_lasso_converges_with_large_target_offset(numbers, frame):
    training = TrainingSet.of(numbers(a=frame.a, y=1e9 + frame.y), ["a"], "y")

    model = Lasso(alpha=0.1, solver=ITERATIVE).solve(training)

    assert_close(
        get_term_values(model), get_term_values(Lasso(alpha=0.1).solve(training))
    )


def test_iterative_solver_handles_collinearity_and_fewer_rows_than_features(numbers):
    x = pd.DataFrame(np.random.default_rng(3).normal(size=(25, 40))).add_prefix("x")
    x["twin"], y = x.x0, x.x0 + x.x1
    z = brute_force.z_scores(x)

    model = LeastSquares(list(z), "y", solver=ITERATIVE).fit(numbers(**z, y=y))

    intercept, weights = brute_force.least_squares(z, y)
    assert_close(get_term_values(model), [intercept, *weights])


def test_saved_pipeline_supports_dense_and_sparse_mllib_vectors(
    numbers, frame, tmp_path
):
    df = numbers(**frame.assign(f=frame.d * frame.e, g=0))
    features = list("defg")
    assembler = VectorAssembler(inputCols=features, outputCol="v")
    Pipeline(stages=[assembler, VectorRegression("v", "y", power=2)]).fit(df).save(
        f"{tmp_path}/m"
    )

    scored_df = PipelineModel.load(f"{tmp_path}/m").transform(df)

    assert len({type(vector) for vector in collect_column(scored_df, "v")}) == 2
    expected_df = Tweedie(features, "y", power=2, alpha=0).fit(df).transform(df)
    assert_close(collect_column(scored_df, "yhat"), collect_column(expected_df, "yhat"))


def test_solving_indicators_separately_matches_joint_fit(numbers, frame):
    area = pd.Series(np.random.default_rng(4).geometric(0.15, len(frame)))
    frame = frame.assign(
        county=area % 3, area=area.mask(frame.index % 9 == 0), tier=frame.d > 0
    )
    df = numbers(**frame.assign(y=frame.y + area % 4))
    encoder = CategoryEncoder(["county", "area", "tier"], ["a", "e"]).fit(df)
    encoded_df = encoder.transform(df)

    joint, separate = (
        Design.of(encoded_df, "features", "y", indices)
        for indices in (range(0), encoder.widest)
    )

    assert encoder.widest == range(5, 5 + frame.area.nunique())
    for options in ({"l2": 0.0025}, {"l1": 0.02}, {"l2": 0.1, "l1": 0.005}):
        expected, actual = map(VectorRegression(**options).solve, (joint, separate))
        assert np.any(np.take(actual.weights, encoder.widest))
        assert_close(
            [actual.intercept, *actual.weights], [expected.intercept, *expected.weights]
        )


def test_solving_indicators_separately_requires_one_hot_values_and_penalized_linear_fit(
    spark,
):
    x = np.array([[1, 0], [1, 0], [0, 1], [0, 0]])
    y = np.array([1, 2, 7, 4])
    df = create_small_table(spark, zip(range(4), x.tolist(), y.tolist()), ARRAY_SCHEMA)

    design = Design.of(df, "features", "y", range(2))

    model, (intercept, weights) = VectorRegression(l2=0.5).solve(
        design
    ), brute_force.ridge(x, y, 2)
    assert_close([model.intercept, *model.weights], [intercept, *weights])
    for options in ({}, {"power": 1, "l2": 0.5}):
        with pytest.raises(ValueError, match="only for squared errors with a penalty"):
            VectorRegression(**options).solve(design)
    for vector in ([1, 1], [2, 0]):
        with pytest.raises(Exception, match="may hold one 1"):
            Design.of(
                create_small_table(spark, [(0, vector, 1)], ARRAY_SCHEMA),
                "features",
                "y",
                range(2),
            )


def test_invalid_vectors_are_excluded_from_fit_and_predict_null(spark):
    valid_rows = [([0, 1], 3), ([1, 1], 5), ([2, 1], 7)]
    invalid_rows = [
        (None, 0),
        ([None, 1], 0),
        ([1, np.inf], 0),
        ([np.nan, 1], 0),
        ([4, 1], np.nan),
    ]
    df = create_small_table(
        spark,
        [(i, *row) for i, row in enumerate(valid_rows + invalid_rows)],
        ARRAY_SCHEMA,
    )

    model = VectorRegression(target="y").fit(df)

    assert_close(
        collect_column(model.transform(df), "yhat"),
        [3, 5, 7, None, None, None, None, 11],
    )
    assert model.transform(df).where("isnan(yhat)").isEmpty()
    unfitted_model = VectorRegression(target="y").fit(df.where("id > 2"))
    assert collect_column(unfitted_model.transform(df), "yhat") == [None] * 8
    wrong_size_df = create_small_table(spark, [(9, [1, 2, 3], 1)], ARRAY_SCHEMA)
    with pytest.raises(Exception, match="needs vectors of 2 entries"):
        model.transform(wrong_size_df).collect()
    with pytest.raises(Exception, match="must have the same size"):
        VectorRegression(target="y").fit(df.union(wrong_size_df))


@pytest.mark.parametrize("options", [{}, {"l1": 0.01}, {"power": 1}])
def test_warns_when_max_passes_is_reached(numbers, frame, options):
    df = numbers(**frame).selectExpr("id", "array(a, b, c) AS features", "y")

    with pytest.warns(ConvergenceWarning, match="in 2 passes"):
        model = VectorRegression(target="y", max_passes=2, **options).fit(df)

    assert model.weights is None and set(
        collect_column(model.transform(df), "yhat")
    ) == {None}


@pytest.mark.parametrize(
    ("power", "y"),
    [(1, [0, 0, 0, 0, 0]), (1, [0, 0, 0, 0, 2]), (-1, [-9, 0, 1, 8, 20])],
)
def test_quasi_newton_fit_warns_when_no_minimizer_exists(numbers, power, y):
    estimator = Tweedie(["x"], "y", power, alpha=0, solver=ITERATIVE, max_passes=40)

    with pytest.warns(ConvergenceWarning):
        assert get_term_values(estimator.fit(numbers(x=range(5), y=y))) == [None, None]


def test_rejects_invalid_parameters_and_targets(numbers):
    df = numbers(x=[1, 2], y=[-1, 5])

    with pytest.raises(ValueError, match="does not allow a target of -1"):
        Tweedie(["x"], "y", power=1.5, solver=ITERATIVE).fit(df)
    with pytest.raises(ValueError, match="the solver is 'direct' or 'iterative'"):
        LeastSquares(["x"], "y", solver="auto").fit(df)
    with pytest.raises(ValueError, match="more than 3 categories"):
        CategoryEncoder(["x", "y"], max_categories=3).fit(df)


def test_one_hot_encodes_only_categories_seen_in_training(spark, any_join):
    train_rows = [
        (1.0, "a", 1950.0),
        (2.0, "A", -0.0),
        (3.0, "a", np.nan),
        (4.0, None, 0.5),
    ]
    model = CategoryEncoder(["a.b", "year"], ["size"]).fit(
        create_small_table(spark, train_rows, "size double, `a.b` string, year double")
    )
    rows = [
        (7.0, "a", 1950),
        (8.0, "new", 0),
        (None, "A", 1951),
        *[(9.0, None, None)] * 20,
    ]
    schema = "id int, size double, `a.b` string, year int"

    encoded_df = model.transform(
        create_small_table(spark, [(i, *r) for i, r in enumerate(rows)], schema)
    )

    assert model.categories == {
        "a.b": {"A": 1, "a": 2},
        "year": {"0": 1, "0.5": 1, "1950": 1},
    }
    assert encoded_df.columns == ["id", "size", "a.b", "year", "features"]
    assert collect_column(encoded_df, "features") == [
        (6, [0, 2, 5], [7, 1, 1]),
        (6, [0, 3], [8, 1]),
        (6, [0, 1], [None, 1]),
        *[(6, [0], [9])] * 20,
    ]
