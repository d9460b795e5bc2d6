"""Adapters for fitting external estimators, such as MLlib's trees, on plain named columns.

Supports any `pyspark.ml` estimator that trains on a vector column and a label, and whose model
adds a prediction. Its `featuresCol`, `labelCol` and `predictionCol` are respected, and it is never
mutated. Recursive feature elimination also needs the model's `coefficients` or
`featureImportances`.
"""

from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Params
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from plumbline.functions.columns import column, finite_sql
from plumbline.functions.vectors import all_finite_sql, double_array_sql
from plumbline.operators.regression import LeastSquares, RegressionModel, Regressor
from plumbline.operators.training import TrainingSet

# The `pyspark.ml` column name params and their standard defaults.
_DEFAULT_COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "label",
    "predictionCol": "prediction",
}


def as_regressor(estimator: Estimator | None) -> Regressor:
    """Return `estimator` as a `Regressor`, wrapping it if needed. None selects least squares."""
    if estimator is None:
        return LeastSquares()
    if not isinstance(estimator, Estimator):
        raise TypeError(
            f"expected a pyspark.ml estimator, got a {type(estimator).__name__}"
        )
    return (
        estimator
        if isinstance(estimator, Regressor)
        else MLlibRegressor(estimator=estimator)
    )


@dataclass
class MLlibRegressionModel(RegressionModel):
    """Wraps a fitted `model` whose feature vectors follow the order of `coefficients`.

    `reported` holds its feature importances, if any. `model` is None if the training set was empty.
    """

    model: Transformer | None = None
    reported: dict[str, float] | None = None
    vector_column: str = _DEFAULT_COLUMN_PARAMS["featuresCol"]
    prediction_column: str = _DEFAULT_COLUMN_PARAMS["predictionCol"]

    @property
    def importances(self) -> dict[str, float]:
        if self.model is None or None not in self.coefficients.values():
            return super().importances
        if self.reported is None:
            raise TypeError(
                f"a {type(self.model).__name__} has no coefficients or importances"
            )
        return self.reported

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        if self.model is None:
            return df.withColumn(output_column, lit(None).cast("double"))
        features = list(self.coefficients)
        # Nest the input columns in a struct to avoid name collisions with the model's columns.
        assembled_df = df.select(
            struct(df["*"]).alias("_row"),
            expr(all_finite_sql(double_array_sql(features))).alias("_is_complete"),
            _assemble_vector(features, self.vector_column),
        )
        prediction = when(
            col("_is_complete"), column(self.prediction_column).cast("double")
        )
        scored_df = self.model.transform(assembled_df).select(
            "_row.*", prediction.alias("_predicted")
        )
        return scored_df.withColumn(output_column, col("_predicted")).drop("_predicted")


@dataclass
class MLlibRegressor(Regressor):
    """Fits any `pyspark.ml` estimator on named columns.

    These estimators scan their input many times, and feature elimination refits them repeatedly,
    so the training data is staged once and each fit reads only the columns it needs.
    """

    estimator: Estimator | None = None

    def solve(self, training: TrainingSet) -> MLlibRegressionModel:
        features = training.features
        train_df = training.staged_rows
        if train_df.isEmpty():
            return MLlibRegressionModel(dict.fromkeys(features))
        vector_column, label_column, prediction_column = (
            _get_column_param(self.estimator, name) for name in _DEFAULT_COLUMN_PARAMS
        )
        target = column(training.target).cast("double").alias(label_column)
        # Copy the estimator, since concurrent fits must not share MLlib's Java object.
        model = self.estimator.copy().fit(
            train_df.select(_assemble_vector(features, vector_column), target)
        )

        def get_values_by_feature(attribute: str) -> dict[str, float] | None:
            values = getattr(getattr(model, "bestModel", model), attribute, None)
            return (
                None
                if values is None
                else {f: float(values[i]) for i, f in enumerate(features)}
            )

        coefficients = get_values_by_feature("coefficients") or dict.fromkeys(features)
        importances = get_values_by_feature("featureImportances")
        return MLlibRegressionModel(
            coefficients, model, importances, vector_column, prediction_column
        )


def _get_column_param(estimator: Params, param_name: str) -> str:
    """Resolve a column param, falling back to a tuner's nested `estimator`, then the default."""
    if estimator.hasParam(param_name):
        return estimator.getOrDefault(param_name)
    if estimator.hasParam("estimator"):
        return _get_column_param(estimator.getOrDefault("estimator"), param_name)
    return _DEFAULT_COLUMN_PARAMS[param_name]


def _assemble_vector(features: list[str], name: str) -> Column:
    """Build a vector column, filling missing values with 0. The size metadata saves MLlib a job."""
    values = expr(
        f"array({', '.join(f'coalesce({finite_sql(f)}, 0D)' for f in features)})"
    )
    return array_to_vector(values).alias(
        name, metadata={"ml_attr": {"num_attrs": len(features)}}
    )
