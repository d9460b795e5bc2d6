"""Model selection by k-fold cross-validation, for built-in and `pyspark.ml` estimators.

A single pass computes factorized moments per fold. A fold's training moments are merged from the
other folds, and its holdout errors are derived from its own moments. Least squares, ridge and lasso
therefore need only one scan for any number of folds and candidates, including the final refit. For
MLlib estimators, the rows are staged once with their fold assignments and all fits read that table,
with folds running concurrently.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from math import sqrt

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, expr, inline, lit, struct

from plumbline.functions.columns import column, finite_sql, literal, sum_sql
from plumbline.operators.deviance import LOG
from plumbline.operators.evaluation import ModelSums, compute_model_error_sums
from plumbline.operators.moments import Moments, collect_moments_by
from plumbline.operators.outside import MLlibRegressor, as_regressor
from plumbline.operators.regression import (
    PREDICTION,
    LinearModel,
    RegressionModel,
    Regressor,
)
from plumbline.operators.scaling import LinearScalerModel, StandardScaler
from plumbline.operators.schema import select_columns
from plumbline.operators.splits import FOLD
from plumbline.operators.training import TrainingSet
from plumbline.session import run_concurrently
from plumbline.sources.scratch import staged
from plumbline.sources.tables import create_small_table

# Relative tolerance within which squared errors are considered tied.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CrossValidation:
    """The out-of-fold model and its holdout error sums for each fold and candidate.

    Each model standardizes features using its own training rows and predicts from raw features.
    A model that fails to predict any holdout row gets no error sums for that fold and ranks last.
    """

    rows: DataFrame
    training: TrainingSet
    candidates: Mapping[object, Regressor]
    fits: list[list[RegressionModel]]
    sums: list[list[ModelSums]]

    @classmethod
    def of(
        cls, training: TrainingSet, n_folds: int, candidates: Mapping[object, Estimator]
    ) -> "CrossValidation":
        """Cross-validate named candidates on rows with a `fold` column from 1 to `n_folds`."""
        if not candidates:
            raise ValueError("cross-validation needs at least one candidate")
        regressors = {
            name: as_regressor(estimator) for name, estimator in candidates.items()
        }
        is_staged = any(
            isinstance(regressor, MLlibRegressor) for regressor in regressors.values()
        )
        df = training.rows
        if is_staged:
            df = staged(select_columns(df, [*training.columns, FOLD]))
        fold_moments = collect_moments_by(
            df, training.columns, FOLD, range(1, n_folds + 1)
        )
        full_set = TrainingSet(
            df,
            training.features,
            training.target,
            Moments.pooled(fold_moments),
            is_staged=is_staged,
        )

        def evaluate_fold(i: int) -> tuple[list[RegressionModel], list[ModelSums]]:
            is_holdout = col(FOLD) == i + 1
            train_moments = Moments.pooled(fold_moments[:i] + fold_moments[i + 1 :])
            train_set, scaler = full_set.where(~is_holdout, train_moments).scaled()
            models = [
                _unscale_model(regressor.solve(train_set), scaler)
                for regressor in regressors.values()
            ]
            return models, [
                _get_complete_holdout_sums(
                    full_set.where(is_holdout, fold_moments[i]), model
                )
                for model in models
            ]

        fold_results = run_concurrently(
            df.sparkSession, *[partial(evaluate_fold, i) for i in range(n_folds)]
        )
        return cls(training.rows, full_set, regressors, *map(list, zip(*fold_results)))

    @property
    def chosen(self) -> object:
        """The name of the candidate with the lowest holdout squared error. Ties go to the last."""
        sse_totals = [
            sum(
                float("inf") if sums.sse is None else sums.sse
                for sums in sums_by_fold
                if sums.n
            )
            for sums_by_fold in zip(*self.sums)
        ]
        tie_threshold = min(sse_totals) * (1 + _TIE_TOLERANCE)
        return [
            name
            for name, sse in zip(self.candidates, sse_totals)
            if sse <= tie_threshold
        ][-1]

    def refit(self) -> PipelineModel:
        """Fit the scaler and the `chosen` candidate on all rows and return them as a pipeline."""
        scaled_set, scaler = self.training.scaled(StandardScaler())
        return PipelineModel([scaler, self.candidates[self.chosen].solve(scaled_set)])

    def errors(self, candidate_col: str) -> DataFrame:
        """Return n and holdout rmse per fold and candidate, named in `candidate_col`."""
        rows = [
            (index, fold, sums.n, None if sums.sse is None else sqrt(sums.sse / sums.n))
            for fold, sums_by_candidate in enumerate(self.sums, start=1)
            for index, sums in enumerate(sums_by_candidate)
        ]
        schema = f"place int, {FOLD} int, n bigint, rmse double"
        errors_df = create_small_table(self.training.rows.sparkSession, rows, schema)
        candidate_name = lit(list(self.candidates))[col("place")].alias(candidate_col)
        return errors_df.select(candidate_name, FOLD, "n", "rmse")

    def predictions(self, candidate_col: str) -> DataFrame:
        """Return each row's out-of-fold `yhat` once per candidate, named in `candidate_col`."""
        linear_indices, prediction_dfs = [], []
        for index, models_by_fold in enumerate(zip(*self.fits)):
            if all(isinstance(model, LinearModel) for model in models_by_fold):
                linear_indices.append(index)
                continue
            for fold, model in enumerate(models_by_fold, start=1):
                scored_df = model.predict(
                    self.rows.where(col(FOLD) == fold), PREDICTION
                )
                prediction_dfs.append(scored_df.withColumn("_place", lit(index)))
        if linear_indices:
            prediction_dfs.append(self._linear_predictions(linear_indices))
        candidate_name = lit(list(self.candidates))[col("_place")]
        return (
            reduce(DataFrame.unionByName, prediction_dfs)
            .withColumn(candidate_col, candidate_name)
            .drop("_place")
        )

    def _linear_predictions(self, candidate_indices: list[int]) -> DataFrame:
        """Score linear candidates with one expression, looking up weights by fold and `_place`."""

        def to_struct(index: int, model: LinearModel) -> dict:
            weights = [weight for _, weight in model.terms]
            return {"_place": index, "_is_log": model.link == LOG, "_terms": weights}

        params = [
            [to_struct(index, models[index]) for index in candidate_indices]
            for models in self.fits
        ]
        fields = "_place: int, _is_log: boolean, _terms: array<double>"
        fold_params = inline(
            element_at(literal(params, f"array<array<struct<{fields}>>>"), col(FOLD))
        )
        terms = enumerate(["1D", *map(finite_sql, self.training.features)])
        linear_predictor = expr(
            sum_sql([f"get(_terms, {i}) * {term}" for i, term in terms])
        )
        exploded_df = self.rows.select("*", fold_params).withColumn(
            "_total", linear_predictor
        )
        scored_df = exploded_df.withColumn(
            PREDICTION, expr("IF(_is_log, exp(_total), _total)")
        )
        return scored_df.drop("_is_log", "_terms", "_total")


@dataclass
class _ScaledModel(RegressionModel):
    """Applies `scaler` before a `model` fitted on z-scores. The output keeps the raw features."""

    scaler: LinearScalerModel
    model: RegressionModel

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        features_df = df.select(
            struct(df["*"]).alias("_raw"), *map(column, self.coefficients)
        )
        scored_df = self.model.predict(self.scaler.transform(features_df), "_scored")
        result_df = scored_df.select("_raw.*", "_scored")
        return result_df.withColumn(output_col, col("_scored")).drop("_scored")


def _unscale_model(
    model: RegressionModel, scaler: LinearScalerModel
) -> RegressionModel:
    """Convert a model fitted on z-scores into an equivalent model that takes raw features."""
    if not isinstance(model, LinearModel):
        return _ScaledModel(dict.fromkeys(model.coefficients), scaler, model)
    if model.intercept is None:
        return model
    weights = {
        name: weight / scaler.spreads[name]
        for name, weight in model.coefficients.items()
    }
    shift = sum(weight * scaler.centers[name] for name, weight in weights.items())
    return LinearModel(weights, model.intercept - shift, model.link)


def _get_complete_holdout_sums(
    holdout_set: TrainingSet, model: RegressionModel
) -> ModelSums:
    sums = compute_model_error_sums(holdout_set, model)
    return (
        sums
        if sums.n == holdout_set.moments.n > 0
        else ModelSums(holdout_set.moments.n)
    )
