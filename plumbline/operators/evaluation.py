"""Evaluate predictions against actual values and against a baseline.

A single aggregation, `compute_error_sums`, scans the data. Every report is a projection of its
small result. `regression.fit_lines` returns the same sums, so a line can be fitted and evaluated in
a single pass.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, sqrt, substring_index, try_divide, when

from plumbline.functions import metrics
from plumbline.functions.columns import Names, as_name_list, column, double
from plumbline.functions.scalar import snap_to_zero
from plumbline.functions.statistics import PERFECT_FIT_TOLERANCE, mean, variance
from plumbline.operators.deviance import IDENTITY
from plumbline.operators.missing import filter_complete_rows
from plumbline.operators.outside import as_regressor
from plumbline.operators.regression import PREDICTION, LinearModel, RegressionModel
from plumbline.operators.relational import explode_variants
from plumbline.operators.training import TrainingSet
from plumbline.sources.tables import create_small_table

BASELINE_COL = "yhat_baseline"

# The metrics that measure error. The others, ESS, TSS and R^2, measure significance.
ERROR_METRICS = ("SSE", "MSE", "RMSE")


def build_prediction_table(
    df: DataFrame,
    features: Names,
    target: str,
    estimator: Estimator | Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Fit on the complete rows and add the prediction, the mean baseline and both residuals.

    Accepts any estimator supported by `as_regressor`. Multiple named estimators share the fitting
    pass where possible. Each produces one row per input row, labeled in the `estimator` column.
    """
    training = TrainingSet.of(df, as_name_list(features), target)
    if isinstance(estimator, Mapping):
        pred_df = training.rows
        outputs = {name: f"_fit_{i}" for i, name in enumerate(estimator)}
        for name, output_col in outputs.items():
            pred_df = (
                as_regressor(estimator[name])
                .solve(training)
                .predict(pred_df, output_col)
            )
        fits = {
            name: {PREDICTION: col(output_col)} for name, output_col in outputs.items()
        }
        pred_df = pred_df.select("*", explode_variants("estimator", fits)).drop(
            *outputs.values()
        )
    else:
        pred_df = as_regressor(estimator).solve(training).transform(training.rows)
    baseline = double(training.target_mean)
    residual = metrics.residual(column(target), col(PREDICTION))
    baseline_residual = metrics.residual(column(target), baseline)
    return pred_df.withColumns(
        {
            BASELINE_COL: baseline,
            "residual": residual,
            "residual_sq": residual * residual,
            "residual_baseline": baseline_residual,
            "residual_baseline_sq": baseline_residual * baseline_residual,
        }
    )


def compute_error_sums(
    df: DataFrame,
    actual: str,
    predicted: str = PREDICTION,
    by: Names = (),
    baseline: str | None = None,
) -> DataFrame:
    """Compute n, sse, ess, tss and explained_variance per group, over rows with finite inputs.

    If `baseline` names a column of baseline predictions, also compute baseline_sse and
    baseline_ess. Otherwise, the reports use each group's mean as the baseline.
    """
    y = column(actual).cast("double")
    yhat = column(predicted).cast("double")
    agg_exprs = {
        "n": count("*"),
        "sse": metrics.sse(y, yhat),
        "ess": metrics.ess(y, yhat),
        "tss": metrics.tss(y),
        "explained_variance": metrics.explained_variance(y, yhat),
    }
    required_cols = [actual, predicted]
    if baseline:
        required_cols.append(baseline)
        agg_exprs["baseline_sse"] = metrics.sse(y, column(baseline).cast("double"))
        agg_exprs["baseline_ess"] = metrics.ess(y, column(baseline).cast("double"))
    grouped = filter_complete_rows(df, required_cols).groupBy(
        *map(column, as_name_list(by))
    )
    return grouped.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])


class ModelSums(NamedTuple):
    """A model's sums of squares on a dataset. They are None if there are no rows or no fit."""

    n: int
    sse: float | None = None
    ess: float | None = None
    tss: float | None = None


def compute_model_error_sums(dataset: TrainingSet, model: RegressionModel) -> ModelSums:
    """Compute a model's sums as in `compute_error_sums`, from moments for linear predictions."""
    is_linear = isinstance(model, LinearModel)
    if is_linear and (dataset.moments.n == 0 or model.intercept is None):
        return ModelSums(dataset.moments.n)
    if not is_linear or model.link != IDENTITY:
        sums = compute_error_sums(model.transform(dataset.rows), dataset.target)
        return ModelSums(*sums.select(*ModelSums._fields).first())
    moments = dataset.moments
    total = dataset.moments.deviations[-1] ** 2
    bias, error_var = moments.combined({**model.coefficients, dataset.target: -1.0})
    bias += model.intercept
    explained, unexplained = (
        moments.combined(model.coefficients)[1] + bias**2,
        error_var + bias**2,
    )
    unexplained = unexplained if unexplained > PERFECT_FIT_TOLERANCE * total else 0.0
    return ModelSums(
        moments.n, *(float(moments.n * s) for s in (unexplained, explained, total))
    )


def compute_estimator_error_sums(
    df: DataFrame, features: Names, target: str, estimators: Mapping[str, Estimator]
) -> DataFrame:
    """Fit each named estimator on the complete rows and return its in-sample sums of squares."""
    training = TrainingSet.of(df, as_name_list(features), target)
    fits = {
        name: as_regressor(estimator).solve(training)
        for name, estimator in estimators.items()
    }
    rows = [
        (name, *compute_model_error_sums(training, fit)) for name, fit in fits.items()
    ]
    schema = "estimator string, n bigint, sse double, ess double, tss double"
    return create_small_table(df.sparkSession, rows, schema)


def with_regression_metrics(sums: DataFrame) -> DataFrame:
    """Add MSE, RMSE, both R^2 variants and the baseline comparison, derived from the error sums."""
    if "baseline_sse" not in sums.columns:
        sums = sums.withColumns(
            {"baseline_sse": col("tss"), "baseline_ess": col("tss") * 0}
        )
    n, tss = col("n"), col("tss")
    mse = try_divide("sse", n)
    baseline_mse = try_divide("baseline_sse", n)
    rmse = sqrt(mse)
    baseline_rmse = sqrt(baseline_mse)
    return sums.withColumns(
        {
            "mse": mse,
            "rmse": rmse,
            "baseline_mse": baseline_mse,
            "baseline_rmse": baseline_rmse,
            "r2_explained": try_divide("ess", tss),
            "r2_standard": 1 - try_divide("sse", tss),
            "verdict": metrics.verdict(rmse, baseline_rmse),
            "is_better": metrics.beats_baseline(rmse, baseline_rmse),
        }
    )


def regression_errors(
    df: DataFrame,
    actual: str,
    predicted: str = PREDICTION,
    by: Names = (),
    baseline: str | None = None,
) -> DataFrame:
    """Return all metrics from `compute_error_sums` and `with_regression_metrics`.

    R^2 and explained variance scores within 1e-9 of 0 are reported as 0.
    """
    metrics_df = with_regression_metrics(
        compute_error_sums(df, actual, predicted, by, baseline)
    )
    score_cols = ("r2_explained", "r2_standard", "explained_variance")
    return metrics_df.withColumns(
        {name: snap_to_zero(col(name)) for name in score_cols}
    )


def baseline_errors(df: DataFrame, actual: str, by: Names = ()) -> DataFrame:
    """Compute n, the mean as `baseline`, and that baseline's sse, mse and rmse per group."""
    complete_df = filter_complete_rows(df, actual)
    y = column(actual).cast("double")
    # Shift the column by one of its own values so that a large offset does not cost precision.
    first_row = None if by else complete_df.select(y).first()
    offset = first_row[0] if first_row else 0.0
    return complete_df.groupBy(*map(column, as_name_list(by))).agg(
        count("*").alias("n"),
        (offset + mean(y - offset)).alias("baseline"),
        metrics.tss(y - offset).alias("sse"),
        variance(y - offset).alias("mse"),
        sqrt(variance(y - offset)).alias("rmse"),
    )


def compare_models(
    df: DataFrame,
    actual: str,
    label: str,
    predictions: Mapping[object, Column],
    by: Names = (),
) -> DataFrame:
    """Compute n, rmse and r2 (1 - SSE/TSS) per model and group of complete rows, in one scan."""
    variants = {
        name: {PREDICTION: prediction} for name, prediction in predictions.items()
    }
    y = column(actual).cast("double")
    yhat = col(PREDICTION)
    by = [column(name) for name in as_name_list(by)]
    pred_df = df.select(*by, column(actual), explode_variants(label, variants))
    return pred_df.groupBy(column(label), *by).agg(
        count("*").alias("n"),
        metrics.rmse(y, yhat).alias("rmse"),
        metrics.r2_standard(y, yhat).alias("r2"),
    )


def _model_and_baseline_metrics() -> dict[str, tuple[Column, Column]]:
    """Map each metric to (model, baseline) expressions over `with_regression_metrics` output."""
    return {
        "SSE": (col("sse"), col("baseline_sse")),
        "MSE": (col("mse"), col("baseline_mse")),
        "RMSE": (col("rmse"), col("baseline_rmse")),
        "ESS": (col("ess"), col("baseline_ess")),
        "TSS": (col("tss"), col("baseline_ess") + col("baseline_sse")),
        "R^2": (col("r2_explained"), try_divide("baseline_ess", "tss")),
    }


def baseline_comparison(sums: DataFrame, by: Names = ()) -> DataFrame:
    """Compare the model with the baseline on each error metric, and include the model's r2."""
    variants = {
        metric: {
            "model_error": model,
            "baseline_error": baseline,
            "better_than_baseline": metrics.beats_baseline(model, baseline),
            "r2": col("r2_standard"),
        }
        for metric, (model, baseline) in _model_and_baseline_metrics().items()
        if metric in ERROR_METRICS
    }
    return with_regression_metrics(sums).select(
        *map(column, as_name_list(by)), explode_variants("metric", variants)
    )


def stacked_metrics(sums: DataFrame, by: Names = ()) -> DataFrame:
    """Unpivot the metrics into twelve (metric, metric_value) rows per group.

    The model's error metrics also get error_delta, the model error minus the baseline error.
    """
    variants = {}
    for metric, (model, baseline) in _model_and_baseline_metrics().items():
        delta = model - baseline if metric in ERROR_METRICS else double(None)
        variants[metric] = {"metric_value": model, "error_delta": delta}
        variants[f"{metric}_baseline"] = {
            "metric_value": baseline,
            "error_delta": double(None),
        }
    return with_regression_metrics(sums).select(
        *map(column, as_name_list(by)), explode_variants("metric", variants)
    )


def metric_tables(sums: DataFrame, by: Names = ()) -> tuple[DataFrame, DataFrame]:
    """Split `stacked_metrics` into error and significance tables with separate baseline columns."""
    stacked_df = stacked_metrics(sums, by)
    metric = col("metric")
    value = col("metric_value")
    is_baseline = metric.endswith("_baseline")
    is_error = substring_index(metric, "_", 1).isin(*ERROR_METRICS)
    model = when(~is_baseline, value)
    baseline = when(is_baseline, value)
    key_cols = [*map(column, as_name_list(by)), metric]
    errors_df = stacked_df.where(is_error).select(
        *key_cols,
        model.alias("model_error"),
        "error_delta",
        baseline.alias("baseline_error"),
    )
    significance_df = stacked_df.where(~is_error).select(
        *key_cols,
        model.alias("model_significance"),
        baseline.alias("baseline_significance"),
    )
    return errors_df, significance_df
