"""Evaluate the tip and mileage regressions and the valuations from external models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from plumbline.functions import metrics
from plumbline.operators import diagnostics
from plumbline.operators.evaluation import (
    baseline_comparison,
    baseline_errors,
    compute_error_sums,
    compute_estimator_error_sums,
    metric_tables,
    regression_errors,
    stacked_metrics,
    with_regression_metrics,
)
from plumbline.operators.grouping import top_per_group
from plumbline.operators.missing import filter_complete_rows
from plumbline.operators.regression import fit_lines
from plumbline.operators.relational import union_with_source, union_tables
from plumbline.plans.inputs import PARCEL_ID, POSTAL_AREA, ROLL_TABLE, ASSESSED_VALUE
from plumbline.plans.modeling import default_estimators
from plumbline.session import run_concurrently_by_name
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table, create_small_table

MODEL_COLUMN = "model_name"

# Maps each standard target column to its source table.
TARGET_TABLES = {
    ASSESSED_VALUE: ROLL_TABLE,
    "tip": "tips",
    "hwy": "vehicles",
    "fertility": "districts",
}


def _load_scored_valuations(
    spark: SparkSession, data_dir: str, also: Sequence[str] = ()
) -> DataFrame:
    """Load and deduplicate the valuations that have both an estimate and an actual value.

    Duplicate records match on every column, so only the required columns are shuffled.
    """
    scored_df = filter_complete_rows(
        read_table(spark, data_dir, "valuations"), ["tax_value", "estimate"]
    )
    return scored_df.select(
        "valuation_id", MODEL_COLUMN, "tax_value", "estimate", *also
    ).distinct()


def tip_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress tip on total bill and report errors and significance against the mean baseline.

    Also writes the report as separate `errors` and `significance` tables.
    """
    fit_df = fit_lines(read_table(spark, data_dir, "tips"), "total_bill", "tip")
    errors_df, significance_df = metric_tables(
        create_small_table(spark, [fit_df.first()], fit_df.schema)
    )
    Store(spark, output_dir).write_all(
        {"errors": lambda: errors_df, "significance": lambda: significance_df}
    )
    return union_tables(errors_df, significance_df)


def estimator_metrics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    estimator: str | None = None,
    estimators: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Regress tip on total bill and report twelve metrics per estimator against the mean baseline.

    `estimator` selects one of `estimators` (by default ols, lasso and tweedie). If it is omitted,
    all are fitted in a single pass. Also writes the `errors` and `significance` tables.
    """
    estimators = estimators or default_estimators()
    if estimator and estimator not in estimators:
        raise ValueError(
            f"unknown estimator {estimator!r}; choose one of {list(estimators)}"
        )
    selected = {estimator: estimators[estimator]} if estimator else estimators
    sums_df = compute_estimator_error_sums(
        read_table(spark, data_dir, "tips"), "total_bill", "tip", selected
    )
    errors_df, significance_df = metric_tables(sums_df, by="estimator")
    Store(spark, output_dir).write_all(
        {"errors": lambda: errors_df, "significance": lambda: significance_df}
    )
    return stacked_metrics(sums_df, by="estimator")


def mean_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's mean and the baseline errors from always predicting that mean."""

    def compute_errors(target: str) -> DataFrame:
        return baseline_errors(
            read_table(spark, data_dir, TARGET_TABLES[target]), target
        )

    return union_with_source(
        "target", run_concurrently_by_name(spark, TARGET_TABLES, compute_errors)
    )


def tip_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tip regression with the mean baseline on each metric."""
    return baseline_comparison(
        fit_lines(read_table(spark, data_dir, "tips"), "total_bill", "tip")
    )


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tip regression's residuals by total bill and by actual tip."""
    tips_df = read_table(spark, data_dir, "tips")
    predictions_df, ranges = diagnostics.line_predictions(tips_df, "total_bill", "tip")
    return diagnostics.residual_profile(predictions_df, "tip", ranges)


def tip_fit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual, fitted and baseline tips by total bill."""
    tips_df = read_table(spark, data_dir, "tips")
    predictions_df, ranges = diagnostics.line_predictions(tips_df, "total_bill", "tip")
    return diagnostics.fit_curve(
        predictions_df, "total_bill", "tip", ranges["total_bill"]
    )


def mileage_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress highway mileage on engine size and compare the fit with the mean baseline."""
    metrics_df = with_regression_metrics(
        fit_lines(read_table(spark, data_dir, "vehicles"), "displ", "hwy")
    )
    return metrics_df.withColumnRenamed("r2_explained", "r2").select(
        *["n", "slope", "intercept", "sse", "ess", "tss"],
        *["mse", "rmse", "baseline_rmse", "r2", "verdict"],
    )


def fit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual, fitted and baseline mileage by engine size."""
    vehicles_df = read_table(spark, data_dir, "vehicles")
    predictions_df, ranges = diagnostics.line_predictions(vehicles_df, "displ", "hwy")
    return diagnostics.fit_curve(predictions_df, "displ", "hwy", ranges["displ"])


def mileage_residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mileage regression's residuals by engine size to reveal nonlinearity."""
    vehicles_df = read_table(spark, data_dir, "vehicles")
    predictions_df, ranges = diagnostics.line_predictions(vehicles_df, "displ", "hwy")
    return diagnostics.residual_profile(
        predictions_df, "hwy", {"displ": ranges["displ"]}
    ).drop("axis")


def valuation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and goodness-of-fit metrics for each external model."""
    errors_df = regression_errors(
        _load_scored_valuations(spark, data_dir), "tax_value", "estimate", MODEL_COLUMN
    )
    return errors_df.select(
        *[MODEL_COLUMN, "n", "sse", "mse", "rmse", "ess", "tss"],
        *["r2_explained", "r2_standard", "explained_variance"],
    )


def valuation_baseline_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each external model outperforms the mean baseline of the rows it scored."""
    errors_df = regression_errors(
        _load_scored_valuations(spark, data_dir), "tax_value", "estimate", MODEL_COLUMN
    )
    return errors_df.select(
        MODEL_COLUMN,
        "n",
        "rmse",
        "baseline_sse",
        "baseline_mse",
        "baseline_rmse",
        "verdict",
        "is_better",
    )


def valuation_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each external model with its owner-supplied baseline on twelve metrics."""
    valuations_df = _load_scored_valuations(spark, data_dir, also=["baseline_estimate"])
    sums_df = compute_error_sums(
        valuations_df,
        "tax_value",
        "estimate",
        MODEL_COLUMN,
        baseline="baseline_estimate",
    )
    return stacked_metrics(sums_df, MODEL_COLUMN)


def valuation_errors_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's mean residual (bias) and RMSE by postal area."""
    actual = col("tax_value")
    estimate = col("estimate")
    # Pre-aggregate to one row per parcel and model so frequently valued parcels don't skew the join.
    parcel_errors_df = (
        _load_scored_valuations(spark, data_dir, also=[PARCEL_ID])
        .groupBy(PARCEL_ID, MODEL_COLUMN)
        .agg(
            count("*").alias("n"),
            F.sum(metrics.residual(actual, estimate)).alias("total"),
            metrics.sse(actual, estimate).alias("sse"),
        )
    )
    postal_areas_df = read_table(spark, data_dir, ROLL_TABLE).select(
        PARCEL_ID, POSTAL_AREA
    )
    return (
        parcel_errors_df.join(postal_areas_df, PARCEL_ID, "left")
        .groupBy(MODEL_COLUMN, POSTAL_AREA)
        .agg(
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("mean_residual"),
            sqrt(F.sum("sse") / F.sum("n")).alias("rmse"),
        )
    )


def largest_residuals(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top k predictions by absolute residual for each external model."""
    residual = metrics.residual(col("tax_value"), col("estimate"))
    valuations_df = _load_scored_valuations(
        spark, data_dir, also=[PARCEL_ID]
    ).withColumn("residual", residual)
    sort_order = [F.abs("residual").desc(), "valuation_id"]
    return top_per_group(
        valuations_df, MODEL_COLUMN, sort_order, k, "error_rank"
    ).select(
        "valuation_id",
        MODEL_COLUMN,
        "error_rank",
        PARCEL_ID,
        "tax_value",
        "estimate",
        "residual",
    )
