"""Streaming error metrics and regressions. Per-group state holds a few moments, not raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, sqrt, to_date

from plumbline.functions import metrics
from plumbline.functions.statistics import correlation, variance
from plumbline.operators.missing import filter_complete_rows
from plumbline.operators.regression import fit_lines
from plumbline.sources.store import Store
from plumbline.streaming.feeds import deduplicate_stream, maintain_aggregate, read_feed

VALUATION_SCHEMA = """
    valuation_id bigint, model_name string, scored_at timestamp_ntz, tax_value double,
    estimate double
"""
BILL_SCHEMA = "restaurant_id bigint, total_bill double, tip double"


def stream_daily_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain error metrics per external model and scoring date in the `daily_errors` table.

    Each valuation is counted once under its scoring date, even if it arrives late or repeatedly.
    This rules out a watermark, so the state store retains every valuation ID.
    """
    feed = read_feed(spark, data_dir, "valuations", VALUATION_SCHEMA)
    valid_df = filter_complete_rows(feed, ["tax_value", "estimate"]).where(
        "scored_at IS NOT NULL"
    )
    actual = col("tax_value")
    estimate = col("estimate")
    daily_errors_df = (
        deduplicate_stream(valid_df, "valuation_id")
        .groupBy("model_name", to_date("scored_at").alias("scored_on"))
        .agg(
            count("*").alias("n"),
            avg(metrics.residual(actual, estimate)).alias("mean_residual"),
            metrics.rmse(actual, estimate).alias("rmse"),
            sqrt(variance(actual)).alias("baseline_rmse"),
        )
    )
    store = Store(spark, output_dir)
    return maintain_aggregate(
        daily_errors_df, store, "daily_errors", by=["model_name", "scored_on"]
    )


def stream_running_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a per-restaurant linear regression of tip on total bill in the `tip_lines` table."""
    bills_df = read_feed(spark, data_dir, "tips", BILL_SCHEMA)
    r = correlation(col("sxx"), col("syy"), col("sxy"))
    fits_df = fit_lines(bills_df, "total_bill", "tip", by="restaurant_id").select(
        "restaurant_id",
        "n",
        col("mean_y").alias("mean_tip"),
        "slope",
        "intercept",
        (r * r).alias("r2"),
    )
    return maintain_aggregate(
        fits_df, Store(spark, output_dir), "tip_lines", by="restaurant_id"
    )
