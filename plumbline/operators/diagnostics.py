"""Model diagnostics: aggregates for residual plots and fit plots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from plumbline.functions.columns import column, double
from plumbline.functions.scalar import Range, bin_index
from plumbline.functions.statistics import mean, sample_stddev
from plumbline.operators.evaluation import BASELINE_COL
from plumbline.operators.missing import filter_complete_rows
from plumbline.operators.profiling import column_ranges
from plumbline.operators.regression import PREDICTION, LinearModel, fit_lines
from plumbline.operators.relational import explode_variants


def line_predictions(
    df: DataFrame, x: str, y: str
) -> tuple[DataFrame, dict[str, Range]]:
    """Return the complete rows with linear and mean-baseline predictions, and the x and y ranges.

    The ranges are computed during the fit, which saves the operators below an extra pass.
    """
    line = fit_lines(df, x, y).first()
    scored = LinearModel({x: line.slope}, line.intercept).transform(
        filter_complete_rows(df, [x, y])
    )
    ranges = {x: (line.min_x, line.max_x), y: (line.min_y, line.max_y)}
    return scored.withColumn(BASELINE_COL, double(line.mean_y)), ranges


def residual_profile(
    df: DataFrame,
    actual: str,
    axes: Sequence[str] | Mapping[str, Range],
    predicted: str = PREDICTION,
    bins: int = 10,
) -> DataFrame:
    """Summarize the residuals in each non-empty bin along each axis.

    As in a residual plot, the residual here is actual minus predicted. `axes` names the columns to
    bin, optionally mapped to their precomputed ranges.
    """
    complete_df = filter_complete_rows(df, [actual, *axes])
    ranges = axes if isinstance(axes, Mapping) else column_ranges(complete_df, axes)
    binned = {
        name: {"bin": bin_index(column(name), bounds, bins)}
        for name, bounds in ranges.items()
    }
    residuals = filter_complete_rows(complete_df, predicted).select(
        (column(actual) - column(predicted)).cast("double").alias("residual"),
        explode_variants("axis", binned),
    )
    residual = col("residual")
    return residuals.groupBy("axis", "bin").agg(
        count("*").alias("n"),
        mean(residual).alias("mean_residual"),
        sample_stddev(residual).alias("std_residual"),
        F.min(residual).alias("min_residual"),
        F.max(residual).alias("max_residual"),
    )


def fit_curve(
    df: DataFrame, x: str, actual: str, x_range: Range | None = None, bins: int = 10
) -> DataFrame:
    """Return the mean actual, predicted and baseline values for each non-empty bin of x."""
    complete_df = filter_complete_rows(df, [x, actual])
    bin_col = bin_index(column(x), x_range or column_ranges(complete_df, [x])[x], bins)
    return complete_df.groupBy(bin_col.alias("bin")).agg(
        count("*").alias("n"),
        *[
            mean(column(c).cast("double")).alias(f"mean_{c}")
            for c in (x, actual, PREDICTION)
        ],
        mean(col(BASELINE_COL)).alias("baseline"),
    )
