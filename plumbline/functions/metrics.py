"""Regression metrics for use in any `agg` over rows with both an actual and a predicted value.

`operators.evaluation.regression_errors` filters to those rows and computes all metrics in one pass.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from plumbline.functions.statistics import variance

# Labels for the outcome of comparing a model with its baseline.
BETTER = "Better than baseline"
SAME = "Same as baseline"
WORSE = "Worse than baseline"

# Relative tolerance for treating errors as equal, since summation order varies between runs.
_TIE_TOLERANCE = 1e-9


def residual(actual: Column, predicted: Column) -> Column:
    """Return predicted minus actual per row, which is positive where the model overestimates."""
    return predicted - actual


def sse(actual: Column, predicted: Column) -> Column:
    """Return the sum of squared errors."""
    error = residual(actual, predicted)
    return F.sum(error * error)


def mse(actual: Column, predicted: Column) -> Column:
    """Return the mean squared error."""
    return try_divide(sse(actual, predicted), count(residual(actual, predicted)))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    return sqrt(mse(actual, predicted))


def tss(actual: Column) -> Column:
    """Return the total sum of squares, which equals the SSE of always predicting the mean."""
    return count(actual) * variance(actual)


def ess(actual: Column, predicted: Column) -> Column:
    """Return the explained sum of squares in one pass, as n * (prediction variance + bias^2)."""
    bias = avg(residual(actual, predicted))
    return count(actual) * (variance(predicted) + bias * bias)


def r2_explained(actual: Column, predicted: Column) -> Column:
    """Return R^2 as ESS/TSS, which can exceed 1 except for a least-squares fit on the same rows."""
    return try_divide(ess(actual, predicted), tss(actual))


def r2_standard(actual: Column, predicted: Column) -> Column:
    """Return R^2 as 1 - SSE/TSS, which is negative for a model worse than predicting the mean."""
    return 1 - try_divide(sse(actual, predicted), tss(actual))


def explained_variance(actual: Column, predicted: Column) -> Column:
    """Return the explained variance score, which is `r2_standard` ignoring constant bias."""
    return 1 - try_divide(var_pop(residual(actual, predicted)), variance(actual))


def mean_tweedie_deviance(actual: Column, predicted: Column, power: float) -> Column:
    """Return the mean Tweedie deviance for a variance power other than 1 or 2. Power 0 is `mse`."""
    if power == 0:
        return mse(actual, predicted)
    half_deviance = (
        F.pow(greatest(actual, lit(0.0)), 2 - power) / ((1 - power) * (2 - power))
        - actual * F.pow(predicted, 1 - power) / (1 - power)
        + F.pow(predicted, 2 - power) / (2 - power)
    )
    # Rounding error can make the deviance of a perfect prediction slightly negative.
    return avg(2 * when(half_deviance < 0, 0.0).otherwise(half_deviance))


def beats_baseline(model_error: Column, baseline_error: Column) -> Column:
    """Check if the model's error is lower by more than the tolerance; false if either is null."""
    return coalesce(
        baseline_error - model_error > _TIE_TOLERANCE * baseline_error, lit(False)
    )


def verdict(model_error: Column, baseline_error: Column) -> Column:
    """Label the model BETTER, SAME or WORSE against the baseline; null if either error is null."""
    return (
        when(beats_baseline(model_error, baseline_error), BETTER)
        .when(beats_baseline(baseline_error, model_error), WORSE)
        .when(model_error.isNotNull() & baseline_error.isNotNull(), SAME)
    )
