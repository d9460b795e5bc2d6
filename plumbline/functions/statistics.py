"""Aggregate expressions for moments and the statistics derived from them.

Spark's running variance can be slightly nonzero for a constant column after merging partitions, and
dividing by that rounding error gives meaningless results. These aggregates compare min and max to
detect constants exactly. Spark evaluates identical aggregates once, so combining them adds no cost.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from plumbline.functions.scalar import clip

# A correlation counts as perfect when 1 - r^2 is below this.
PERFECT_FIT_TOLERANCE = 1e-12


def is_non_constant(value: Column) -> Column:
    """Check whether the non-null values differ; null if there are none."""
    return F.min(value) < F.max(value)


def mean(value: Column) -> Column:
    """Return the mean, with no rounding error for a constant column."""
    return when(is_non_constant(value), avg(value)).otherwise(F.min(value))


def variance(value: Column) -> Column:
    """Return the population variance; exactly 0 for a constant column."""
    return var_pop(value) * is_non_constant(value).cast("int")


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation; exactly 0 if constant, null for fewer than 2 values."""
    return stddev_samp(value) * is_non_constant(value).cast("int")


def regression_moments(x: Column, y: Column) -> list[Column]:
    """Return aggregates for n, mean_x, mean_y and the centered sums sxx, syy and sxy.

    `x` and `y` must be null on the same rows.
    """
    n = count(x)
    return [
        n.alias("n"),
        mean(x).alias("mean_x"),
        mean(y).alias("mean_y"),
        (n * variance(x)).alias("sxx"),
        (n * variance(y)).alias("syy"),
        (
            n
            * when(is_non_constant(x) & is_non_constant(y), covar_pop(x, y)).otherwise(
                0.0
            )
        ).alias("sxy"),
    ]


def correlation(sxx: Column, syy: Column, sxy: Column) -> Column:
    """Compute Pearson's r from centered sums; null if either variable is constant."""
    return clip(try_divide(sxy, sqrt(sxx) * sqrt(syy)), -1.0, 1.0)


def t_statistic(r: Column, n: Column) -> Column:
    """Compute the t statistic of a correlation over n pairs; null for n < 3 or a perfect fit."""
    unexplained = 1 - r * r
    return when(
        (n >= 3) & (unexplained >= PERFECT_FIT_TOLERANCE),
        r * sqrt((n - 2) / unexplained),
    )
