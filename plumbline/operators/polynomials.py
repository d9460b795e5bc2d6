"""Least squares on polynomial and interaction terms, which are inherently nearly collinear."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations_with_replacement
from math import comb

import numpy as np
from pyspark.sql import DataFrame

from plumbline.functions.columns import double_sql, finite, quoted
from plumbline.operators.least_squares import RANK_CUTOFF
from plumbline.operators.missing import filter_complete_rows
from plumbline.operators.moments import Moments, collect_moments
from plumbline.operators.regression import INTERCEPT, Estimates
from plumbline.operators.schema import with_expressions
from plumbline.operators.training import TrainingSet
from plumbline.sources.tables import create_small_table


def with_interactions(training: TrainingSet, degree: int = 2) -> TrainingSet:
    """Add every product of up to `degree` features to the training set, named like `a*a` and `a*b`.

    The moments are computed in one pass that reads only the original columns. The products are also
    added to the DataFrame, but Spark evaluates only those that are selected downstream.
    """
    products = {
        "*".join(factors): factors
        for size in range(2, degree + 1)
        for factors in combinations_with_replacement(sorted(training.features), size)
    }
    if name_collisions := sorted(set(products).intersection(training.columns)):
        raise ValueError(f"products would be named like the columns {name_collisions}")
    terms = {name: (name,) for name in training.features} | products
    moments = collect_moments(
        training.rows, terms | {training.target: (training.target,)}
    )
    # Treat a product as constant if it varies only by rounding error, such as the squared z-score
    # of a balanced binary feature.
    has_variance = moments.deviations > RANK_CUTOFF * np.abs(moments.means)
    has_variance[[name not in products for name in moments.columns]] = True
    moments = replace(moments, root=moments.root * has_variance)
    expanded_df = with_expressions(
        training.rows,
        {
            name: " * ".join(f"double({quoted(f)})" for f in factors)
            for name, factors in products.items()
        },
    )
    return TrainingSet(expanded_df, list(terms), training.target, moments)


def sequential_sums_of_squares(moments: Moments) -> np.ndarray:
    """Return the reduction in SSE from adding each linearly independent feature in order."""
    r_factor = np.linalg.qr(moments.root, mode="r")
    return moments.n * r_factor[: len(moments.columns) - 1, -1] ** 2


def polynomial_trend(
    df: DataFrame, target: str, x: str, degree: int, controls: Sequence[str] = ()
) -> DataFrame:
    """Regress the target on the `controls` and the powers of x up to `degree`, over complete rows.

    Returns one row per term, intercept first, with its ordinal, n, coefficient, std_error,
    ess_added (the sequential sum of squares) and f_added (ess_added over the residual variance).
    If the terms are collinear or leave no degrees of freedom, all statistics except n are null.

    Coefficients are reported for the raw powers. To avoid losing precision when forming the powers,
    x is shifted by one of its observed values for the fit, and the result is then expanded.
    """
    if degree < 1:
        raise ValueError(f"the degree is at least 1, got {degree}")
    complete_df = filter_complete_rows(df, [*controls, x, target])
    (origin,) = complete_df.select(finite(x)).first() or (0.0,)
    powers = {x if k == 1 else f"{x}^{k}": [x] * k for k in range(1, degree + 1)}
    terms = {name: [name] for name in controls} | powers
    shifted_df = with_expressions(
        complete_df, {x: f"double({quoted(x)}) - {double_sql(origin)}"}
    )
    moments = collect_moments(shifted_df, terms | {target: [target]})

    statistics = [(None,) * 4] * (len(terms) + 1)
    if moments.deviations[:-1].all() and (fit := Estimates.of(moments)):
        raw_fit = fit.combined(
            _binomial_expansion_matrix(origin, degree, len(controls))
        )
        ess_added = sequential_sums_of_squares(moments).tolist()
        f_added = [ess / fit.variance if fit.variance else None for ess in ess_added]
        statistics = zip(
            raw_fit.values, raw_fit.std_errors, [None, *ess_added], [None, *f_added]
        )
    numbered_terms = enumerate(zip([INTERCEPT, *terms], statistics), start=1)
    return create_small_table(
        df.sparkSession,
        [
            (term, ordinal, moments.n, *term_stats)
            for ordinal, (term, term_stats) in numbered_terms
        ],
        "term string, ordinal int, n bigint, coefficient double, std_error double,"
        " ess_added double, f_added double",
    )


def _binomial_expansion_matrix(
    origin: float, degree: int, n_controls: int
) -> np.ndarray:
    """Build the matrix that converts coefficients of powers of (x - origin) to those of x."""
    matrix = np.eye(1 + n_controls + degree)
    power_indexes = [0, *range(1 + n_controls, len(matrix))]
    for j, k in combinations_with_replacement(range(degree + 1), 2):
        matrix[power_indexes[j], power_indexes[k]] = comb(k, j) * (-origin) ** (k - j)
    return matrix
