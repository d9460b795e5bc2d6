"""Distribution functions missing from Spark: normal (for columns and arrays) and Student's t."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, isnan, least, lit, when

from plumbline.functions.columns import quoted

# Z-scores are clipped to this limit, which corresponds to a tail probability of about 1e-7.
NORMAL_LIMIT = 5.199338

# Polynomial coefficients, highest power first, of the rational approximations in
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_NUMERATOR = (
    2509.0809287301227,
    33430.57558358813,
    67265.7709270087,
    45921.95393154987,
    13731.69376550946,
    1971.5909503065513,
    133.14166789178438,
    3.3871328727963665,
)
_CENTRAL_DENOMINATOR = (
    5226.495278852854,
    28729.085735721943,
    39307.89580009271,
    21213.794301586597,
    5394.196021424751,
    687.1870074920579,
    42.31333070160091,
    1.0,
)
_TAIL_NUMERATOR = (
    0.0007745450142783414,
    0.022723844989269184,
    0.2417807251774506,
    1.2704582524523684,
    3.6478483247632045,
    5.769497221460691,
    4.630337846156546,
    1.4234371107496835,
)
_TAIL_DENOMINATOR = (
    1.0507500716444169e-09,
    0.0005475938084995345,
    0.015198666563616457,
    0.14810397642748008,
    0.6897673349851,
    1.6763848301838038,
    2.053191626637759,
    1.0,
)

# Coefficients, highest power first, for the normal tail probability divided by exp(-z^2/2):
# approximation 5666 of Hart et al. (1968), "Computer Approximations", as given by
# West (2005), "Better approximations to cumulative normal functions".
_CDF_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_CDF_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)

# Beyond this z-score the normal tail probability underflows a double.
_MAX_Z_SCORE = 40.0


def normal_quantile_argument(probability_col: str) -> Column:
    """Compute the polynomial argument that `normal_quantile` takes as input.

    The polynomials reference it thirty times, so it must be a separate column to keep the generated
    code small enough for the JVM to compile.
    """
    p = quoted(probability_col)
    tail = f"sqrt(-ln(greatest(least({p}, 1 - {p}), 1e-8D))) - 1.6D"
    central = f"0.180625D - ({p} - 0.5D) * ({p} - 0.5D)"
    return expr(f"coalesce(IF(abs({p} - 0.5D) <= 0.425D, {central}, {tail}), 0D)")


def normal_quantile(probability_col: str, argument_col: str) -> Column:
    """Compute the standard normal quantile from a probability and its `normal_quantile_argument`.

    The result is clipped to +/-NORMAL_LIMIT, and is exactly 0 within rounding error of the median.
    """
    offset = f"({quoted(probability_col)} - 0.5D)"
    x = quoted(argument_col)
    central = (
        f"{_horner_sql(x, _CENTRAL_NUMERATOR)} / {_horner_sql(x, _CENTRAL_DENOMINATOR)}"
    )
    tail = f"{_horner_sql(x, _TAIL_NUMERATOR)} / {_horner_sql(x, _TAIL_DENOMINATOR)}"
    return expr(
        f"CASE WHEN abs({offset}) < 4e-10D THEN 0D"
        f" WHEN abs({offset}) <= 0.425D THEN {offset} * {central}"
        f" ELSE signum({offset}) * least({tail}, {NORMAL_LIMIT}D) END"
    )


def _horner_sql(x: str, coefficients: Sequence[float]) -> str:
    return reduce(
        lambda acc, c: f"({acc} * {x} + {c})", (f"{c!r}D" for c in coefficients)
    )


def normal_quantile_array(probabilities: np.ndarray) -> np.ndarray:
    """Compute `normal_quantile` for a NumPy array, using the same arithmetic."""
    offset = probabilities - 0.5
    x = 0.180625 - offset * offset
    z_scores = (
        offset
        * _evaluate_polynomial(x, _CENTRAL_NUMERATOR)
        / _evaluate_polynomial(x, _CENTRAL_DENOMINATOR)
    )
    is_tail = np.abs(offset) > 0.425
    x = (
        np.sqrt(
            -np.log(
                np.maximum(np.minimum(probabilities, 1 - probabilities)[is_tail], 1e-8)
            )
        )
        - 1.6
    )
    tail = _evaluate_polynomial(x, _TAIL_NUMERATOR) / _evaluate_polynomial(
        x, _TAIL_DENOMINATOR
    )
    z_scores[is_tail] = np.sign(offset[is_tail]) * np.minimum(tail, NORMAL_LIMIT)
    return np.where(np.abs(offset) < 4e-10, 0.0, z_scores)


def normal_cdf(z_score: Column) -> Column:
    """Compute the standard normal CDF, accurate to within 1e-15; null for NaN."""
    z = least(F.abs(z_score), lit(_MAX_Z_SCORE))
    tail = (
        exp(z * z * -0.5)
        * _evaluate_polynomial(z, _CDF_NUMERATOR)
        / _evaluate_polynomial(z, _CDF_DENOMINATOR)
    )
    return F.abs(when(~isnan(z_score), z_score > 0).cast("double") - tail)


def normal_cdf_array(z_scores: np.ndarray) -> np.ndarray:
    """Compute `normal_cdf` for a NumPy array, using the same arithmetic."""
    z = np.minimum(np.abs(z_scores), _MAX_Z_SCORE)
    tail = (
        np.exp(z * z * -0.5)
        * _evaluate_polynomial(z, _CDF_NUMERATOR)
        / _evaluate_polynomial(z, _CDF_DENOMINATOR)
    )
    return np.abs((z_scores > 0) - tail)


def _evaluate_polynomial(
    x: Column | np.ndarray, coefficients: Sequence[float]
) -> Column | np.ndarray:
    return reduce(lambda acc, coefficient: x * acc + coefficient, coefficients)


def student_t_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of a t statistic, to twelve digits for any degrees of freedom.

    Averaging Craig's formula for the normal tail over the variance estimate gives the p-value as
    the mean of (1 + t^2 / (dof * sin(a)^2))^(-dof/2) for a from 0 to pi/2. Substituting
    tan(a) = exp(u) gives a smooth, decaying integrand, so a sum over u converges exponentially.
    """
    u = np.linspace(-40, 40, 4001)
    with np.errstate(over="ignore"):
        integrand = np.exp(-dof / 2 * np.log1p(t * t / dof * (1 + np.exp(-2 * u))))
    return float(np.average(integrand, weights=1 / np.cosh(u)))
