"""Row-level expressions: derived features, rounding and equal-width bins."""

import math
import operator
from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    current_date,
    floor,
    least,
    lit,
    log10,
    rint,
    try_divide,
    when,
    year,
)

from plumbline.functions.columns import ColumnOrName, column, finite

# The (min, max) of a column; both are None if it has no values.
Range = tuple[float | None, float | None]


def round_half_even(value: Column, places: int = 0) -> Column:
    """Round in binary floating point, as NumPy does: 1.015 gives 1.01 where `bround` gives 1.02."""
    scale = 10.0**places
    return rint(value * scale) / scale


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to [low, high]. Unlike `least` and `greatest`, this preserves null and NaN."""
    return when(value < low, low).when(-value < -high, high).otherwise(value)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without Spark re-evaluating an expensive `value` at each reference."""
    return aggregate(array(), value, lambda acc, _: acc, func)


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within `tolerance` of 0 with exactly 0 to remove rounding error."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns; null if either operand is not finite or the denominator is 0."""
    return try_divide(finite(numerator), finite(denominator))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Return the result of `safe_divide`, rounded half to even."""
    return round_half_even(safe_divide(numerator, denominator), places)


def value_per_year(
    value: ColumnOrName, since_year: ColumnOrName, as_of_year: int | None = None
) -> Column:
    """Divide a value by its age in years and round to a whole number; null at age 0.

    `as_of_year` defaults to the current year, in which case results change every January.
    """
    end_year = year(current_date()) if as_of_year is None else lit(as_of_year)
    return rounded_ratio(value, end_year - finite(since_year), places=0)


def indicator(value: ColumnOrName, category: str) -> Column:
    """Return 1 where the value exactly equals `category`, otherwise 0 (including for null)."""
    return column(value).eqNullSafe(category).cast("int")


def log_scale(value: ColumnOrName) -> Column:
    """Return the base-10 logarithm; null unless the value is finite and positive."""
    return log10(finite(value))


def polynomial_features(features: Sequence[str], degree: int) -> dict[str, Column]:
    """Build all polynomial terms up to `degree`, lowest degree first, excluding the constant.

    Terms are named after their factors: `a`, `a_sq`, `a_b`, `a_pow3`, `a_sq_b`.
    """
    values = {name: finite(name) for name in features}
    terms = {}
    for term_degree in range(1, degree + 1):
        for factors in combinations_with_replacement(features, term_degree):
            name = "_".join(_power_name(*power) for power in Counter(factors).items())
            if name in terms:
                raise ValueError(f"two polynomial terms would both be named {name!r}")
            terms[name] = reduce(operator.mul, (values[factor] for factor in factors))
    return terms


def _power_name(feature: str, power: int) -> str:
    return feature + {1: "", 2: "_sq"}.get(power, f"_pow{power}")


def bin_index(value: Column, bounds: Range, bins: int) -> Column:
    """Return the value's index among `bins` equal-width bins spanning `bounds`; null for null.

    The last bin includes the upper bound. Equal bounds are first widened by 0.5 on each side.
    """
    if None in bounds:
        return lit(None).cast("int")
    low, high = _widen_range(*bounds)
    index = least(floor(bins * (value - low) / (high - low)), lit(bins - 1))
    return when(value.isNotNull(), index.cast("int"))


def bin_edges(bounds: Range, bins: int) -> list[float | None]:
    """Return the `bins + 1` edges of the bins used by `bin_index`."""
    if None in bounds:
        return [None] * (bins + 1)
    low, high = _widen_range(*bounds)
    return [low + i * (high - low) / bins for i in range(bins + 1)]


def _widen_range(low: float, high: float) -> tuple[float, float]:
    # Use at least one ULP, since 0.5 would be lost to rounding for very large values.
    margin = max(0.5, math.ulp(low)) if low == high else 0.0
    return low - margin, high + margin
