"""Power transforms that make a column nearly normal (Box and Cox 1964; Yeo and Johnson 2000).

Both have the form (exp(k*z) - 1) / k, where z is the log-transformed value and the rate k depends
on the power. The likelihood is a smooth function of z, so a fine-grained histogram of z gives a
close estimate of the optimal power. A third pass verifies on the full data that the likelihood
peaks there. A few extra passes refine the estimate only if an extreme outlier made the bins too
wide.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expm1, expr, log, log1p, signum, when

from plumbline.functions.columns import column, double, finite
from plumbline.functions.scalar import bin_index
from plumbline.operators.profiling import column_ranges
from plumbline.operators.relational import explode_variants
from plumbline.operators.scaling import Scaler, ScalerModel
from plumbline.operators.schema import require_columns

BOX_COX, YEO_JOHNSON = "box-cox", "yeo-johnson"

POWER_RANGE = (-5.0, 5.0)
HISTOGRAM_BINS = 8192
POWER_TOLERANCE = 1e-6

# Fall back to bisection after this many secant steps to guarantee termination.
_SECANT_STEPS = 6


def _log_transform(value: Column, method: str) -> Column:
    return log(value) if method == BOX_COX else signum(value) * log1p(F.abs(value))


@dataclass
class PowerScalerModel(ScalerModel):
    """Stores each column's fitted power, or None if it had fewer than two distinct values."""

    powers: dict[str, float | None]
    method: str

    def scaled(self, name: str) -> Column:
        """Apply the power transform to an input column without standardizing it."""
        power = self.powers[name]
        if power is None:
            return double(None)
        value = finite(name)
        z = _log_transform(value, self.method)

        def apply_transform(rate: float) -> Column:
            return expm1(rate * z) / rate if rate else z

        if self.method == BOX_COX:
            return apply_transform(power)
        return when(value >= 0, apply_transform(power)).otherwise(
            apply_transform(power - 2)
        )

    def restored(self, name: str, scaled: Column) -> Column:
        """Invert the transform. Return null outside its range, which is bounded for some powers."""
        power = self.powers[name]
        if power is None:
            return double(None)

        def recover_log(rate: float) -> Column:
            return log1p(rate * scaled) / rate if rate else scaled

        if self.method == BOX_COX:
            return exp(recover_log(power))
        negative_branch = -expm1(-recover_log(power - 2))
        return when(scaled >= 0, expm1(recover_log(power))).otherwise(negative_branch)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.outputs)
        return dataset.withColumns(
            {out: self.scaled(name) for name, out in self.outputs.items()}
        )


@dataclass
class PowerScaler(Scaler):
    """Fits the maximum-likelihood power. Box-Cox treats zero and negative values as missing."""

    method: str = YEO_JOHNSON

    def _learn(self, dataset: DataFrame, names: list[str]) -> PowerScalerModel:
        if self.method not in (BOX_COX, YEO_JOHNSON):
            raise ValueError(
                f"method is {BOX_COX!r} or {YEO_JOHNSON!r}, got {self.method!r}"
            )
        log_df = dataset.select(
            [_log_transform(finite(n), self.method).alias(n) for n in names]
        )
        nonconstant_ranges = {
            name: (low, high)
            for name, (low, high) in column_ranges(log_df, names).items()
            if low != high
        }
        searches = {}
        if nonconstant_ranges:
            bin_exprs = {
                name: {
                    "z": column(name),
                    "bin": bin_index(column(name), bounds, HISTOGRAM_BINS),
                }
                for name, bounds in nonconstant_ranges.items()
            }
            bins = (
                log_df.select(explode_variants("name", bin_exprs))
                .dropna()
                .groupBy("name", "bin")
            )
            bins = bins.agg(
                *map(expr, ["count(z) n", "avg(z) z", "stddev_pop(z) spread"])
            )
            for name, hist in bins.toArrow().sort_by("bin").to_pandas().groupby("name"):
                # Two points per bin reproduce both its mean and its variance.
                points = np.concatenate([hist.z - hist.spread, hist.z + hist.spread])
                weights = np.tile(hist.n / (2 * hist.n.sum()), 2)
                initial_power = _find_best_power(points, weights, self.method)
                center = float(weights @ points) if self.method == BOX_COX else 0.0
                searches[name] = _PowerSearchState(
                    self.method, nonconstant_ranges[name], center, initial_power
                )

        while unconverged := {
            name: s for name, s in searches.items() if not s.is_settled
        }:
            slopes = iter(_aggregate_likelihood_slopes(log_df, unconverged))
            for search in unconverged.values():
                search.update(next(slopes), next(slopes))
        powers = {
            name: searches[name].power if name in searches else None for name in names
        }
        return PowerScalerModel(self.outputs, powers, self.method)


@dataclass
class _PowerSearchState:
    """One column's current power estimate and the interval known to bracket the optimum."""

    method: str
    ends: tuple[float, float]
    center: float
    power: float
    low: float = POWER_RANGE[0]
    high: float = POWER_RANGE[1]
    steps: int = 0

    @property
    def probes(self) -> tuple[float, float]:
        return self.power - POWER_TOLERANCE, self.power + POWER_TOLERANCE

    @property
    def is_settled(self) -> bool:
        return self.probes[0] <= self.low and self.high <= self.probes[1]

    def terms(self, z: Column, power: float) -> dict[str, Column]:
        """Return z, the exponent a = rate * z and its maximum, as in `_likelihood_slope`."""
        negative_branch_rate = power if self.method == BOX_COX else power - 2
        z = z - self.center
        bounds = np.subtract(self.ends, self.center)
        max_exponent = max(
            0.0, *np.where(bounds < 0, negative_branch_rate, power) * bounds
        )
        return {
            "z": z,
            "a": when(z < 0, negative_branch_rate).otherwise(power) * z,
            "top": double(max_exponent),
        }

    def update(self, *slopes: float) -> None:
        for probe, slope in zip(self.probes, slopes):
            if self.low < probe < self.high:
                self.low, self.high = (
                    (probe, self.high) if slope > 0 else (self.low, probe)
                )
        if self.is_settled:
            return
        self.steps += 1
        slope_diff = slopes[0] - slopes[1]
        root = (
            self.probes[0] + 2 * POWER_TOLERANCE * slopes[0] / slope_diff
            if slope_diff > 0
            else np.nan
        )
        use_secant = self.low < root < self.high and self.steps <= _SECANT_STEPS
        self.power = round(root if use_secant else (self.low + self.high) / 2, 8)


def _aggregate_likelihood_slopes(
    log_df: DataFrame, searches: dict[str, _PowerSearchState]
) -> list[float]:
    """Evaluate `_likelihood_slope` at both probes of each search, in order, in one aggregation."""
    terms = [
        s.terms(column(name), power)
        for name, s in searches.items()
        for power in s.probes
    ]
    first_sql = "IF(abs(a) < 1e-3, unit * (1 + a / 2 + a * a * (4 + a) / 24), (growth - unit) / a)"
    second_sql = (
        "IF(abs(a) < 1e-3, unit * (0.5D + a / 3 + a * a / 8), (growth - `first`) / a)"
    )
    slope_sql = "avg(z) - try_divide(covar_pop(t, derivative), var_pop(t))"
    terms_df = (
        log_df.select(explode_variants("probe", dict(enumerate(terms))))
        .selectExpr("*", "exp(-top) AS unit", "exp(a - top) AS growth")
        .selectExpr("*", f"{first_sql} AS `first`")
        .selectExpr(
            "probe", "z", "z * `first` AS t", f"z * z * {second_sql} AS derivative"
        )
    )
    return [
        slope or 0.0
        for _, slope in sorted(terms_df.groupBy("probe").agg(expr(slope_sql)).collect())
    ]


def _find_best_power(z: np.ndarray, weights: np.ndarray, method: str) -> float:
    """Maximize the log-likelihood, which is concave in the power, by bisection on its slope."""
    if method == BOX_COX:
        # Dividing by the geometric mean preserves the optimal power and keeps exp from overflowing.
        z, rate_shift = z - weights @ z, 0.0
    else:
        rate_shift = np.where(z < 0, 2.0, 0.0)
    low, high = POWER_RANGE
    while high - low > 1e-9:
        midpoint = (low + high) / 2
        if _likelihood_slope(z, weights, midpoint - rate_shift) > 0:
            low = midpoint
        else:
            high = midpoint
    return round((low + high) / 2, 8)


def _likelihood_slope(
    z: np.ndarray, weights: np.ndarray, rate: np.ndarray | float
) -> float:
    """Return mean(z) - cov(t, t') / var(t), where t is the transform and t' = dt/d(power)."""
    a = rate * z
    # Multiply both t and t' by `scale`, which prevents overflow and cancels in the ratio.
    max_exponent = max(a.max(), 0.0)
    scale = np.exp(-max_exponent)
    scaled_exp = np.exp(a - max_exponent)
    near_zero = np.abs(a) < 1e-3
    divisor = np.where(near_zero, 1.0, a)
    taylor = scale * (1 + a / 2 + a**2 / 6 + a**3 / 24), scale * (
        1 / 2 + a / 3 + a**2 / 8
    )
    first = np.where(near_zero, taylor[0], (scaled_exp - scale) / divisor)
    second = np.where(near_zero, taylor[1], (scaled_exp - first) / divisor)
    t, derivative = z * first, z * z * second
    t = t - weights @ t
    derivative = derivative - weights @ derivative
    return weights @ z - (weights @ (t * derivative)) / (weights @ (t * t))
