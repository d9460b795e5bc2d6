"""Single-pass means and centered sums of products for correlations and linear regression.

Correlations use pairwise-complete rows and are computed by `operators.wide_moments`. Regressions
use rows that are complete in all their columns and are computed by `operators.tall_qr`. Each uses
one code path for any number of columns and centers the values first, so a large offset causes no
loss of precision.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from plumbline.functions.scalar import snap_to_zero
from plumbline.functions.statistics import t_statistic
from plumbline.operators.schema import require_columns
from plumbline.operators.tall_qr import Factor, compute_qr_by_group
from plumbline.operators.wide_moments import Pair, all_pair_moments, listed_pair_moments

# Column names, or a mapping from each term's name to the columns multiplied to form it.
Terms = Sequence[str] | Mapping[str, Sequence[str]]


def pair_moments(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Return one row of moments per column pair, over the rows where both columns are finite.

    The output has the column names x and y, then n, mean_x, mean_y, sxx, syy, sxy and r. If a
    column is constant on those rows, its sums are exactly 0 and r is null. A sum that overflows
    a double is infinite, but r is still correct.
    """
    require_columns(df, dict.fromkeys(name for pair in pairs for name in pair))
    return listed_pair_moments(df, pairs)


def correlations(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Return feature_a, feature_b, n and Pearson's r per pair, over rows where both are finite."""
    return _as_correlations(pair_moments(df, pairs))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `correlations` of each column with every later one. Scales to thousands of columns."""
    require_columns(df, columns)
    return _as_correlations(all_pair_moments(df, columns))


def correlation_tests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `correlation_matrix` with a t statistic for each pair."""
    corr_df = correlation_matrix(df, columns).withColumn("r", snap_to_zero(col("r")))
    return corr_df.withColumn("t_stat", t_statistic(col("r"), col("n")))


def find_most_correlated_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each `feature`, its `closest` other feature by |r|, n and r, to detect redundancy.

    Correlations are compared to nine decimal places, and ties go to the name that sorts first.
    A feature with no defined correlation, such as a constant, gets nulls.
    """
    symmetric_df = correlation_matrix(df, columns).selectExpr(
        "stack(2, feature_a, feature_b, feature_b, feature_a) AS (feature, closest)",
        "n",
        "r",
    )
    best = expr(
        "min(IF(r IS NULL, NULL, struct(-round(abs(r), 9), closest, n, r))) AS best"
    )
    best_df = symmetric_df.groupBy("feature").agg(best)
    return best_df.select("feature", "best.closest", "best.n", "best.r")


def _as_correlations(moments_df: DataFrame) -> DataFrame:
    return moments_df.selectExpr("x AS feature_a", "y AS feature_b", "n", "r")


@dataclass(frozen=True)
class Moments:
    """Row count, column means and a matrix `root` such that the covariance is `root.T @ root`.

    For nearly collinear columns, `root` retains twice as many digits as the covariance matrix.
    """

    columns: tuple[str, ...]
    n: int
    means: np.ndarray
    root: np.ndarray

    @classmethod
    def of(cls, columns: Sequence[str], factor: Factor | None) -> "Moments":
        """Build moments from a QR factor. All moments are 0 if `factor` is None."""
        if factor is None:
            return cls(
                tuple(columns), 0, np.zeros(len(columns)), np.zeros((1, len(columns)))
            )
        means = factor.origin + factor.offset
        root = factor.rows / np.sqrt(factor.n)
        moments = cls(tuple(columns), factor.n, means, root)
        if overflowed := list(compress(columns, ~np.isfinite(moments.deviations))):
            raise OverflowError(
                f"{overflowed} hold values too large to square; remove or rescale them"
            )
        return moments

    @classmethod
    def pooled(cls, parts: Sequence["Moments"]) -> "Moments":
        """Merge the moments of one or more sets of rows."""
        factors = [
            Factor(m.n, m.means, 0 * m.means, m.root * np.sqrt(m.n))
            for m in parts
            if m.n
        ]
        return cls.of(
            parts[0].columns, reduce(Factor.merge, factors) if factors else None
        )

    @cached_property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.root.T @ self.root

    @cached_property
    def deviations(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for a constant column."""
        return np.sqrt(np.einsum("ij,ij->j", self.root, self.root))

    @cached_property
    def places(self) -> dict[str, int]:
        """A mapping from column name to index."""
        return {name: i for i, name in enumerate(self.columns)}

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the moments of a subset of the columns, in the given order."""
        indexes = [self.places[name] for name in columns]
        return Moments(
            tuple(columns), self.n, self.means[indexes], self.root[:, indexes]
        )

    def combined(self, weights: Mapping[str, float]) -> tuple[float, float]:
        """Return the mean and variance of a weighted sum of columns."""
        coeffs = np.zeros(len(self.columns))
        coeffs[[self.places[name] for name in weights]] = list(weights.values())
        return float(self.means @ coeffs), float(np.sum((self.root @ coeffs) ** 2))


def collect_moments(df: DataFrame, terms: Terms) -> Moments:
    """Compute the moments of `terms`, which must have no missing values. Empty input gives 0s."""
    return Moments.of(terms, compute_qr_by_group(df, _get_term_factors(terms)).get(0))


def collect_moments_by(
    df: DataFrame, terms: Terms, by: str, keys: Sequence[int]
) -> list[Moments]:
    """Compute `collect_moments` per group in one pass, for a few `keys` of integer column `by`."""
    qr_by_group = compute_qr_by_group(df, _get_term_factors(terms), by)
    return [Moments.of(terms, qr_by_group.get(key)) for key in keys]


def _get_term_factors(terms: Terms) -> list[Sequence[str]]:
    return (
        list(terms.values())
        if isinstance(terms, Mapping)
        else [[name] for name in terms]
    )
