"""Column-by-column outlier removal using Tukey's fences, Q1 - k*IQR and Q3 + k*IQR.

Each column's quartiles are computed after filtering on the earlier columns, so column order
matters. Values must lie strictly between the fences: rows with a missing value are dropped, and
an IQR of 0 drops every row unless `inclusive` is set.
"""

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from plumbline.functions.columns import Names, as_name_list, column, double, finite
from plumbline.operators.grouped_quantiles import (
    grouped_quantiles,
    with_small_group_quantiles,
)
from plumbline.operators.grouping import join_per_group, separate_large_groups
from plumbline.operators.quantiles import WEIGHT_COLUMN, quantiles
from plumbline.operators.relational import explode_variants
from plumbline.operators.schema import require_columns
from plumbline.operators.stages import FittedStage, Stage
from plumbline.sources.scratch import staged

log = logging.getLogger(__name__)

TUKEY_K = 1.5


def tukey_fences(q1: Column, q3: Column, k: float = TUKEY_K) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences."""
    margin = k * (q3 - q1)
    return q1 - margin, q3 + margin


def is_within_bounds(
    value: Column, low: Column, high: Column, inclusive: bool = False
) -> Column:
    """Check whether a value lies between two bounds. Never true for a missing value."""
    return value.between(low, high) if inclusive else (value > low) & (value < high)


@dataclass
class OutlierFilterModel(FittedStage):
    """Filters out rows outside the fences. Stores each column's Q1 and Q3 in filter order."""

    quartiles: dict[str, list[float | None]]
    k: float = TUKEY_K
    inclusive: bool = False

    def fences(self, name: str) -> tuple[Column, Column]:
        """Return a column's fences, which are null if it had no values when fitted."""
        return tukey_fences(*map(double, self.quartiles[name]), self.k)

    def keeps(self, name: str) -> Column:
        """Return a predicate that is true where the column's value is within its fences."""
        return is_within_bounds(column(name), *self.fences(name), self.inclusive)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.quartiles)
        return dataset.where(
            reduce(operator.and_, map(self.keeps, self.quartiles), lit(True))
        )

    def audit(self, dataset: DataFrame, step: str = "step") -> DataFrame:
        """Return one row per column with its fences and kept and dropped counts, in one pass."""
        steps, is_retained = {}, lit(True)
        for step_number, (name, (q1, q3)) in enumerate(self.quartiles.items(), start=1):
            value, (lower, upper) = finite(name), self.fences(name)
            n_in = count_if(is_retained)
            n_missing = count_if(is_retained & value.isNull())
            n_low = count_if(
                is_retained & (value < lower if self.inclusive else value <= lower)
            )
            is_retained &= self.keeps(name)
            n_kept = count_if(is_retained)
            steps[step_number] = {
                "column_name": lit(name),
                "n_in": n_in,
                "q1": double(q1),
                "q3": double(q3),
                "lower_fence": lower,
                "upper_fence": upper,
                "n_missing": n_missing,
                "n_low": n_low,
                "n_high": n_in - n_missing - n_low - n_kept,
                "n_kept": n_kept,
            }
        return dataset.select(explode_variants(step, steps))


@dataclass
class OutlierFilter(Stage):
    """Fits Tukey's fences. `tolerance` is the rank error allowed in the quartiles to save passes.

    The first `pooled` columns are pre-aggregated in one pass into counts per value combination.
    This never changes the fences, and is faster when there are far fewer combinations than rows.
    """

    columns: Names
    k: float = TUKEY_K
    inclusive: bool = False
    tolerance: float = 0.0
    pooled: int = 0

    def _fit(self, dataset: DataFrame) -> OutlierFilterModel:
        names = as_name_list(self.columns)
        require_columns(dataset, names)
        if len(set(names)) < len(names):
            raise ValueError(
                f"a column can be fenced only once per filter, got {names}"
            )
        model = OutlierFilterModel({}, self.k, self.inclusive)
        if pooled_names := names[: self.pooled]:
            grouped = dataset.groupBy(*map(column, pooled_names))
            counts_df = staged(grouped.agg(count("*").alias(WEIGHT_COLUMN)))
        for name in names:
            filtered_df = model.transform(
                counts_df if name in pooled_names else dataset
            )
            model.quartiles |= quantiles(
                filtered_df, [name], (0.25, 0.75), self.tolerance
            )
            log.info("the quartiles of %s are %s", name, model.quartiles[name])
        return model


def remove_outliers(
    df: DataFrame,
    columns: Sequence[str],
    k: float = TUKEY_K,
    inclusive: bool = False,
    pooled: int = 0,
) -> DataFrame:
    """Fit fences on `df` and return the rows within them, using a filter on literal bounds.

    Each column after the first `pooled` needs separate passes, so `df` should be cheap to rescan,
    such as a Parquet table.
    """
    return OutlierFilter(columns, k, inclusive, pooled=pooled).fit(df).transform(df)


def remove_outliers_by_group(
    df: DataFrame,
    columns: Sequence[str],
    by: Names,
    key: Names,
    k: float = TUKEY_K,
    inclusive: bool = False,
) -> DataFrame:
    """Return the rows within their group's exact fences. `key` uniquely identifies a row.

    The many small groups are shuffled once for all columns. The few large groups are staged
    separately without a shuffle, and their fences are computed with a bucket search.
    """
    require_columns(df, [*columns, *as_name_list(by), *as_name_list(key)])
    quartiles = {"_q1": 0.25, "_q3": 0.75}
    small_df, large_df = separate_large_groups(df, by, key)
    large_df = None if large_df is None else staged(large_df)
    for name in columns:
        in_bounds = is_within_bounds(
            column(name), *tukey_fences(*map(col, quartiles), k), inclusive
        )
        small_df = with_small_group_quantiles(small_df, by, name, quartiles)
        small_df = small_df.where(in_bounds).drop(*quartiles)
        if large_df is not None:
            quartiles_df = grouped_quantiles(large_df, by, key, name, quartiles)
            large_df = (
                join_per_group(large_df, quartiles_df, by, key)
                .where(in_bounds)
                .drop("_n", *quartiles)
            )
    return small_df if large_df is None else small_df.unionByName(large_df)
