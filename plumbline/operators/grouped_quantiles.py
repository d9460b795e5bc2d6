"""Exact per-group quantiles for any number and size of groups.

Uses the bucket search from `operators.quantiles`, with its state stored in a DataFrame: for each
group, the few buckets that contain a requested rank. Large groups are only processed as bucket
counts. Groups that are known to be small can be sorted instead.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, row_number, when

from plumbline.functions.columns import Names, as_name_list, column, finite
from plumbline.operators.grouping import join_per_group
from plumbline.operators.quantiles import (
    refine_buckets,
    build_initial_buckets,
    next_precision,
)
from plumbline.sources.scratch import eager_checkpoint

# Start with coarse buckets so that partial aggregation reduces even small groups before the shuffle.
INITIAL_PRECISION = 4


def grouped_order_statistics(
    df: DataFrame, by: Names, key: Names, value: Column, ranks: Mapping[str, Column]
) -> DataFrame:
    """Compute each group's non-null count `_n` and its value at each named rank.

    Ranks are zero-based expressions over `_n` and the `by` columns, and must lie within the group.
    `key` identifies a row. The result is checkpointed.
    """
    by, key = as_name_list(by), as_name_list(key)
    group_cols = [column(name) for name in by]
    values_df = df.select(
        *map(column, dict.fromkeys([*by, *key])), value.alias("_value")
    )
    values_df = values_df.where("_value IS NOT NULL")
    first_rank = col("_start")
    last_rank = col("_start") + col("_size") - 1
    has_rank = {
        name: rank.between(first_rank, last_rank) for name, rank in ranks.items()
    }
    has_any_rank = reduce(operator.or_, has_rank.values())
    state_cols = [*group_cols, "_n", "_start", "_size", "_low", "_high"]

    precision = INITIAL_PRECISION
    state = (
        build_initial_buckets(values_df, by, precision)
        .where(has_any_rank)
        .select(state_cols)
    )
    while precision is not None:
        state = eager_checkpoint(state)
        unresolved_df = state.where("_low < _high")
        max_bucket_size = unresolved_df.agg(F.max("_size")).first()[0]
        if max_bucket_size is None:
            break
        precision = next_precision(precision, max_bucket_size)
        buckets = refine_buckets(
            join_per_group(values_df, unresolved_df, by, key), by, precision
        )
        state = state.where("_low = _high").union(
            buckets.where(has_any_rank).select(state_cols)
        )

    agg_exprs = [
        F.max(when(cond, col("_low"))).alias(name) for name, cond in has_rank.items()
    ]
    return eager_checkpoint(state.groupBy(*group_cols, "_n").agg(*agg_exprs))


def _build_interpolation_exprs(
    probabilities: Mapping[str, float],
) -> tuple[dict[str, Column], list[Column]]:
    """Build named ranks bracketing each quantile, and expressions interpolating those columns."""
    ranks, quantile_exprs = {}, []
    for label, probability in probabilities.items():
        position = probability * (col("_n") - 1)
        ranks |= {f"{label}_below": floor(position), f"{label}_above": ceil(position)}
        lower = column(f"{label}_below")
        upper = column(f"{label}_above")
        quantile_exprs.append((lower + (upper - lower) * (position % 1)).alias(label))
    return ranks, quantile_exprs


def grouped_quantiles(
    df: DataFrame,
    by: Names,
    key: Names,
    col_name: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute `_n` and a column's named interpolated quantiles per group with finite values."""
    ranks, quantile_exprs = _build_interpolation_exprs(probabilities)
    order_stats_df = grouped_order_statistics(df, by, key, finite(col_name), ranks)
    return order_stats_df.select(*map(column, as_name_list(by)), "_n", *quantile_exprs)


def with_small_group_quantiles(
    df: DataFrame, by: Names, col_name: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Keep the rows where `col_name` is finite and add the named quantiles of each row's group.

    Each group is sorted in a single task, so use this after `grouping.separate_large_groups`. It
    needs no join, and repeated calls for the same groups share a single shuffle.
    """
    ranks, quantile_exprs = _build_interpolation_exprs(probabilities)
    value = column(col_name).cast("double")
    window = Window.partitionBy(*map(column, as_name_list(by)))
    ordered_window = window.orderBy(column(col_name))
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = df.where(finite(col_name).isNotNull()).withColumns(
        {
            "_rank": row_number().over(ordered_window) - 1,
            "_n": count("*").over(full_window),
        }
    )
    order_stats = {
        label: F.max(when(col("_rank") == rank, value)).over(window)
        for label, rank in ranks.items()
    }
    return ranked_df.withColumns(order_stats).select(
        *map(column, df.columns), *quantile_exprs
    )
