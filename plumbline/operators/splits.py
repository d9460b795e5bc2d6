"""Deterministic, hash-based splitting and sampling.

`randomSplit` and `rand` depend on partitioning, so a rerun or a lost executor can move a row
between splits. Here each row gets a seeded hash of its key, and each split is a range of hashes.
Assigning a row then takes one comparison, with no shuffle or sort.

Split sizes are exact for unique keys. Rows with the same key have the same hash and the same split.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil, floor, sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, when, xxhash64
from pyspark.sql.types import IntegralType

from plumbline.functions.columns import Names, as_name_list, column
from plumbline.operators import grouping
from plumbline.operators.grouped_quantiles import grouped_order_statistics
from plumbline.operators.quantiles import (
    is_near_quantiles,
    search_ranks_from_estimates,
    search_ranks,
)
from plumbline.operators.relational import first_rows
from plumbline.operators.schema import require_columns
from plumbline.sources.scratch import eager_checkpoint

SPLIT, FOLD = "split", "fold"
TRAIN = "train"
VALIDATE = "validate"
TEST = "test"

# Defaults: 20% for test, then 30% of the remainder for validation, leaving 56% for training.
SEED = 123
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.3


class Splits(NamedTuple):
    """The training, validation and test DataFrames."""

    train: DataFrame
    validate: DataFrame
    test: DataFrame


def separate_splits(df: DataFrame) -> Splits:
    """Separate `df` into training, validation and test sets by its `split` column."""
    return Splits(
        *(df.where(col(SPLIT) == name).drop(SPLIT) for name in Splits._fields)
    )


def _hash_key(df: DataFrame, key: Names, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash of the key, collision-free for a single integer column."""
    key = as_name_list(key)
    if not key:
        raise ValueError("a random draw needs at least one key column")
    require_columns(df, key)
    hash_inputs = []
    for name in key:
        # Cast to long so that widening a key from int to bigint does not reassign rows.
        # Include a null flag because xxhash64 skips nulls.
        is_integer = isinstance(df.schema[name].dataType, IntegralType)
        hash_inputs += [
            column(name).isNull(),
            column(name).cast("long") if is_integer else column(name),
        ]
    return xxhash64(xxhash64(lit(f"{salt}:{seed}")), *hash_inputs)


def _hash_threshold(fraction: float | Fraction) -> int:
    """Return the inclusive upper bound that covers this fraction of the hash space."""
    return min(floor(fraction * 2**64), 2**64 - 1) - 2**63


def _to_exact_fraction(value: float) -> Fraction:
    """Convert a float to a Fraction via its decimal string, so 7% of 100 rows is exactly 7."""
    if not 0 <= value <= 1:
        raise ValueError(f"a share lies between 0 and 1, got {value}")
    return Fraction(str(value))


def _cumulative_split_fractions(test: float, validate: float) -> dict[str, Fraction]:
    """Return the cumulative fraction at which each holdout split ends. The remainder is train."""
    return {
        TEST: _to_exact_fraction(test),
        VALIDATE: _to_exact_fraction(test)
        + _to_exact_fraction(validate) * (1 - _to_exact_fraction(test)),
    }


def _assign_split(key_hash: Column, thresholds: dict[str, int]) -> Column:
    split_expr = lit(TRAIN)
    for name, threshold in reversed(thresholds.items()):
        split_expr = when(key_hash <= threshold, name).otherwise(split_expr)
    return split_expr


def three_way_split(
    df: DataFrame,
    key: Names,
    test: float = TEST_FRACTION,
    validate: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`, with T = ceil(test * N) test and ceil(validate * (N - T)) validation rows."""
    key_hash = _hash_key(df, key, seed, "split")
    fractions = _cumulative_split_fractions(test, validate)
    estimates = {fraction: _hash_threshold(fraction) for fraction in fractions.values()}
    # Rounding both sizes up shifts a split boundary by at most two ranks.
    ranked_hashes = search_ranks_from_estimates(df, key_hash, estimates, reach=3)
    n = ranked_hashes[fractions[TEST]].n
    n_test = ceil(_to_exact_fraction(test) * n)
    n_validate = ceil(_to_exact_fraction(validate) * (n - n_test))
    boundaries = [(TEST, n_test, n_test), (VALIDATE, n_validate, n_test + n_validate)]
    thresholds = {
        name: ranked_hashes[fractions[name]].at(end - 1)
        for name, size, end in boundaries
        if size
    }
    return df.withColumn(SPLIT, _assign_split(key_hash, thresholds))


def train_test_split(
    df: DataFrame,
    key: Names,
    test: float = TEST_FRACTION,
    seed: int = SEED,
    stratify: Names = (),
) -> DataFrame:
    """Add a `split` column assigning ceil(test * N) rows to test and the rest to train.

    With `stratify`, both splits preserve the class proportions of those columns.
    """
    if strata_cols := as_name_list(stratify):
        return _stratified_split(
            df, as_name_list(key), strata_cols, _to_exact_fraction(test), seed
        )
    return three_way_split(df, key, test, validate=0, seed=seed)


def _stratified_split(
    df: DataFrame,
    key: Sequence[str],
    strata_cols: Sequence[str],
    test: Fraction,
    seed: int,
) -> DataFrame:
    require_columns(df, strata_cols)
    key_hash = _hash_key(df, key, seed, "split")
    strata_df = eager_checkpoint(
        df.groupBy(*map(column, strata_cols)).agg(count("*").alias("_n"))
    )
    n, max_stratum_size = (
        value or 0 for value in strata_df.agg(F.sum("_n"), F.max("_n")).first()
    )
    quota = _stratum_quota(
        strata_df,
        n,
        ceil(test * n),
        tie_break=_hash_key(strata_df, strata_cols, seed, "tie"),
    )

    if max_stratum_size <= grouping.SMALL_GROUP_ROWS:
        window = Window.partitionBy(*map(column, strata_cols))
        window_cols = {
            "_n": count("*").over(window),
            "_place": F.rank().over(window.orderBy(key_hash)),
        }
        annotated_df = df.withColumns(window_cols)
        is_test = col("_place") <= quota
    else:
        # Search for each stratum's hash threshold to avoid sorting a large stratum in one task.
        last_rank = greatest(quota - 1, lit(0))
        thresholds_df = grouped_order_statistics(
            df, strata_cols, key, key_hash, {"_last_lot": last_rank}
        )
        thresholds_df = thresholds_df.withColumn(
            "_last_lot", when(quota > 0, col("_last_lot"))
        )
        annotated_df = grouping.join_per_group(df, thresholds_df, strata_cols, key)
        is_test = key_hash <= col("_last_lot")
    split_df = annotated_df.withColumn(SPLIT, when(is_test, TEST).otherwise(TRAIN))
    return split_df.drop("_n", "_place", "_last_lot")


def _stratum_quota(
    strata_df: DataFrame, n: int, n_test: int, tie_break: Column
) -> Column:
    """Allocate `n_test` rows to strata in proportion to `_n` / n (largest remainder method)."""
    # Use decimals because the product of two row counts overflows 64 bits on large tables.
    numerator_sql = f"(CAST(_n AS DECIMAL(18)) * {n_test})"
    base_quota = expr(f"{numerator_sql} DIV {max(n, 1)}")
    n_strata, n_allocated = strata_df.agg(count("*"), F.sum(base_quota)).first()
    n_remaining = n_test - (n_allocated or 0)
    if not n_remaining:
        return base_quota
    # The `n_remaining` strata with the highest priority each get one extra row.
    priority = expr(f"CAST({numerator_sql} % {n} AS DECIMAL(16)) * {2**64}") + tie_break
    rank = n_strata - n_remaining
    (ranked_priorities,) = search_ranks(
        strata_df.select(priority.alias("p")), is_near_quantiles([rank / n_strata], 2)
    )
    return base_quota + (priority >= ranked_priorities.at(rank)).cast("int")


def k_fold_split(
    df: DataFrame, key: Names, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a `fold` column with values from 1 to `n_folds`. Fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, got {n_folds}")
    key_hash = _hash_key(df, key, seed, "fold")
    fractions = [Fraction(i, n_folds) for i in range(1, n_folds)]
    ranked_hashes = search_ranks_from_estimates(
        df,
        key_hash,
        {fraction: _hash_threshold(fraction) for fraction in fractions},
        reach=3,
    )
    thresholds = [
        ranked.at(ceil(fraction * ranked.n) - 1)
        for fraction, ranked in ranked_hashes.items()
        if ranked.n
    ]
    return df.withColumn(
        FOLD,
        sum(((key_hash > threshold).cast("int") for threshold in thresholds), lit(1)),
    )


def stable_split(
    df: DataFrame,
    key: Names,
    test: float = TEST_FRACTION,
    validate: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `split` based only on the key and seed, so assignments are stable as the table grows.

    The trade-off is approximate split sizes. Requires no scan and supports streaming DataFrames.
    """
    thresholds = {
        name: _hash_threshold(fraction)
        for name, fraction in _cumulative_split_fractions(test, validate).items()
    }
    return df.withColumn(
        SPLIT, _assign_split(_hash_key(df, key, seed, "split"), thresholds)
    )


def sample_rows(
    df: DataFrame, key: Names, n: int, seed: int = SEED, row_number_col: str = "draw_no"
) -> DataFrame:
    """Sample exactly n rows (or all, if fewer), numbered so any prefix is also a random sample."""
    key_hash = _hash_key(df, key, seed, "sample")
    # Prefilter so that tasks do not each send their top n rows to a single final task. The margin
    # is twelve standard deviations: the probability that fewer than n rows pass is below 1e-30.
    expected_count = n + 12 * sqrt(n) + 150
    candidates_df = df.where(
        key_hash <= _hash_threshold(expected_count / max(df.count(), 1))
    )
    return first_rows(candidates_df, n, [key_hash, *as_name_list(key)], row_number_col)
