"""Exact quantiles without a global sort or collecting a column into a single task.

Spark's `percentile` keeps all distinct values in one buffer, and `percentile_approx` is neither
exact nor interpolated. Here, each pass buckets values by their most significant bits and counts
them, a regular aggregation whose size is independent of the row count. Cumulative counts identify
the buckets containing a target rank. Only those buckets are collected, and the next pass refines
only their values, at a higher precision.

Low-cardinality columns take one pass, most others two, and a trillion rows about three.
The result never depends on partitioning, even when a tolerance lets the search stop early.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, lit

from plumbline.functions.columns import column, quoted
from plumbline.operators.schema import require_columns

QUARTILES = (0.25, 0.5, 0.75)

# First-pass precision in bits for a single column: 2,048 buckets per power of two in its range.
INITIAL_PRECISION = 12

# Maximum number of sub-buckets per bucket in later passes, since one task sums their counts.
MAX_PARTS = 2**18

# This many values, or 2% of a column, are cheap to shuffle even without map-side reduction.
FEW_VALUES = 2**22

# Interpolation uses ranks less than 1 away from a position. The extra margin allows for rounding.
RANK_MARGIN = 1.1

# Optional frequency weight column: each row represents that many identical rows.
WEIGHT_COLUMN = "_repeats"

Probability = float | Fraction


def _bucket(values: DataFrame, digits: int | None) -> Column:
    """Round `_value`, minus any `_origin`, to `digits` significant bits; return it as is for None.

    Uses Veltkamp splitting (Dekker 1971), scaling down first to avoid overflow.
    Rounding is monotonic, so every bucket is a contiguous range of values.
    """
    if digits is None:
        return col("_value").alias("_bucket")
    offset = (
        "(double(_value) - _origin)"
        if "_origin" in values.columns
        else "double(_value)"
    )
    scaled = f"({offset} * {2.0**-53!r}D)"
    product = f"({scaled} * {2.0 ** (53 - digits) + 1!r}D)"
    return expr(f"{product} - ({product} - {scaled}) AS _bucket")


def next_precision(digits: int, max_size: int, n_buckets: int = 1) -> int | None:
    """Return the precision to split buckets of up to `max_size` values; None for exact values."""
    max_splits = max(2, MAX_PARTS // n_buckets)
    digits += max_splits.bit_length() - 1
    return None if max_size <= max_splits or digits > 52 else digits


def _split_into_buckets(
    values: DataFrame, within: Sequence[str], digits: int | None
) -> DataFrame:
    """Bucket values, adding `_before` (count in lower buckets) and `_total` (count in the group)."""
    size = f"sum({WEIGHT_COLUMN})" if WEIGHT_COLUMN in values.columns else "count(*)"
    buckets = values.groupBy(*map(column, within), _bucket(values, digits)).agg(
        *map(expr, [f"{size} AS _size", "min(_value) AS _low", "max(_value) AS _high"])
    )
    window = f"PARTITION BY {', '.join(map(quoted, within))} ORDER BY _low ROWS BETWEEN"
    return buckets.selectExpr(
        "*",
        f"sum(_size) OVER ({window} UNBOUNDED PRECEDING AND CURRENT ROW) - _size AS _before",
        f"sum(_size) OVER ({window} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _total",
    )


def build_initial_buckets(
    values: DataFrame, by: Sequence[str], digits: int
) -> DataFrame:
    """Split each group's `_value`s into buckets.

    A bucket holds `_size` values from `_low` to `_high`. `_start` is the zero-based rank of its
    first value among the `_n` values in the group.
    """
    return _split_into_buckets(values, by, digits).withColumnsRenamed(
        {"_before": "_start", "_total": "_n"}
    )


def refine_buckets(
    candidates: DataFrame, by: Sequence[str], digits: int | None
) -> DataFrame:
    """Split buckets into sub-buckets, given `_value`s joined to their candidate buckets."""
    in_range = candidates.where("_value BETWEEN _low AND _high")
    sub_buckets = _split_into_buckets(in_range, [*by, "_n", "_start"], digits)
    return sub_buckets.withColumn("_start", expr("_start + _before")).drop(
        "_before", "_total"
    )


def is_near_quantiles(
    probabilities: Sequence[Probability], reach: float = RANK_MARGIN
) -> Column:
    """Check whether a bucket has a rank within `reach` of `p * (n - 1)` for any probability p."""
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(
            f"expected shares or probabilities between 0 and 1, got {probabilities}"
        )
    rank_range = f"BETWEEN _start - {reach}D AND _start + _size - 1 + {reach}D"
    return expr(
        " OR ".join(f"{float(p)!r}D * (_n - 1) {rank_range}" for p in probabilities)
    )


def is_near_quantile_grid(steps: int) -> Column:
    """Evaluate `is_near_quantiles` for all multiples of 1 / steps with a single check."""
    step = f"(greatest(_n - 1, 1) / {steps})"
    first = f"(_start - {RANK_MARGIN}D)"
    last = f"(_start + _size - 1 + {RANK_MARGIN}D)"
    return expr(f"ceil({first} / {step}) <= floor({last} / {step})")


@dataclass(frozen=True)
class RankedValues:
    """The rank search result for one column: its resolved buckets, sorted by rank."""

    buckets: pa.Table

    @property
    def n(self) -> int:
        """The number of finite values in the column."""
        return self.buckets["_n"][0].as_py() if len(self.buckets) else 0

    def at(self, rank: int):
        """Return the value at a zero-based rank, which must have been included in the search."""
        return self._at_each(np.array([rank]))[0].as_py()

    def _at_each(self, ranks: np.ndarray) -> pa.ChunkedArray:
        starts = self.buckets["_start"].to_numpy()
        sizes = self.buckets["_size"].to_numpy()
        indices = np.searchsorted(starts, ranks, side="right") - 1
        offsets = ranks - starts[indices]
        if len(missing := ranks[(offsets < 0) | (offsets >= sizes[indices])]):
            raise LookupError(
                f"rank {missing[0]} was not searched for, or the table has changed"
            )
        low, high = (self.buckets[bound].take(indices) for bound in ("_low", "_high"))
        return pc.if_else(2 * offsets < sizes[indices], low, high)

    def evenly_spaced(self, count: int) -> list[float]:
        """Return the quantiles at `count` evenly spaced probabilities from 0 to 1."""
        steps = max(count - 1, 1)
        ranks, remainders = np.divmod(np.arange(count) * (self.n - 1), steps)
        lower, upper = (
            self._at_each(r).to_numpy() for r in (ranks, ranks + (remainders > 0))
        )
        return (lower + (upper - lower) * (remainders / steps)).tolist()

    def quantile(self, probability: Probability) -> float | None:
        """Interpolate the value at position `probability * (n - 1)`; None if there are no values."""
        if self.n == 0:
            return None
        position = Fraction(str(probability)) * (self.n - 1)
        lower = self.at(floor(position))
        upper = self.at(ceil(position))
        return lower + (upper - lower) * float(position % 1)


def _join_buckets(values: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join on `_column` and `_bucket`, broadcasting the buckets (only one per target rank)."""
    # A single long join key is much faster than a composite key. Keys never collide across columns,
    # and a value matched to the wrong bucket of its own column falls outside that bucket's range.
    join_key = expr("shiftleft(xxhash64(_bucket), 20) | _column").alias("_key")
    keyed_buckets = buckets.select(join_key, "_n", "_start", "_low", "_high")
    return (
        values.select(join_key, "*")
        .drop("_bucket")
        .join(broadcast(keyed_buckets), "_key")
    )


def search_ranks(
    df: DataFrame,
    rank_filter: Column,
    tolerance: float = 0.0,
    origins: Sequence[float] = (),
) -> list[RankedValues]:
    """Find each column's finite values at the ranks selected by `rank_filter`.

    Build the filter with `is_near_quantiles` or `is_near_quantile_grid`. Columns must have the same
    numeric type and are processed in shared passes. `tolerance` is the allowed rank error as a
    fraction of n. Buckets are narrowest around the columns' `origins`, which default to 0.
    """
    names = [name for name in df.columns if name != WEIGHT_COLUMN]
    unpivot_expr = (
        f"posexplode(array({', '.join(map(quoted, names))})) AS (_column, _value)"
    )
    values = df.selectExpr(unpivot_expr, *{WEIGHT_COLUMN}.intersection(df.columns))
    values = values.where("abs(double(_value)) < double('inf')")
    if origins:
        values = values.withColumn(
            "_origin", lit([*map(float, origins)])[col("_column")]
        )
    # Drop one bit each time the column count doubles, to keep the bucket count roughly constant.
    digits = max(1, INITIAL_PRECISION + 1 - len(names).bit_length())
    buckets = build_initial_buckets(values, ["_column"], digits)

    resolved = []
    while True:
        matched = buckets.where(rank_filter).toArrow()
        sizes = matched["_size"].to_numpy()
        totals = matched["_n"].to_numpy()
        needs_split = (sizes - 1) // 2 > tolerance * totals
        needs_split &= pc.not_equal(matched["_low"], matched["_high"]).to_numpy()
        resolved.append(matched.filter(~needs_split).drop_columns("_bucket"))
        if not needs_split.any():
            return _group_buckets_by_column(
                pa.concat_tables(resolved, promote_options="default"), len(names)
            )

        parents = df.sparkSession.createDataFrame(
            matched.filter(needs_split), buckets.schema
        )
        candidates = _join_buckets(values.select("*", _bucket(values, digits)), parents)
        # When many values remain, use fewer sub-buckets so partial aggregation reduces the shuffle.
        is_large = sizes[needs_split].sum() > max(
            FEW_VALUES, totals[needs_split].max() // 50
        )
        split_divisor = int(needs_split.sum()) if is_large else 1
        digits = next_precision(digits, int(sizes[needs_split].max()), split_divisor)
        buckets = refine_buckets(candidates, ["_column"], digits)


def _group_buckets_by_column(buckets: pa.Table, n_columns: int) -> list[RankedValues]:
    ordered = buckets.sort_by([("_column", "ascending"), ("_start", "ascending")])
    bounds = np.searchsorted(ordered["_column"].to_numpy(), np.arange(n_columns + 1))
    return [RankedValues(ordered[start:end]) for start, end in zip(bounds, bounds[1:])]


def search_ranks_from_estimates(
    df: DataFrame,
    value: Column,
    estimates: Mapping[Probability, float],
    reach: float = RANK_MARGIN,
) -> dict[Probability, RankedValues]:
    """Find the ranks within `reach` of each quantile of `value`, starting from its estimate.

    A close estimate saves a pass. A poor one adds passes but does not affect accuracy.
    """
    values = df.select(*[value.alias(f"v{i}") for i in range(len(estimates))])
    rank_filter = array(*[is_near_quantiles([p], reach) for p in estimates])[
        col("_column")
    ]
    return dict(
        zip(
            estimates,
            search_ranks(values, rank_filter, origins=list(estimates.values())),
        )
    )


def search_column_ranks(
    df: DataFrame, columns: Sequence[str], rank_filter: Column, tolerance: float = 0.0
) -> dict[str, RankedValues]:
    """Run `search_ranks` on the named columns, cast to double."""
    require_columns(df, columns)
    casts = [f"double({quoted(name)}) AS v{i}" for i, name in enumerate(columns)]
    values = df.selectExpr(*casts, *{WEIGHT_COLUMN}.intersection(df.columns))
    return dict(zip(columns, search_ranks(values, rank_filter, tolerance)))


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Probability] = QUARTILES,
    tolerance: float = 0.0,
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles of each column's finite values; None if it has none."""
    ranked = search_column_ranks(
        df, columns, is_near_quantiles(probabilities), tolerance
    )
    return {name: [ranked[name].quantile(p) for p in probabilities] for name in columns}
