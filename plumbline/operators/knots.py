"""Piecewise-linear interpolation between column quantiles, for hundreds of columns at once.

Column expressions need a literal and generated code for every column, so the query plan grows until
it takes minutes to build. Instead, all knots are broadcast as one matrix, whose size depends only
on the number of columns, and each Arrow batch is mapped with vectorized lookups.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from plumbline.functions.vectors import double_array_sql
from plumbline.operators.schema import with_expressions
from plumbline.session import configure_worker_pythonpath


class Segments(NamedTuple):
    """Piecewise-linear CDF segments: one below the first knot, and one from each distinct `knot`.

    A segment's probability is `on_knot` at the knot itself, and then rises from `low` to `high`.
    """

    knot: np.ndarray
    width: np.ndarray
    on_knot: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, knots: Sequence[float]) -> "Segments":
        """Build segments from one or more knots at evenly spaced probabilities from 0 to 1."""
        knot, first, counts = np.unique(
            np.add(knots, 0.0), return_index=True, return_counts=True
        )
        last = first + counts - 1
        n_intervals = max(len(knots) - 1, 1)
        # Tied knots map to the midpoint of their probabilities, except at the two endpoints.
        on_knot = (first + last) / (2 * n_intervals)
        on_knot[-1], on_knot[0] = 1.0, 0.0
        return cls(
            np.r_[knot[0], knot],
            np.r_[np.inf, np.diff(knot), np.inf],
            np.r_[0.0, on_knot],
            np.r_[0.0, last[:-1] / n_intervals, 1.0],
            np.r_[0.0, first[1:] / n_intervals, 1.0],
        )


def shares_among(knots: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's cumulative probability, interpolated between its neighboring knots."""
    segments = Segments.of(knots)
    segment_idx = np.searchsorted(segments.knot[1:], values, side="right")
    knot, width, on_knot, low, high = (field.take(segment_idx) for field in segments)
    interpolated = low + (values - knot) / width * (high - low)
    return np.where(values == knot, on_knot, np.minimum(interpolated, high))


def values_at(knots: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the interpolated quantile at each probability, clipping probabilities to [0, 1]."""
    position = np.clip(shares, 0, 1) * (len(knots) - 1)
    lower_idx = position.astype(int)
    return knots[lower_idx] + np.append(np.diff(knots), 0)[lower_idx] * (
        position - lower_idx
    )


def map_through_knots(
    df: DataFrame,
    outputs: Mapping[str, str],
    knots: Sequence[Sequence[float]],
    convert: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Map each input column to its output column with `convert(column knots, finite values)`.

    Non-finite values and columns without knots produce null.
    """
    knot_counts = [len(col_knots) for col_knots in knots]
    padded = np.array([np.pad(k, (0, max(knot_counts) - len(k))) for k in knots], float)
    broadcast_knots = df.sparkSession.sparkContext.broadcast(padded)
    configure_worker_pythonpath(df.sparkSession)

    @arrow_udf("array<double>")
    def interpolate_batch(rows: pa.Array) -> pa.Array:
        columns = (
            np.asarray(rows.flatten()).reshape(len(rows), len(knot_counts)).T.copy()
        )
        for values, col_knots, n_knots in zip(
            columns, broadcast_knots.value, knot_counts
        ):
            is_valid = np.isfinite(values) & (n_knots > 0)
            values[~is_valid] = np.nan
            if is_valid.any():
                values[is_valid] = convert(col_knots[:n_knots], values[is_valid])
        offsets = pa.array(np.arange(len(rows) + 1) * len(knot_counts), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.array(columns.T.ravel(), from_pandas=True)
        )

    mapped_df = df.withColumn(
        "_mapped", interpolate_batch(expr(double_array_sql(outputs)))
    )
    output_exprs = {
        output: f"get(_mapped, {i})" for i, output in enumerate(outputs.values())
    }
    return with_expressions(mapped_df, output_exprs).drop("_mapped")
