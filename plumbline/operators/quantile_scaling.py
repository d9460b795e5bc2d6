"""Quantile transformation of columns to a uniform or normal distribution.

Ranking rows with a window would sort them all in a single task. Instead, fitting stores a set of
quantiles (the knots, 1,000 by default), and each value is located among them by binary search. A
few columns are transformed with JVM expressions; larger sets are batched in `operators.knots`.
Both paths use the same arithmetic, so the column count affects only the query plan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, least, nanvl, when

from plumbline.functions.columns import column, double, finite, literal
from plumbline.functions.probability import (
    NORMAL_LIMIT,
    normal_cdf,
    normal_cdf_array,
    normal_quantile,
    normal_quantile_argument,
    normal_quantile_array,
)
from plumbline.functions.scalar import clip, evaluate_once
from plumbline.operators.knots import (
    Segments,
    map_through_knots,
    shares_among,
    values_at,
)
from plumbline.operators.quantiles import (
    RankedValues,
    is_near_quantile_grid,
    search_column_ranks,
)
from plumbline.operators.scaling import RankScaler, ScalerModel
from plumbline.operators.schema import require_columns

UNIFORM, NORMAL = "uniform", "normal"

# The JVM does not JIT-compile very long methods, so they run about 20x slower. Limiting the columns
# per codegen stage keeps the generated code for a quantile transform under that size limit.
COLUMNS_PER_STAGE = 2

# Above this many columns, use the knot matrix instead of per-column expressions.
MAX_EXPRESSION_COLUMNS = 6


@dataclass
class QuantileScalerModel(ScalerModel):
    """Fitted scaler storing each column's quantiles at evenly spaced probabilities from 0 to 1.

    The inverse transform restores values within the training range and clips others to its bounds.
    """

    knots: dict[str, list[float]]
    distribution: str = UNIFORM

    def restored(self, name: str, scaled: Column) -> Column:
        knots = self.knots[name]
        if not knots:
            return double(None)
        starts = literal(knots, "array<double>")
        widths = literal([*np.diff(knots).tolist(), 0.0], "array<double>")

        def to_probability(score: Column) -> Column:
            return when(F.abs(score) >= NORMAL_LIMIT, score).otherwise(
                normal_cdf(score)
            )

        def interpolate(prob: Column) -> Column:
            position = clip(prob, 0.0, 1.0) * (len(knots) - 1)
            index = position.cast("int")
            return get(starts, index) + get(widths, index) * (position - index)

        scaled = nanvl(scaled, double(None))
        prob = (
            evaluate_once(scaled, to_probability)
            if self.distribution == NORMAL
            else scaled
        )
        return evaluate_once(prob, interpolate)

    def inverse_transform(self, dataset: DataFrame) -> DataFrame:
        if len(self.outputs) <= MAX_EXPRESSION_COLUMNS:
            return super().inverse_transform(dataset)
        inputs = {output: name for name, output in self.outputs.items()}
        require_columns(dataset, inputs)
        convert = _from_normal_scores if self.distribution == NORMAL else values_at
        return map_through_knots(
            dataset, inputs, [self.knots[n] for n in self.outputs], convert
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.outputs)
        if len(self.outputs) > MAX_EXPRESSION_COLUMNS:
            convert = _to_normal_scores if self.distribution == NORMAL else shares_among
            knots = [self.knots[name] for name in self.outputs]
            return map_through_knots(dataset, self.outputs, knots, convert)
        # Adding 0.0 normalizes -0.0 to 0.0; the binary search would treat them as different.
        inputs = {
            f"_input_{i}": finite(name) + 0.0 for i, name in enumerate(self.outputs)
        }
        dataset = dataset.withColumns(inputs)
        for i, (input_col, (name, output)) in enumerate(
            zip(inputs, self.outputs.items())
        ):
            if i and i % COLUMNS_PER_STAGE == 0:
                # Force a whole-stage codegen boundary without merging any partitions.
                dataset = dataset.coalesce(2**31 - 1)
            dataset = _with_cumulative_probability(
                dataset, input_col, self.knots[name], output
            )
            if self.distribution == NORMAL:
                dataset = dataset.withColumn(
                    "_argument", normal_quantile_argument(output)
                )
                dataset = dataset.withColumn(
                    output, normal_quantile(output, "_argument")
                )
            # The generator stops predicate pushdown from inlining these steps into a later filter.
            dataset = dataset.withColumn(output, explode(array(column(output))))
        return dataset.drop(*inputs, "_argument")


def _to_normal_scores(knots: np.ndarray, values: np.ndarray) -> np.ndarray:
    return normal_quantile_array(shares_among(knots, values))


def _from_normal_scores(knots: np.ndarray, scores: np.ndarray) -> np.ndarray:
    is_saturated = np.abs(scores) >= NORMAL_LIMIT
    return values_at(knots, np.where(is_saturated, scores, normal_cdf_array(scores)))


def _with_cumulative_probability(
    df: DataFrame, value: str, knots: Sequence[float], output: str
) -> DataFrame:
    """Add each value's cumulative probability, interpolated between its two adjacent knots."""
    if not knots:
        return df.withColumn(output, double(None))
    segments = Segments.of(knots)
    fields = ", ".join(f"{name} double" for name in Segments._fields)
    records = [
        dict(zip(Segments._fields, row)) for row in np.transpose(segments).tolist()
    ]
    segment_lookup = literal(records, f"array<struct<{fields}>>")
    splits = [-np.inf, *segments.knot[1:].tolist(), np.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=value, outputCol="_segment"
    ).transform(df)
    bucketed = bucketed.withColumn(
        "_segment", get(segment_lookup, col("_segment").cast("int"))
    )

    x, segment = col(value), col("_segment")
    interpolated = segment.low + (x - segment.knot) / segment.width * (
        segment.high - segment.low
    )
    prob = when(x == segment.knot, segment.on_knot).otherwise(
        least(interpolated, segment.high)
    )
    return bucketed.withColumn(output, prob).drop("_segment")


@dataclass
class QuantileScaler(RankScaler):
    """Applies a quantile transform to a uniform or standard normal `distribution`.

    Knots are computed from all rows, without sampling. `tolerance` is their allowed relative rank
    error; setting it usually reduces fitting to one pass.
    """

    distribution: str = UNIFORM
    n_knots: int = 1000
    tolerance: float = 0.0

    def _learn(self, dataset: DataFrame, names: list[str]) -> QuantileScalerModel:
        return self.from_ranks(
            search_column_ranks(dataset, names, self.wanted_ranks(), self.tolerance)
        )

    def wanted_ranks(self) -> Column:
        if self.distribution not in (UNIFORM, NORMAL):
            raise ValueError(
                f"expected {UNIFORM!r} or {NORMAL!r}, got {self.distribution!r}"
            )
        if self.n_knots < 2:
            raise ValueError(f"at least two knots are needed, got {self.n_knots}")
        return is_near_quantile_grid(self.n_knots - 1)

    def from_ranks(self, ranks: Mapping[str, RankedValues]) -> QuantileScalerModel:
        knots = {
            name: ranked.evenly_spaced(min(self.n_knots, ranked.n))
            for name, ranked in ranks.items()
        }
        return QuantileScalerModel(self.outputs, knots, self.distribution)
