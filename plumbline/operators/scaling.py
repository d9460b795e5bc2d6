"""Feature scalers. Fit on the training set, then transform any DataFrame with the fitted model.

Each column is scaled independently. Missing values are ignored during fitting and remain missing
in the output. A column with no valid values at fit time is transformed to null.
"""

import math
import operator
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, sqrt

from plumbline.functions.columns import (
    Names,
    as_name_list,
    double,
    double_sql,
    finite,
    finite_sql,
)
from plumbline.functions.scalar import Range
from plumbline.functions.statistics import mean, variance
from plumbline.operators.long_form import aggregate_each
from plumbline.operators.moments import Moments
from plumbline.operators.profiling import column_ranges
from plumbline.operators.quantiles import (
    QUARTILES,
    RankedValues,
    is_near_quantiles,
    search_column_ranks,
)
from plumbline.operators.schema import require_columns, with_expressions
from plumbline.operators.splits import separate_splits
from plumbline.operators.stages import FittedStage, Stage

UNIT_RANGE = (0.0, 1.0)


def with_suffix(columns: Sequence[str], suffix: str = "_scaled") -> dict[str, str]:
    """Map `columns` to suffixed output names, so a scaler adds columns instead of overwriting."""
    return {name: name + suffix for name in columns}


@dataclass
class ScalerModel(FittedStage):
    """Base class for fitted scalers. `outputs` maps each input column to its output column."""

    outputs: dict[str, str]

    def restored(self, name: str, scaled: Column) -> Column:
        """Convert a scaled value, such as a prediction, to the original units of column `name`."""
        raise NotImplementedError(f"a {type(self).__name__} has no inverse")

    def inverse_transform(self, dataset: DataFrame) -> DataFrame:
        """Reconstruct the input columns using only the output columns."""
        require_columns(dataset, self.outputs.values())
        return dataset.withColumns(
            {
                name: self.restored(name, finite(output_col))
                for name, output_col in self.outputs.items()
            }
        )


@dataclass
class Scaler(Stage):
    """Base class for scalers. `columns` is a list to scale in place or an input-to-output map."""

    columns: Names | Mapping[str, str] = ()

    def on(self, columns: Names | Mapping[str, str]) -> "Scaler":
        """Return a copy of this scaler that applies to the given columns."""
        return replace(self, columns=columns)

    @property
    def outputs(self) -> dict[str, str]:
        """The mapping from input columns to output columns."""
        if isinstance(self.columns, Mapping):
            return dict(self.columns)
        return {name: name for name in as_name_list(self.columns)}

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        if not self.columns:
            raise ValueError("a scaler needs at least one column")
        require_columns(dataset, self.outputs)
        return self._learn(dataset, list(self.outputs))

    @abstractmethod
    def _learn(self, dataset: DataFrame, names: list[str]) -> ScalerModel:
        """Fit the scaler on the named columns, which are known to exist."""


def scale_splits(df: DataFrame, scaler: Scaler) -> tuple[DataFrame, ScalerModel]:
    """Fit the scaler on the training split only, then transform all rows."""
    model = scaler.fit(separate_splits(df).train)
    return model.transform(df), model


@dataclass
class LinearScalerModel(ScalerModel):
    """Applies (x - center) / spread, then maps [0, 1] to the column's target range, if any."""

    centers: dict[str, float | None]
    spreads: dict[str, float]
    target_ranges: dict[str, list[float]] = field(default_factory=dict)

    @classmethod
    def of(cls, scaler: Scaler, stats: Mapping[str, Sequence]) -> "LinearScalerModel":
        """Build a model from each column's (center, spread). A zero spread is treated as 1."""
        centers = {name: center for name, (center, _) in stats.items()}
        spreads = {name: spread or 1.0 for name, (_, spread) in stats.items()}
        if overflowed := [
            name for name, spread in spreads.items() if not math.isfinite(spread)
        ]:
            raise OverflowError(
                f"{overflowed} hold values too large to scale; remove them first"
            )
        return cls(scaler.outputs, centers, spreads)

    def scaled(self, name: str) -> Column:
        """Return the scaling expression for one input column."""
        return expr(self._scaled_sql(name))

    def _scaled_sql(self, name: str) -> str:
        low, high = self.target_ranges.get(name, UNIT_RANGE)
        center = double_sql(self.centers[name])
        spread = double_sql(self.spreads[name])
        width = double_sql(high - low)
        offset = double_sql(low)
        return f"({finite_sql(name)} - {center}) / {spread} * {width} + {offset}"

    def restored(self, name: str, scaled: Column) -> Column:
        low, high = self.target_ranges.get(name, UNIT_RANGE)
        return (scaled - low) / (high - low) * self.spreads[name] + double(
            self.centers[name]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.outputs)
        scaled_exprs = {
            output_col: self._scaled_sql(name)
            for name, output_col in self.outputs.items()
        }
        return with_expressions(dataset, scaled_exprs)

    def transform_moments(self, moments: Moments) -> Moments:
        """Return the moments the data would have after scaling its columns in place."""
        means = moments.means.copy()
        factors = np.ones(len(moments.columns))
        for i, name in enumerate(moments.columns):
            if self.centers.get(name) is not None:
                low, high = self.target_ranges.get(name, UNIT_RANGE)
                factors[i] = (high - low) / self.spreads[name]
                means[i] = (means[i] - self.centers[name]) * factors[i] + low
        return replace(moments, means=means, root=moments.root * factors)


@dataclass
class MinMaxScaler(Scaler):
    """Rescales each column to [0, 1]. Values outside the fitted range are not clipped.

    `target_range` overrides the output range, either for all columns or per column as a mapping.
    """

    target_range: tuple[float, float] | Mapping[str, tuple[float, float]] = UNIT_RANGE

    def _learn(self, dataset: DataFrame, names: list[str]) -> LinearScalerModel:
        return self.from_ranges(column_ranges(dataset, names))

    def from_ranges(self, ranges: Mapping[str, Range]) -> LinearScalerModel:
        """Build a fitted model from each column's precomputed (min, max)."""
        target_ranges = self.target_range
        if not isinstance(target_ranges, Mapping):
            target_ranges = dict.fromkeys(self.outputs, target_ranges)
        if not all(low < high for low, high in target_ranges.values()):
            raise ValueError(f"a target range must rise, got {self.target_range}")
        stats = {
            name: (low, _range_width(low, high)) for name, (low, high) in ranges.items()
        }
        model = LinearScalerModel.of(self, stats)
        return replace(
            model,
            target_ranges={
                name: list(bounds) for name, bounds in target_ranges.items()
            },
        )


@dataclass
class StandardScaler(Scaler):
    """Standardizes columns to z-scores using the mean and population standard deviation."""

    def _learn(self, dataset: DataFrame, names: list[str]) -> LinearScalerModel:
        stats = aggregate_each(dataset, names, mean, lambda x: sqrt(variance(x)))
        return LinearScalerModel.of(self, stats)

    def from_moments(self, moments: Moments) -> LinearScalerModel:
        """Build a fitted model from precomputed moments."""
        input_moments = moments.select(list(self.outputs))
        centers = (
            input_moments.means.tolist()
            if input_moments.n
            else [None] * len(input_moments.columns)
        )
        stats = zip(centers, input_moments.deviations.tolist())
        return LinearScalerModel.of(self, dict(zip(input_moments.columns, stats)))


@dataclass
class RankScaler(Scaler):
    """Base class for scalers fitted from order statistics, so several can share one rank search."""

    @abstractmethod
    def wanted_ranks(self) -> Column:
        """Return a predicate selecting the ranks for `quantiles.search_column_ranks` to find."""

    @abstractmethod
    def from_ranks(self, order_stats: Mapping[str, RankedValues]) -> ScalerModel:
        """Build a fitted model from order statistics that cover `wanted_ranks`."""

    def _learn(self, dataset: DataFrame, names: list[str]) -> ScalerModel:
        return self.from_ranks(search_column_ranks(dataset, names, self.wanted_ranks()))


@dataclass
class RobustScaler(RankScaler):
    """Centers on the median and divides by the interquartile range, both robust to outliers."""

    def wanted_ranks(self) -> Column:
        return is_near_quantiles(QUARTILES)

    def from_ranks(self, order_stats: Mapping[str, RankedValues]) -> LinearScalerModel:
        quartiles = {
            name: map(ranked.quantile, QUARTILES)
            for name, ranked in order_stats.items()
        }
        stats = {
            name: (q2, _range_width(q1, q3)) for name, (q1, q2, q3) in quartiles.items()
        }
        return LinearScalerModel.of(self, stats)


def fit_scalers(
    df: DataFrame, name: str, scalers: Mapping[str, Scaler]
) -> tuple[list[ScalerModel], Range]:
    """Fit several scalers on one column, sharing passes over the data where possible.

    `scalers` is keyed by output column. Returns the fitted models and the column's (min, max).
    """
    scalers = [scaler.on({name: output_col}) for output_col, scaler in scalers.items()]
    rank_filters = [
        scaler.wanted_ranks() for scaler in scalers if isinstance(scaler, RankScaler)
    ]
    order_stats = search_column_ranks(
        df, [name], reduce(operator.or_, rank_filters, is_near_quantiles([0, 1]))
    )
    bounds = order_stats[name].quantile(0), order_stats[name].quantile(1)

    def fit_scaler(scaler: Scaler) -> ScalerModel:
        if isinstance(scaler, MinMaxScaler):
            return scaler.from_ranges({name: bounds})
        return (
            scaler.from_ranks(order_stats)
            if isinstance(scaler, RankScaler)
            else scaler.fit(df)
        )

    return list(map(fit_scaler, scalers)), bounds


def _range_width(low: float | None, high: float | None) -> float | None:
    return None if low is None else high - low
