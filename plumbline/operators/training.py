"""Training data with lazily computed, cached moments."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame

from plumbline.functions.columns import finite, quoted
from plumbline.functions.statistics import mean
from plumbline.functions.vectors import double_array_sql
from plumbline.operators.design import Design
from plumbline.operators.missing import filter_complete_rows
from plumbline.operators.moments import Moments, collect_moments
from plumbline.operators.scaling import (
    LinearScalerModel,
    Scaler,
    ScalerModel,
    StandardScaler,
)
from plumbline.operators.schema import select_columns
from plumbline.sources.scratch import staged


class TrainingSet:
    """Training rows with no missing feature or target values. Create one with `TrainingSet.of`.

    Moments are propagated through linear scaling and feature selection, so any number of scalers,
    penalties and elimination steps can share a single pass over the data. They are computed only
    when needed. `is_staged` indicates that the rows come directly from a materialized table, so
    they can be scanned repeatedly without staging another copy.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        target: str,
        moments: Moments | None = None,
        wider: "TrainingSet | None" = None,
        is_staged: bool = False,
    ):
        if not features or target in features:
            raise ValueError(
                f"expected features other than the target {target!r}, got {features}"
            )
        self.rows = rows
        self.features = list(features)
        self.target = target
        self.is_staged = is_staged
        self._moments = moments
        self._wider = wider

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], target: str) -> "TrainingSet":
        """Build a training set from the rows of `df` whose features and target are all finite."""
        return cls(filter_complete_rows(df, [*features, target]), features, target)

    @property
    def columns(self) -> list[str]:
        """The feature columns followed by the target column."""
        return [*self.features, self.target]

    @property
    def moments(self) -> Moments:
        """The moments of `columns`, computed at most once."""
        if self._moments is None and self._wider:
            self._moments = self._wider.moments.select(self.columns)
        elif self._moments is None:
            self._moments = collect_moments(self.rows, self.columns)
        return self._moments

    @cached_property
    def target_mean(self) -> float | None:
        """The target mean, used as the baseline prediction, or None if the set is empty."""
        if self._moments is None:
            return self.rows.agg(mean(finite(self.target))).first()[0]
        return float(self._moments.means[-1]) if self._moments.n else None

    @cached_property
    def staged_rows(self) -> DataFrame:
        """The features and target, materialized once for estimators that scan them repeatedly."""
        if self._wider:
            return select_columns(self._wider.staged_rows, self.columns)
        selected_df = select_columns(self.rows, self.columns)
        return selected_df if self.is_staged else staged(selected_df)

    @cached_property
    def design(self) -> Design | None:
        """The design matrix for iterative solvers, or None if the set is empty."""
        select_exprs = (
            f"{double_array_sql(self.features)} AS features",
            f"{quoted(self.target)} AS target",
        )
        return Design.of(self.rows.selectExpr(*select_exprs), "features", "target")

    def keeping(self, features: Sequence[str]) -> "TrainingSet":
        """Return a training set with the same rows and a subset of the features."""
        return TrainingSet(
            self.rows, features, self.target, wider=self, is_staged=self.is_staged
        )

    def where(self, condition: Column, moments: Moments | None = None) -> "TrainingSet":
        """Filter rows by `condition`. Pass the `moments` of the filtered rows if already known."""
        return self._with_rows(self.rows.where(condition), moments)

    def scaled(self, scaler: Scaler | None = None) -> tuple["TrainingSet", ScalerModel]:
        """Return a training set with scaled features (z-scores by default) and the fitted scaler.

        Z-scores are derived from the moments. If those are too large, scale the DataFrame first.
        """
        scaler = (scaler or StandardScaler()).on(self.features)
        if isinstance(scaler, StandardScaler):
            model = scaler.from_moments(self.moments)
        else:
            model = scaler.fit(self.rows)
        moments = None
        if isinstance(model, LinearScalerModel) and self._moments is not None:
            moments = model.transform_moments(self._moments)
        return self._with_rows(model.transform(self.rows), moments), model

    def _with_rows(self, rows: DataFrame, moments: Moments | None) -> "TrainingSet":
        return TrainingSet(
            rows, self.features, self.target, moments, is_staged=self.is_staged
        )
