"""Feature selection by univariate F-score or recursive feature elimination (RFE).

Ties are broken in favor of the feature name that sorts first.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.columns import Names, as_name_list
from plumbline.functions.statistics import PERFECT_FIT_TOLERANCE
from plumbline.operators.evaluation import compute_model_error_sums
from plumbline.operators.missing import filter_complete_rows
from plumbline.operators.moments import pair_moments
from plumbline.operators.outside import as_regressor
from plumbline.operators.regression import RegressionModel
from plumbline.operators.scaling import Scaler
from plumbline.operators.schema import feature_columns, select_columns
from plumbline.operators.splits import SEED, separate_splits, train_test_split
from plumbline.operators.training import TrainingSet
from plumbline.sources.tables import create_small_table

# Scores or weights within this relative tolerance are tied, to allow for rounding error.
_TIE_TOLERANCE = 1e-10
_RMSE_TOLERANCE = 1e-9


def _f_score(n: int, r: float | None) -> float | None:
    if n < 3 or r is None:
        return None
    return (
        math.inf if 1 - r * r < PERFECT_FIT_TOLERANCE else r * r / (1 - r * r) * (n - 2)
    )


def _find_weakest_feature(scores: dict[str, float], tie: float | None = None) -> str:
    min_score = min(scores.values())
    threshold = min_score + (_TIE_TOLERANCE * abs(min_score) if tie is None else tie)
    return max(name for name, score in scores.items() if score <= threshold)


def _rank_by_f_score(correlations: Iterable[tuple]) -> list[tuple]:
    """Return (feature, n, f_score, rank) for each (feature, n, r) tuple."""
    scored = {name: (n, _f_score(n, r)) for name, n, r in correlations}
    unranked = {
        name: -1.0 if score is None else score for name, (_, score) in scored.items()
    }
    ranks = {}
    while unranked:
        name = _find_weakest_feature(unranked)
        ranks[name] = len(unranked)
        del unranked[name]
    return [(name, n, score, ranks[name]) for name, (n, score) in scored.items()]


def _score_table(
    spark: SparkSession, correlations: Iterable[tuple], k: int
) -> DataFrame:
    return create_small_table(
        spark,
        [
            (*scored, rank, rank <= k)
            for *scored, rank in _rank_by_f_score(correlations)
        ],
        "feature string, n bigint, f_score double, score_rank int, selected boolean",
    )


def score_features(
    df: DataFrame, features: Sequence[str], target: str, k: int
) -> DataFrame:
    """Return n, f_score and score_rank for each feature, flagging the top k as `selected`.

    F = r^2 / (1 - r^2) * (n - 2), computed over rows where both the feature and the target are
    present, regardless of missing values in other features. It is null when r is undefined and
    infinite for a perfect fit.
    """
    moments_df = pair_moments(df, [(name, target) for name in features])
    correlations = {row.x: row for row in moments_df.select("x", "n", "r").collect()}
    return _score_table(df.sparkSession, [correlations[name] for name in features], k)


def top_features_per_target(
    df: DataFrame, columns: Sequence[str], targets: Names, k: int
) -> DataFrame:
    """Return the top k other columns for each target, in rank order, using a single pass.

    The output columns are target, score_rank, feature, n and f_score; see `score_features`.
    """
    candidates = {
        target: [c for c in columns if c != target] for target in as_name_list(targets)
    }
    pairs = sorted(
        {
            tuple(sorted((target, c)))
            for target in candidates
            for c in candidates[target]
        }
    )
    correlations = {
        frozenset((row.x, row.y)): (row.n, row.r)
        for row in pair_moments(df, pairs).collect()
    }
    rows = [
        (target, rank, name, n, score)
        for target, features in candidates.items()
        for name, n, score, rank in _rank_by_f_score(
            (f, *correlations[frozenset((target, f))]) for f in features
        )
        if rank <= k
    ]
    schema = "target string, score_rank int, feature string, n bigint, f_score double"
    return create_small_table(df.sparkSession, sorted(rows), schema)


def select_k_best(training: TrainingSet, k: int) -> DataFrame:
    """Score features as in `score_features`, reusing the training set's moments."""
    moments = training.moments
    std_products = (moments.deviations * moments.deviations[-1]).tolist()
    correlations = [
        (name, moments.n, covariance / std_product if std_product else None)
        for name, covariance, std_product in zip(
            training.features, moments.covariance[-1].tolist(), std_products
        )
    ]
    return _score_table(training.rows.sparkSession, correlations, k)


@dataclass(frozen=True)
class Elimination:
    """An RFE result. `fits` starts with the full model and has one fewer feature at each step."""

    training: TrainingSet
    fits: Sequence[RegressionModel]

    @classmethod
    def of(
        cls,
        training: TrainingSet,
        keep: int,
        estimator: Estimator | None = None,
        tie: float | None = None,
    ) -> "Elimination":
        """Fit, drop the least important feature, and repeat until `keep` features remain.

        Accepts any estimator supported by `as_regressor`. Importance is the absolute coefficient
        (so scale the features first) unless the model reports its own. Importances are tied if they
        agree to ten digits or, when `tie` is given, are within `tie` of the minimum.

        Least squares and lasso refit from the moments without rescanning the data.
        """
        if keep < 1:
            raise ValueError(f"at least one feature must be kept, got {keep}")
        refit = as_regressor(estimator).refitter(training)
        models = [refit(training.features)]
        while len(features := models[-1].coefficients) > keep:
            weakest_feature = _find_weakest_feature(models[-1].importances, tie)
            models.append(refit([name for name in features if name != weakest_feature]))
        return cls(training, models)

    @property
    def model(self) -> RegressionModel:
        """The final model, fitted on the selected features."""
        return self.fits[-1]

    def ranking(self, with_r2: bool = False) -> DataFrame:
        """Return each feature's ranking, coefficient in the final `model`, and `selected` flag.

        Selected features rank 1, the last one eliminated ranks 2, and so on. `with_r2` adds
        1 - SSE/TSS for the last model that included the feature, showing the cost of each step.
        """
        last_steps = {
            name: step
            for step, model in enumerate(self.fits)
            for name in model.coefficients
        }
        coefficients = self.model.coefficients
        rows = [
            (f, len(self.fits) - step, coefficients.get(f), f in coefficients)
            for f, step in last_steps.items()
        ]
        schema = "feature string, ranking int, coefficient double, selected boolean"
        if with_r2:
            error_sums = [
                compute_model_error_sums(self.training, model) for model in self.fits
            ]
            r2 = [1 - sums.sse / sums.tss if sums.tss else None for sums in error_sums]
            rows = [(*row, r2[step]) for row, step in zip(rows, last_steps.values())]
            schema += ", r2 double"
        return create_small_table(self.training.rows.sparkSession, rows, schema)


def eliminate_features(
    training: TrainingSet, keep: int, estimator: Estimator | None = None
) -> DataFrame:
    """Run RFE until `keep` features remain and return the feature ranking."""
    return Elimination.of(training, keep, estimator).ranking()


def eliminate_on_validation(
    training: TrainingSet, validation: TrainingSet, estimator: Estimator | None = None
) -> RegressionModel:
    """Return the RFE model with the lowest validation error, preferring fewer features on ties.

    With least squares or lasso, all models are fitted and evaluated in one pass over each set.
    """
    models = Elimination.of(training, 1, estimator).fits[::-1]
    errors = [compute_model_error_sums(validation, model).sse for model in models]
    if None in errors:
        return models[-1]
    sse_threshold = min(errors) * (1 + _RMSE_TOLERANCE) ** 2
    return next(model for model, error in zip(models, errors) if error <= sse_threshold)


def prepare_training_set(
    df: DataFrame,
    key: Names,
    target: str,
    features: Sequence[str] | None = None,
    scaler: Scaler | None = None,
    stratify: bool = False,
    seed: int = SEED,
) -> TrainingSet:
    """Prepare data for feature selection: hold out 20% of the complete rows and scale the rest.

    Uses all feature columns by default. `stratify` preserves the target distribution and is
    intended for low-cardinality targets.
    """
    if features is None:
        features = feature_columns(df, exclude=[*as_name_list(key), target])
    complete_df = filter_complete_rows(df, [*features, target])
    split_df = train_test_split(
        complete_df, key, seed=seed, stratify=target if stratify else ()
    )
    scaled, _ = TrainingSet(separate_splits(split_df).train, features, target).scaled(
        scaler
    )
    return scaled


def selected_features(ranking_df: DataFrame) -> list[str]:
    """Return the feature names flagged as `selected`, in their original order."""
    return [row.feature for row in ranking_df.where("selected").collect()]


def keep_selected_features(
    df: DataFrame, ranking_df: DataFrame, key: Names, target: str
) -> DataFrame:
    """Keep only the key columns, the selected features and the target."""
    selected_cols = selected_features(ranking_df)
    return select_columns(
        df, [*as_name_list(key), *[c for c in df.columns if c in selected_cols], target]
    )
