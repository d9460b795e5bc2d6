"""Feature selection jobs for fertility, tips, cylinder counts and appraised values."""

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from plumbline.functions.columns import double
from plumbline.operators.evaluation import BASELINE_COL, regression_errors
from plumbline.operators.missing import (
    ModeImputer,
    ModeImputerModel,
    filter_complete_rows,
    nullify_non_finite,
)
from plumbline.operators.polynomials import with_interactions
from plumbline.operators.regression import PREDICTION, Lasso
from plumbline.operators.relational import union_with_source
from plumbline.operators.scaling import (
    MinMaxScaler,
    RobustScaler,
    Scaler,
    StandardScaler,
)
from plumbline.operators.schema import feature_columns, select_columns
from plumbline.operators.selection import (
    Elimination,
    eliminate_features,
    eliminate_on_validation,
    keep_selected_features,
    prepare_training_set,
    score_features,
    select_k_best,
    selected_features,
    top_features_per_target,
)
from plumbline.operators.splits import (
    SEED,
    SPLIT,
    separate_splits,
    three_way_split,
    train_test_split,
)
from plumbline.operators.training import TrainingSet
from plumbline.plans.features import tip_indicators, tip_ratios
from plumbline.plans.inputs import (
    APPRAISED_VALUE,
    PARCEL_ID,
    appraisal_features,
    appraisal_training_set,
)
from plumbline.session import run_concurrently_by_name
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table

# When ranking terms, standardized coefficients are treated as tied if they are within this
# fraction of the target's standard deviation.
TERM_TIE_TOLERANCE = 1e-9


def _k_best(training: TrainingSet, k: int) -> DataFrame:
    return select_k_best(training, k).withColumnRenamed("n", "n_train")


def kbest_district_features(
    spark: SparkSession,
    data_dir: str,
    target: str = "fertility",
    k: int = 3,
    scaler: Scaler | None = None,
    stratify: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Split and scale the districts, then select the top k features by F-score."""
    districts = read_table(spark, data_dir, "districts")
    training = prepare_training_set(
        districts, "district_id", target, scaler=scaler, stratify=stratify, seed=seed
    )
    return _k_best(training, k)


def rfe_district_features(
    spark: SparkSession,
    data_dir: str,
    target: str = "fertility",
    keep: int = 3,
    estimator: Estimator | None = None,
    scaler: Scaler | None = None,
    stratify: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Split and scale the districts, then run recursive feature elimination (RFE)."""
    districts = read_table(spark, data_dir, "districts")
    training = prepare_training_set(
        districts, "district_id", target, scaler=scaler, stratify=stratify, seed=seed
    )
    n_train = lit(training.moments.n).cast("long").alias("n_train")
    ranking = eliminate_features(training, keep, estimator)
    return ranking.select("feature", n_train, "ranking", "coefficient")


def custom_estimator_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    estimator: Estimator | None = None,
    keep: int = 3,
    scaler: Scaler | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Run RFE and predict fertility with any estimator (a decision tree by default).

    Accepts MLlib or custom estimators. Also pass a `scaler` if the estimator exposes coefficients
    rather than feature importances. Selection and fitting use only the 80% training split. Writes
    the PipelineModel as `model`, along with `predictions` and per-split `errors`.
    """
    estimator = estimator or DecisionTreeRegressor(maxDepth=5, maxBins=256, seed=seed)
    districts = read_table(spark, data_dir, "districts")
    key = "district_id"
    target = "fertility"
    features = feature_columns(districts, exclude=[key, target])
    districts = train_test_split(
        filter_complete_rows(districts, [*features, target]), key, seed=seed
    )
    training = TrainingSet(separate_splits(districts).train, features, target)
    stages = []
    if scaler:
        training, *stages = training.scaled(scaler)
    model = PipelineModel([*stages, Elimination.of(training, keep, estimator).model])
    return _save_model_outputs(
        Store(spark, output_dir), model, districts, key, training
    )


def compare_district_selectors(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Rank all fertility predictors by both F-score and RFE."""
    districts = read_table(spark, data_dir, "districts")
    training = prepare_training_set(districts, "district_id", "fertility", seed=seed)
    joined = _k_best(training, k=1).join(
        eliminate_features(training, keep=1), "feature"
    )
    return joined.selectExpr(
        "feature", "n_train", "f_score", "score_rank", "ranking AS rfe_rank"
    )


def compare_tip_selectors(
    spark: SparkSession, data_dir: str, k: int = 2, seed: int = SEED
) -> DataFrame:
    """Compare the top k tip predictors selected by F-score and by RFE."""
    ratios = tip_ratios()
    bills = read_table(spark, data_dir, "tips").withColumns(ratios)
    features = ["total_bill", "guests", *ratios]
    training = prepare_training_set(bills, "bill_id", "tip", features, seed=seed)
    rfe_features = selected_features(eliminate_features(training, k))
    return _k_best(training, k).select(
        "feature",
        "n_train",
        "f_score",
        col("selected").alias("by_score"),
        col("feature").isin(rfe_features).alias("by_elimination"),
    )


def kbest_tip_indicators(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Encode categorical bill columns as indicators and select the top k tip predictors."""
    indicators = tip_indicators()
    bills = read_table(spark, data_dir, "tips").withColumns(indicators)
    features = ["total_bill", "guests", *indicators]
    training = prepare_training_set(bills, "bill_id", "tip", features, seed=seed)
    return _k_best(training, k).drop("score_rank")


def kbest_stratified(
    spark: SparkSession, data_dir: str, k: int = 2, seed: int = SEED
) -> DataFrame:
    """Select the top k predictors of cylinder count, stratifying the split by the target."""
    vehicles = read_table(spark, data_dir, "vehicles")
    training = prepare_training_set(
        vehicles, "vehicle_id", "cyl", stratify=True, seed=seed
    )
    return _k_best(training, k).drop("score_rank")


def f_scores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute univariate F-scores against the appraised value and flag the top k features."""
    appraisals = read_table(spark, data_dir, "appraisals")
    return score_features(
        appraisals, appraisal_features(appraisals), APPRAISED_VALUE, k
    )


def kbest_sorted_scores(
    spark: SparkSession, data_dir: str, target: str | None = None, k: int = 3
) -> DataFrame:
    """Return the top k predictors of `target`, or of every appraisal column if it is omitted."""
    appraisals = read_table(spark, data_dir, "appraisals")
    columns = [APPRAISED_VALUE, *appraisal_features(appraisals)]
    return top_features_per_target(appraisals, columns, target or columns, k)


def project_best_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Project the appraisals onto their k highest-scoring features.

    Writes the result as `best_features` and returns it unpivoted to one row per parcel and feature.
    """
    appraisals = read_table(spark, data_dir, "appraisals")
    scores = score_features(
        appraisals, appraisal_features(appraisals), APPRAISED_VALUE, k
    )
    selected_df = nullify_non_finite(
        keep_selected_features(appraisals, scores, PARCEL_ID, APPRAISED_VALUE)
    )
    stored_df = Store(spark, output_dir).write("best_features", selected_df)
    long_df = stored_df.unpivot(
        [PARCEL_ID, APPRAISED_VALUE], None, "feature", "feature_value"
    )
    return long_df.select(PARCEL_ID, "feature", "feature_value", APPRAISED_VALUE)


def rfe_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by RFE under three scalers, since the ranking depends on the scaling."""
    training = appraisal_training_set(read_table(spark, data_dir, "appraisals"))
    has_rows = lit(training.moments.n > 0)
    scalers = {
        "standard": StandardScaler(),
        "min_max": MinMaxScaler(),
        "robust": RobustScaler(),
    }

    def rank_features(scaler_name: str) -> DataFrame:
        scaled, _ = training.scaled(scalers[scaler_name])
        return eliminate_features(scaled, keep=1).select("feature", "ranking")

    return union_with_source(
        "scaler", run_concurrently_by_name(spark, scalers, rank_features)
    ).where(has_rows)


def rfe_with_lasso(
    spark: SparkSession, data_dir: str, keep: int = 5, alpha: float = 1000.0
) -> DataFrame:
    """Run RFE on the standardized features with a lasso estimator."""
    training, _ = appraisal_training_set(
        read_table(spark, data_dir, "appraisals")
    ).scaled()
    ranking = eliminate_features(training, keep, Lasso(alpha=alpha))
    return ranking.drop("selected").where(lit(training.moments.n > 0))


def rank_interaction_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = APPRAISED_VALUE,
    keep: int = 20,
) -> DataFrame:
    """Rank features and their pairwise interactions by RFE, reporting R-squared at each step.

    Features are standardized before and after adding interactions. All fits are derived from two
    passes over the data. Writes the key, selected standardized terms and target as `terms`.
    """
    appraisals = read_table(spark, data_dir, "appraisals")
    features = feature_columns(appraisals, exclude=[PARCEL_ID, target])
    standardized, _ = TrainingSet.of(appraisals, features, target).scaled()
    training, _ = with_interactions(standardized).scaled()
    target_stddev = float(training.moments.deviations[-1])
    elimination = Elimination.of(training, keep, tie=TERM_TIE_TOLERANCE * target_stddev)

    selected_df = select_columns(
        training.rows, [PARCEL_ID, *elimination.model.coefficients, target]
    )
    Store(spark, output_dir).write("terms", selected_df)
    ranking = elimination.ranking(with_r2=True).where(lit(target_stddev > 0))
    return ranking.selectExpr("feature AS term", "ranking", "r2", "coefficient")


def train_appraisal_value_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train an appraised value model, using the validation set to minimize the feature count.

    Imputation, scaling and RFE are fitted on the training split only. Writes the imputer, scaler
    and selected model as the PipelineModel `model`, plus `predictions` and per-split `errors`.
    """
    appraisals = read_table(spark, data_dir, "appraisals")
    features = appraisal_features(appraisals)
    appraisals = three_way_split(
        filter_complete_rows(appraisals, APPRAISED_VALUE), PARCEL_ID, seed=seed
    )
    train_df, val_df, _ = separate_splits(appraisals)

    modes = ModeImputer(features).fit(train_df).modes
    imputer = ModeImputerModel({name: mode or 0.0 for name, mode in modes.items()})
    training, scaler = TrainingSet(
        imputer.transform(train_df), features, APPRAISED_VALUE
    ).scaled()
    val_df = scaler.transform(imputer.transform(val_df))
    best_model = eliminate_on_validation(
        training, TrainingSet(val_df, features, APPRAISED_VALUE)
    )
    model = PipelineModel([imputer, scaler, best_model])
    return _save_model_outputs(
        Store(spark, output_dir), model, appraisals, PARCEL_ID, training
    )


def _save_model_outputs(
    store: Store,
    model: PipelineModel,
    split_df: DataFrame,
    key: str,
    training: TrainingSet,
) -> DataFrame:
    """Save the model, its predictions on `split_df` and the error metrics for each split."""
    store.save_model("model", model)
    features = ",".join(sorted(model.stages[-1].coefficients))
    scored_df = model.transform(split_df).select(
        *[key, SPLIT, training.target],
        when(lit(training.target_mean is not None), features).alias("features"),
        PREDICTION,
        double(training.target_mean).alias(BASELINE_COL),
    )
    predictions = store.write("predictions", scored_df)
    errors = regression_errors(
        predictions, training.target, by=SPLIT, baseline=BASELINE_COL
    )
    store.write("errors", errors.select(SPLIT, "n", "rmse", "baseline_rmse"))
    return predictions
