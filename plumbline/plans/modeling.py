"""Jobs that fit and compare linear models."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log10, to_date, when

from plumbline.functions import metrics
from plumbline.functions.columns import finite
from plumbline.functions.scalar import polynomial_features
from plumbline.functions.statistics import correlation, regression_moments
from plumbline.operators.cross_validation import CrossValidation
from plumbline.operators.evaluation import (
    BASELINE_COL,
    compare_models,
    build_prediction_table,
    with_regression_metrics,
)
from plumbline.operators.influence import robust_coefficient_summary, with_influence
from plumbline.operators.missing import ModeImputer, filter_complete_rows
from plumbline.operators.moments import pair_moments
from plumbline.operators.polynomials import polynomial_trend
from plumbline.operators.regression import (
    ITERATIVE,
    PREDICTION,
    Lasso,
    LeastSquares,
    LinearModel,
    MeanBaseline,
    Regressor,
    coefficient_summary,
    fit_lines,
    with_linear_fit,
)
from plumbline.operators.relational import explode_variants, union_with_source
from plumbline.operators.scaling import StandardScaler, scale_splits
from plumbline.operators.schema import rename_columns
from plumbline.operators.splits import (
    FOLD,
    SEED,
    SPLIT,
    TEST,
    TRAIN,
    VALIDATE,
    k_fold_split,
    separate_splits,
)
from plumbline.operators.training import TrainingSet
from plumbline.operators.tweedie import Tweedie, fit_tweedie_models
from plumbline.plans.inputs import (
    APPRAISED_VALUE,
    AREA,
    PARCEL_ID,
    POSTAL_AREA,
    ROLL_TABLE,
    ASSESSED_VALUE,
    appraisal_training_set,
    is_assessed_before_current_year,
    split_by_year,
)
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table, create_small_table

TIP_FEATURES = ("total_bill", "guests")
VALUE_FEATURES = ("bedroomcnt", "bathroomcnt", AREA)
MILEAGE_FEATURES = ("displ", "cyl", "model_year")

LASSO_ALPHAS = (1.0, 100.0, 1000.0, 10000.0)
TWEEDIE_POWERS = (0.0, 1.0, 1.5)
NEGATIVE_POWERS = (-0.5, -1.0)
TWEEDIE_ALPHAS = (0.0, 1.0)


def default_estimators() -> dict[str, Regressor]:
    """Return the OLS, lasso and Tweedie estimators with default parameters."""
    return {"ols": LeastSquares(), "lasso": Lasso(), "tweedie": Tweedie()}


def _load_valid_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    bills = filter_complete_rows(
        read_table(spark, data_dir, "tips"), [*TIP_FEATURES, "tip"]
    )
    return bills.where("tip >= 0")


def tip_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress tip on total bill, returning each bill's prediction, baseline and both residuals."""
    bills = read_table(spark, data_dir, "tips").select("bill_id", "total_bill", "tip")
    return build_prediction_table(bills, "total_bill", "tip")


def estimator_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mileage from engine displacement with each of the three default estimators."""
    vehicles = read_table(spark, data_dir, "vehicles")
    predictions = build_prediction_table(vehicles, "displ", "hwy", default_estimators())
    return predictions.select(
        "vehicle_id",
        "estimator",
        PREDICTION,
        BASELINE_COL,
        "residual",
        "residual_baseline",
    )


def ols_coefficient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress appraised value on all features, with standard errors, t-statistics and p-values."""
    return coefficient_summary(
        appraisal_training_set(read_table(spark, data_dir, "appraisals"))
    )


def tip_robust_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classical and robust standard errors, since tip variance grows with the bill.

    `errors` is 'classical' or 'robust'. Robust errors use HC3 and allow for heteroscedasticity.
    """
    training = TrainingSet.of(
        read_table(spark, data_dir, "tips"), ["total_bill"], "tip"
    )
    summaries_by_type = {
        "classical": coefficient_summary(training),
        "robust": robust_coefficient_summary(training),
    }
    summaries = union_with_source("errors", summaries_by_type)
    return summaries.select("errors", "term", "n", "coefficient", "std_error", "t_stat")


def appraisal_influence(
    spark: SparkSession, data_dir: str, cutoff: float = 4.0
) -> DataFrame:
    """Flag influential appraisals for review, based on a regression on all features.

    Returns the prediction, leverage, studentized residual and Cook's distance of each complete row.
    `is_influential` is true if the distance exceeds `cutoff` / n, for n complete rows.
    """
    training = appraisal_training_set(read_table(spark, data_dir, "appraisals"))
    is_influential = (col("cooks_distance") * training.moments.n > cutoff).eqNullSafe(
        True
    )
    return with_influence(training).select(
        *[
            PARCEL_ID,
            APPRAISED_VALUE,
            PREDICTION,
            "leverage",
            "studentized",
            "cooks_distance",
        ],
        is_influential.alias("is_influential"),
    )


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lasso coefficients on standardized features for four L1 penalties in one pass."""
    training, _ = appraisal_training_set(
        read_table(spark, data_dir, "appraisals")
    ).scaled()
    rows = [
        (alpha, *term)
        for alpha in LASSO_ALPHAS
        for term in Lasso(alpha=alpha).solve(training).terms
    ]
    return create_small_table(
        spark, rows, "alpha double, term string, coefficient double"
    )


def cross_validated_penalty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    alphas: Sequence[float] = LASSO_ALPHAS,
    seed: int = SEED,
) -> DataFrame:
    """Select a lasso penalty by cross-validation and return out-of-fold predictions per parcel.

    On ties, `is_chosen` marks the largest penalty. Writes the held-out `errors` per alpha and fold,
    and the PipelineModel `model` refitted on all rows. The result is empty if rows < folds.
    """
    training = appraisal_training_set(read_table(spark, data_dir, "appraisals"))
    training_with_folds = TrainingSet(
        k_fold_split(training.rows, PARCEL_ID, folds, seed),
        training.features,
        training.target,
    )
    candidates = {float(alpha): Lasso(alpha=alpha) for alpha in sorted(alphas)}
    validation = CrossValidation.of(training_with_folds, folds, candidates)

    if has_enough_rows := validation.training.moments.n >= folds:
        store = Store(spark, output_dir)
        store.write("errors", validation.errors("alpha"))
        store.save_model("model", validation.refit())
    is_chosen = (col("alpha") == validation.chosen).alias("is_chosen")
    predictions = validation.predictions("alpha").where(lit(has_enough_rows))
    return predictions.select(
        PARCEL_ID, "alpha", FOLD, APPRAISED_VALUE, PREDICTION, is_chosen
    )


def mileage_model_choice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    seed: int = SEED,
    estimators: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Select a mileage model by cross-validating a mean baseline, OLS and a decision tree.

    Returns the held-out `n`, `rmse` and `is_chosen` per `estimator` and fold. Pass `estimators` to
    compare other `pyspark.ml` estimators instead. Writes the best one, refitted on all rows, as
    the PipelineModel `model`. The result is empty if there are fewer rows than folds.
    """
    vehicles = filter_complete_rows(
        read_table(spark, data_dir, "vehicles"), [*MILEAGE_FEATURES, "hwy"]
    )
    training_with_folds = TrainingSet(
        k_fold_split(vehicles, "vehicle_id", folds, seed), MILEAGE_FEATURES, "hwy"
    )
    # Ties go to the last candidate, so list the simplest model last.
    estimators = estimators or {
        "tree": DecisionTreeRegressor(seed=seed),
        "ols": LeastSquares(),
        "baseline": MeanBaseline(),
    }
    validation = CrossValidation.of(training_with_folds, folds, estimators)

    if has_enough_rows := validation.training.moments.n >= folds:
        Store(spark, output_dir).save_model("model", validation.refit())
    errors = validation.errors("estimator").where(lit(has_enough_rows))
    return errors.withColumn("is_chosen", col("estimator") == validation.chosen)


def year_built_trend(spark: SparkSession, data_dir: str, degree: int = 4) -> DataFrame:
    """Regress value on area and raw powers of year built, reporting each term's contribution."""
    roll = rename_columns(
        read_table(spark, data_dir, ROLL_TABLE), {AREA: "area", "yearbuilt": "year"}
    )
    return polynomial_trend(roll, ASSESSED_VALUE, "year", degree, controls=["area"])


def appraisal_gamma_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = 0.001,
) -> DataFrame:
    """Estimate the multiplicative effect of each of the 40 features on appraised value.

    Fits a log-link gamma regression with a quasi-Newton solver, using standardized features and
    positive targets only. `factor` is the effect of one standard deviation or, for the intercept,
    the value of an average parcel. Writes the scaler and regression together as `model`.
    """
    appraisals = read_table(spark, data_dir, "appraisals").where(
        col(APPRAISED_VALUE) > 0
    )
    training, scaler = appraisal_training_set(appraisals).scaled()
    model = Tweedie(power=2, alpha=alpha, solver=ITERATIVE).solve(training)
    Store(spark, output_dir).save_model("model", PipelineModel([scaler, model]))
    terms = create_small_table(spark, model.terms, "term string, coefficient double")
    return terms.withColumn("factor", exp("coefficient"))


def tweedie_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Tweedie models of the tip on standardized features, with and without an L2 penalty.

    A fit that does not converge issues a `ConvergenceWarning` and has null coefficients.
    """
    training, _ = TrainingSet(
        _load_valid_bills(spark, data_dir), TIP_FEATURES, "tip"
    ).scaled()
    estimators = [
        Tweedie(power=p, alpha=alpha)
        for p in TWEEDIE_POWERS
        for alpha in TWEEDIE_ALPHAS
    ]
    rows = [
        (estimator.power, estimator.alpha, *term)
        for estimator, model in zip(
            estimators, fit_tweedie_models(training, estimators, pool=True)
        )
        for term in model.terms
    ]
    return create_small_table(
        spark,
        rows,
        "variance_power double, alpha double, term string, coefficient double",
    )


def tweedie_negative_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Tweedie models of the tip with negative variance powers, and report their deviance.

    The mean uses the identity link and must be positive for every bill. If the optimum violates
    this or is not found, a `ConvergenceWarning` is issued and coefficients and deviance are null.
    """
    training, _ = TrainingSet.of(
        read_table(spark, data_dir, "tips"), TIP_FEATURES, "tip"
    ).scaled()
    estimators = [
        Tweedie(power=p, alpha=a) for p in NEGATIVE_POWERS for a in TWEEDIE_ALPHAS
    ]
    fits = list(zip(estimators, fit_tweedie_models(training, estimators, pool=True)))
    deviances = training.rows.agg(
        *[
            metrics.mean_tweedie_deviance(col("tip"), model.prediction(), e.power)
            for e, model in fits
        ]
    )
    rows = [
        (estimator.power, estimator.alpha, *term, deviance)
        for (estimator, model), deviance in zip(fits, deviances.first())
        for term in model.terms
    ]
    schema = "variance_power double, alpha double, term string, coefficient double"
    return create_small_table(spark, rows, f"{schema}, mean_deviance double")


def polynomial_regression(
    spark: SparkSession, data_dir: str, max_degree: int = 3
) -> DataFrame:
    """Compare polynomial and linear regressions of mileage on held-out model years."""
    base_features = ["displ", "cyl"]
    vehicles = filter_complete_rows(
        read_table(spark, data_dir, "vehicles"), [*base_features, "hwy", "model_year"]
    )
    # Powers of z-scores span the same space as raw powers, and are far less collinear.
    vehicles, _ = scale_splits(
        vehicles.withColumn(SPLIT, split_by_year("model_year")),
        StandardScaler(base_features),
    )
    terms = {
        degree: polynomial_features(base_features, degree)
        for degree in range(1, max_degree + 1)
    }
    vehicles = vehicles.withColumns(terms[max_degree])
    training = TrainingSet(
        separate_splits(vehicles).train, list(terms[max_degree]), "hwy"
    )
    predictions = {
        degree: LeastSquares().solve(training.keeping(list(degree_terms))).prediction()
        for degree, degree_terms in terms.items()
    }
    errors = compare_models(vehicles, "hwy", "degree", predictions, by=SPLIT)
    return errors.where(lit(training.moments.n > 0))


def log_target_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a log-log regression of value on area reduces heteroscedasticity.

    `rmse` is in the original units for both models. `spread_r` correlates fitted values with
    absolute residuals on each model's own scale: near 0 indicates constant variance.
    """
    parcels = filter_complete_rows(
        read_table(spark, data_dir, ROLL_TABLE),
        [AREA, ASSESSED_VALUE, "assessmentyear"],
    )
    parcels = parcels.where((col(AREA) > 0) & (col(ASSESSED_VALUE) > 0)).withColumns(
        {
            SPLIT: split_by_year("assessmentyear"),
            "log_area": log10(AREA),
            "log_value": log10(ASSESSED_VALUE),
        }
    )
    column_pairs = {"plain": (AREA, ASSESSED_VALUE), "log": ("log_area", "log_value")}
    fits = with_linear_fit(
        pair_moments(separate_splits(parcels).train, list(column_pairs.values()))
    )
    fits_by_feature = {fit.x: fit for fit in fits.collect()}

    model_columns = {}
    for name, (x, y) in column_pairs.items():
        fitted = LinearModel(
            {x: fits_by_feature[x].slope}, fits_by_feature[x].intercept
        ).prediction()
        model_columns[name] = {
            "fitted": fitted,
            "miss": F.abs(fitted - col(y)),
            PREDICTION: F.pow(10.0, fitted) if name == "log" else fitted,
        }
    scored = parcels.select(
        SPLIT, ASSESSED_VALUE, explode_variants("model_name", model_columns)
    )
    errors = scored.groupBy("model_name", SPLIT).agg(
        metrics.rmse(col(ASSESSED_VALUE), col(PREDICTION)).alias("rmse"),
        *regression_moments(col("fitted"), col("miss")),
    )
    spread_r = correlation(col("sxx"), col("syy"), col("sxy")).alias("spread_r")
    return errors.where("n > 0").select("model_name", SPLIT, "n", "rmse", spread_r)


def ols_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a regression of value on area per ZIP code, regardless of group size."""
    fits = fit_lines(
        read_table(spark, data_dir, ROLL_TABLE), AREA, ASSESSED_VALUE, by=POSTAL_AREA
    )
    return with_regression_metrics(fits).select(
        POSTAL_AREA, "n", "slope", "intercept", "rmse", "baseline_rmse"
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    validate_from: str = "2018-04-15",
    test_from: str = "2018-06-01",
) -> DataFrame:
    """Train and evaluate four tip models on a chronological split, selecting by validation RMSE."""
    payment_date = to_date("paid_at")
    split_label = (
        when(payment_date < to_date(lit(validate_from)), TRAIN)
        .when(payment_date < to_date(lit(test_from)), VALIDATE)
        .otherwise(TEST)
    )
    bills = (
        _load_valid_bills(spark, data_dir)
        .where("paid_at IS NOT NULL")
        .withColumn(SPLIT, split_label)
    )
    training, scaler = TrainingSet(
        separate_splits(bills).train, TIP_FEATURES, "tip"
    ).scaled()
    estimators = {
        "baseline": MeanBaseline(),
        "ols": LeastSquares(),
        "lasso": Lasso(),
        "tweedie": Tweedie(power=1.5, alpha=0.0),
    }
    predictions = {
        name: e.solve(training).prediction() for name, e in estimators.items()
    }
    errors = compare_models(
        scaler.transform(bills), "tip", "model_name", predictions, by=SPLIT
    )

    rows = errors.collect() if training.moments.n else []
    validation_rmse = {
        r.model_name: r.rmse
        for r in rows
        if r[SPLIT] == VALIDATE and r.rmse is not None
    }
    min_rmse = min(validation_rmse.values(), default=0.0)
    best_models = [
        name
        for name, rmse in validation_rmse.items()
        if math.isclose(rmse, min_rmse, rel_tol=1e-12)
    ]
    is_chosen = col("model_name").eqNullSafe(min(best_models, default=None))
    return (
        create_small_table(spark, rows, errors.schema)
        .drop("r2")
        .withColumn("is_chosen", is_chosen)
    )


def fit_value_model(train: DataFrame) -> PipelineModel:
    """Fit an imputer, scaler and regression to predict parcel value from rooms and area."""
    imputer = ModeImputer(VALUE_FEATURES).fit(train)
    training, scaler = TrainingSet.of(
        imputer.transform(train), VALUE_FEATURES, ASSESSED_VALUE
    ).scaled()
    return PipelineModel([imputer, scaler, LeastSquares().solve(training)])


def predict_parcel_values(parcels: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each parcel's prediction, and its residual where the actual value is known."""
    residual = metrics.residual(finite(ASSESSED_VALUE), col(PREDICTION))
    return model.transform(parcels).select(
        PARCEL_ID, PREDICTION, residual.alias("residual")
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Train and save an imputer, scaler and regression pipeline, then score every parcel.

    Writes the PipelineModel `model` and the `predictions` from the reloaded model. If `retrain` is
    false, uses the model saved in `output_dir` by a previous run.
    """
    roll = read_table(spark, data_dir, ROLL_TABLE)
    store = Store(spark, output_dir)
    if retrain:
        store.save_model(
            "model", fit_value_model(roll.where(is_assessed_before_current_year()))
        )
    return store.write(
        "predictions",
        predict_parcel_values(roll, store.load_model("model", PipelineModel)),
    )
