"""Feature scaling jobs, with scalers fitted on training rows only.

For the assessment roll, the training rows are parcels assessed before `CURRENT_YEAR`. Each job
saves its fitted `scaler` for reuse on other data.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.functions.columns import double, finite
from plumbline.functions.scalar import safe_divide
from plumbline.operators.distributions import (
    min_max_histograms,
    scaling_effect,
    scaling_effects,
)
from plumbline.operators.missing import nullify_non_finite
from plumbline.operators.moments import pair_moments
from plumbline.operators.power_scaling import (
    BOX_COX,
    YEO_JOHNSON,
    PowerScaler,
    PowerScalerModel,
)
from plumbline.operators.quantile_scaling import (
    NORMAL,
    UNIFORM,
    QuantileScaler,
    QuantileScalerModel,
)
from plumbline.operators.regression import PREDICTION, LinearModel, with_linear_fit
from plumbline.operators.relational import explode_variants
from plumbline.operators.scaling import (
    LinearScalerModel,
    MinMaxScaler,
    RobustScaler,
    Scaler,
    ScalerModel,
    StandardScaler,
    scale_splits,
    with_suffix,
)
from plumbline.operators.schema import rename_columns
from plumbline.operators.splits import SEED, SPLIT, separate_splits, three_way_split
from plumbline.plans.inputs import (
    AREA,
    LOT_SIZE,
    PARCEL_ID,
    ROLL_TABLE,
    ASSESSED_VALUE,
    appraisal_features,
    is_assessed_before_current_year,
)
from plumbline.session import run_concurrently_by_name
from plumbline.sources.scratch import staged
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table


def _fit_on_roll(
    roll: DataFrame, scaler: Scaler, store: Store, name: str = "scaler"
) -> ScalerModel:
    model = scaler.fit(roll.where(is_assessed_before_current_year()))
    store.save_model(name, model)
    return model


def _scale_roll(
    store: Store, data_dir: str, scaler: Scaler, *extra_columns: Column
) -> DataFrame:
    roll = read_table(store.spark, data_dir, ROLL_TABLE)
    model = _fit_on_roll(roll, scaler, store)
    return model.transform(roll).select(
        PARCEL_ID, *extra_columns, *model.outputs.values()
    )


def min_max_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale area, value and pool count to [0, 1] and lot size to [-1, 1] by the training range."""
    columns = {
        AREA: "area_scaled",
        ASSESSED_VALUE: "tax_value_scaled",
        "poolcnt": "pool_scaled",
        LOT_SIZE: "lot_scaled",
    }
    scaler = MinMaxScaler(columns, target_range={LOT_SIZE: (-1.0, 1.0)})
    return _scale_roll(Store(spark, output_dir), data_dir, scaler)


def standard_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the roll's size features to z-scores in both training and held-out rows."""
    scaler = StandardScaler(
        ["bedroomcnt", "bathroomcnt", AREA, LOT_SIZE, "garagecarcnt", "poolcnt"]
    )
    is_train = is_assessed_before_current_year().alias("is_train")
    return _scale_roll(Store(spark, output_dir), data_dir, scaler, is_train)


def robust_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale long-tailed columns by the training median and IQR, keeping outliers."""
    columns = {
        AREA: "area_scaled",
        ASSESSED_VALUE: "tax_value_scaled",
        LOT_SIZE: "lot_scaled",
        "poolcnt": "pool_scaled",
    }
    return _scale_roll(Store(spark, output_dir), data_dir, RobustScaler(columns))


def quantile_uniform_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map area, value and bedrooms to [0, 1] using exact training quantiles."""
    columns = {
        AREA: "area_scaled",
        ASSESSED_VALUE: "tax_value_scaled",
        "bedroomcnt": "bedrooms_scaled",
    }
    return _scale_roll(Store(spark, output_dir), data_dir, QuantileScaler(columns))


def quantile_normal_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map area and value to a standard normal distribution using training quantiles."""
    scaler = QuantileScaler(
        {AREA: "area_scaled", ASSESSED_VALUE: "tax_value_scaled"}, NORMAL
    )
    return _scale_roll(Store(spark, output_dir), data_dir, scaler)


def approx_quantile_scaling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Map high-cardinality columns to [0, 1] using quantiles with rank error within `tolerance`."""
    columns = {
        ASSESSED_VALUE: "tax_value_scaled",
        "taxamount": "taxamount_scaled",
        LOT_SIZE: "lot_scaled",
    }
    scaler = QuantileScaler(columns, tolerance=tolerance)
    return _scale_roll(Store(spark, output_dir), data_dir, scaler)


def appraisal_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quantile-transform all 40 appraisal features, fitting on the full table.

    Writes the `scaler` and the wide table `percentiles`, and returns a row per parcel and feature.
    """
    appraisals = read_table(spark, data_dir, "appraisals")
    store = Store(spark, output_dir)
    features = appraisal_features(appraisals)
    model = QuantileScaler(features).fit(appraisals)
    store.save_model("scaler", model)
    scaled = store.write("percentiles", model.transform(appraisals))
    return scaled.unpivot(PARCEL_ID, features, "feature", "share")


def inverse_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale floor area with three scalers, then inverse-transform it with the reloaded models.

    Writes the scalers as `min_max`, `standard` and `robust`.
    """
    roll = read_table(spark, data_dir, ROLL_TABLE)
    store = Store(spark, output_dir)
    scalers = {
        "min_max": MinMaxScaler,
        "standard": StandardScaler,
        "robust": RobustScaler,
    }

    def scale_and_invert(name: str) -> dict[str, Column]:
        scaled = _fit_on_roll(roll, scalers[name]([AREA]), store, name).scaled(AREA)
        reloaded = store.load_model(name, LinearScalerModel)
        return {"scaled": scaled, "restored": reloaded.restored(AREA, scaled)}

    return roll.select(
        PARCEL_ID,
        explode_variants(
            "scaler", run_concurrently_by_name(spark, scalers, scale_and_invert)
        ),
    )


def quantile_target_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress quantile-scaled value on area, then convert values and predictions back to dollars.

    Writes the scalers as `uniform` and `normal`. The inverse transform uses only reloaded models.
    """
    scaled = read_table(spark, data_dir, ROLL_TABLE)
    store = Store(spark, output_dir)
    base_scaler = QuantileScaler([ASSESSED_VALUE]).fit(
        scaled.where(is_assessed_before_current_year())
    )
    distributions = (UNIFORM, NORMAL)
    for name in distributions:
        scaler = replace(base_scaler, outputs={ASSESSED_VALUE: name}, distribution=name)
        store.save_model(name, scaler)
        scaled = scaler.transform(scaled)
    moments = pair_moments(
        scaled.where(is_assessed_before_current_year()),
        [(AREA, name) for name in distributions],
    )

    restored_columns = {}
    for fit in with_linear_fit(moments).collect():
        reloaded = store.load_model(fit.y, QuantileScalerModel)
        scaled_prediction = LinearModel({AREA: fit.slope}, fit.intercept).prediction()
        restored_columns[fit.y] = {
            "restored": reloaded.restored(ASSESSED_VALUE, col(fit.y)),
            PREDICTION: reloaded.restored(ASSESSED_VALUE, scaled_prediction),
        }
    return scaled.select(PARCEL_ID, explode_variants("scaler", restored_columns))


def _apply_power_transform(
    df: DataFrame, key: str, model: PowerScalerModel
) -> DataFrame:
    ((name, power),) = model.powers.items()
    return df.select(
        key,
        double(power).alias("power_lambda"),
        model.scaled(name).alias("transformed"),
    )


def box_cox_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and apply a Box-Cox transform to make assessed values approximately normal."""
    roll = read_table(spark, data_dir, ROLL_TABLE)
    model = _fit_on_roll(
        roll, PowerScaler([ASSESSED_VALUE], BOX_COX), Store(spark, output_dir)
    )
    return _apply_power_transform(roll, PARCEL_ID, model)


def yeo_johnson_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and apply a Yeo-Johnson transform to the relative errors of all valuations."""
    error = safe_divide(finite("estimate") - finite("tax_value"), "tax_value").alias(
        "relative_error"
    )
    valuations = read_table(spark, data_dir, "valuations")
    # Materialize the errors: they are read three times, and deduplication requires a shuffle.
    errors = staged(valuations.select("valuation_id", error).distinct())
    model = PowerScaler(["relative_error"], YEO_JOHNSON).fit(errors)
    Store(spark, output_dir).save_model("scaler", model)
    return _apply_power_transform(errors, "valuation_id", model)


def _split_bills(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    bills = nullify_non_finite(read_table(spark, data_dir, "tips"))
    return three_way_split(bills, "bill_id", test=0.12, validate=0.12, seed=seed)


def scale_tip_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the bills (12% test, 12% of the rest validation) and add min-max scaled columns.

    Writes the three `sets` with all their columns, and the `scaler` fitted on the training set.
    """
    store = Store(spark, output_dir)
    column_mapping = with_suffix(["tip", "total_bill", "guests"])
    scaled, scaler = scale_splits(
        _split_bills(spark, data_dir, seed), MinMaxScaler(column_mapping)
    )
    store.save_model("scaler", scaler)
    splits = store.write("sets", scaled, partition_by=SPLIT)
    return splits.select("bill_id", SPLIT, *column_mapping, *column_mapping.values())


def tip_scaler_comparison(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compare how linear and quantile scalers affect the training distribution of `total_bill`."""
    train = separate_splits(_split_bills(spark, data_dir, seed)).train
    scalers = {
        "min_max": MinMaxScaler(),
        "standard": StandardScaler(),
        "robust": RobustScaler(),
        "quantile_normal": QuantileScaler(distribution=NORMAL),
    }
    return scaling_effects(train, "total_bill", scalers)


def scaling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare floor area histograms before and after quantile-normal scaling."""
    roll = read_table(spark, data_dir, ROLL_TABLE)
    return scaling_effect(roll, AREA, QuantileScaler(distribution=NORMAL))


def shared_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare area and value on common bin edges, before and after min-max scaling."""
    roll = read_table(spark, data_dir, ROLL_TABLE)
    renamed = rename_columns(roll, {AREA: "area", ASSESSED_VALUE: "tax_value"})
    return min_max_histograms(renamed, ["area", "tax_value"])
