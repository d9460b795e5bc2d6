"""High-dimensional home value models with one-hot encoded postal area, county and year built."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.functions.columns import double, finite
from plumbline.operators.design import Design
from plumbline.operators.encoding import CategoryEncoder, CategoryEncoderModel
from plumbline.operators.evaluation import BASELINE_COL, regression_errors
from plumbline.operators.missing import filter_complete_rows
from plumbline.operators.regression import PREDICTION
from plumbline.operators.scaling import ScalerModel, StandardScaler
from plumbline.operators.vector_regression import VECTOR_COLUMN, VectorRegression
from plumbline.plans.acquisition import flag_homes
from plumbline.plans.inputs import (
    LAND_USES_TABLE,
    PARCEL_ID,
    POSTAL_AREA,
    ROLL_TABLE,
    ASSESSED_VALUE,
    is_assessed_before_current_year,
)
from plumbline.plans.modeling import VALUE_FEATURES
from plumbline.session import run_concurrently
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table

CATEGORICAL_COLUMNS = (POSTAL_AREA, "fips", "yearbuilt")


class _EncodedHomes(NamedTuple):
    """Homes with complete size features, the fitted transformers and the training design matrix."""

    homes: DataFrame
    scaler: ScalerModel
    encoder: CategoryEncoderModel
    design: Design | None

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, is_penalized: bool
    ) -> "_EncodedHomes":
        parcels_df = flag_homes(
            *(
                read_table(spark, data_dir, name)
                for name in (ROLL_TABLE, LAND_USES_TABLE)
            )
        )
        homes_df = filter_complete_rows(
            parcels_df.where("is_home"), VALUE_FEATURES
        ).select(
            *[PARCEL_ID, *VALUE_FEATURES, *CATEGORICAL_COLUMNS],
            (
                is_assessed_before_current_year() & finite(ASSESSED_VALUE).isNotNull()
            ).alias("is_train"),
            finite(ASSESSED_VALUE).alias("tax_value"),
        )
        train_df = homes_df.where("is_train")
        scaler, encoder = run_concurrently(
            spark,
            lambda: StandardScaler(VALUE_FEATURES).fit(train_df),
            lambda: CategoryEncoder(CATEGORICAL_COLUMNS, VALUE_FEATURES).fit(train_df),
        )
        # Unpenalized weights are not unique; the minimum-norm solution must optimize all jointly.
        separate_indices = encoder.widest if is_penalized else range(0)
        design = Design.of(
            encoder.transform(scaler.transform(train_df)),
            VECTOR_COLUMN,
            "tax_value",
            separate_indices,
        )
        return cls(homes_df, scaler, encoder, design)


def home_value_with_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 1.0,
) -> DataFrame:
    """Predict each home's value from its size, postal area, county and year built.

    Minimizes SSE + penalty * sum(w^2) over homes assessed before the current year. Saves the
    scaler, encoder and regression model as the PipelineModel `model`, and writes the `weights`,
    `predictions` and `errors` tables. If the fit does not converge, it emits a `ConvergenceWarning`
    and the predictions are null.
    """
    homes_df, scaler, encoder, design = _EncodedHomes.read(spark, data_dir, penalty > 0)
    n, target_mean = (design.spread.n, design.spread.means[-1]) if design else (1, None)
    ridge_model = VectorRegression(l2=penalty / n, tolerance=1e-12).solve(design)
    pipeline_model = PipelineModel([scaler, encoder, ridge_model])
    store = Store(spark, output_dir)

    scored_df = pipeline_model.transform(homes_df).select(
        PARCEL_ID, "is_train", "tax_value", PREDICTION
    )
    predictions_df, *_ = run_concurrently(
        spark,
        lambda: store.write("predictions", scored_df),
        lambda: store.write("weights", encoder.describe(spark, ridge_model.weights)),
        lambda: store.save_model("model", pipeline_model),
    )
    evaluation_df = predictions_df.withColumn(BASELINE_COL, double(target_mean))
    errors_df = regression_errors(
        evaluation_df, "tax_value", by="is_train", baseline=BASELINE_COL
    )
    store.write("errors", errors_df.select("is_train", "n", "rmse", "baseline_rmse"))
    return predictions_df


def category_premiums(
    spark: SparkSession, data_dir: str, alpha: float = 100.0
) -> DataFrame:
    """Use lasso to select the postal areas, counties and years that raise or lower home value.

    Returns each feature's `weight` in dollars and a `matters` flag for nonzero weights. Size
    features are standardized but one-hot indicators are not, so a rare category needs a large
    premium to be selected.
    """
    _, _, encoder, design = _EncodedHomes.read(spark, data_dir, alpha > 0)
    lasso_model = VectorRegression(l1=alpha).solve(design)
    return encoder.describe(spark, lasso_model.weights).withColumn(
        "matters", col("weight") != 0
    )
