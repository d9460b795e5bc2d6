"""Remove outliers and impute missing values in the assessment roll."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.missing import ModeImputer, nullify_non_finite
from plumbline.operators.outliers import OutlierFilter, remove_outliers_by_group
from plumbline.plans.inputs import (
    AREA,
    LOT_SIZE,
    PARCEL_ID,
    POSTAL_AREA,
    ROLL_TABLE,
    ASSESSED_VALUE,
    is_assessed_before_current_year,
)
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table

# Columns to filter for outliers, in the order they are processed.
OUTLIER_COLUMNS = ("bedroomcnt", "bathroomcnt", AREA, ASSESSED_VALUE, "taxamount")


def _filter_and_audit_outliers(
    roll_df: DataFrame, store: Store, tolerance: float
) -> DataFrame:
    outlier_model = OutlierFilter(OUTLIER_COLUMNS, tolerance=tolerance).fit(roll_df)
    store.save_model("fences", outlier_model)
    store.write("survivors", nullify_non_finite(outlier_model.transform(roll_df)))
    return outlier_model.audit(roll_df, step="round_no")


def outlier_fence_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers column by column and report each column's bounds and row counts.

    Saves the fitted filter as `fences` and writes the retained rows to `survivors`.
    """
    return _filter_and_audit_outliers(
        read_table(spark, data_dir, ROLL_TABLE), Store(spark, output_dir), tolerance=0.0
    )


def approx_outlier_fences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Remove outliers using approximate quartiles, with one pass per column.

    `tolerance` is the allowed relative rank error. Saves the fitted filter as `fences` and writes
    the retained rows to `survivors`.
    """
    audit_df = _filter_and_audit_outliers(
        read_table(spark, data_dir, ROLL_TABLE), Store(spark, output_dir), tolerance
    )
    return audit_df.select("round_no", "column_name", "n_in", "q1", "q3", "n_kept")


def outliers_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers using bounds computed separately for each postal area."""
    parcels_df = read_table(spark, data_dir, ROLL_TABLE).select(
        PARCEL_ID, POSTAL_AREA, AREA, ASSESSED_VALUE
    )
    return remove_outliers_by_group(
        parcels_df, [AREA, ASSESSED_VALUE], by=POSTAL_AREA, key=PARCEL_ID
    )


def impute_train_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric and string values with the training mode, and save the `imputer`."""
    roll_df = read_table(spark, data_dir, ROLL_TABLE)
    columns = ["yearbuilt", "garagecarcnt", LOT_SIZE, "propertyzoningdesc"]
    imputer = ModeImputer(columns, count_column="n_filled").fit(
        roll_df.where(is_assessed_before_current_year())
    )
    Store(spark, output_dir).save_model("imputer", imputer)
    return imputer.transform(roll_df.select(PARCEL_ID, *columns))
