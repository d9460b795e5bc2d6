"""Row-level feature engineering jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from plumbline.functions.scalar import (
    indicator,
    log_scale,
    polynomial_features,
    rounded_ratio,
)
from plumbline.operators.schema import rename_columns
from plumbline.plans.inputs import (
    AREA,
    LOT_SIZE,
    MEASURES,
    PARCEL_ID,
    ROLL_TABLE,
    ASSESSED_VALUE,
)
from plumbline.sources.tables import read_table


def tip_ratios() -> dict[str, Column]:
    """Return tip-to-bill ratio and price-per-guest expressions, rounded to two decimals."""
    return {
        "tip_percentage": rounded_ratio("tip", "total_bill"),
        "price_per_person": rounded_ratio("total_bill", "guests"),
    }


def tip_indicators(prefix: str = "") -> dict[str, Column]:
    """Return 0/1 indicator expressions for smoker and dinner bills."""
    return {
        f"{prefix}smoker": indicator("smoker", "Yes"),
        f"{prefix}dinner": indicator("meal", "Dinner"),
    }


def tip_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rounded ratios and 0/1 indicators for each bill."""
    derived = tip_ratios() | tip_indicators(prefix="is_")
    return (
        read_table(spark, data_dir, "tips")
        .withColumns(derived)
        .select("bill_id", *derived)
    )


def log10_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a log10 transform to the assessment roll's skewed value and size columns."""
    return read_table(spark, data_dir, ROLL_TABLE).select(
        PARCEL_ID,
        log_scale(ASSESSED_VALUE).alias("log_tax_value"),
        log_scale(AREA).alias("log_area"),
        log_scale(LOT_SIZE).alias("log_lot_size"),
    )


def polynomial_terms(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """Generate polynomial features up to `degree` from each parcel's room counts and area."""
    roll = rename_columns(read_table(spark, data_dir, ROLL_TABLE), MEASURES)
    terms = {
        "bias": lit(1.0),
        **polynomial_features(["bedrooms", "bathrooms", "area"], degree),
    }
    return roll.withColumns(terms).select(PARCEL_ID, *terms)
