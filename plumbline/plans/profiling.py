"""Data profiling jobs for the assessment roll and appraisals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from plumbline.operators.missing import nullify_non_finite
from plumbline.operators.moments import find_most_correlated_columns, correlation_tests
from plumbline.operators.profiling import (
    describe_approximately,
    profile_columns,
    profile_features,
    rank_by_frequency,
    value_counts,
)
from plumbline.operators.relational import preview
from plumbline.operators.schema import feature_columns
from plumbline.plans.inputs import (
    LAND_USE_ID,
    PARCEL_ID,
    POSTAL_AREA,
    ROLL_TABLE,
    appraisal_features,
    roll_features,
)
from plumbline.sources.tables import read_table, create_small_table


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first n rows of the roll, ordered by parcel ID."""
    return nullify_non_finite(
        preview(read_table(spark, data_dir, ROLL_TABLE), PARCEL_ID, n)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, missing values and distinct values of every column of the roll."""
    return profile_columns(read_table(spark, data_dir, ROLL_TABLE))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts, including missing values, for each non-ID column of the roll."""
    roll = read_table(spark, data_dir, ROLL_TABLE)
    return rank_by_frequency(
        value_counts(roll, roll.drop(PARCEL_ID, LAND_USE_ID, POSTAL_AREA).columns)
    )


def classify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each numeric feature of the roll as categorical or quantitative."""
    roll = read_table(spark, data_dir, ROLL_TABLE)
    features = profile_features(roll, roll_features(roll))
    return create_small_table(
        spark,
        [
            (f.name, ordinal, f.kind, f.n_levels)
            for ordinal, f in enumerate(features, start=1)
        ],
        "feature string, ordinal int, kind string, n_levels int",
    )


def approx_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the roll's features in one pass, with approximate quartiles and distinct counts."""
    roll = read_table(spark, data_dir, ROLL_TABLE)
    return describe_approximately(roll, roll_features(roll))


def correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations and their t-statistics for the appraisal columns."""
    appraisals = read_table(spark, data_dir, "appraisals")
    return correlation_tests(appraisals, feature_columns(appraisals, exclude=PARCEL_ID))


def redundant_measurements(
    spark: SparkSession, data_dir: str, limit: float = 0.95
) -> DataFrame:
    """Find each feature's most correlated feature, and flag it as redundant if |r| >= `limit`."""
    appraisals = read_table(spark, data_dir, "appraisals")
    most_correlated = find_most_correlated_columns(
        appraisals, appraisal_features(appraisals)
    )
    return most_correlated.withColumn(
        "is_redundant", coalesce(F.abs("r") >= limit, lit(False))
    )
