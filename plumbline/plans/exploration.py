"""Compute summary tables for exploratory plots from the full dataset, without sampling."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import distributions, pairs
from plumbline.operators.profiling import profile_features
from plumbline.operators.schema import feature_columns
from plumbline.plans.inputs import ROLL_TABLE, roll_features
from plumbline.sources.scratch import eager_checkpoint
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table


def histograms(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Compute an equal-width histogram for each feature in the assessment roll."""
    roll_df = read_table(spark, data_dir, ROLL_TABLE)
    return distributions.histograms(roll_df, roll_features(roll_df), bins)


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each feature in the roll."""
    roll_df = read_table(spark, data_dir, ROLL_TABLE)
    return distributions.box_statistics(roll_df, roll_features(roll_df))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smooth density curves of the bill and tip amounts."""
    return distributions.density_curves(
        read_table(spark, data_dir, "tips"), ["total_bill", "tip"]
    )


def feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of roll features and flag categorical-quantitative pairs."""
    roll_df = read_table(spark, data_dir, ROLL_TABLE)
    return pairs.feature_pairs(
        roll_df, profile_features(roll_df, roll_features(roll_df))
    )


def pair_scatter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned scatter plot counts for each categorical-quantitative pair in the roll."""
    roll_df = read_table(spark, data_dir, ROLL_TABLE)
    return pairs.scatter_counts(
        roll_df, profile_features(roll_df, roll_features(roll_df))
    )


def pair_regression_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line with a 95% confidence band to each categorical-quantitative pair in the roll."""
    roll_df = read_table(spark, data_dir, ROLL_TABLE)
    profiles = profile_features(roll_df, roll_features(roll_df))
    return pairs.regression_bands(pairs.level_statistics(roll_df, profiles))


def subset_correlations(
    spark: SparkSession, data_dir: str, min_size: int = 4, max_size: int | None = None
) -> DataFrame:
    """Compute a correlation matrix for each subset of at least `min_size` features in the roll."""
    roll_df = read_table(spark, data_dir, ROLL_TABLE)
    return pairs.subset_correlations(
        roll_df, roll_features(roll_df), min_size, max_size
    )


def joint_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute joint and marginal counts for each categorical-quantitative pair in `vehicles`.

    Also writes the per-pair `fitted_lines` and `margin_densities` tables.
    """
    vehicles_df = read_table(spark, data_dir, "vehicles")
    profiles = profile_features(
        vehicles_df, feature_columns(vehicles_df, exclude="vehicle_id")
    )
    level_stats_df = eager_checkpoint(pairs.level_statistics(vehicles_df, profiles))
    Store(spark, output_dir).write_all(
        {
            "fitted_lines": lambda: pairs.fit_pair_lines(level_stats_df),
            "margin_densities": lambda: pairs.margin_densities(vehicles_df, profiles),
        }
    )
    return pairs.joint_distribution(vehicles_df, profiles, level_stats_df)


def mileage_scatter(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Compute a 2D histogram of highway mileage against engine size."""
    return pairs.scatter_grid(
        read_table(spark, data_dir, "vehicles"), "displ", "hwy", bins
    )


def pair_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scatter matrix of the district indicators, with histograms on the diagonal."""
    districts_df = read_table(spark, data_dir, "districts")
    profiles = profile_features(
        districts_df, feature_columns(districts_df, exclude="district_id")
    )
    return pairs.pair_grid(districts_df, profiles)
