"""Home value pipeline: ingest, clean, split, scale, explore and model the assessment roll.

These jobs read the homes extract through the cache in `cache_dir`, which defaults to `output_dir`.
The cache uses Parquet because fitting reads only a few columns at a time. A rerun with the same
cache skips the source tables and produces the same splits.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plumbline.functions.columns import double
from plumbline.functions.scalar import value_per_year
from plumbline.operators.distributions import (
    box_statistics,
    density_curves,
    histograms,
    min_max_histograms,
)
from plumbline.operators.evaluation import BASELINE_COL, regression_errors
from plumbline.operators.missing import ModeImputer, missing_counts
from plumbline.operators.outliers import remove_outliers
from plumbline.operators.profiling import describe, describe_groups, value_counts
from plumbline.operators.regression import PREDICTION, LeastSquares
from plumbline.operators.relational import union_with_source
from plumbline.operators.report import get_report_builders
from plumbline.operators.scaling import MinMaxScaler, StandardScaler, scale_splits
from plumbline.operators.schema import (
    drop_columns,
    feature_columns,
    features_and_target,
    mark_categorical,
)
from plumbline.operators.selection import score_features
from plumbline.operators.splits import SEED, SPLIT, separate_splits, three_way_split
from plumbline.operators.training import TrainingSet
from plumbline.plans.acquisition import load_cached_homes, select_homes
from plumbline.plans.inputs import (
    CURRENT_YEAR,
    LAND_USES_TABLE,
    MEASURES,
    PARCEL_ID,
    ROLL_TABLE,
)
from plumbline.session import run_concurrently
from plumbline.sources.scratch import staged
from plumbline.sources.store import PARQUET, Store
from plumbline.sources.tables import read_table

TARGET = "tax_value"

# Columns in outlier removal order: all measures, or only the non-categorical ones.
ALL_MEASURES = tuple(MEASURES.values())
QUANTITATIVE_COLUMNS = ("bedrooms", "bathrooms", "area", "tax_value", "taxamount")
CATEGORICAL_COLUMNS = ("year_built", "fips")

# Combinations of room counts and integer area have bounded cardinality, regardless of row count.
NUM_POOLED_MEASURES = 3

# The tax amount is a fraction of the assessed value, so it would cause target leakage.
LEAKAGE_COLUMN = "taxamount"

MODEL_FEATURES = ("bedrooms", "bathrooms", "area")


def _remove_home_outliers(homes: DataFrame, columns: Sequence[str]) -> DataFrame:
    return remove_outliers(homes, columns, pooled=NUM_POOLED_MEASURES)


def clean(homes: DataFrame, outlier_columns: Sequence[str]) -> DataFrame:
    """Remove outliers in `outlier_columns`, drop the leakage column and mark categoricals."""
    return mark_categorical(
        drop_columns(_remove_home_outliers(homes, outlier_columns), LEAKAGE_COLUMN),
        CATEGORICAL_COLUMNS,
    )


def prepare(homes: DataFrame, as_of_year: int = CURRENT_YEAR) -> DataFrame:
    """Apply `clean` to all measures and add `yearly_tax`. No missing years remain to impute."""
    yearly_tax = value_per_year(TARGET, "year_built", as_of_year)
    return clean(homes, ALL_MEASURES).withColumn("yearly_tax", yearly_tax)


def prepare_and_split(homes: DataFrame, seed: int = SEED) -> DataFrame:
    """Apply `prepare` and split the homes 56/24/20 into training, validation and test sets."""
    return three_way_split(prepare(homes), PARCEL_ID, seed=seed)


def _load_homes(store: Store, data_dir: str, cache_dir: str | None) -> DataFrame:
    return load_cached_homes(
        Store(store.spark, cache_dir or store.folder), data_dir, PARQUET
    )


def summarize_homes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the shape, types and summary statistics of the homes. Writes `value_counts`."""
    homes = select_homes(
        read_table(spark, data_dir, ROLL_TABLE),
        read_table(spark, data_dir, LAND_USES_TABLE),
    )
    store = Store(spark, output_dir)
    summary, _ = run_concurrently(
        spark,
        lambda: describe(homes, ALL_MEASURES),
        lambda: store.write("value_counts", value_counts(homes, ALL_MEASURES)),
    )
    return summary


def prepare_homes(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    as_of_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Load and clean the homes, and derive their value per year of age."""
    return prepare(
        load_cached_homes(Store(spark, cache_dir), data_dir, PARQUET), as_of_year
    )


def home_outlier_effect(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Compare box plot statistics of the homes 'before' and 'after' outlier removal."""
    homes = load_cached_homes(Store(spark, cache_dir), data_dir, PARQUET)
    before, after = run_concurrently(
        spark,
        lambda: box_statistics(homes, QUANTITATIVE_COLUMNS),
        lambda: box_statistics(
            _remove_home_outliers(homes, QUANTITATIVE_COLUMNS), QUANTITATIVE_COLUMNS
        ),
    )
    return union_with_source("stage", {"before": before, "after": after})


def wrangle_homes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Build prepared training, validation and test sets from the roll. Writes them to `sets`."""
    store = Store(spark, output_dir)
    homes = prepare_and_split(_load_homes(store, data_dir, cache_dir), seed)
    return store.write("sets", homes, partition_by=SPLIT)


def home_split_balance(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Check split balance by reporting row counts and each feature's mean and spread per split."""
    homes = prepare_and_split(
        load_cached_homes(Store(spark, cache_dir), data_dir, PARQUET), seed
    )
    return describe_groups(homes, feature_columns(homes, PARCEL_ID), by=SPLIT)


def wrangle_homes_xy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
    seed: int = SEED,
    target: str = TARGET,
) -> DataFrame:
    """Like `wrangle_homes`, but write `features` and `target` separately, partitioned by split."""
    valid_targets = [
        name for name in (*ALL_MEASURES, "yearly_tax") if name != LEAKAGE_COLUMN
    ]
    if target not in valid_targets:
        raise ValueError(f"unknown target {target!r}; choose one of {valid_targets}")
    store = Store(spark, output_dir)
    homes = staged(prepare_and_split(_load_homes(store, data_dir, cache_dir), seed))
    features, labels = features_and_target(homes, [PARCEL_ID, SPLIT], target)
    store.write_all(
        {"features": lambda: features, "target": lambda: labels}, partition_by=SPLIT
    )
    return homes.select(*features.columns, col(target).alias("target"))


def wrangle_homes_train_imputed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Prepare and split the homes, imputing missing `year_built` with the training set mode.

    Writes `sets`, their `remaining_nulls`, and the `histograms` and `box_statistics` of the
    quantitative columns after outlier removal.
    """
    store = Store(spark, output_dir)
    inliers = _remove_home_outliers(
        _load_homes(store, data_dir, cache_dir), QUANTITATIVE_COLUMNS
    )

    def write_imputed_splits() -> DataFrame:
        homes = mark_categorical(
            drop_columns(inliers, LEAKAGE_COLUMN), CATEGORICAL_COLUMNS
        )
        homes = homes.withColumn("year_was_missing", col("year_built").isNull())
        homes = three_way_split(homes, PARCEL_ID, seed=seed)
        imputer = ModeImputer(["year_built"]).fit(separate_splits(homes).train)
        splits = store.write("sets", imputer.transform(homes), partition_by=SPLIT)
        store.write("remaining_nulls", missing_counts(splits, by=SPLIT))
        return splits

    splits, *_ = run_concurrently(
        spark,
        write_imputed_splits,
        lambda: store.write("histograms", histograms(inliers, QUANTITATIVE_COLUMNS)),
        lambda: store.write(
            "box_statistics", box_statistics(inliers, QUANTITATIVE_COLUMNS)
        ),
    )
    return splits


def scale_homes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Prepare and split the homes, adding area and value min-max scaled by the training range.

    Writes the `scaler`, the `sets`, the inverse-transformed training set as `restored_train`, and
    the training set's `histograms` and `density_curves` before and after scaling.
    """
    store = Store(spark, output_dir)
    column_mapping = {"area": "area_scaled", TARGET: "tax_scaled"}
    homes = prepare_and_split(_load_homes(store, data_dir, cache_dir), seed)
    scaled, scaler = scale_splits(homes, MinMaxScaler(column_mapping))
    store.save_model("scaler", scaler)
    splits = store.write("sets", scaled, partition_by=SPLIT)
    train = separate_splits(splits).train
    store.write_all(
        {
            "restored_train": lambda: scaler.inverse_transform(
                train.select(PARCEL_ID, *column_mapping.values())
            ),
            "histograms": lambda: min_max_histograms(train, list(column_mapping)),
            "density_curves": lambda: density_curves(
                train, [*column_mapping, *column_mapping.values()]
            ),
        }
    )
    return splits.select(PARCEL_ID, SPLIT, *column_mapping, *column_mapping.values())


def explore_homes_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
    seed: int = SEED,
    min_subset: int = 4,
    max_subset: int | None = None,
) -> DataFrame:
    """Prepare and split the homes, then build an exploratory report on the full training set.

    Writes each report section as a table and returns their union, labeled by `section`.
    """
    store = Store(spark, output_dir)
    homes = prepare_and_split(_load_homes(store, data_dir, cache_dir), seed)
    train = store.write("train", separate_splits(homes).train)
    report_builders = get_report_builders(
        train, feature_columns(train, PARCEL_ID), min_subset, max_subset
    )
    return union_with_source("section", store.write_all(report_builders))


def kbest_home_features(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    seed: int = SEED,
    k: int = 2,
) -> DataFrame:
    """Select the k best predictors of home value on the prepared, standardized training set."""
    homes = prepare_and_split(
        load_cached_homes(Store(spark, cache_dir), data_dir, PARQUET), seed
    )
    features = feature_columns(homes, [PARCEL_ID, TARGET])
    scaled, _ = scale_splits(homes, StandardScaler(features))
    scores = score_features(separate_splits(scaled).train, features, TARGET, k)
    # Outlier removal leaves no nulls in the measures, so the largest n is the training row count.
    n_train = lit(max(row.n for row in scores.collect())).cast("long")
    return scores.select("feature", n_train.alias("n_train"), "f_score", "selected")


def home_value_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Regress home value on rooms and area, and compare with the training mean on each split.

    Writes the scaler and regression as the PipelineModel `model`, and per-home `predictions`.
    """
    store = Store(spark, output_dir)
    homes = clean(_load_homes(store, data_dir, cache_dir), QUANTITATIVE_COLUMNS)
    homes = three_way_split(homes, PARCEL_ID, seed=seed)
    training, scaler = TrainingSet.of(
        separate_splits(homes).train, MODEL_FEATURES, TARGET
    ).scaled()
    model = PipelineModel([scaler, LeastSquares().solve(training)])

    train_mean = double(training.moments.means[-1]).alias(BASELINE_COL)
    scored = model.transform(homes).select(
        PARCEL_ID, SPLIT, TARGET, PREDICTION, train_mean
    )
    predictions, _ = run_concurrently(
        spark,
        lambda: store.write("predictions", scored),
        lambda: store.save_model("model", model),
    )
    errors = regression_errors(predictions, TARGET, by=SPLIT, baseline=BASELINE_COL)
    return errors.select(
        SPLIT, "n", "rmse", "baseline_rmse", col("is_better").alias("better")
    )
