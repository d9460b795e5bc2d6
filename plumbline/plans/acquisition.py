"""Ingest single-family homes from the assessment roll, a database or existing CSV extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from plumbline.functions.columns import finite
from plumbline.operators.missing import nullify_non_finite
from plumbline.operators.relational import flag_members, lookup
from plumbline.operators.schema import require_columns
from plumbline.plans.inputs import (
    HOME_LAND_USES,
    LAND_USE_ID,
    LAND_USE_NAME,
    LAND_USES_TABLE,
    MEASURES,
    PARCEL_ID,
    ROLL_TABLE,
)
from plumbline.sources.csv_lines import parse_lines, validate_files
from plumbline.sources.database import Database
from plumbline.sources.store import CSV, Store
from plumbline.sources.tables import read_table

# Table name of the cached extract.
HOMES_TABLE = "homes"

# Schema of the existing CSV extracts, which have no key column.
EXTRACT_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in MEASURES.values()]
)


def flag_homes(parcels_df: DataFrame, land_uses_df: DataFrame) -> DataFrame:
    """Add an `is_home` column that flags parcels with a single-family land use."""
    require_columns(parcels_df, [PARCEL_ID, LAND_USE_ID, *MEASURES], ROLL_TABLE)
    require_columns(land_uses_df, [LAND_USE_ID, LAND_USE_NAME], LAND_USES_TABLE)
    home_uses_df = land_uses_df.where(col(LAND_USE_NAME).isin(*HOME_LAND_USES))
    return flag_members(parcels_df, home_uses_df, LAND_USE_ID, "is_home")


def select_extract_columns(parcels_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the parcel ID and the seven renamed measures, with non-finite values set to null."""
    measures = [finite(name).alias(new_name) for name, new_name in MEASURES.items()]
    return parcels_df.select(
        col(PARCEL_ID).cast("long").alias(PARCEL_ID), *measures, *extra_cols
    )


def select_homes(roll_df: DataFrame, land_uses_df: DataFrame) -> DataFrame:
    """Filter the roll to single-family homes and select the extract columns."""
    return select_extract_columns(flag_homes(roll_df, land_uses_df).where("is_home"))


def load_cached_homes(cache: Store, data_dir: str, file_format: str) -> DataFrame:
    """Load homes from the cache, reading the source tables only on a cache miss."""

    def extract_homes() -> DataFrame:
        return select_homes(
            *(
                read_table(cache.spark, data_dir, t)
                for t in (ROLL_TABLE, LAND_USES_TABLE)
            )
        )

    return cache.cached(HOMES_TABLE, extract_homes, file_format)


def acquire_homes(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    from_database: bool = False,
) -> DataFrame:
    """Extract single-family homes from the roll, using a read-through CSV cache.

    Reads the roll from `data_dir`, or from the configured database if `from_database` is set. A
    complete cache is reused even if the sources have changed; use a new `cache_dir` to refresh.
    """
    cache = Store(spark, cache_dir)
    if from_database:
        return cache.cached(HOMES_TABLE, lambda: read_homes_from_database(spark), CSV)
    return load_cached_homes(cache, data_dir, CSV)


def read_homes_from_database(
    spark: SparkSession, database: Database | None = None
) -> DataFrame:
    """Extract single-family homes from a SQL database, defaulting to the configured one.

    The join and filter are pushed down to the database. Spark reapplies the land use filter because
    the database collation may match descriptions that differ in case or trailing spaces.
    """
    database = database or Database.from_settings(spark)
    # Use LIKE because, unlike =, it also works on large-text column types.
    home_predicate = " OR ".join(
        f"u.{LAND_USE_NAME} LIKE '{name}'" for name in HOME_LAND_USES
    )
    columns = [PARCEL_ID, *MEASURES]
    query = (
        f"SELECT {', '.join(f'p.{name}' for name in columns)}, u.{LAND_USE_NAME}"
        f" FROM {ROLL_TABLE} p JOIN {LAND_USES_TABLE} u ON p.{LAND_USE_ID} = u.{LAND_USE_ID} WHERE {home_predicate}"
    )
    df = database.read(spark, query, split_on=PARCEL_ID, bounds_from=ROLL_TABLE)
    df = df.toDF(*columns, LAND_USE_NAME)
    return select_extract_columns(df.where(col(LAND_USE_NAME).isin(*HOME_LAND_USES)))


def land_use_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels per land use, flagging single-family uses and those in the lookup table."""
    # Aggregate before joining to avoid skew: most parcels share a single land use.
    counts_df = read_table(spark, data_dir, ROLL_TABLE).groupBy(LAND_USE_ID).count()
    enriched_df = lookup(
        counts_df,
        read_table(spark, data_dir, LAND_USES_TABLE),
        LAND_USE_ID,
        "is_listed",
    )
    is_home = coalesce(col(LAND_USE_NAME).isin(*HOME_LAND_USES), lit(False))
    return enriched_df.select(
        LAND_USE_ID,
        LAND_USE_NAME,
        "is_listed",
        is_home.alias("is_home"),
        col("count").alias("n_parcels"),
    )


def load_cache_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse existing CSV extracts into typed rows and write malformed lines to `quarantine`."""
    lines_df = read_table(spark, data_dir, "cache_lines")
    homes_df, malformed_df = parse_lines(lines_df, "line_text", EXTRACT_SCHEMA)
    Store(spark, output_dir).write("quarantine", malformed_df)
    return homes_df


def validate_cache_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each existing CSV extract against the expected schema."""
    lines_df = read_table(spark, data_dir, "cache_lines")
    return validate_files(lines_df, "file_name", "line_no", "line_text", EXTRACT_SCHEMA)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `tips` table to CSV, including its free-text columns, and read it back."""
    tips_df = nullify_non_finite(read_table(spark, data_dir, "tips"))
    return Store(spark, output_dir).write("tips", tips_df, CSV)
