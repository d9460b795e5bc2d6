"""Dataset splitting and sampling jobs for bills and parcels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plumbline.operators.missing import nullify_non_finite
from plumbline.operators.relational import union_tables
from plumbline.operators.splits import (
    SEED,
    SPLIT,
    sample_rows,
    stable_split,
    train_test_split,
)
from plumbline.plans.inputs import (
    AREA,
    PARCEL_ID,
    POSTAL_AREA,
    REVISIONS_TABLE,
    ROLL_TABLE,
    ASSESSED_VALUE,
)
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table


def two_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the bills into exact 80/20 train and test sets and write them to `sets`."""
    bills = nullify_non_finite(read_table(spark, data_dir, "tips"))
    split_df = train_test_split(bills, "bill_id", seed=seed)
    stored_df = Store(spark, output_dir).write("sets", split_df, partition_by=SPLIT)
    return stored_df.select("bill_id", "total_bill", "tip", SPLIT)


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the assessment roll 80/20, stratified by postal area, and write it to `sets`."""
    roll_df = nullify_non_finite(read_table(spark, data_dir, ROLL_TABLE))
    split_df = train_test_split(roll_df, PARCEL_ID, seed=seed, stratify=POSTAL_AREA)
    stored_df = Store(spark, output_dir).write("sets", split_df, partition_by=SPLIT)
    return stored_df.select(PARCEL_ID, POSTAL_AREA, SPLIT)


def stable_hash_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Hash parcels from the roll and revisions into splits that stay stable as data arrives."""
    roll_df = read_table(spark, data_dir, ROLL_TABLE)
    revised_ids = (
        read_table(spark, data_dir, REVISIONS_TABLE).select(PARCEL_ID).distinct()
    )
    parcels = union_tables(
        roll_df.select(lit("roll").alias("origin"), PARCEL_ID),
        revised_ids.select(lit("revisions").alias("origin"), PARCEL_ID),
    )
    return stable_split(parcels, PARCEL_ID, seed=seed)


def exploration_sample(
    spark: SparkSession, data_dir: str, n: int = 5000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible random sample of parcels that is small enough to plot."""
    parcels = read_table(spark, data_dir, ROLL_TABLE).select(
        PARCEL_ID, AREA, ASSESSED_VALUE, "fips"
    )
    return nullify_non_finite(sample_rows(parcels, PARCEL_ID, n, seed))
