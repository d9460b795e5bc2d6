"""Combine the assessment roll with appraisals and the revision feed."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.missing import nullify_non_finite
from plumbline.operators.relational import outer_join_tables, union_tables
from plumbline.plans.inputs import (
    APPRAISED_VALUE,
    AREA,
    LAND_USE_ID,
    MEASURES,
    PARCEL_ID,
    REVISIONS_TABLE,
    ROLL_TABLE,
    ASSESSED_VALUE,
)
from plumbline.sources.keyed_table import KeyedTable
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table

# Columns that order a parcel's revisions; higher values are more recent.
REVISION_ORDER = ("revised_at", "revision_id")


def get_upsert_table(store: Store, name: str) -> KeyedTable:
    """Return the target table for revision upserts, keyed by parcel ID."""
    return KeyedTable(
        store, name, key=[PARCEL_ID], order=REVISION_ORDER, deleted="is_deleted"
    )


def attach_appraisals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the roll and the appraisals on parcel ID."""
    roll_df = read_table(spark, data_dir, ROLL_TABLE).select(
        PARCEL_ID, AREA, ASSESSED_VALUE
    )
    appraisals_df = read_table(spark, data_dir, "appraisals").select(
        PARCEL_ID, APPRAISED_VALUE, "m01", "m02"
    )
    return nullify_non_finite(
        outer_join_tables(
            {"on_roll": roll_df, "is_appraised": appraisals_df}, PARCEL_ID
        )
    )


def union_roll_and_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the roll and all its revisions by column name to build the full parcel history."""
    tables = [
        read_table(spark, data_dir, name) for name in (ROLL_TABLE, REVISIONS_TABLE)
    ]
    return nullify_non_finite(union_tables(*tables))


def merge_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the revision feed into the stored `roll` table.

    The first run performs a full load. Later runs with the same `output_dir` write only changes.
    """
    columns = [PARCEL_ID, LAND_USE_ID, *MEASURES]
    target_table = get_upsert_table(Store(spark, output_dir), "roll")
    target_table.load_once(
        lambda: nullify_non_finite(
            read_table(spark, data_dir, ROLL_TABLE).select(columns)
        )
    )
    revisions_df = read_table(spark, data_dir, REVISIONS_TABLE).select(
        *columns, *REVISION_ORDER, "is_deleted"
    )
    target_table.merge(nullify_non_finite(revisions_df))
    return target_table.read().select(*columns, "revision_id")
