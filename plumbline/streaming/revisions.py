"""Streaming jobs that consume the assessment roll's change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.functions import metrics
from plumbline.operators.missing import filter_complete_rows, nullify_non_finite
from plumbline.operators.outliers import OutlierFilter, OutlierFilterModel
from plumbline.operators.regression import PREDICTION, LeastSquares, LinearModel
from plumbline.plans.acquisition import select_extract_columns, flag_homes, select_homes
from plumbline.plans.combining import REVISION_ORDER, get_upsert_table
from plumbline.plans.inputs import (
    AREA,
    LAND_USES_TABLE,
    PARCEL_ID,
    REVISIONS_TABLE,
    ROLL_TABLE,
    ASSESSED_VALUE,
)
from plumbline.session import run_concurrently
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table
from plumbline.streaming.feeds import (
    append_to_table,
    deduplicate_stream,
    merge_into_table,
    read_feed,
)

REVISION_SCHEMA = """
    revision_id bigint, parcelid bigint, revised_at timestamp_ntz, is_deleted boolean,
    propertylandusetypeid bigint, bedroomcnt double, bathroomcnt double,
    calculatedfinishedsquarefeet double, taxvaluedollarcnt double, yearbuilt double,
    taxamount double, fips double
"""


def stream_acquire_homes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the revision stream into the single-family extract table, `current_homes`."""
    land_uses = read_table(spark, data_dir, LAND_USES_TABLE)
    homes_table = get_upsert_table(Store(spark, output_dir), "current_homes")
    homes_table.load_once(
        lambda: select_homes(read_table(spark, data_dir, ROLL_TABLE), land_uses)
    )

    # Treat a parcel that is no longer single-family as a delete, so it is removed from the extract.
    revisions = flag_homes(
        read_feed(spark, data_dir, REVISIONS_TABLE, REVISION_SCHEMA), land_uses
    )
    revisions = revisions.withColumn("is_deleted", col("is_deleted") | ~col("is_home"))
    changes_df = select_extract_columns(revisions, *REVISION_ORDER, "is_deleted")
    merge_into_table(changes_df, homes_table, lambda batch_df, _: batch_df)
    return homes_table.read().drop(*REVISION_ORDER)


def _load_or_fit_models(
    store: Store, data_dir: str
) -> tuple[LinearModel, OutlierFilterModel]:
    """Load the models, fitting only on the first run to keep scoring consistent across restarts."""
    if not (store.has("line") and store.has("fences")):
        roll = filter_complete_rows(
            read_table(store.spark, data_dir, ROLL_TABLE), [AREA, ASSESSED_VALUE]
        )
        run_concurrently(
            store.spark,
            lambda: store.save_model(
                "line", LeastSquares([AREA], ASSESSED_VALUE).fit(roll)
            ),
            lambda: store.save_model(
                "fences", OutlierFilter([ASSESSED_VALUE]).fit(roll)
            ),
        )
    return store.load_model("line", LinearModel), store.load_model(
        "fences", OutlierFilterModel
    )


def stream_score_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each revision's assessed value from its area, and flag outlier assessed values.

    The regression and outlier models are fitted on the assessment roll and saved as `line` and
    `fences`. Results are appended to the Parquet table `scored_revisions`.
    """
    store = Store(spark, output_dir)
    linear_model, outlier_model = _load_or_fit_models(store, data_dir)
    feed = read_feed(spark, data_dir, REVISIONS_TABLE, REVISION_SCHEMA).where(
        "NOT is_deleted"
    )
    revisions = nullify_non_finite(
        feed.select("revision_id", PARCEL_ID, AREA, ASSESSED_VALUE)
    )
    scored_df = linear_model.transform(
        deduplicate_stream(revisions, "revision_id")
    ).select(
        "revision_id",
        PARCEL_ID,
        PREDICTION,
        metrics.residual(col(ASSESSED_VALUE), col(PREDICTION)).alias("residual"),
        (~outlier_model.keeps(ASSESSED_VALUE)).alias("is_outlier"),
    )
    return append_to_table(scored_df, store, "scored_revisions")
