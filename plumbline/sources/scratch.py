"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SCRATCH_VARIABLE = "PLUMBLINE_LOCAL_SCRATCH"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured on a cluster.

    Local sessions fall back to `PLUMBLINE_LOCAL_SCRATCH`, then to a warehouse subdirectory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        checkpoint_dir = (
            os.environ.get(LOCAL_SCRATCH_VARIABLE) or f"{warehouse}/plumbline-scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize an aggregated DataFrame and truncate its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Like `eager_checkpoint`, but write Parquet so reads of large tables can prune columns."""
    staging_path = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)
