"""Parquet streaming sources, and sinks that write streams to stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from plumbline.functions.columns import Names, as_name_list
from plumbline.operators.schema import require_columns
from plumbline.sources.keyed_table import KeyedTable
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table, create_small_table

# Cap the micro-batch size so that a failure while processing a backlog loses little work.
BATCH_BYTES = 32 * 2**30

# Without a watermark, state grows unbounded and must be kept off-heap. Disable row count tracking
# and enable changelog checkpointing so that each micro-batch uploads only its state changes.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark config is session-wide, so queries that override it must start one at a time.
_QUERY_START_LOCK = Lock()


def read_feed(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read table `name` as a stream with an explicit schema. Raise if a column is missing."""
    expected_schema = StructType.fromDDL(schema)
    try:
        require_columns(read_table(spark, data_dir, name), expected_schema.names, name)
    except AnalysisException as error:
        # The source directory may not contain any files yet.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # The default maxFileAge would skip late files more than a week older than the newest file.
    options = {"maxBytesPerTrigger": BATCH_BYTES, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(expected_schema).options(**options)
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, however late duplicates arrive. `key` must be non-null.

    Streaming `dropDuplicates` shuffles every duplicate, so a hot key would skew a single task.
    To limit this, each Arrow batch is deduplicated map-side before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(np.asarray(batch[key]), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset STATE_DEFAULTS so that a query inherits them at startup."""
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_until_caught_up(writer: DataStreamWriter, store: Store, name: str) -> None:
    writer = writer.option("checkpointLocation", f"{store.folder}/_progress/{name}")
    with _QUERY_START_LOCK, _apply_state_defaults(store.spark):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(stream_df: DataFrame, store: Store, name: str) -> DataFrame:
    """Append a stream to the Parquet table `name` exactly once, and return the full table."""
    path = f"{store.folder}/{name}"
    _run_until_caught_up(
        stream_df.writeStream.format("parquet").option("path", path), store, name
    )
    return store.spark.read.schema(stream_df.schema).parquet(path)


def merge_into_table(
    stream_df: DataFrame,
    table: KeyedTable,
    to_changes: Callable[[DataFrame, int], DataFrame],
) -> None:
    """Merge `to_changes(batch_df, batch_id)` for each micro-batch. Replays are idempotent."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.merge(to_changes(batch_df, batch_id))
    )
    _run_until_caught_up(writer, table.store, table.name)


def get_aggregate_table(store: Store, name: str, by: Names) -> KeyedTable:
    """Return the target table of `maintain_aggregate`, keyed by group and versioned by batch ID."""
    return KeyedTable(store, name, key=as_name_list(by), order=["batch_id"])


def maintain_aggregate(
    agg_df: DataFrame, store: Store, name: str, by: Names
) -> DataFrame:
    """Materialize a streaming aggregation in a table, upserting only the groups that changed."""
    table = get_aggregate_table(store, name, by)
    merge_into_table(
        agg_df,
        table,
        lambda df, batch_id: df.withColumn("batch_id", lit(batch_id).cast("long")),
    )
    if not table.exists():
        return create_small_table(store.spark, [], agg_df.schema)
    return table.read().drop("batch_id")
