"""Per-partition summaries of a DataFrame, combined by tree aggregation.

A summary is a few NumPy arrays whose size is independent of the row count, such as a triangular
factor, a gradient or a tile of a correlation matrix. Spark's aggregate functions cannot merge these
values, and a hundred thousand of them would overload a single node. Each summary is therefore
serialized as one binary row, and every level of the tree merges about `FAN_IN` of them into one,
keeping one batch in memory at a time.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumbline.session import configure_worker_pythonpath

FAN_IN = 32

Summary = TypeVar("Summary")
Batches = Iterator[pa.RecordBatch]

_SCHEMA = "key long, branch long, summary binary"


@dataclass(frozen=True)
class Summaries(Generic[Summary]):
    """A DataFrame of partial summaries with about `branches` rows per integer key."""

    table: DataFrame
    merge: Callable[[Summary, Summary], Summary]
    branches: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        summarize: Callable[[Batches], Iterable[tuple[int, Summary]]],
        merge: Callable[[Summary, Summary], Summary],
        n_tasks: int | None = None,
    ) -> "Summaries[Summary]":
        """Summarize each partition into (key, summary) pairs. Pass `n_tasks` if it is known."""

        def summarize_partition(batches: Batches) -> Batches:
            for key, summary in summarize(batch for batch in batches if batch.num_rows):
                yield _serialize_summary(key, TaskContext.get().partitionId(), summary)

        configure_worker_pythonpath(df.sparkSession)
        summaries_df = df.mapInArrow(summarize_partition, _SCHEMA)
        return cls(
            summaries_df,
            merge,
            estimate_task_count(summaries_df) if n_tasks is None else n_tasks,
        )

    def collect(self) -> dict[int, Summary]:
        """Return the merged summary for each key. Only the top tree level is sent to the driver."""
        merged = {}
        for key, _, serialized in sorted(self._top().collect()):
            summary = pickle.loads(serialized)
            merged[key] = self.merge(merged[key], summary) if key in merged else summary
        return merged

    def expand(
        self,
        n_keys: int,
        to_batch: Callable[[int, Summary | None], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Expand the merged summary of each key in `range(n_keys)` into rows on the executors.

        `to_batch` receives None for keys that have no summary.
        """
        merge = self.merge

        def finalize_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            yield to_batch(
                key[0].as_py(), merge_summaries(_deserialize_summaries(batches), merge)
            )

        keys_df = self.table.sparkSession.range(n_keys, numPartitions=1)
        padded_df = self._top().union(keys_df.selectExpr("id", "0L", "binary(NULL)"))
        return padded_df.groupBy("key").applyInArrow(finalize_group, schema)

    def _top(self) -> DataFrame:
        """Merge summaries level by level until at most `FAN_IN` rows remain per key."""
        if self.branches <= FAN_IN:
            return self.table
        merge = self.merge
        n_branches = -(-self.branches // FAN_IN)

        def merge_branch(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            yield _serialize_summary(
                key[0].as_py(),
                key[1].as_py(),
                merge_summaries(_deserialize_summaries(batches), merge),
            )

        bucketed_df = self.table.withColumn("branch", col("branch") % n_branches)
        merged_df = bucketed_df.groupBy("key", "branch").applyInArrow(
            merge_branch, _SCHEMA
        )
        return replace(self, table=merged_df, branches=n_branches)._top()


def summarize_table(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Iterable[Summary]],
    merge: Callable[[Summary, Summary], Summary],
    n_tasks: int | None = None,
) -> Summary | None:
    """Summarize every record batch and merge the results. Return None if `df` is empty."""

    def summarize_partition(batches: Batches) -> Iterator[tuple[int, Summary]]:
        merged = merge_summaries(
            (summary for batch in batches for summary in summarize(batch)), merge
        )
        if merged is not None:
            yield 0, merged

    return Summaries.of(df, summarize_partition, merge, n_tasks).collect().get(0)


def merge_summaries(
    summaries: Iterable[Summary], merge: Callable[[Summary, Summary], Summary]
) -> Summary | None:
    """Merge summaries sequentially. Return None if the input is empty."""
    summaries = iter(summaries)
    first = next(summaries, None)
    return reduce(merge, summaries, first)


def batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of doubles to a matrix of shape (n_columns, n_rows). Nulls become NaN."""
    return np.array([np.asarray(values) for values in batch.columns], float)


def estimate_task_count(df: DataFrame) -> int:
    """Return the task count for `df`, or a high estimate if AQE determines it at runtime."""
    if df._jdf.queryExecution().executedPlan().nodeName() != "AdaptiveSparkPlan":
        return df.rdd.getNumPartitions()
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return FAN_IN * max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _serialize_summary(key: int, branch: int, summary: object) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": [key], "branch": [branch], "summary": [pickle.dumps(summary)]}
    )


def _deserialize_summaries(batches: Batches) -> Iterator:
    for batch in batches:
        yield from (
            pickle.loads(serialized.as_buffer())
            for serialized in batch["summary"].drop_null()
        )
