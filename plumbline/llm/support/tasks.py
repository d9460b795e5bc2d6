"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.llm.support.arrays import counts_to_offsets, run_offsets
from plumbline.session import configure_worker_pythonpath

# Intermediate arrays are about 30 times the size of the text, and are fastest if they fit in cache.
CHUNK_BYTES = 2**20

# Maps column names to values that can be converted to Arrow arrays.
Columns = Mapping[str, object]


def chunk_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges that exceed `target_size` by less than one row."""
    offsets = run_offsets(counts_to_offsets(sizes)[:-1] // target_size).tolist()
    return zip(offsets, offsets[1:])


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `CHUNK_BYTES` in their `text` column. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in chunk_bounds(sizes, CHUNK_BYTES):
            yield batch.slice(start, end - start)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a batch's columns keyed by name, for passing through to the output."""
    return dict(zip(batch.schema.names, batch.columns))


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of `df`, made nullable, with the columns in `columns_ddl` appended."""
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(columns_ddl)])


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields `Columns`, dropping columns not in `schema`."""
    schema, build_batch = _make_batch_builder(df, schema)

    def process_partition(batches):
        yield from map(build_batch, func(batches))
        _release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply `func` to each chunk of `df` produced by `iter_text_chunks`."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches)), schema
    )


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Like `map_texts`, but `func` can yield a large output as multiple batches."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            yield from func(chunk)

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    group_cols: Iterable[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each group as a single batch. The caller must ensure groups are small."""
    schema, build_batch = _make_batch_builder(df, schema)

    def process_group(group):
        result = build_batch(func(group.combine_chunks().to_batches()[0]))
        if group.get_total_buffer_size() > CHUNK_BYTES:
            _release_freed_memory()
        return pa.Table.from_batches([result])

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise retain it after large tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _make_batch_builder(
    df: DataFrame, schema: str | StructType
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    configure_worker_pythonpath(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [pa.array(columns[field.name], field.type) for field in arrow_schema]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return schema, build_batch
