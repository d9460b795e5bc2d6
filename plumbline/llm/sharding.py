"""Build size-balanced shards that co-locate identical texts, using Karmarkar-Karp differencing.

Each group of identical texts starts as a partial partition with one non-empty shard. The two
partial partitions with the largest spread are merged, pairing the largest shard of one with the
smallest of the other, until only one remains (Karmarkar and Karp 1982).

No single task processes all groups. They are hash-partitioned into blocks, differencing splits each
block into one *bundle* per shard, and the bundles become the items of the next level. A very large
group gets its own bundle. Each level reserves two blocks for the final level, where their small
items correct the remaining imbalance between bundles. Only hashes and sizes are shuffled.

A document's size is its UTF-8 byte length plus 1 for a separator. Edge cases: null text is treated
as empty, and a group larger than the average shard gets its own shard. Every row gets its own slot,
even if its id is null or duplicated. Ties are broken by hash. Very long texts are only measured and
hashed, never split. Other columns may have any name. Empty input produces empty output.
"""

import heapq
import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from plumbline.llm.support.arrays import counts_to_offsets
from plumbline.llm.support.tables import select_id_and_text, row_as_struct
from plumbline.llm.support.tasks import (
    Columns,
    batch_to_columns,
    extend_schema,
    map_groups,
)
from plumbline.sources.scratch import staged

# Approximate number of items per differencing task. Larger when there are very many shards.
BLOCK_ITEMS = 2048

_RESERVED_BLOCKS = 2


def partition_by_differencing(sizes: list[int], k: int) -> list[list[int]]:
    """Partition the indices of `sizes` into at most k subsets of near-equal sum, largest first."""
    # A partial partition lists (sum, members) in descending order, omitting empty subsets.
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, subsets = heapq.heappop(heap)
        _, _, other_subsets = heapq.heappop(heap)
        n_nonempty = len(subsets)
        for i, (size, members) in zip(range(k - 1, -1, -1), other_subsets):
            if i < n_nonempty:
                smaller, larger = sorted((members, subsets[i][1]), key=len)
                larger.extend(smaller)
                subsets[i] = (subsets[i][0] + size, larger)
            else:
                subsets.append((size, members))
        subsets.sort(key=lambda subset: -subset[0])
        spread = subsets[0][0] - (subsets[-1][0] if len(subsets) == k else 0)
        heapq.heappush(heap, (-spread, tiebreaker, subsets))
    return [members for _, _, subsets in heap for _, members in subsets]


def assign_shards(
    docs: DataFrame,
    shards: int,
    *extra_cols: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, size, shard, slot and the named expressions in `extra_cols` for each document.

    Slots are contiguous, 0-based positions within a shard. Identical texts get consecutive slots.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    texts = select_id_and_text(
        docs, id_col, text_col, struct(lit(0), *extra_cols).alias("carried")
    )
    size = (octet_length("text").cast("long") + 1).alias("size")
    rows = staged(
        texts.select("doc_id", size, xxhash64("text").alias("item"), "carried")
    )

    # Salt each group into sqrt(n) buckets, limiting both bucket size and count to about sqrt(n).
    n_rows = rows.count()
    rows = rows.withColumn(
        "piece", pmod(xxhash64("doc_id"), lit(math.isqrt(n_rows) + 1))
    )
    totals = [F.sum("size").alias("bytes"), count("*").alias("n")]
    buckets = rows.groupBy("item", "piece").agg(*totals)
    bucket_offset = F.sum("n").over(Window.partitionBy("item").orderBy("piece")) - col(
        "n"
    )
    buckets = staged(buckets.withColumn("earlier", bucket_offset))

    assignments = buckets.join(
        _place(_aggregate_by_item(buckets, col("item")), n_rows, shards), "item"
    )
    rank = row_number().over(Window.partitionBy("item", "piece").orderBy("doc_id")) - 1
    slot = (col("offset") + col("earlier") + rank).alias("slot")
    extra_names = rows.schema["carried"].dataType.names[1:]
    return rows.join(assignments, ["item", "piece"]).select(
        "doc_id",
        "size",
        "shard",
        slot,
        *[col("carried")[name].alias(name) for name in extra_names],
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write (slot, row) to Parquet partitions `shard=N`, where `row` holds a document's columns.

    Each shard is split into files by slot range so that multiple tasks can write it in parallel.
    """
    assignments = assign_shards(
        docs, shards, row_as_struct(docs), id_col=id_col, text_col=text_col
    )
    ordered = assignments.select("shard", "slot", "row").orderBy("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _place(items: DataFrame, max_items: int, shards: int) -> DataFrame:
    """Assign each (item, bytes, n) a `shard` and the `offset` of its n rows within that shard."""
    block_items = max(BLOCK_ITEMS, 8 * shards)
    levels, final_inputs = [], []
    while (n_blocks := math.ceil(max_items / block_items)) > _RESERVED_BLOCKS:
        level = lit(len(levels))
        with_blocks = items.withColumn(
            "block", pmod(xxhash64("item", level), lit(n_blocks))
        )
        partitioned = _partition_blocks(with_blocks.withColumn("level", level), shards)
        is_reserved = col("block") < _RESERVED_BLOCKS
        final_inputs.append(
            partitioned.where(is_reserved).select("item", "bytes", "n", "level")
        )
        levels.append(partitioned.where(~is_reserved))
        items = _aggregate_by_item(levels[-1], col("bundle"))
        max_items = n_blocks * shards

    final_inputs.append(items.withColumn("level", lit(len(levels))))
    final_df = reduce(DataFrame.unionByName, final_inputs).withColumn("block", lit(0))
    final_df = _partition_blocks(final_df, shards).withColumn(
        "shard", col("bundle").cast("int")
    )

    def get_final_assignments(level: int) -> DataFrame:
        return final_df.where(col("level") == level).select("item", "shard", "offset")

    assignments = get_final_assignments(len(levels))
    for level, members in reversed(list(enumerate(levels))):
        members = members.join(assignments.toDF("bundle", "shard", "base"), "bundle")
        offset = (col("base") + col("offset")).alias("offset")
        assignments = members.select("item", "shard", offset).union(
            get_final_assignments(level)
        )
    return assignments


def _aggregate_by_item(df: DataFrame, item_key: Column) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("bytes", "n")]
    return df.groupBy(item_key.alias("item")).agg(*sums)


def _partition_blocks(items: DataFrame, shards: int) -> DataFrame:
    schema = extend_schema(items, "bundle long, offset long")
    return staged(
        map_groups(items, ["block"], partial(_partition_block, shards), schema)
    )


def _partition_block(shards: int, block: pa.RecordBatch) -> Columns:
    block = block.sort_by([("level", "ascending"), ("item", "ascending")])
    n_rows = block["n"].to_numpy()
    bundles, offsets = np.empty((2, len(block)), np.int64)
    first_bundle = block["block"][0].as_py() * shards
    for bundle, members in enumerate(
        partition_by_differencing(block["bytes"].to_pylist(), shards), first_bundle
    ):
        members.sort()
        bundles[members], offsets[members] = (
            bundle,
            counts_to_offsets(n_rows[members])[:-1],
        )
    return batch_to_columns(block) | {"bundle": bundles, "offset": offsets}
