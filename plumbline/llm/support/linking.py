"""Building blocks for a similarity self-join that stays bounded even when many rows are similar.

1. Exact duplicates are reduced to one *representative*, holding the smallest id and the row count.
2. The join assigns representatives to candidate `group`s so that exactly one group is responsible
   for each pair. Large groups are split into slices, and each pair of slices forms a *tile*.
3. Each tile verifies its candidate pairs and emits, per representative, a link count and one
   connected representative with a smaller id. A clique of n rows therefore produces n output rows
   per tile instead of n^2 pairs.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from plumbline.llm.support.components import connected_components, union_sets
from plumbline.llm.support.tables import add_row_offsets
from plumbline.llm.support.tasks import Columns, map_groups
from plumbline.operators.grouping import join_per_group
from plumbline.sources.scratch import staged

# Yields a tile's links in any number of batches: (left row indices, right row indices, similarity).
FindLinks = Callable[
    [pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
]

_TILE_KEYS = ("task", "group", "low", "high")


def deduplicate_by_digest(df: DataFrame, *content_cols: str) -> DataFrame:
    """Return one representative (digest, id, copies, *content_cols) per non-null `digest`."""
    grouped = df.where(col("digest").isNotNull()).groupBy("digest")
    content_aggs = [first(name).alias(name) for name in content_cols]
    return staged(
        grouped.agg(F.min("id").alias("id"), count("*").alias("copies"), *content_aggs)
    )


def replicate_to_tiles(members_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Replicate each group member (group, id, ...) to every tile it belongs to.

    `loads_df` has one (group, load) row per member, where `load` is the fraction of a slice it
    fills. Tiles of large groups are assigned to partitions round-robin, since hashing would cause
    skew by placing several in the same partition.
    """
    num_partitions = int(
        members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    required_slices = least(ceil(F.sum("load")), count("*")).alias("slices")
    large_groups = (
        loads_df.groupBy("group")
        .agg(count("*").alias("_n"), required_slices)
        .where("slices > 1")
    )
    large_groups = add_row_offsets(
        large_groups, col("group"), "first_tile", _count_tiles(col("slices"))
    )

    num_slices = coalesce("slices", lit(1))
    tile_index = col("first_tile") + _count_tiles(col("high")) + col("low")
    partition_id = pmod(coalesce(tile_index, xxhash64("group")), lit(num_partitions))
    return (
        join_per_group(members_df, large_groups, "group", "id", "left")
        .withColumn("slice", pmod(xxhash64("id"), num_slices))
        .withColumn("other", explode(sequence(lit(0), num_slices - 1)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .withColumn("task", partition_id.cast("int"))
        .drop("_n", "slices", "first_tile", "other")
        .repartitionById(num_partitions, "task")
    )


def split_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's two slices and whether they are the same slice."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    slice_ids = tile["slice"].to_numpy()
    return (
        np.flatnonzero(slice_ids == low),
        np.flatnonzero(slice_ids == high),
        low == high,
    )


def find_similar_pairs(tiles_df: DataFrame, find: FindLinks) -> DataFrame:
    """Return linked pairs of representatives (left_id, right_id, similarity), smaller id first."""
    schema = "left_id long, right_id long, similarity double"
    return map_groups(tiles_df, _TILE_KEYS, partial(_list_tile_pairs, find), schema)


def assign_duplicate_clusters(
    df: DataFrame, representatives_df: DataFrame, tiles_df: DataFrame, find: FindLinks
) -> DataFrame:
    """Return (id, n_links, class_id, kept) for each input row (id, digest).

    `class_id` is the smallest id in the row's connected component; the row with that id is kept.
    """
    schema = "id long, n_links long, parent long"
    links_df = staged(
        map_groups(tiles_df, _TILE_KEYS, partial(_summarize_tile_links, find), schema)
    )
    roots_df = connected_components(links_df.where(col("parent") < col("id")))
    combined_df = (
        representatives_df.select(
            "id", "digest", "copies", (col("copies") - 1).alias("n_links")
        )
        .unionByName(links_df.drop("parent"), allowMissingColumns=True)
        .unionByName(roots_df, allowMissingColumns=True)
    )
    clusters_df = combined_df.groupBy("id").agg(
        first("digest", ignorenulls=True).alias("digest"),
        F.max("copies").alias("_n"),
        F.sum("n_links").alias("n_links"),
        coalesce(F.min("parent"), col("id")).alias("class_id"),
    )
    duplicates_df = staged(clusters_df.where("n_links > 0").drop("id"))
    class_id = coalesce("class_id", "id")
    return join_per_group(
        df.select("id", "digest"), duplicates_df, "digest", "id", "left"
    ).select(
        "id",
        coalesce("n_links", lit(0)).alias("n_links"),
        class_id.alias("class_id"),
        class_id.eqNullSafe(col("id")).alias("kept"),
    )


def _count_tiles(num_slices: Column) -> Column:
    """Return the number of tiles: unordered pairs of slices, including self-pairs."""
    return shiftright(num_slices * (num_slices + 1), 1)


def _summarize_tile_links(find: FindLinks, tile: pa.RecordBatch) -> Columns:
    tile = tile.take(np.argsort(tile["id"].to_numpy()))
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right, _ in find(tile):
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = union_sets(roots, left, right)
    has_links = n_links > 0
    return {
        "id": ids[has_links],
        "n_links": n_links[has_links],
        "parent": ids[roots[has_links]],
    }


def _list_tile_pairs(find: FindLinks, tile: pa.RecordBatch) -> Columns:
    empty_batch = (np.empty(0, int), np.empty(0, int), np.empty(0))
    left, right, similarity = map(np.concatenate, zip(empty_batch, *find(tile)))
    pair_ids = np.sort(tile["id"].to_numpy()[np.stack([left, right])], axis=0)
    return {"left_id": pair_ids[0], "right_id": pair_ids[1], "similarity": similarity}
