"""Per-group joins and rankings that handle data skew.

Null keys are treated as a regular group.
"""

import logging
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from plumbline.functions.columns import ColumnOrName, Names, as_name_list, column
from plumbline.sources.scratch import eager_checkpoint

log = logging.getLogger(__name__)

# Maximum estimated size at which a per-group table is broadcast.
MAX_BROADCAST_BYTES = 64 * 2**20

# Larger tables use a salted join, with about this many rows per salt value.
ROWS_PER_SLICE = 2_000_000

# Only this many of the largest groups are salted. Any other holds under 1/50,000 of the rows.
MAX_SLICED_GROUPS = 50_000

# Groups with at most this many rows are always small enough for a single task.
SMALL_GROUP_ROWS = 30_000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Names, how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join. The left side's columns come first."""
    key_aliases = {name: f"_twin_{i}" for i, name in enumerate(as_name_list(on))}
    conditions = [
        column(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def join_per_group(
    rows: DataFrame, groups: DataFrame, by: Names, key: Names, how: str = "inner"
) -> DataFrame:
    """Join per-group values onto the rows of each group.

    `groups` is read more than once, so it should be checkpointed. Its `_n` column holds the group's
    row count. Falls back to `join_salted` if `groups` is too large to broadcast.
    """
    by = as_name_list(by)
    key_bytes = octet_length(
        concat_ws("", *[column(name).cast("string") for name in by])
    )
    size_bytes = (
        groups.agg(F.sum(key_bytes + 8 * (len(groups.columns) + 2))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(groups), by, how)

    log.info(
        "%d bytes of values per %s are too many to broadcast; salting instead",
        size_bytes,
        by,
    )
    return join_salted(rows, groups, by, key, how)


def join_salted(
    rows: DataFrame, groups: DataFrame, by: Names, key: Names, how: str = "inner"
) -> DataFrame:
    """Perform a salted shuffle join that spreads each group with a large `_n` over several tasks.

    The salt is a hash of the row `key`. Unlike a random salt, it sends a row to the same partition
    when tasks are retried after an executor is lost. `_n` may be null for a small group.
    """
    by = as_name_list(by)
    skewed_groups = (
        groups.where(F.col("_n") > ROWS_PER_SLICE)
        .select(*map(column, by), ceil(F.col("_n") / ROWS_PER_SLICE).alias("_slices"))
        .distinct()
        .orderBy(desc("_slices"), *map(column, by))
        .limit(MAX_SLICED_GROUPS)
    )
    n_salts = coalesce("_slices", lit(1))
    rows = join_null_safe(rows, broadcast(skewed_groups), by, "left")
    groups = join_null_safe(groups, broadcast(skewed_groups), by, "left")
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*map(column, as_name_list(key))), n_salts)
    )
    exploded = groups.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    joined = join_null_safe(
        salted.drop("_slices"), exploded.drop("_slices"), [*by, "_salt"], how
    )
    return joined.drop("_salt")


def separate_large_groups(
    df: DataFrame, by: Names, key: Names
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into the rows of small groups and those of large groups (None if there are none).

    A group is too large for one task if it exceeds `ROWS_PER_SLICE` or the average number of rows
    per shuffle partition. Groups of up to `SMALL_GROUP_ROWS` rows always count as small.
    """
    sizes = eager_checkpoint(
        df.groupBy(*map(column, as_name_list(by))).agg(count("*").alias("_n"))
    )
    n_rows, max_group_size = sizes.agg(F.sum("_n"), F.max("_n")).first()
    partition_size = (n_rows or 0) // int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    threshold = max(SMALL_GROUP_ROWS, min(partition_size, ROWS_PER_SLICE))
    if (max_group_size or 0) <= threshold:
        return df, None
    large_df = sizes.where(F.col("_n") > threshold)
    return tuple(
        join_per_group(df, large_df, by, key, how) for how in ("left_anti", "left_semi")
    )


def top_per_group(
    df: DataFrame, by: Names, order: Sequence[ColumnOrName], k: int, rank: str
) -> DataFrame:
    """Return the top k rows of each group in the given order, with a one-based `rank` column.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark keeps only k rows per group and
    task before the shuffle. For a larger k, a salted top-k pass reduces each group first.
    """
    group_cols, order = [column(name) for name in as_name_list(by)], [
        column(col) for col in order
    ]

    def filter_top_k(rows: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return rows.withColumn(rank, row_number).where(column(rank) <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_salts = lit(int(conf.get("spark.sql.shuffle.partitions")))
        df = filter_top_k(
            df, *group_cols, pmod(xxhash64(*map(column, df.columns)), n_salts)
        ).drop(rank)
    return filter_top_k(df, *group_cols)


def latest_per_key(df: DataFrame, key: Names, order: Names) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest values in the `order` columns."""
    descending_order = [column(name).desc() for name in as_name_list(order)]
    return top_per_group(df, key, descending_order, 1, "_rank").drop("_rank")
