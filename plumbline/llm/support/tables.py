"""DataFrame helpers shared by the corpus operators."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
)

from plumbline.functions.columns import Names, column, literal
from plumbline.operators import grouping
from plumbline.sources.scratch import staged

# Broadcast threshold for tables that grow with the corpus.
MAX_BROADCAST_BYTES = 32 * 2**20

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def text_or_empty(text_col: str) -> Column:
    """Cast the text column to string, replacing nulls with the empty string."""
    return coalesce(column(text_col).cast("string"), lit(""))


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select `doc_id` and a non-null `text` column, followed by `extra_cols`."""
    doc_id = column(id_col)
    # A redundant alias would prevent Spark from reusing a shuffle of these rows.
    if docs.select(doc_id).dtypes != [("doc_id", "bigint")]:
        doc_id = doc_id.cast("long").alias("doc_id")
    return docs.select(doc_id, text_or_empty(text_col).alias("text"), *extra_cols)


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name clashes. Unpack with `select("row.*")`."""
    return struct(df["*"]).alias("row")


def fits_broadcast(table: DataFrame, variable_bytes: Column | int = 0) -> bool:
    """Check whether a staged table's estimated size is within `MAX_BROADCAST_BYTES`.

    `variable_bytes` is the size of a row's strings and arrays.
    """
    row_bytes = lit(8 * (len(table.columns) + 4)) + variable_bytes
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a staged table if it `fits_broadcast`. Otherwise, joins shuffle."""
    return broadcast(table) if fits_broadcast(table, variable_bytes) else table


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    key: Names,
    how: str = "inner",
    variable_bytes: Column | int = 0,
) -> DataFrame:
    """Join `rows` to a staged table on the join key `on`, which may be skewed but never null.

    The table is broadcast if it `fits_broadcast`. Otherwise, a first pass counts the rows per join
    key, and hot keys are salted by the row `key`.
    """
    if fits_broadcast(table, variable_bytes):
        return rows.join(broadcast(table), on, how)
    counts = rows.groupBy(on).agg(count("*").alias("_n"))
    hot_keys = broadcast_if_small(
        staged(counts.where(col("_n") > grouping.ROWS_PER_SLICE)),
        octet_length(col(on).cast("string")),
    )
    return grouping.join_salted(
        rows, table.join(hot_keys, on, "left"), on, key, how
    ).drop("_n")


def deduplicate_by_id(df: DataFrame, id_col: str, *content: str) -> DataFrame:
    """Deduplicate by id, keeping the row with the greatest `content` and all rows with null ids.

    Only the ids are aggregated, so a table without duplicates is returned unshuffled.
    """
    counts = df.groupBy(column(id_col).alias("id")).count()
    duplicate_ids = counts.where(col("id").isNotNull() & (col("count") > 1)).select(
        "id"
    )
    if duplicate_ids.count() == 0:
        return df
    duplicate_ids = broadcast_if_small(staged(duplicate_ids))
    rows = df.select(column(id_col).alias("id"), row_as_struct(df))
    order = [*[col("row")[name].desc() for name in content], col("row").cast("string")]
    deduped = grouping.top_per_group(
        rows.join(duplicate_ids, "id", "left_semi"), "id", order, 1, "rank"
    )
    return (
        rows.join(duplicate_ids, "id", "left_anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def add_row_offsets(
    df: DataFrame, order: Column, name: str, width: Column | int = 1
) -> DataFrame:
    """Add column `name` with the exclusive prefix sum of `width` in `order`, and stage the result.

    Only one total per partition is collected to the driver.
    """
    rows = staged(df.orderBy(order).withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    width = lit(width)
    totals = dict(rows.groupBy(partition_id).agg(F.sum(width)).collect())
    sizes = [totals.get(i, 0) for i in range(max(totals, default=0))]
    partition_offsets = literal(list(accumulate(sizes, initial=0)), "array<bigint>")
    local_offset = (
        F.sum(width).over(Window.partitionBy(partition_id).orderBy(name)) - width
    )
    return staged(rows.withColumn(name, partition_offsets[partition_id] + local_offset))
