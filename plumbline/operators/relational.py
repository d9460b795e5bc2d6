"""Relational operators: filters, joins, unions and reshaping."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from plumbline.functions.columns import ColumnOrName, Names, as_name_list, column
from plumbline.sources.tables import create_small_table

# Up to this many lookup keys become an IN list, which can be pushed down to Parquet and JDBC scans.
MAX_INLINED_KEYS = 200


def flag_members(
    df: DataFrame,
    members: DataFrame,
    key: str,
    flag_col: str,
    max_inlined: int = MAX_INLINED_KEYS,
) -> DataFrame:
    """Add a non-null boolean `flag_col` indicating whether the row's key exists in `members`.

    Up to `max_inlined` keys are inlined as an IN list to avoid a join. Larger sets are joined.
    """
    keys = members.select(column(key)).where(column(key).isNotNull())
    key_values = [row[0] for row in keys.take(max_inlined + 1)]
    if len(key_values) <= max_inlined:
        return df.withColumn(
            flag_col, column(key).isNotNull() & column(key).isin(key_values)
        )
    joined = df.join(keys.distinct().withColumn(flag_col, lit(True)), key, "left")
    return joined.select(
        *map(column, df.columns), column(flag_col).isNotNull().alias(flag_col)
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: Names, match_col: str
) -> DataFrame:
    """Left-join a lookup table, adding a boolean `match_col` to distinguish nulls from no match."""
    joined = df.join(
        lookup_df.withColumn(match_col, lit(True)), as_name_list(key), "left"
    )
    return joined.withColumn(match_col, column(match_col).isNotNull())


def reindex_by_labels(
    results: DataFrame, labels: Iterable[Sequence], schema: str
) -> DataFrame:
    """Return one row per label, so that empty bins or columns still appear in the output.

    `results` must be aggregated by the first label column, with at most one row per label.
    """
    labels_df = create_small_table(results.sparkSession, labels, schema)
    return labels_df.join(results, labels_df.columns[0], "left")


def outer_join_tables(tables: Mapping[str, DataFrame], key: Names) -> DataFrame:
    """Combine the tables with a full outer join on `key`.

    Each name in `tables` becomes a boolean column indicating whether that table contains the row.
    """
    key = as_name_list(key)
    flagged = [table.withColumn(flag, lit(True)) for flag, table in tables.items()]
    joined = reduce(lambda left, right: left.join(right, key, "full"), flagged)
    data_cols = [column(name) for name in joined.columns if name not in tables]
    return joined.select(
        *data_cols, *[column(flag).isNotNull().alias(flag) for flag in tables]
    )


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(label: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_tables`, adding each row's source table name as the first column, `label`."""
    return union_tables(
        *[df.select(lit(name).alias(label), "*") for name, df in tables.items()]
    )


def first_rows(
    df: DataFrame, n: int, order_by: Sequence[ColumnOrName], row_number_col: str
) -> DataFrame:
    """Return the first n rows in the given order, with a 1-based row number as the first column.

    Each task keeps only its local top n rows, and only the final n are numbered.
    """
    order_by = [column(sort_key) for sort_key in order_by]
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(row_number_col), "*")


def preview(
    df: DataFrame, key: str, n: int, row_number_col: str = "row_no"
) -> DataFrame:
    """Return `first_rows` ordered by a non-null key, without scanning the full table.

    The n-th key is found by reading only the key column. Parquet then skips row groups beyond it.
    """
    smallest_keys = df.select(column(key)).orderBy(column(key)).limit(n)
    max_key = smallest_keys.agg(F.max(column(key))).first()[0]
    return first_rows(df.where(column(key) <= lit(max_key)), n, [key], row_number_col)


def explode_variants(
    label: str, variants: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Build a `select` expression that explodes each row into one per variant, named in `label`.

    This lets several models or scalers share a single scan. All variants must have the same columns.
    """
    structs = [
        struct(
            lit(name).alias(label),
            *[value.alias(field) for field, value in fields.items()]
        )
        for name, fields in variants.items()
    ]
    return inline(array(*structs))
