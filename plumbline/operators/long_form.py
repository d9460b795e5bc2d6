"""Unpivot columns into rows, so that one scan and one shuffle handle any number of columns.

Columns are identified by their zero-based position in the given list, which hashes faster than a
name. `functions.columns.name_at` restores the names on the aggregated result.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode
from pyspark.sql.types import DoubleType, FloatType, StructField

from plumbline.functions.columns import ColumnOrName, double, finite, name_at, quoted
from plumbline.functions.vectors import double_array_sql

FLOATING_TYPES = (DoubleType, FloatType)

# Up to this many columns are aggregated without unpivoting, which is faster per row.
MAX_AGGREGATED_COLUMNS = 12


def present_sql(field: StructField) -> str:
    """Return SQL that selects a column of any type, replacing NaN and infinite values with null."""
    name = quoted(field.name)
    if isinstance(field.dataType, FLOATING_TYPES):
        return f"IF(abs({name}) < double('inf'), {name}, NULL)"
    return name


def melt(
    df: DataFrame,
    values: Sequence[ColumnOrName],
    pos_col: str = "_position",
    value_col: str = "_value",
) -> DataFrame:
    """Unpivot `values` into one row per non-null entry, adding `pos_col` and `value_col`.

    A column passed by name contributes its finite values, cast to double.
    """
    exprs = [finite(col) if isinstance(col, str) else col for col in values]
    array = F.array(*exprs) if exprs else F.array(double(None))
    return df.select("*", posexplode(array).alias(pos_col, value_col)).where(
        f"{value_col} IS NOT NULL"
    )


def aggregate_each(
    df: DataFrame, columns: Sequence[str], *aggregates: Callable[[Column], Column]
) -> dict[str, tuple]:
    """Apply the same aggregates to each column's finite values in one pass.

    Results are None for a column without finite values. Wide inputs are unpivoted first, so that
    the query plan does not grow with the number of columns.
    """

    def build_agg_array(name: str) -> Column:
        return F.array(*[aggregate(finite(name)) for aggregate in aggregates])

    if len(columns) <= MAX_AGGREGATED_COLUMNS:
        return dict(
            zip(columns, map(tuple, df.agg(*map(build_agg_array, columns)).first()))
        )
    long_df = df.selectExpr(
        f"posexplode({double_array_sql(columns)}) AS (position, value)"
    )
    stats = dict(long_df.groupBy("position").agg(build_agg_array("value")).collect())
    return {
        name: tuple(stats.get(i, [None] * len(aggregates)))
        for i, name in enumerate(columns)
    }


def value_counts_by_type(df: DataFrame, columns: Sequence[str]) -> list[DataFrame]:
    """Count each distinct value in the columns, including missing values, without casting.

    Returns one (column_name, value, n) DataFrame per data type. Each reads only the columns of its
    type and keeps its grouping keys narrow.
    """
    fields_by_type = defaultdict(list)
    for name in columns:
        fields_by_type[df.schema[name].dataType].append(df.schema[name])

    def count_values(fields: list[StructField]) -> DataFrame:
        entries = ", ".join(map(present_sql, fields))
        long_df = df.selectExpr(f"posexplode(array({entries})) AS (position, value)")
        name_col = name_at([field.name for field in fields], "position").alias(
            "column_name"
        )
        counts_df = long_df.groupBy("position", "value").count()
        return counts_df.select(name_col, "value", F.col("count").alias("n"))

    return [count_values(fields) for fields in fields_by_type.values()]
