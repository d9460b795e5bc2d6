"""Helpers for validating and selecting columns and identifying features.

A feature is a numeric column that is neither a key nor marked as categorical. The marker is stored
in field metadata, so a code such as a county number keeps its type and stays usable in arithmetic.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField

from plumbline.functions.columns import Names, as_name_list, column, quoted

_ROLE, _CATEGORICAL = "role", "categorical"


def require_columns(df: DataFrame, names: Names, table: str = "the input") -> None:
    """Raise a ValueError listing any required columns that are missing from `df`."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in as_name_list(names) if name not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"{table} lacks the columns {missing_cols}; it has {df.columns}"
        )


def select_columns(df: DataFrame, names: Names) -> DataFrame:
    """Select columns in the given order. Names are treated literally, including dots."""
    names = as_name_list(names)
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like `withColumns`, using SQL expression strings.

    With thousands of expressions, strings are much faster to send to the JVM than Column objects.
    """
    select_exprs = {name: quoted(name) for name in df.columns}
    select_exprs |= {
        name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
    }
    return df.selectExpr(*select_exprs.values())


def drop_columns(df: DataFrame, names: Names) -> DataFrame:
    """Drop columns, raising an error if any are missing.

    Spark silently ignores a misspelled name, which could leave a column that causes data leakage.
    """
    names = as_name_list(names)
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising an error if any are missing."""
    require_columns(df, new_names)
    return df.withColumnsRenamed(dict(new_names))


def mark_categorical(df: DataFrame, names: Names) -> DataFrame:
    """Mark numeric columns as categorical to exclude them from the features."""
    names = as_name_list(names)
    require_columns(df, names)
    return df.select(
        [
            (
                column(field.name).alias(
                    field.name, metadata={**field.metadata, _ROLE: _CATEGORICAL}
                )
                if field.name in names
                else column(field.name)
            )
            for field in df.schema
        ]
    )


def is_marked_categorical(field: StructField) -> bool:
    """Return whether `mark_categorical` was applied to the column."""
    return field.metadata.get(_ROLE) == _CATEGORICAL


def feature_columns(df: DataFrame, exclude: Names = ()) -> list[str]:
    """Return the feature column names in schema order.

    Use `exclude` for keys, the target and any columns that would cause target leakage.
    """
    exclude = as_name_list(exclude)
    require_columns(df, exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and not is_marked_categorical(field)
        and field.name not in exclude
    ]


def features_and_target(
    df: DataFrame, key: Names, target: str, exclude: Names = ()
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into feature and target DataFrames, both including the `key` columns."""
    key = as_name_list(key)
    if target in key:
        raise ValueError(f"the target {target!r} cannot be part of the key")
    features = feature_columns(df, [*key, target, *as_name_list(exclude)])
    return select_columns(df, [*key, *features]), select_columns(df, [*key, target])
