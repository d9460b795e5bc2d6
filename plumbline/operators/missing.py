"""Handle missing values: normalize them to null, drop incomplete rows, or impute the mode."""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit

from plumbline.functions.columns import Names, as_name_list, column, quoted
from plumbline.functions.vectors import all_finite_sql, double_array_sql
from plumbline.operators.long_form import (
    FLOATING_TYPES,
    present_sql,
    value_counts_by_type,
)
from plumbline.operators.relational import explode_variants
from plumbline.operators.schema import require_columns
from plumbline.operators.stages import FittedStage, Stage
from plumbline.session import run_concurrently

# Spark traverses chained predicates recursively, so thousands cause a stack overflow. Only this
# many columns get individual predicates that can be pushed down. The rest are checked as one array.
_MAX_PUSHDOWN_COLUMNS = 64


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every column, keeping types and column roles."""
    return df.select(
        [
            (
                expr(present_sql(field)).alias(field.name, metadata=field.metadata)
                if isinstance(field.dataType, FLOATING_TYPES)
                else column(field.name)
            )
            for field in df.schema
        ]
    )


def filter_complete_rows(df: DataFrame, columns: Names) -> DataFrame:
    """Keep rows where all the numeric `columns` are finite, allowing predicate pushdown."""
    columns = as_name_list(columns)
    require_columns(df, columns)
    predicates = [
        (
            f"{quoted(name)} > double('-inf') AND {quoted(name)} < double('inf')"
            if isinstance(df.schema[name].dataType, FLOATING_TYPES)
            else f"{quoted(name)} IS NOT NULL"
        )
        for name in columns[:_MAX_PUSHDOWN_COLUMNS]
    ]
    df = df.where(" AND ".join(predicates) or "true")
    if remaining := columns[_MAX_PUSHDOWN_COLUMNS:]:
        # Constraint propagation copies a predicate for every subset of its columns that is later
        # aliased, which hangs with this many columns. Adding spark_partition_id() makes the
        # predicate nondeterministic, so the optimizer skips it.
        df = df.where(
            f"{all_finite_sql(double_array_sql(remaining))} OR spark_partition_id() < 0"
        )
    return df


def missing_counts(df: DataFrame, by: Names = ()) -> DataFrame:
    """Count missing values per group and column, returning column_name, n_rows and n_missing."""
    by = as_name_list(by)
    count_exprs = {
        field.name: {
            "n_rows": count("*"),
            "n_missing": expr(f"count_if({present_sql(field)} IS NULL)"),
        }
        for field in df.schema
        if field.name not in by
    }
    return df.groupBy(*map(column, by)).agg(
        explode_variants("column_name", count_exprs)
    )


@dataclass
class ModeImputerModel(FittedStage):
    """A fitted `ModeImputer`. A column's mode is None if it had no non-missing training values."""

    modes: dict[str, object]
    count_column: str | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.modes)
        output_cols: dict[str, Column] = {
            name: column(name) for name in dataset.columns
        }
        n_imputed = lit(0)
        for name, mode in self.modes.items():
            field = dataset.schema[name]
            value = expr(present_sql(field))
            if mode is not None:
                n_imputed += value.isNull().cast("int")
                value = coalesce(value, lit(mode).cast(field.dataType))
            output_cols[name] = value.alias(name, metadata=field.metadata)
        if self.count_column:
            output_cols[self.count_column] = n_imputed.alias(self.count_column)
        return dataset.select(*output_cols.values())


@dataclass
class ModeImputer(Stage):
    """Imputes missing numeric or string values with the mode, using the smallest value on ties.

    If `count_column` is set, that column holds the number of values imputed in each row.
    """

    columns: Names
    count_column: str | None = None

    def _fit(self, dataset: DataFrame) -> ModeImputerModel:
        col_names = as_name_list(self.columns)
        require_columns(dataset, col_names)
        # Spark's built-in `mode` would hold all distinct values of a column in a single task.
        mode_expr = expr("min(struct(-n, value)).value")
        collect_jobs = [
            counts_df.where("value IS NOT NULL")
            .groupBy("column_name")
            .agg(mode_expr)
            .collect
            for counts_df in value_counts_by_type(dataset, col_names)
        ]
        modes = dict(chain(*run_concurrently(dataset.sparkSession, *collect_jobs)))
        return ModeImputerModel(
            {name: modes.get(name) for name in col_names}, self.count_column
        )
