"""Helpers for referencing columns by unquoted name and casting them to finite doubles."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit, when

ColumnOrName = Column | str
Names = str | Iterable[str]


def as_name_list(names: Names) -> list[str]:
    """Normalize a name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert an unquoted name to a Column, or return a Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def finite_sql(name: str) -> str:
    """Return `finite` as a SQL string, which is much faster to build for wide tables."""
    as_double = f"CAST({quoted(name)} AS DOUBLE)"
    return f"IF(abs({as_double}) < double('inf'), {as_double}, NULL)"


def finite(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    if isinstance(value, str):
        return expr(finite_sql(value))
    as_double = value.cast("double")
    return when(F.abs(as_double) < float("inf"), as_double)


def double(value: float | None) -> Column:
    """Return a double literal, or a typed null for None."""
    return lit(None).cast("double") if value is None else lit(float(value))


def double_sql(value: float | None) -> str:
    """Return `double` as a SQL string."""
    if value is None or not math.isfinite(value):
        return "double(NULL)" if value is None else f"double('{value}')"
    return f"({float(value)!r}D)"


def sum_sql(terms: Sequence[str]) -> str:
    """Sum one or more SQL terms pairwise, keeping the expression tree shallow for long sums."""
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)]
    return terms[0]


def literal(value: list, data_type: str) -> Column:
    """Build a large or nested literal, sent to the JVM in one call rather than one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def name_at(names: Iterable[str], index: ColumnOrName) -> Column:
    """Look up a name by zero-based index, to label results grouped by column index."""
    return literal(list(names), "array<string>")[column(index)]
