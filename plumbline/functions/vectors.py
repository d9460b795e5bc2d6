"""Feature vector columns, for models with too many features to store one per column.

A vector column is a numeric array, an MLlib vector, or a sparse struct with a `size` and the
`indices` and `values` of its nonzero entries. Unlike MLlib vectors, the struct can be built in SQL.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    get,
    lit,
    raise_error,
    transform,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, UserDefinedType

from plumbline.functions.columns import column, finite, literal, quoted


def double_array_sql(names: Iterable[str]) -> str:
    """Build SQL that combines the named columns into an array of doubles."""
    return f"array({', '.join(f'double({quoted(name)})' for name in names)})"


def all_finite_sql(array_sql: str) -> str:
    """Build a SQL predicate that is true only if all array elements are finite and non-null."""
    return f"forall({array_sql}, _entry -> abs(_entry) < double('inf'))"


def vector_parts(df: DataFrame, name: str) -> Column:
    """Convert any vector column to a (size, indices, values) struct; indices is null if dense."""
    data_type = df.schema[name].dataType
    vector = column(name)
    if isinstance(data_type, ArrayType):
        size = lit(None)
        indices = lit(None)
        values = vector
    else:
        struct = (
            unwrap_udt(vector) if isinstance(data_type, UserDefinedType) else vector
        )
        size = struct["size"]
        indices = struct["indices"]
        values = struct["values"]
    return F.struct(
        coalesce(size, array_size(values)).cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def dot(vector: Column, weights: Sequence[float]) -> Column:
    """Compute the dot product of a `vector_parts` struct and `weights`.

    The result is null unless all entries are finite. A size mismatch raises an error.
    """
    lookup = literal(list(weights), "array<double>")
    aligned_weights = coalesce(
        transform(vector["indices"], lambda i: get(lookup, i)), lookup
    )
    products = zip_with(
        aligned_weights, vector["values"], lambda weight, value: weight * value
    )
    total = aggregate(products, lit(0.0), lambda acc, product: acc + product, finite)
    size_error = raise_error(lit(f"the model needs vectors of {len(weights)} entries"))
    return when(vector["size"] != len(weights), size_error).otherwise(total)
