"""One-hot encoding of categorical columns, assembled with numeric features into a sparse vector.

Every category in the training data gets an indicator, however rare. Each row stores only its
active indices, so thousands of indicators cost no more than their source columns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr
from pyspark.sql.types import AtomicType, DecimalType, StructField

from plumbline.functions.columns import Names, as_name_list, finite_sql
from plumbline.operators import grouping
from plumbline.operators.long_form import FLOATING_TYPES, present_sql
from plumbline.operators.schema import require_columns, select_columns
from plumbline.operators.stages import FittedStage, Stage
from plumbline.operators.vector_regression import VECTOR_COLUMN
from plumbline.sources.scratch import eager_checkpoint
from plumbline.sources.tables import create_small_table


@dataclass
class CategoryEncoderModel(FittedStage):
    """Stores each column's categories as strings in vector order, with their training row counts.

    The numeric columns (`numbers`) come first in the vector. A missing or unseen category sets no
    indicator, and a missing numeric value becomes a null entry.
    """

    numbers: list[str]
    categories: dict[str, dict[str, int]]
    vector: str = VECTOR_COLUMN

    @property
    def size(self) -> int:
        """The number of entries in a vector."""
        return len(self.numbers) + sum(map(len, self.categories.values()))

    @property
    def widest(self) -> range:
        """The vector indices of the highest-cardinality column's indicators."""
        cardinalities = [len(counts) for counts in self.categories.values()]
        start = len(self.numbers) + sum(
            cardinalities[: cardinalities.index(max(cardinalities))]
        )
        return range(start, start + max(cardinalities))

    def describe(
        self, spark: SparkSession, weights: list[float] | None = None
    ) -> DataFrame:
        """Return each entry's position, column_name, category, n_train and optional weight."""
        entries = [(name, None, None) for name in self.numbers]
        for name, counts in self.categories.items():
            entries += [(name, category, n) for category, n in counts.items()]
        return create_small_table(
            spark,
            [(i, *entry, weights and weights[i]) for i, entry in enumerate(entries)],
            "position int, column_name string, category string, n_train bigint, weight double",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, [*self.numbers, *self.categories])
        df = dataset
        offset = len(self.numbers)
        index_cols = []
        for name, counts in self.categories.items():
            index_cols.append(f"_position_{len(index_cols)}")
            df = df.withColumn("_category", expr(_category_sql(dataset.schema[name])))
            df = _join_category_index(df, list(counts), offset, index_cols[-1])
            offset += len(counts)

        numeric_indices = [str(i) for i in range(len(self.numbers))]
        indices = f"array_compact(array({', '.join([*numeric_indices, *index_cols])}))"
        values = f"array({', '.join([*map(finite_sql, self.numbers), *['1D' for _ in index_cols]])})"
        parts = f"{self.size} AS size, {indices} AS indices, slice({values}, 1, size({indices}))"
        encoded = df.withColumn(self.vector, expr(f"struct({parts} AS values)"))
        return select_columns(encoded, dict.fromkeys([*dataset.columns, self.vector]))


@dataclass
class CategoryEncoder(Stage):
    """Learns the categories of the `categorical` columns in one pass, using partial aggregation.

    The model and any downstream fit keep a few numbers per category on the driver, so exceeding
    `max_categories` raises an error. Categories are never silently dropped.
    """

    categorical: Names = ()
    numbers: Names = ()
    vector: str = VECTOR_COLUMN
    max_categories: int = 2_000_000

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        categorical_cols = as_name_list(self.categorical)
        numeric_cols = as_name_list(self.numbers)
        if not categorical_cols:
            raise ValueError("an encoder needs at least one categorical column")
        require_columns(dataset, [*categorical_cols, *numeric_cols])
        exprs = ", ".join(
            _category_sql(dataset.schema[name]) for name in categorical_cols
        )
        melted = dataset.selectExpr(
            f"posexplode(array({exprs})) AS (place, category)"
        ).dropna()
        counts = (
            melted.groupBy("place", "category")
            .count()
            .limit(self.max_categories + 1)
            .toArrow()
        )
        if len(counts) > self.max_categories:
            raise ValueError(
                f"{categorical_cols} hold more than {self.max_categories} categories"
            )
        categories = {name: {} for name in categorical_cols}
        for col_index, category, n in sorted(zip(*counts.to_pydict().values())):
            categories[categorical_cols[col_index]][category] = n
        return CategoryEncoderModel(numeric_cols, categories, self.vector)


def _category_sql(field: StructField) -> str:
    """Build SQL that casts a value to string, normalizing numbers: 1950, never 1950.0 or -0."""
    value = present_sql(field)
    if isinstance(field.dataType, (*FLOATING_TYPES, DecimalType)):
        as_bigint = f"try_cast({value} AS bigint)"
        return f"IF({as_bigint} = {value}, string({as_bigint}), string({value}))"
    return f"string({value})"


def _join_category_index(
    df: DataFrame, categories: list[str], offset: int, output_col: str
) -> DataFrame:
    """Look up each `_category` index by broadcast join, or by salted join if the table is large."""
    schema = f"{output_col} int, _category string"
    lookup = create_small_table(df.sparkSession, enumerate(categories, offset), schema)
    if (
        sum(len(category.encode()) + 48 for category in categories)
        <= grouping.MAX_BROADCAST_BYTES
    ):
        return df.join(broadcast(lookup), "_category", "left").drop("_category")
    # Recount, since the skewed keys here (including null) may differ from the training data's.
    key_counts = df.groupBy("_category").agg(count("*").alias("_n"))
    lookup = eager_checkpoint(key_counts.join(lookup, "_category", "left"))
    salt_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return grouping.join_salted(df, lookup, "_category", salt_cols).drop(
        "_category", "_n"
    )
