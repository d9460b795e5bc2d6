"""Table profiling: shape, null and distinct counts, summary statistics and feature types."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from plumbline.functions.columns import (
    Names,
    as_name_list,
    column,
    double,
    finite,
    finite_sql,
)
from plumbline.functions.scalar import Range
from plumbline.functions.statistics import mean, sample_stddev
from plumbline.operators.grouping import join_per_group
from plumbline.operators.long_form import aggregate_each, melt, value_counts_by_type
from plumbline.operators.quantiles import quantiles
from plumbline.operators.relational import (
    reindex_by_labels,
    explode_variants,
    union_tables,
)
from plumbline.operators.schema import require_columns
from plumbline.sources.scratch import eager_checkpoint, staged

# Features with at most this many distinct values are categorical; the rest are quantitative.
MAX_LEVELS = 8
CATEGORICAL = "categorical"
QUANTITATIVE = "quantitative"

# Initial number of hash buckets used to detect low-cardinality columns.
LEVEL_SLOTS = 1024

# Sketch sizes. The standard error is about 0.01% for ranks and 0.8% for distinct counts.
QUANTILE_SKETCH_K = 8000
DISTINCT_SKETCH_BITS = 14

# Number of groups in the first stage of merging the per-partition sketches.
SKETCH_MERGE_GROUPS = 512


def column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Range]:
    """Compute each column's finite min and max in one pass; None if it has no finite values."""
    require_columns(df, columns)
    return aggregate_each(df, columns, F.min, F.max) if columns else {}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, type and exact null and distinct counts, plus table shape."""
    totals = [
        counts.groupBy("column_name").agg(
            F.sum("n").alias("n_rows"),
            expr("sum(IF(value IS NULL, n, 0)) AS n_missing"),
            count("value").alias("n_distinct"),
        )
        for counts in value_counts_by_type(df, df.columns)
    ]
    profile = reindex_by_labels(
        union_tables(*totals),
        [
            (name, ordinal, dtype)
            for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
        ],
        "column_name string, ordinal int, data_type string",
    )
    return profile.fillna(0).selectExpr(
        "column_name",
        "ordinal",
        "data_type",
        "n_rows",
        f"{len(df.columns)} AS n_columns",
        "n_missing",
        "n_rows - n_missing AS n_present",
        "n_distinct",
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], keep_missing: bool = True
) -> DataFrame:
    """Count value frequencies per column, returning column_name, number_value, text_value and n.

    Numeric values go in number_value and all others in text_value. Both are null for missing values.
    """
    require_columns(df, columns)
    numeric = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    casts = {
        name: column(name).cast("double" if name in numeric else "string")
        for name in columns
    }
    tables = []
    for counts in value_counts_by_type(df.withColumns(casts), columns):
        number = col("value")
        text = lit(None).cast("string")
        if not isinstance(counts.schema["value"].dataType, NumericType):
            number, text = double(None), col("value")
        filtered = counts if keep_missing else counts.where("value IS NOT NULL")
        tables.append(
            filtered.select(
                "column_name",
                number.alias("number_value"),
                text.alias("text_value"),
                "n",
            )
        )
    return union_tables(*tables)


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Add frequency_rank to `value_counts`: 1 plus the number of more frequent values in the column.

    A window over the values would sort each column in a single task. Instead, only the distinct
    frequencies are ranked, of which there are fewer than sqrt(2N) for N rows.
    """
    counts = staged(counts)
    join_keys = ["column_name", "n"]
    window = Window.partitionBy("column_name").orderBy(desc("n"))
    tie_counts = counts.groupBy(*join_keys).agg(count("*").alias("_n"))
    ranks = tie_counts.withColumn(
        "frequency_rank", F.sum("_n").over(window) - col("_n") + 1
    )
    ranked = join_per_group(
        counts, eager_checkpoint(ranks), join_keys, key=["number_value", "text_value"]
    )
    return ranked.drop("_n")


def _summary_aggregates(value: Column) -> dict[str, Column]:
    return {
        "n_rows": count("*"),
        "n_present": count(value),
        "mean": mean(value),
        "std": sample_stddev(value),
    }


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize numeric columns: counts, mean, sample stddev, min, max, exact quartiles, range."""
    require_columns(df, columns)
    aggs = {}
    for ordinal, (name, (q1, median, q3)) in enumerate(
        quantiles(df, columns).items(), start=1
    ):
        value = finite(name)
        aggs[name] = {
            "ordinal": lit(ordinal),
            "data_type": lit(df.schema[name].dataType.simpleString()),
            **_summary_aggregates(value),
            "min_value": F.min(value),
            "q1": double(q1),
            "median": double(median),
            "q3": double(q3),
            "max_value": F.max(value),
            "value_range": F.max(value) - F.min(value),
        }
    return df.select(explode_variants("column_name", aggs))


def describe_groups(df: DataFrame, columns: Sequence[str], by: Names) -> DataFrame:
    """Compute counts, mean and sample stddev per group and numeric column in one pass."""
    require_columns(df, [*columns, *as_name_list(by)])
    aggs = {name: _summary_aggregates(finite(name)) for name in columns}
    return df.groupBy(*map(column, as_name_list(by))).agg(
        explode_variants("column_name", aggs)
    )


def describe_approximately(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact n, mean, min and max, and sketch-based quartiles and n_distinct, in one pass.

    Sketches are merged in two stages, since a very large table produces too many for one task.
    """
    require_columns(df, columns)
    values = df.selectExpr(
        *[f"{finite_sql(name)} AS v{i}" for i, name in enumerate(columns)]
    )
    agg_exprs = [
        f"struct({i} AS position, count(v{i}) AS n, sum(v{i}) AS total,"
        f" min(v{i}) AS low, max(v{i}) AS high,"
        f" kll_sketch_agg_double(v{i}, {QUANTILE_SKETCH_K}) AS ranks,"
        f" hll_sketch_agg(nvl2(v{i}, xxhash64(v{i}), NULL), {DISTINCT_SKETCH_BITS}) AS seen)"
        for i in range(len(columns))
    ]
    merge_group = (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merger")
    sketches = values.select("*", merge_group).groupBy("merger")
    sketches = sketches.agg(expr(f"inline(array({', '.join(agg_exprs)}))"))

    kll = when(F.sum("n") > 0, kll_merge_agg_double("ranks", QUANTILE_SKETCH_K))
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    mean_value = when(F.min("low") < F.max("high"), F.sum("total") / F.sum("n"))
    summary = sketches.groupBy("position").agg(
        F.sum("n").alias("n"),
        mean_value.otherwise(F.min("low")).alias("mean"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        *[
            kll_sketch_get_quantile_double(kll, lit(p)).alias(q)
            for q, p in quartiles.items()
        ],
        hll_sketch_estimate(hll_union_agg("seen")).alias("n_distinct"),
    )
    summary = reindex_by_labels(
        summary, enumerate(columns), "position int, feature string"
    )
    return summary.drop("position").fillna({"n": 0, "n_distinct": 0})


@dataclass(frozen=True)
class Feature:
    """A feature's min and max and, if it is categorical, its exact distinct count."""

    name: str
    low: float | None
    high: float | None
    n_levels: int | None

    @property
    def kind(self) -> str:
        """The feature type: CATEGORICAL or QUANTITATIVE."""
        return QUANTITATIVE if self.n_levels is None else CATEGORICAL


def profile_features(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> list[Feature]:
    """Classify features as categorical or quantitative, exactly, without a full distinct count.

    Each hash bucket's min and max show whether it holds one distinct value or at least two. One
    pass is enough, unless a column appears to have low cardinality and has a hash collision.
    """
    require_columns(df, columns)
    features: dict[str, Feature] = {}
    n_buckets = LEVEL_SLOTS
    while unclassified := [name for name in columns if name not in features]:
        bucket = pmod(xxhash64("_value"), lit(n_buckets))
        buckets = melt(df, unclassified).groupBy("_position", bucket)
        buckets = buckets.agg(
            F.min("_value").alias("low"), F.max("_value").alias("high")
        )
        totals = buckets.groupBy("_position").agg(
            F.min("low"), F.max("high"), count("*"), expr("count_if(low < high)")
        )
        stats_by_position = {position: stats for position, *stats in totals.collect()}
        for position, name in enumerate(unclassified):
            low, high, n_occupied, n_collisions = stats_by_position.get(
                position, (None, None, 0, 0)
            )
            if n_occupied + n_collisions > max_levels:
                features[name] = Feature(name, low, high, None)
            elif not n_collisions:
                features[name] = Feature(name, low, high, n_occupied)
        n_buckets *= 16
    return [features[name] for name in columns]
