"""Aggregations for bivariate plots: scatter plots, regression lines, joint plots and heatmaps.

A pair always means two columns, never two rows. Most operators take the result of
`profiling.profile_features`, so a whole report can reuse one profiling pass.
"""

from collections.abc import Sequence
from itertools import accumulate, combinations, combinations_with_replacement, product
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    sqrt,
    struct,
    when,
)

from plumbline.functions.columns import double, finite, literal, name_at, quoted
from plumbline.functions.scalar import bin_edges, bin_index
from plumbline.functions.statistics import mean, variance
from plumbline.operators.distributions import density_curves
from plumbline.operators.long_form import melt
from plumbline.operators.missing import filter_complete_rows
from plumbline.operators.moments import correlation_matrix, correlations
from plumbline.operators.profiling import (
    CATEGORICAL,
    QUANTITATIVE,
    Feature,
    column_ranges,
)
from plumbline.operators.regression import with_linear_fit
from plumbline.operators.relational import explode_variants
from plumbline.sources.scratch import eager_checkpoint

# The normal quantile for a 95% confidence band.
BAND_Z = 1.96

PAIR_COLUMNS = ["cat_feature", "quant_feature"]


def _get_feature_names(features: Sequence[Feature], kind: str) -> list[str]:
    return [feature.name for feature in features if feature.kind == kind]


def _label_columns(
    columns: Sequence[str], rows: Sequence[tuple], position: Column
) -> list[Column]:
    """Look up the leading labels in `rows[position]` and alias them as `columns`."""
    return [
        name_at([row[i] for row in rows], position).alias(c)
        for i, c in enumerate(columns)
    ]


def feature_pairs(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Return n and r for every feature pair. In mixed pairs the categorical feature comes first."""
    pairs = [
        (
            (b.name, a.name)
            if (a.kind, b.kind) == (QUANTITATIVE, CATEGORICAL)
            else (a.name, b.name)
        )
        for a, b in combinations(features, 2)
    ]
    cat_names = _get_feature_names(features, CATEGORICAL)
    is_mixed = col("feature_a").isin(cat_names) != col("feature_b").isin(cat_names)
    return correlations(df, pairs).select(
        "feature_a", "feature_b", is_mixed.alias("is_cat_quant"), "n", "r"
    )


def scatter_grid(df: DataFrame, x: str, y: str, bins: int = 25) -> DataFrame:
    """Bin two columns into a 2D histogram, with n and the lower edges of each non-empty cell."""
    complete_df = filter_complete_rows(df, [x, y])
    ranges = column_ranges(complete_df, [x, y])
    axes = {"x": x, "y": y}
    bin_indexes = [
        bin_index(finite(c), ranges[c], bins).alias(f"{a}_bin") for a, c in axes.items()
    ]
    lower_edges = [
        literal(bin_edges(ranges[c], bins), "array<double>")[col(f"{a}_bin")].alias(
            f"{a}_low"
        )
        for a, c in axes.items()
    ]
    counts_df = complete_df.groupBy(*bin_indexes).agg(count("*").alias("n"))
    return counts_df.select("x_bin", "y_bin", *lower_edges, "n")


def scatter_counts(
    df: DataFrame, features: Sequence[Feature], bins: int = 25
) -> DataFrame:
    """Count rows by cat_value and bin for each categorical-quantitative pair.

    Bins span the full range of the quantitative column.
    """
    quant_features = [feature for feature in features if feature.kind == QUANTITATIVE]
    bin_indexes = [
        bin_index(finite(f.name), (f.low, f.high), bins) for f in quant_features
    ]
    cat_names = _get_feature_names(features, CATEGORICAL)
    binned_df = melt(
        melt(df, bin_indexes, "_quant", "_bin"), cat_names, "_cat", "_level"
    )
    counts_df = binned_df.groupBy("_cat", "_quant", "_level", "_bin").agg(
        count("*").alias("n")
    )
    return counts_df.select(
        name_at(cat_names, "_cat").alias("cat_feature"),
        name_at(_get_feature_names(features, QUANTITATIVE), "_quant").alias(
            "quant_feature"
        ),
        col("_level").alias("cat_value"),
        col("_bin").cast("int").alias("bin"),
        "n",
    )


def level_statistics(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Compute the quantitative feature's count, mean, variance, min and max per pair and cat_value.

    These are sufficient to fit the pair's regression line. Each pair has at most `max_levels` rows.
    """
    cat_names = _get_feature_names(features, CATEGORICAL)
    quant_columns = {
        name: finite(name) for name in _get_feature_names(features, QUANTITATIVE)
    }
    statistics = {
        name: {
            "level_n": count(value),
            "level_mean": mean(value),
            "level_variance": variance(value),
            "level_min": F.min(value),
            "level_max": F.max(value),
        }
        # With no quantitative features, a null placeholder preserves the output schema.
        for name, value in (quant_columns or {"": double(None)}).items()
    }
    grouped = melt(df, cat_names).groupBy("_position", col("_value").alias("cat_value"))
    levels_df = grouped.agg(explode_variants("quant_feature", statistics)).where(
        "level_n > 0"
    )
    cat_feature = name_at(cat_names, "_position").alias("cat_feature")
    return levels_df.select(cat_feature, "*").drop("_position")


def _with_pair_regression(levels_df: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy(*PAIR_COLUMNS)
    weight = col("level_n")
    x = col("cat_value")
    y = col("level_mean")

    def weighted_sum(value: Column) -> Column:
        return F.sum(weight * value).over(pair_window)

    def weighted_mean(value: Column) -> Column:
        low = F.min(value).over(pair_window)
        high = F.max(value).over(pair_window)
        return when(low < high, weighted_sum(value) / weighted_sum(lit(1))).otherwise(
            low
        )

    dx, dy = x - col("mean_x"), y - col("mean_y")
    means_df = levels_df.withColumns(
        {
            "n": weighted_sum(lit(1)),
            "mean_x": weighted_mean(x),
            "mean_y": weighted_mean(y),
        }
    )
    summands = {"sxx": dx * dx, "syy": dy * dy + col("level_variance"), "sxy": dx * dy}
    return with_linear_fit(
        means_df.withColumns(
            {name: weighted_sum(value) for name, value in summands.items()}
        )
    )


def fit_pair_lines(levels_df: DataFrame) -> DataFrame:
    """Fit a least-squares line for each pair from its `level_statistics`."""
    return (
        _with_pair_regression(levels_df)
        .select(*PAIR_COLUMNS, "n", "slope", "intercept")
        .distinct()
    )


def regression_bands(levels_df: DataFrame, z: float = BAND_Z) -> DataFrame:
    """Compute the fitted value and confidence band per pair and cat_value from `level_statistics`.

    Pairs with fewer than three rows or two levels are omitted.
    """
    n = col("n")
    dx = col("cat_value") - col("mean_x")
    fitted = col("mean_y") + col("slope") * dx
    margin = z * sqrt(col("sse") / (n - 2) * (1 / n + dx * dx / col("sxx")))
    regression_df = _with_pair_regression(levels_df).where("n >= 3 AND sxx > 0")
    return regression_df.select(
        *PAIR_COLUMNS,
        "cat_value",
        "n",
        "slope",
        fitted.alias("fitted"),
        (fitted - margin).alias("band_low"),
        (fitted + margin).alias("band_high"),
    )


def joint_distribution(
    df: DataFrame, features: Sequence[Feature], levels_df: DataFrame, bins: int = 10
) -> DataFrame:
    """Return n and fraction per pair in three layers: 'joint', 'cat_margin' and 'quant_margin'.

    Bins span the quantitative feature's range over pairwise-complete rows, taken from
    `level_statistics`.
    """
    # This collects only one row per pair.
    pair_ranges = (
        levels_df.groupBy(*PAIR_COLUMNS)
        .agg(F.min("level_min"), F.max("level_max"))
        .collect()
    )
    bin_indexes = [
        bin_index(finite(quant), (low, high), bins)
        for _, quant, low, high in pair_ranges
    ]
    level = array(*[finite(cat) for cat, *_ in pair_ranges]).cast("array<double>")[
        col("_position")
    ]
    binned_df = melt(df, bin_indexes).select(
        "_position", level.alias("cat_value"), col("_value").cast("int").alias("bin")
    )
    cell_counts_df = binned_df.dropna().groupBy(*binned_df.columns).count()

    null_bin = lit(None).cast("int")
    layers = {
        "joint": {"cat_value": col("cat_value"), "bin": col("bin")},
        "cat_margin": {"cat_value": col("cat_value"), "bin": null_bin},
        "quant_margin": {"cat_value": double(None), "bin": col("bin")},
    }
    counts_df = (
        cell_counts_df.repartition("_position")
        .select("_position", "count", explode_variants("layer", layers))
        .groupBy("_position", "layer", "cat_value", "bin")
        .agg(F.sum("count").alias("n"))
    )
    fraction = col("n") / F.sum("n").over(Window.partitionBy("_position", "layer"))
    label_columns = _label_columns(PAIR_COLUMNS, pair_ranges, col("_position"))
    return counts_df.select(
        *label_columns, "layer", "cat_value", "bin", "n", fraction.alias("fraction")
    )


def margin_densities(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Estimate each pair's 'cat_margin' and 'quant_margin' density over pairwise-complete rows."""
    labels, marginals = [], {}
    for pair in product(
        _get_feature_names(features, CATEGORICAL),
        _get_feature_names(features, QUANTITATIVE),
    ):
        x, y = map(finite, pair)
        for layer, value, other in (("cat_margin", x, y), ("quant_margin", y, x)):
            marginals[str(len(labels))] = when(other.isNotNull(), value)
            labels.append((*pair, layer))
    curves_df = density_curves(df.withColumns(marginals), list(marginals))
    label_columns = _label_columns(
        [*PAIR_COLUMNS, "layer"], labels, col("feature").cast("int")
    )
    return curves_df.select(*label_columns, "*").drop("feature")


def pair_grid(df: DataFrame, features: Sequence[Feature], bins: int = 10) -> DataFrame:
    """Compute a 2D histogram for every pair of quantitative features, including self-pairs."""
    quant_features = [feature for feature in features if feature.kind == QUANTITATIVE]
    bin_indexes = {
        f.name: bin_index(finite(f.name), (f.low, f.high), bins) for f in quant_features
    }
    pairs = list(combinations_with_replacement(bin_indexes, 2))
    cell_ids = [expr(f"{quoted(x)} * {bins} + {quoted(y)}") for x, y in pairs]
    binned_df = melt(df.withColumns(bin_indexes), cell_ids).selectExpr(
        "_position", "int(_value) AS cell"
    )
    counts_df = binned_df.groupBy("_position", "cell").count()
    return counts_df.select(
        *_label_columns(["x_feature", "y_feature"], pairs, col("_position")),
        expr(f"int(cell DIV {bins}) AS x_bin"),
        expr(f"cell % {bins} AS y_bin"),
        col("count").alias("n"),
    )


def subset_correlations(
    df: DataFrame,
    columns: Sequence[str],
    min_size: int = 4,
    max_size: int | None = None,
) -> DataFrame:
    """Return the correlation matrix of every column subset, with one row per subset and pair.

    A pair has the same r in every subset, so the table is scanned once. Only subsets of the
    requested sizes are generated; without a `max_size`, their number doubles with every column.
    """
    n_columns = len(columns)
    subsets_df = _enumerate_subsets(
        df.sparkSession,
        columns,
        range(min_size, min(max_size or n_columns, n_columns) + 1),
    )
    pairs_df = subsets_df.selectExpr(
        "members", "posexplode(members) AS (i, feature_a)"
    ).selectExpr(
        "array_join(members, ',') AS feature_set",
        "size(members) AS set_size",
        "feature_a",
        f"explode(slice(members, i + 2, {n_columns})) AS feature_b",
    )
    # Small enough to broadcast: one row per pair.
    corr_df = eager_checkpoint(correlation_matrix(df, columns))
    return pairs_df.join(broadcast(corr_df), ["feature_a", "feature_b"]).select(
        *pairs_df.columns, "r"
    )


def _enumerate_subsets(
    spark: SparkSession, names: Sequence[str], sizes: range
) -> DataFrame:
    """Generate the `members` of every subset of the given sizes by combinatorial unranking."""
    *offsets, total = accumulate((comb(len(names), size) for size in sizes), initial=0)
    if total >= 2**63:
        raise OverflowError(f"{total} subsets cannot be listed; ask for fewer sizes")
    offsets_up_to_id = F.filter(
        literal(offsets, "array<bigint>"), lambda offset: offset <= col("id")
    )
    ranks_df = spark.range(total).select(
        (sizes.start + F.size(offsets_up_to_id) - 1).alias("size"),
        (col("id") - array_max(offsets_up_to_id)).alias("rank"),
    )
    # For each name, the number of ways to choose 0, 1, 2, ... of the names after it.
    candidates = [
        {
            "name": name,
            "ways": [min(comb(len(names) - i, m), total) for m in range(sizes.stop)],
        }
        for i, name in enumerate(names, start=1)
    ]

    def make_state(rank: Column, members: Column) -> Column:
        return struct(rank.alias("rank"), members.alias("members"))

    def unrank_step(acc: Column, candidate: Column) -> Column:
        rank, members = acc["rank"], acc["members"]
        n_with_candidate = coalesce(
            get(candidate["ways"], col("size") - F.size(members) - 1), lit(0)
        )
        included_state = make_state(rank, array_append(members, candidate["name"]))
        return when(rank < n_with_candidate, included_state).otherwise(
            make_state(rank - n_with_candidate, members)
        )

    candidates = literal(candidates, "array<struct<name: string, ways: array<bigint>>>")
    initial_state = make_state(col("rank"), literal([], "array<string>"))
    return ranks_df.select(
        aggregate(candidates, initial_state, unrank_step)["members"].alias("members")
    )
