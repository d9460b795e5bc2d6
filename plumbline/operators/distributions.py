"""Aggregates for histograms, box plots and density curves, computed from all finite values.

Plotting a large table directly requires sampling. These aggregates cover every row, and their size
is independent of the row count.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
)

from plumbline.functions.columns import double, finite
from plumbline.functions.scalar import Range, bin_edges, bin_index
from plumbline.operators.long_form import melt
from plumbline.operators.outliers import TUKEY_K, tukey_fences
from plumbline.operators.profiling import column_ranges
from plumbline.operators.quantiles import quantiles
from plumbline.operators.relational import reindex_by_labels, explode_variants
from plumbline.operators.scaling import MinMaxScaler, Scaler, fit_scalers, with_suffix
from plumbline.operators.schema import require_columns, select_columns
from plumbline.sources.tables import create_small_table

# A density curve extends this many bandwidths beyond the data on each side.
KDE_MARGIN = 3

# Binning cell width and kernel truncation radius, both in bandwidths. Together they keep the
# approximation error under 0.1% of the peak density.
KDE_CELL_WIDTH = 1 / 128
KERNEL_RADIUS = 10


def shared_range(ranges: Mapping[str, Range]) -> dict[str, Range]:
    """Map every column to the overall range, so that their histograms share bin edges."""
    bounds = [bound for pair in ranges.values() for bound in pair if bound is not None]
    return dict.fromkeys(ranges, (min(bounds, default=None), max(bounds, default=None)))


def bin_counts(df: DataFrame, ranges: Mapping[str, Range], bins: int) -> DataFrame:
    """Return feature, bin, bin_low, bin_high and n for every bin, including empty ones.

    `ranges` must cover the values.
    """
    # Number the bins of all columns in one sequence so the grouping key is a single cheap integer.
    bin_keys = [
        i * bins + bin_index(finite(name), bounds, bins)
        for i, (name, bounds) in enumerate(ranges.items())
    ]
    counts = melt(df, bin_keys).groupBy("_value").agg(count("*").alias("n"))
    bin_labels = [
        (i * bins + index, name, index, *edges)
        for i, (name, bounds) in enumerate(ranges.items())
        for index, edges in enumerate(pairwise(bin_edges(bounds, bins)))
    ]
    schema = "_value int, feature string, bin int, bin_low double, bin_high double"
    return reindex_by_labels(counts, bin_labels, schema).drop("_value").fillna({"n": 0})


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 5) -> DataFrame:
    """Compute `bin_counts` over each column's own range. Columns without values are omitted."""
    ranges = column_ranges(df, columns)
    return bin_counts(
        df, {c: bounds for c, bounds in ranges.items() if None not in bounds}, bins
    )


def min_max_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 25
) -> DataFrame:
    """Compute histograms with shared bin edges per `stage`: 'original' and min-max 'scaled'."""
    scaled_names = with_suffix(columns)
    ranges = column_ranges(df, columns)
    scaled = (
        MinMaxScaler(scaled_names)
        .from_ranges(ranges)
        .transform(select_columns(df, columns))
    )
    scaled_ranges = {
        scaled_names[name]: (None, None) if low is None else (0.0, float(low < high))
        for name, (low, high) in ranges.items()
    }
    counts = bin_counts(
        scaled, shared_range(ranges) | shared_range(scaled_ranges), bins
    )
    stage = when(col("feature").isin(*columns), "original").otherwise("scaled")
    original_names = {scaled_name: name for name, scaled_name in scaled_names.items()}
    return counts.select(stage.alias("stage"), "*").replace(
        original_names, subset="feature"
    )


def scaling_effect(
    df: DataFrame, name: str, scaler: Scaler, bins: int = 10
) -> DataFrame:
    """Summarize a scaler's effect on one column, per bin.

    n_original and n_scaled are the histograms before and after scaling. scaled_min and scaled_max
    give the scaled range of the bin's original values, which traces the scaling function.
    """
    return scaling_effects(df, name, {"only": scaler}, bins).drop("scaler")


def scaling_effects(
    df: DataFrame, name: str, scalers: Mapping[str, Scaler], bins: int = 10
) -> DataFrame:
    """Compute `scaling_effect` for each named `scaler`, sharing passes over the data."""
    outputs = {f"scaled_{i}": scaler for i, scaler in enumerate(scalers.values())}
    values = df.select(finite(name).alias("original")).dropna()
    models, bounds = fit_scalers(values, "original", outputs)
    scale = PipelineModel(models).transform
    # Scalers preserve order, so scaling the original min and max gives the scaled range.
    bounds_df = create_small_table(
        df.sparkSession, [(x,) for x in bounds], "original double"
    )
    ranges = column_ranges(scale(bounds_df), list(outputs))

    entries = {}
    original_bin = bin_index(col("original"), bounds, bins)
    for i, output in enumerate(outputs):
        scaled_bin = bin_index(col(output), ranges[output], bins)
        entries[2 * i] = {"cell": i * bins + original_bin, "value": col(output)}
        entries[2 * i + 1] = {"cell": i * bins + scaled_bin, "value": double(None)}
    cells = scale(values).select(explode_variants("entry", entries)).groupBy("cell")
    counts = cells.agg(
        count_if(col("entry") % 2 == 0).alias("n_original"),
        count_if(col("entry") % 2 == 1).alias("n_scaled"),
        F.min("value").alias("scaled_min"),
        F.max("value").alias("scaled_max"),
    )
    bin_labels = [
        (i * bins + j, label, j) for i, label in enumerate(scalers) for j in range(bins)
    ]
    all_bins = reindex_by_labels(
        counts, bin_labels, "cell int, scaler string, bin int"
    ).drop("cell")
    return all_bins.fillna({"n_original": 0, "n_scaled": 0})


def box_statistics(
    df: DataFrame, columns: Sequence[str], k: float = TUKEY_K
) -> DataFrame:
    """Compute exact quartiles, whiskers, and low and high outlier counts for each feature.

    A whisker ends at the furthest value inside the Tukey fence. Values on a fence are not outliers.
    """
    require_columns(df, columns)
    box_stats = {}
    for name, quartiles in quantiles(df, columns).items():
        value, (q1, median, q3) = finite(name), map(double, quartiles)
        lower, upper = tukey_fences(q1, q3, k)
        box_stats[name] = {
            "n": count(value),
            "q1": q1,
            "median": median,
            "q3": q3,
            "whisker_low": F.min(when(value >= lower, value)),
            "whisker_high": F.max(when(value <= upper, value)),
            "n_low": count_if(value < lower),
            "n_high": count_if(value > upper),
        }
    return df.select(explode_variants("feature", box_stats))


def _build_density_grids(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per non-constant column, with its count, bandwidth and KDE grid bounds."""
    stats = values.groupBy("_position").agg(
        count("*"), stddev_samp("_value"), F.min("_value"), F.max("_value")
    )
    grids = []
    for position, n, stddev, low, high in stats.collect():
        if low < high and stddev > 0:
            bandwidth = stddev * n**-0.2
            start = low - KDE_MARGIN * bandwidth
            end = high + KDE_MARGIN * bandwidth
            grids.append((position, columns[position], n, bandwidth, start, end))
    return create_small_table(
        values.sparkSession,
        grids,
        "_position int, feature string, n bigint, bandwidth double, start double, finish double",
    )


def density_curves(
    df: DataFrame, columns: Sequence[str], points: int = 200
) -> DataFrame:
    """Compute Gaussian KDEs with Scott's bandwidth: feature, point_no, x, bandwidth, density.

    Values are first binned into narrow cells, each contributing only to grid points within the
    kernel radius, so the work per row is one count. Columns with fewer than two distinct values
    are omitted.
    """
    require_columns(df, columns)
    values = melt(df, columns).select("_position", "_value")
    grids = _build_density_grids(values, columns)
    bandwidth = col("bandwidth")
    step = (col("finish") - col("start")) / (points - 1)
    offset = col("_value") - col("start")
    cells = (
        values.join(broadcast(grids), "_position")
        .groupBy("_position", floor(offset / (bandwidth * KDE_CELL_WIDTH)))
        .agg(count("*").alias("weight"), avg(offset).alias("center"))
        .join(broadcast(grids), "_position")
    )
    radius = KERNEL_RADIUS * bandwidth
    nearby_points = sequence(
        greatest(floor((col("center") - radius) / step), lit(0)).cast("int"),
        least(ceil((col("center") + radius) / step), lit(points - 1)).cast("int"),
    )
    distance = (col("point_no") * step - col("center")) / bandwidth
    mass = col("weight") * exp(-distance * distance / 2)
    cell_points = cells.withColumn("point_no", explode(nearby_points))
    kernels = cell_points.select(*grids.columns, "point_no", mass.alias("mass"))
    all_points = grids.selectExpr(
        "*", f"explode(sequence(0, {points - 1})) point_no", "0D mass"
    )
    curves = kernels.unionByName(all_points).groupBy(*grids.columns, "point_no")
    return curves.agg(F.sum("mass").alias("mass")).select(
        "feature",
        "point_no",
        (col("start") + col("point_no") * step).alias("x"),
        bandwidth,
        (col("mass") / (col("n") * bandwidth * math.sqrt(2 * math.pi))).alias(
            "density"
        ),
    )
