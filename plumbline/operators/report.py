"""The full exploratory data analysis report for a table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from plumbline.operators import pairs
from plumbline.operators.distributions import bin_counts
from plumbline.operators.profiling import profile_features
from plumbline.sources.scratch import eager_checkpoint


def get_report_builders(
    df: DataFrame,
    columns: Sequence[str],
    min_size: int = 4,
    max_size: int | None = None,
) -> dict[str, Callable[[], DataFrame]]:
    """Return one builder per report section for `Store.write_all`, sharing the initial passes.

    `min_size` and `max_size` bound the size of the column subsets that get a correlation matrix.
    Wide tables need a `max_size`.
    """
    features = profile_features(df, columns)
    level_stats = eager_checkpoint(pairs.level_statistics(df, features))
    ranges = {f.name: (f.low, f.high) for f in features if f.low is not None}
    return {
        "histograms": lambda: bin_counts(df, ranges, bins=5),
        "pair_scatters": lambda: pairs.scatter_counts(df, features),
        "fitted_lines": lambda: pairs.regression_bands(level_stats),
        "joint_distributions": lambda: pairs.joint_distribution(
            df, features, level_stats
        ),
        "margin_densities": lambda: pairs.margin_densities(df, features),
        "subset_correlations": lambda: pairs.subset_correlations(
            df, columns, min_size, max_size
        ),
        "pair_grid": lambda: pairs.pair_grid(df, features),
    }
