"""A distributed design matrix for wide fits, packed into blocks once and reused across passes.

Each pass evaluates a loss at a few candidate points and returns a gradient array for each.
Memory use is O(p) in each task and on the driver; no p x p matrix is ever materialized.

The indicators of one categorical column, whose cardinality tends to grow with the table, can be
absorbed (profiled out). They are mutually exclusive, so under squared error each optimal weight
follows from its group's mean row. Tasks apply this correction exactly, and a pass transfers
weights and gradients only for the remaining features.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct, transform

from plumbline.functions.columns import finite
from plumbline.functions.vectors import vector_parts
from plumbline.operators.summaries import (
    Batches,
    Summaries,
    summarize_table,
    estimate_task_count,
)
from plumbline.session import configure_worker_pythonpath
from plumbline.sources.scratch import eager_checkpoint

# Approximate number of values per block.
BLOCK_VALUES = 2**19

_MIN_ROWS_PER_TASK = 10_000

# Sentinel column indices for a group's row count and target sum. They sort before the features.
_COUNT, _TARGET = -2, -1

# Maps linear predictors (one row per point) and targets to per-sample losses and derivatives.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class ElasticNetPenalty(NamedTuple):
    """l2/2 * sum(w^2) + l1 * sum(|w|), on the scale of the mean loss."""

    l2: float = 0.0
    l1: float = 0.0


class Spread(NamedTuple):
    """Per-column means, centered sums of squares and minima, with the target after the features."""

    n: int
    means: np.ndarray
    squares: np.ndarray
    lowest: np.ndarray
    is_dense: bool

    @classmethod
    def of(cls, values: np.ndarray) -> "Spread":
        minima = values.min(axis=0)
        means = np.clip(values.mean(axis=0), minima, values.max(axis=0))
        return cls(
            len(values), means, np.sum((values - means) ** 2, axis=0), minima, True
        )

    @property
    def variances(self) -> np.ndarray:
        """Population variances, exactly 0 for a constant column."""
        return self.squares / self.n

    def merge(self, other: "Spread") -> "Spread":
        if len(self.means) != len(other.means):
            raise ValueError("all vectors must have the same size")
        delta = other.means - self.means
        fraction = other.n / (self.n + other.n)
        return Spread(
            self.n + other.n,
            self.means + fraction * delta,
            self.squares + other.squares + self.n * fraction * delta**2,
            np.minimum(self.lowest, other.lowest),
            self.is_dense and other.is_dense,
        )


class _DenseBlock(NamedTuple):
    target: np.ndarray
    values: np.ndarray

    def spread(self) -> Spread:
        return Spread.of(np.column_stack([self.values, self.target]))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return weights @ self.values.T

    def add_gradients(self, derivs: np.ndarray, totals: np.ndarray) -> None:
        totals += derivs @ self.values


class _Sparse(NamedTuple):
    target: np.ndarray
    values: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    size: int

    def spread(self) -> Spread:
        n = len(self.target)
        n_zeros = n - np.bincount(self.columns, minlength=self.size)
        minima = np.where(n_zeros, 0, np.inf)
        maxima = np.where(n_zeros, 0, -np.inf)
        np.minimum.at(minima, self.columns, self.values)
        np.maximum.at(maxima, self.columns, self.values)
        means = np.clip(
            np.bincount(self.columns, self.values, self.size) / n, minima, maxima
        )
        squares = np.bincount(
            self.columns, (self.values - means[self.columns]) ** 2, self.size
        )
        x_stats = (means, squares + n_zeros * means**2, minima)
        y_stats = Spread.of(self.target[:, None])
        return Spread(n, *map(np.append, x_stats, y_stats[1:]), False)

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = (self.values * w.take(self.columns) for w in weights)
        return np.array(
            [np.bincount(self.rows, xw, len(self.target)) for xw in products], float
        )

    def add_gradients(self, derivs: np.ndarray, totals: np.ndarray) -> None:
        for point_derivs, total in zip(derivs, totals):
            np.add.at(total, self.columns, self.values * point_derivs.take(self.rows))

    def without(self, indicators: range) -> tuple["_Sparse", np.ndarray]:
        """Return the block without `indicators`, and each row's active indicator (-1 if none)."""
        absorbed = (self.columns >= indicators.start) & (self.columns < indicators.stop)
        is_set = absorbed & (self.values != 0)
        group_ids = np.full(len(self.target), -1, np.int32)
        group_ids[self.rows[is_set]] = self.columns[is_set] - indicators.start
        if np.any(self.values[is_set] != 1) or np.sum(group_ids >= 0) < is_set.sum():
            raise ValueError(
                f"a vector may hold one 1 in {indicators}, and otherwise only 0"
            )
        values, rows, columns = (
            arr[~absorbed] for arr in (self.values, self.rows, self.columns)
        )
        columns[columns >= indicators.stop] -= len(indicators)
        return (
            _Sparse(self.target, values, rows, columns, self.size - len(indicators)),
            group_ids,
        )


class _GroupBlock(NamedTuple):
    """Group IDs, row counts and mean rows for a block of absorbed indicators."""

    numbers: np.ndarray
    counts: np.ndarray
    means: _Sparse

    def best_weights(
        self, residuals: np.ndarray, penalty: ElasticNetPenalty, n: int
    ) -> np.ndarray:
        """Return the optimal weights given the groups' mean residuals, in a fit of `n` rows."""
        soft_thresholded = np.maximum(
            self.counts * np.abs(residuals) - n * penalty.l1, 0
        )
        return -np.sign(residuals) * soft_thresholded / (self.counts + n * penalty.l2)

    def effects(
        self, residuals: np.ndarray, penalty: ElasticNetPenalty, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's change in penalized loss and derivative at its optimal weight."""
        weights = self.best_weights(residuals, penalty, n)
        return -(self.counts + n * penalty.l2) * weights**2 / 2, self.counts * weights


@dataclass(frozen=True)
class Design:
    """A checkpointed design matrix with one block per row, and its column statistics in `spread`.

    Absorbed `indicators` are excluded from the features. The blocks in `groups` are also included
    in `blocks`.
    """

    blocks: DataFrame
    tasks: int
    spread: Spread
    indicators: range = range(0)
    groups: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, vector: str, target: str, indicators: range = range(0)
    ) -> "Design | None":
        """Pack the rows whose target and vector entries are all finite, or return None if none are.

        `indicators` is a range of 0/1 entries to absorb, with at most one set per row. A design
        with absorbed indicators supports only penalized squared-error fits.
        """
        rows = df.select(
            vector_parts(df, vector).alias("parts"), finite(target).alias("target")
        )
        configure_worker_pythonpath(df.sparkSession)
        pack = partial(_pack_blocks, indicators)
        schema = "block binary, groups array<int>"
        blocks = eager_checkpoint(
            rows.select("parts.*", "target").mapInArrow(pack, schema)
        )
        n_tasks = estimate_task_count(blocks)
        stats = summarize_table(blocks, _iter_block_spreads, Spread.merge, n_tasks)
        if stats is None:
            return None
        if not np.isfinite(stats.squares).all():
            raise OverflowError(
                f"{vector} or {target} holds values too large to square"
            )
        # Repartition if the input has so few files that most cores would be idle in every pass.
        parallelism = min(
            df.sparkSession.sparkContext.defaultParallelism,
            stats.n // _MIN_ROWS_PER_TASK,
        )
        if 2 * n_tasks < parallelism:
            blocks = eager_checkpoint(blocks.repartition(parallelism))
            n_tasks = parallelism
        if not indicators:
            return cls(blocks.select("block"), n_tasks, stats)
        groups = eager_checkpoint(_build_group_blocks(blocks, stats, n_tasks))
        all_blocks = blocks.select("block").union(groups)
        return cls(
            all_blocks, n_tasks + estimate_task_count(groups), stats, indicators, groups
        )

    def evaluate(
        self,
        points: np.ndarray,
        loss_fn: Loss,
        penalty: ElasticNetPenalty = ElasticNetPenalty(),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the mean loss and its gradient at each point in a single pass.

        Each row of `points` holds the linear predictor at the feature means, then the weights.
        Absorbed indicators take their optimal weights, and the loss includes their `penalty`.
        """
        # Centering would densify sparse rows, so correct for their means on the driver instead.
        n = self.spread.n
        means = self.spread.means[:-1]
        is_dense = self.spread.is_dense
        mean_correction = 0 * means if is_dense else means
        weights = np.ascontiguousarray(points[:, 1:])
        offsets = points[:, 0] - weights @ mean_correction

        def aggregate_partition(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
            totals = np.zeros((len(weights), len(means) + 2))
            with np.errstate(all="ignore"):
                for part in (
                    part for batch in batches for part in _unpack_blocks(batch)
                ):
                    block = part.means if isinstance(part, _GroupBlock) else part
                    if is_dense:
                        block = block._replace(values=block.values - means)
                    losses, derivs = loss_fn(
                        block.times(weights) + offsets[:, None], block.target
                    )
                    if isinstance(part, _GroupBlock):
                        losses, derivs = part.effects(derivs, penalty, n)
                    totals[:, 0] += losses.sum(axis=1)
                    totals[:, 1] += derivs.sum(axis=1)
                    block.add_gradients(derivs, totals[:, 2:])
            yield 0, totals

        with np.errstate(all="ignore"):
            totals = Summaries.of(
                self.blocks, aggregate_partition, np.add, self.tasks
            ).collect()[0]
            totals[:, 2:] -= np.outer(totals[:, 1], mean_correction)
        return totals[:, 0] / n, totals[:, 1:] / n

    def all_weights(self, point: np.ndarray, penalty: ElasticNetPenalty) -> np.ndarray:
        """Return the weights in `point`, with the optimal absorbed-indicator weights inserted."""
        n, weights = self.spread.n, point[1:]
        if not self.indicators:
            return weights
        intercept = point[0] - self.spread.means[:-1] @ weights

        def solve_groups(batches: Batches) -> Batches:
            for groups in (
                groups for batch in batches for groups in _unpack_blocks(batch)
            ):
                residuals = (
                    intercept
                    - groups.means.target
                    + groups.means.times(weights[None])[0]
                )
                group_weights = groups.best_weights(residuals, penalty, n)
                yield pa.record_batch(
                    {"number": groups.numbers, "weight": group_weights}
                )

        weight_table = self.groups.mapInArrow(
            solve_groups, "number int, weight double"
        ).toArrow()
        absorbed_weights = np.zeros(len(self.indicators))
        absorbed_weights[weight_table["number"].to_numpy()] = weight_table[
            "weight"
        ].to_numpy()
        return np.insert(weights, self.indicators.start, absorbed_weights)


def _pack_blocks(indicators: range, batches: Batches) -> Batches:
    for batch in batches:
        is_valid = pc.and_(batch["values"].is_valid(), batch["target"].is_valid())
        is_valid = is_valid.to_numpy(zero_copy_only=False).copy()
        is_valid[
            _parent_row_indices(batch["values"])[
                ~np.isfinite(_flatten_values(batch["values"]))
            ]
        ] = False
        for chunk in _split_batch(batch.filter(is_valid)):
            block = _block(chunk, may_be_dense=not indicators)
            group_ids = np.empty(0, np.int32)
            if indicators:
                block, group_ids = block.without(indicators)
            yield pa.record_batch(
                {"block": [pickle.dumps(block)], "groups": [group_ids]}
            )


def _build_group_blocks(blocks: DataFrame, stats: Spread, n_tasks: int) -> DataFrame:
    """Compute each group's mean row and pack them into blocks, in at most `n_tasks` partitions."""
    size = len(stats.means) - 1
    level = float(stats.means[-1])
    entries = blocks.mapInArrow(
        partial(_emit_group_entries, level), "number int, place long, value double"
    )
    sums = entries.groupBy("number", "place").agg(F.sum("value").alias("total"))
    sorted_sums = sort_array(collect_list(struct("place", "total"))).alias("sums")
    count, target_sum = (col("sums")[i]["total"] for i in range(2))
    features = F.slice("sums", 3, size)
    groups = sums.groupBy("number").agg(sorted_sums).coalesce(n_tasks)
    return groups.select(
        "number",
        count.alias("count"),
        lit(size).alias("size"),
        features["place"].alias("indices"),
        transform(features["total"], lambda total: total / count).alias("values"),
        (level + target_sum / count).alias("target"),
    ).mapInArrow(_pack_groups, "block binary")


def _emit_group_entries(level: float, batches: Batches) -> Batches:
    """For each row in a group, emit a count of 1, the target minus `level`, and the features."""
    for batch in batches:
        for block, group_ids in zip(_unpack_blocks(batch), batch["groups"]):
            group_ids = group_ids.values.to_numpy()
            n = len(block.target)
            entries = {
                "number": np.concatenate([group_ids, group_ids, group_ids[block.rows]]),
                "place": np.concatenate(
                    [np.repeat([_COUNT, _TARGET], n), block.columns]
                ),
                "value": np.concatenate(
                    [np.ones(n), block.target - level, block.values]
                ),
            }
            yield pa.record_batch(entries).filter(entries["number"] >= 0)


def _pack_groups(batches: Batches) -> Batches:
    for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
        groups = _GroupBlock(
            chunk["number"].to_numpy(), chunk["count"].to_numpy(), _block(chunk)
        )
        yield pa.record_batch({"block": [pickle.dumps(groups)]})


def _split_batch(batch: pa.RecordBatch) -> Batches:
    chunk_size = max(
        1, BLOCK_VALUES * len(batch) // max(len(batch["values"].flatten()), 1)
    )
    return (
        batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
    )


def _block(batch: pa.RecordBatch, may_be_dense: bool = True) -> _DenseBlock | _Sparse:
    sizes = batch["size"].unique().to_pylist()
    if len(sizes) > 1:
        raise ValueError(f"all vectors must have the same size, got {sizes}")
    target = batch["target"].to_numpy()
    values = _flatten_values(batch["values"])
    if may_be_dense and batch["indices"].null_count == len(batch):
        return _DenseBlock(target, values.reshape(len(batch), sizes[0]))
    # Dense vectors in a sparse block get sequential column indices.
    row_indices = _parent_row_indices(batch["values"])
    col_indices = np.arange(len(row_indices)) - np.searchsorted(
        row_indices, row_indices
    )
    is_sparse = batch["indices"].is_valid().to_numpy(zero_copy_only=False)
    col_indices[is_sparse[row_indices]] = _flatten_values(batch["indices"])
    if not np.all((col_indices >= 0) & (col_indices < sizes[0])):
        raise ValueError(f"a sparse vector has an index outside its size {sizes[0]}")
    return _Sparse(target, values, row_indices, col_indices, sizes[0])


def _flatten_values(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def _parent_row_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the row index of each element returned by `_flatten_values`."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _unpack_blocks(
    batch: pa.RecordBatch,
) -> Iterator[_DenseBlock | _Sparse | _GroupBlock]:
    return (pickle.loads(packed.as_buffer()) for packed in batch["block"])


def _iter_block_spreads(batch: pa.RecordBatch) -> Iterator[Spread]:
    return (block.spread() for block in _unpack_blocks(batch))
