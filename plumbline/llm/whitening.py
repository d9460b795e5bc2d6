"""PCA whitening: center embeddings and scale their leading principal components to unit variance.

A few directions often dominate raw embeddings, making them all appear similar. The model is fitted
on deduplicated vectors so that a heavily duplicated document cannot dominate a component.
Duplicates are combined map-side before the shuffle, each task computes a scatter matrix, and these
are merged by tree reduction. Only the final d x d matrix is collected to the driver, where
`models.spectrum` finds its leading eigenpairs. The transform takes one pass with no shuffle.

Edge cases:

- Vectors that are null, empty, or contain a null or non-finite value are dropped, as are those
  whose dimension is not the most common among distinct vectors. Ties go to the larger dimension.
- Finite values beyond about 1e154 overflow when squared, so fitting raises `OverflowError`.
- Duplicate rows and rows with a null id are all whitened. Equal vectors produce equal results.
- Zero-variance directions are excluded, so fewer than two distinct vectors yield no components.
  Components with equal variance form an arbitrary orthogonal basis of their subspace.
- Other columns are ignored, regardless of name. Empty input produces an empty result.
"""

import operator
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from plumbline.functions.columns import column
from plumbline.llm.models.spectrum import leading_eigenpairs
from plumbline.llm.support.arrays import (
    as_lists,
    as_matrix,
    counts_to_offsets,
    row_sums,
)
from plumbline.llm.support.tasks import (
    Columns,
    batch_to_columns,
    extend_schema,
    map_partitions,
)
from plumbline.operators.stages import FittedStage, Stage
from plumbline.operators.summaries import summarize_table
from plumbline.sources.scratch import staged


@dataclass
class WhiteningModel(FittedStage):
    """The mean and unit-length `components` of n distinct vectors, by descending `variances`.

    The mean is stored as an `offset` from one input vector, `origin`, to preserve precision far
    from 0. `identity_error` is the maximum absolute difference between the whitened training
    covariance and the identity matrix. The transform returns vec_id, the `embedding` cast to
    doubles, and its `whitened` coordinates.
    """

    n: int
    origin: list[float]
    offset: list[float]
    components: list[list[float]]
    variances: list[float]
    total_variance: float
    identity_error: float = 0.0
    id_col: str = "vec_id"
    vector_col: str = "embedding"

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vec_id = column(self.id_col).cast("long").alias("vec_id")
        vectors_df = dataset.select(vec_id, _as_double_array(self.vector_col))
        dim = len(self.origin)
        whiten = _Projection.of(
            self.origin, self.offset, self.components, self.variances
        )

        def whiten_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                if valid_batch := _filter_valid_vectors(batch, dim):
                    whitened = whiten(as_matrix(valid_batch["embedding"]))
                    offsets = np.arange(len(valid_batch) + 1) * whitened.shape[1]
                    yield batch_to_columns(valid_batch) | {
                        "whitened": as_lists(whitened.ravel(), offsets)
                    }

        return map_partitions(
            vectors_df,
            whiten_partition,
            extend_schema(vectors_df, "whitened array<double>"),
        )


@dataclass
class Whitener(Stage):
    """Fits up to `n_components` principal components on the distinct vectors of a DataFrame."""

    n_components: int = 16
    id_col: str = "vec_id"
    vector_col: str = "embedding"

    def _fit(self, dataset: DataFrame) -> WhiteningModel:
        col_names = self.id_col, self.vector_col
        vectors_df = staged(
            dataset.select(_as_double_array(self.vector_col)).distinct()
        )
        dim_counts = summarize_table(vectors_df, _count_sizes, operator.add)
        if not dim_counts:
            return WhiteningModel(0, [], [], [], [], 0.0, 0.0, *col_names)

        dim = max(dim_counts, key=lambda d: (dim_counts[d], d))
        raw_scatter = _compute_scatter(vectors_df, dim, np.asarray)
        if not np.isfinite(raw_scatter.covariance).all():
            raise OverflowError(f"{self.vector_col} holds values too large to square")
        variances, components = leading_eigenpairs(
            raw_scatter.covariance, self.n_components
        )
        params = [
            array.tolist()
            for array in (raw_scatter.origin, raw_scatter.offset, components, variances)
        ]

        whitened_scatter = _compute_scatter(vectors_df, dim, _Projection.of(*params))
        error = np.abs(whitened_scatter.covariance - np.eye(len(variances))).max(
            initial=0.0
        )
        return WhiteningModel(
            raw_scatter.n,
            *params,
            float(np.trace(raw_scatter.covariance)),
            float(error),
            *col_names,
        )


class _Projection(NamedTuple):
    origin: np.ndarray
    offset: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, origin: list, offset: list, components: list, variances: list
    ) -> "_Projection":
        axes = np.reshape(components, (len(variances), len(origin)))
        return cls(
            np.array(origin), np.array(offset), axes / np.sqrt(variances)[:, None]
        )

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds a row identically regardless of its position in the batch.
        return np.einsum("ij,kj->ik", vectors - self.origin - self.offset, self.weights)


class _Scatter(NamedTuple):
    """Mergeable statistics of n vectors: mean (`origin + offset`) and scatter matrix (`products`)."""

    n: int
    origin: np.ndarray
    offset: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "_Scatter":
        shifted = vectors - vectors[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(len(vectors), vectors[0].copy(), offset, shifted.T @ shifted)

    @property
    def covariance(self) -> np.ndarray:
        return self.products / self.n

    def merge(self, other: "_Scatter") -> "_Scatter":
        delta = (other.origin - self.origin) + (other.offset - self.offset)
        weight = other.n / (self.n + other.n)
        products = (
            self.products + other.products + self.n * weight * np.outer(delta, delta)
        )
        return _Scatter(
            self.n + other.n, self.origin, self.offset + weight * delta, products
        )


def _compute_scatter(vectors_df: DataFrame, dim: int, transform: Callable) -> _Scatter:
    def summarize_batch(batch: pa.RecordBatch) -> Iterator[_Scatter]:
        if valid_batch := _filter_valid_vectors(batch, dim):
            yield _Scatter.of(transform(as_matrix(valid_batch["embedding"])))

    return summarize_table(vectors_df, summarize_batch, _Scatter.merge)


def _as_double_array(vector_col: str) -> Column:
    return column(vector_col).cast("array<double>").alias("embedding")


def _finite_sizes(vectors: pa.ListArray) -> np.ndarray:
    """Return each vector's dimension, or 0 if it is null or has a null or non-finite value."""
    dims = vectors.value_lengths().fill_null(0).to_numpy()
    invalid_counts = row_sums(
        ~np.isfinite(np.asarray(vectors.flatten())), counts_to_offsets(dims)
    )
    return np.where(invalid_counts, 0, dims)


def _count_sizes(batch: pa.RecordBatch) -> list[Counter]:
    return [Counter(filter(None, _finite_sizes(batch["embedding"]).tolist()))]


def _filter_valid_vectors(batch: pa.RecordBatch, dim: int) -> pa.RecordBatch:
    return batch.filter((_finite_sizes(batch["embedding"]) == dim) & (dim > 0))
