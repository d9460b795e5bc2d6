"""Tall-and-skinny QR (TSQR) factorization of a DataFrame (Demmel et al. 2012).

Each task reduces its centered rows to a triangular factor R with the same Gram matrix, R'R. Two
factors can be stacked and factorized again, which allows tree aggregation. The Gram matrix is never
formed: that would square the condition number, and nearly collinear columns such as the powers of
a calendar year would appear linearly dependent. Q is discarded because the target is factorized
together with the features.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from plumbline.functions.columns import quoted
from plumbline.operators.summaries import Batches, Summaries, batch_to_matrix

# Approximate number of values to factorize per chunk, sized to fit in the CPU cache.
_CHUNK_VALUES = 2**17


class Factor(NamedTuple):
    """A summary of n rows with means `origin + offset` and centered Gram matrix `rows.T @ rows`."""

    n: int
    origin: np.ndarray
    offset: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Factor":
        """Build a factor by mean-centering `values`. A constant column becomes exactly 0."""
        origin = np.clip(values.mean(axis=0), values.min(axis=0), values.max(axis=0))
        shifted = values - origin
        offset = shifted.mean(axis=0)
        return cls(len(values), origin, offset, shifted - offset)

    def merge(self, other: "Factor") -> "Factor":
        """Merge two factors into one R factor. An extra row corrects for their different means."""
        mean_diff = (other.origin - self.origin) + (other.offset - self.offset)
        weight = other.n / (self.n + other.n)
        stacked = np.vstack(
            [self.rows, other.rows, np.sqrt(self.n * weight) * mean_diff]
        )
        return Factor(
            self.n + other.n, self.origin, self.offset + weight * mean_diff, stacked
        ).reduced()

    def reduced(self) -> "Factor":
        """Reduce to triangular form by Householder reflections, preserving the Gram matrix."""
        return self._replace(rows=np.linalg.qr(self.rows, mode="r"))


def compute_qr_by_group(
    df: DataFrame, terms: Sequence[Sequence[str]], group_col: str | None = None
) -> dict[int, Factor]:
    """Compute the R factor of `terms` per integer `group_col` value, or under key 0 if ungrouped.

    A term is the product of its listed columns, which must be finite. Products are computed inside
    the tasks, so 860 terms over 40 columns require scanning only 40 columns. Each task holds one
    factor per group, so `group_col` should have low cardinality, such as a fold number.
    """
    col_indices = {
        name: i
        for i, name in enumerate(dict.fromkeys(c for term in terms for c in term))
    }
    term_indices = [[col_indices[name] for name in term] for term in terms]
    chunk_size = max(4 * len(terms), _CHUNK_VALUES // len(terms))

    def factorize_partition(batches: Batches) -> Iterator[tuple[int, Factor]]:
        factors = {}
        with np.errstate(over="ignore", invalid="ignore"):
            for key, columns in _split_by_group(batches):
                for start in range(0, columns.shape[1], chunk_size):
                    chunk = columns[:, start : start + chunk_size]
                    chunk_factor = Factor.of(
                        np.array(
                            [reduce(np.multiply, chunk[idx]) for idx in term_indices]
                        ).T
                    )
                    factors[key] = (
                        factors[key].merge(chunk_factor)
                        if key in factors
                        else chunk_factor.reduced()
                    )
        yield from factors.items()

    value_exprs = [f"double({quoted(name)}) AS c{i}" for name, i in col_indices.items()]
    group_exprs = [f"bigint({quoted(group_col)}) AS key"] if group_col else []
    return Summaries.of(
        df.selectExpr(*value_exprs, *group_exprs), factorize_partition, Factor.merge
    ).collect()


def _split_by_group(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        if "key" not in batch.schema.names:
            yield 0, batch_to_matrix(batch)
            continue
        keys = batch["key"].to_numpy()
        columns = batch_to_matrix(batch.drop_columns("key"))
        for key in np.unique(keys).tolist():
            yield key, columns[:, keys == key]
