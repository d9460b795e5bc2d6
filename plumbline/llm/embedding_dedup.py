"""Near-duplicate embedding detection: an exact cosine self-join using the pigeonhole principle.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. A random
rotation spreads that distance evenly across the coordinates, which are then split into blocks, each
with a proportional share of the bound. A similar pair cannot exceed the bound in every block, so
range joins on the low-dimensional blocks find it. Every candidate is then verified in double
precision on the original vectors, so there are no false negatives or false positives.

Each label's vectors are shuffled to their join task once. A large label is split into slices, and
each pair of slices (a tile) goes to one task, which runs each block's range join as a sweep along
one axis. A pair is verified only in the first block where it is a candidate. Rotated coordinates
are quantized to integers so that this block is unambiguous.

Edge cases:

- A vector that is null, empty or zero, or has a null or non-finite element, is never linked.
  Neither is a row with a null label or null id. A null id also gives a null component id.
- Vectors of different dimensions are never compared. The threshold is inclusive.
- Rows are deduplicated by id, keeping the greatest vector.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, forall, lit, size, struct, when, xxhash64

from plumbline.functions.columns import column, finite
from plumbline.llm.support import linking
from plumbline.llm.support.arrays import as_matrix
from plumbline.llm.support.tables import deduplicate_by_id

# Approximate number of coordinates per slice: 65,536 vectors of 64 dimensions.
SLICE_VALUES = 2**22

# Norm of a quantized unit vector, chosen so that squared distances are exact in single precision.
_SCALE = 1500

# Maximum number of left and right rows compared in one batch of a sweep.
_STRIP_ROWS, _STRIP_TARGETS = 256, 8192


@dataclass(frozen=True)
class _CoordinateBlock:
    """A range of rotated coordinates and the maximum distance of a candidate pair within it."""

    axes: slice
    radius: float

    def admits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = left[:, self.axes]
        right = right[:, self.axes]
        squared_distances = (-2 * left) @ right.T
        squared_distances += (left * left).sum(axis=1)[:, None]
        squared_distances += (right * right).sum(axis=1)
        return squared_distances <= math.floor(self.radius**2)


@dataclass(frozen=True)
class CosineJoin:
    """Links vectors with the same label and a cosine similarity of at least `threshold`.

    With `label_col=None` all vectors are compared. Wider blocks produce fewer false candidates.
    """

    threshold: float = 0.93
    block_dims: int = 8
    seed: int = 0
    id_col: str = "vec_id"
    vector_col: str = "embedding"
    label_col: str | None = "label"

    def __post_init__(self):
        if not 0 < self.threshold < 1 or self.block_dims < 1:
            raise ValueError(
                "the threshold must be in (0, 1), and a block needs a dimension"
            )

    def components(self, vectors: DataFrame) -> DataFrame:
        """Return one row per vector: vec_id, n_links, component_id and kept.

        `n_links` counts the other vectors directly linked to it. `component_id` is the minimum id
        in its connected component, and the vector with that id is flagged `kept`.
        """
        clusters = linking.assign_duplicate_clusters(
            *self._candidates(vectors), self._range_join
        )
        return clusters.withColumnsRenamed({"id": "vec_id", "class_id": "component_id"})

    def pairs(self, vectors: DataFrame) -> DataFrame:
        """Return pairs (left_id, right_id, similarity). Exact duplicates collapse to the min id."""
        _, _, tiles = self._candidates(vectors)
        return linking.find_similar_pairs(tiles, self._range_join)

    def _candidates(self, vectors: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rows with digests, one representative per digest, and the tiles to search."""
        df = vectors.select(
            column(self.id_col).cast("long").alias("id"),
            column(self.vector_col).alias("vector"),
            (column(self.label_col) if self.label_col else lit(0)).alias("label"),
        )
        df = deduplicate_by_id(df, "id", "vector", "label").withColumn(
            "digest", _vector_digest()
        )
        representatives = linking.deduplicate_by_digest(df, "vector", "label")
        group_key = struct("label", size("vector").alias("dims")).alias("group")
        members = representatives.select(group_key, "id", "copies", "vector")
        loads = members.select("group", (size("vector") / SLICE_VALUES).alias("load"))
        return df, representatives, linking.replicate_to_tiles(members, loads)

    def _blocks(self, dims: int) -> list[_CoordinateBlock]:
        bounds = (
            np.linspace(0, dims, math.ceil(dims / self.block_dims) + 1)
            .round()
            .astype(int)
        )
        # Allow for quantization error, which changes a difference by up to 1 per axis.
        axis_radius = _SCALE * math.sqrt((2 - 2 * self.threshold) / dims) + 1.01
        return [
            _CoordinateBlock(slice(a, b), axis_radius * math.sqrt(b - a))
            for a, b in zip(bounds, bounds[1:])
        ]

    def _range_join(self, tile: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        vectors, norms = _scale_and_compute_norms(tile["vector"])
        points = vectors @ _random_rotation(vectors.shape[1], self.seed)
        points *= _SCALE / norms[:, None]
        points = np.rint(points, out=points).astype(np.float32)
        blocks = self._blocks(points.shape[1])
        for block_idx, block in enumerate(blocks):
            for left, right, candidates in _sweep_candidates(
                block, points, *linking.split_tile(tile)
            ):
                left_points = points[left]
                right_points = points[right]
                for prev_block in blocks[:block_idx]:
                    candidates &= ~prev_block.admits(left_points, right_points)
                if candidates.any():
                    cosines = (
                        vectors[left]
                        @ vectors[right].T
                        / np.outer(norms[left], norms[right])
                    )
                    i, j = np.nonzero(candidates & (cosines >= self.threshold))
                    yield left[i], right[j], cosines[i, j]


def _sweep_candidates(
    block: _CoordinateBlock,
    points: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    same_slice: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sweep the block's last axis, joining each batch of left rows to right rows within the radius.

    Yields the left and right row indices that have a candidate, and the mask of candidate pairs.
    """
    coords = points[:, block.axes.stop - 1]
    left, right = (
        rows[np.argsort(coords[rows], kind="stable")] for rows in (left, right)
    )
    right_coords = coords[right]
    right_points = points[right]
    for start in range(0, len(left), _STRIP_ROWS):
        batch = left[start : start + _STRIP_ROWS]
        lo = (
            start
            if same_slice
            else np.searchsorted(right_coords, coords[batch[0]] - block.radius)
        )
        hi = np.searchsorted(right_coords, coords[batch[-1]] + block.radius, "right")
        for pos in range(lo, hi, _STRIP_TARGETS):
            in_radius = block.admits(
                points[batch], right_points[pos : min(pos + _STRIP_TARGETS, hi)]
            )
            if same_slice and pos == lo:
                in_radius[:, : len(batch)] &= ~np.tri(len(batch), dtype=bool)
            i = np.flatnonzero(in_radius.any(axis=1))
            j = np.flatnonzero(in_radius.any(axis=0))
            if len(i):
                yield batch[i], right[pos + j], in_radius[np.ix_(i, j)]


def _vector_digest() -> Column:
    """Return a 128-bit hash of a row's label and vector, or null if the row cannot be linked."""
    is_valid = (
        col("id").isNotNull()
        & col("label").isNotNull()
        & forall("vector", lambda value: finite(value).isNotNull())
        & exists("vector", lambda value: value != 0)
    )
    hashes = [
        xxhash64(lit(half), "label", "vector").alias(half) for half in ("high", "low")
    ]
    return when(is_valid, struct(*hashes))


def _scale_and_compute_norms(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled by powers of two so squares can't overflow."""
    vectors = as_matrix(lists).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1))
    vectors = np.ldexp(vectors, -exponents[:, None])
    return vectors, np.linalg.norm(vectors, axis=1)


@lru_cache(maxsize=4)
def _random_rotation(dims: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))
