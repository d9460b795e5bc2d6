"""Pairwise column moments, computed with tiled matrix products.

A thousand columns produce half a million pairs, far too many for Spark aggregates, so the pair
matrix is split into tiles. Each task multiplies its Arrow batches as matrices and emits one row per
tile. These partial aggregates are tree-reduced before each tile is expanded to one row per pair.
Centered sums are merged following Chan, Golub and LeVeque (1979). Values are divided by a scale
factor (`unit`), a power of two near their largest magnitude, so that their squares neither overflow
nor underflow.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumbline.functions.columns import quoted
from plumbline.functions.statistics import correlation
from plumbline.operators.summaries import Batches, Summaries, batch_to_matrix
from plumbline.sources.tables import create_small_table

# Each tile pairs two blocks of this many columns, which limits its summary to 1.3 MB.
COLUMNS_PER_BLOCK = 128

# Each scan covers up to this many blocks along each axis, which bounds memory use per task.
BLOCKS_PER_SCAN = 8

Pair = tuple[str, str]

_MIN_SCALE = np.finfo(float).smallest_normal
_MOMENT_COLUMNS = ("unit_x", "unit_y", "mean_x", "mean_y", "sxx", "syy", "sxy")
_SCHEMA = ", ".join(
    ["x string, y string, n bigint", *[f"{name} double" for name in _MOMENT_COLUMNS]]
)


class _Tile(NamedTuple):
    """Pairs of `left` and `right` columns, optionally restricted to the indices in `listed`."""

    left: Sequence[str]
    right: Sequence[str]
    listed: np.ndarray | None = None

    def pairs(self) -> np.ndarray:
        if self.listed is not None:
            return self.listed
        if self.left == self.right:
            return np.array(np.triu_indices(len(self.left), 1))
        return np.indices((len(self.left), len(self.right))).reshape(2, -1)


class _Band(NamedTuple):
    """A block of columns from one batch.

    `shifted` holds each scaled column minus its first finite value, with missing values set to 0.
    """

    raw: np.ndarray
    unit: np.ndarray
    origin: np.ndarray
    present: np.ndarray
    shifted: np.ndarray

    @classmethod
    def of(cls, raw: np.ndarray) -> "_Band":
        is_finite = np.isfinite(raw)
        values = np.where(is_finite, raw, 0.0)
        scale = np.ldexp(
            0.5, np.frexp(np.abs(values).max(axis=1, initial=_MIN_SCALE))[1]
        )
        values /= scale[:, None]
        origin = values[np.arange(len(values)), is_finite.argmax(axis=1)]
        return cls(
            raw,
            scale,
            origin,
            is_finite.astype(float),
            (values - origin[:, None]) * is_finite,
        )


class _Sums(NamedTuple):
    """Partial aggregates for a tile, stored as arrays indexed by column pair.

    `unit`, `origin`, `offset` and `squares` each have one row for x and one for y. The mean is
    (origin + offset) * unit.
    """

    n: np.ndarray
    unit: np.ndarray
    origin: np.ndarray
    offset: np.ndarray
    squares: np.ndarray
    sxy: np.ndarray

    @classmethod
    def of(cls, left: _Band, right: _Band, pairs: np.ndarray) -> "_Sums":
        sums = cls._multiplied(left, right, pairs)
        # Precision is lost when a column's origin or scale is far from the values in a pair's
        # complete rows, so recompute those pairs individually.
        has_variance = np.array(
            [block.shifted.any(axis=1)[idx] for block, idx in zip((left, right), pairs)]
        )
        is_imprecise = (
            (sums.squares < 1e-4 * sums.n * sums.offset**2 + 1e-200)
            & has_variance
            & (sums.n > 0)
        )
        for i in np.flatnonzero(is_imprecise.any(axis=0)):
            pair_values = np.array([left.raw[pairs[0, i]], right.raw[pairs[1, i]]])
            x, y = (
                _Band.of(values[None])
                for values in pair_values[:, np.isfinite(pair_values).all(axis=0)]
            )
            for field, value in zip(sums, cls._multiplied(x, y, np.zeros(2, int))):
                field[..., i] = value
        return sums

    @classmethod
    def _multiplied(cls, left: _Band, right: _Band, pairs: np.ndarray) -> "_Sums":
        x, y = pairs

        def sum_pairwise(
            left_values: np.ndarray, right_values: np.ndarray
        ) -> np.ndarray:
            return np.array(
                [
                    (left_values @ right.present.T)[x, y],
                    (left.present @ right_values.T)[x, y],
                ]
            )

        n = (left.present @ right.present.T)[x, y]
        offset = sum_pairwise(left.shifted, right.shifted) / np.maximum(n, 1)
        return cls(
            n,
            np.where(n > 0, [left.unit[x], right.unit[y]], _MIN_SCALE),
            np.array([left.origin[x], right.origin[y]]),
            offset,
            sum_pairwise(left.shifted**2, right.shifted**2) - n * offset**2,
            (left.shifted @ right.shifted.T)[x, y] - n * offset.prod(axis=0),
        )

    def merge(self, other: "_Sums") -> "_Sums":
        scale = np.maximum(self.unit, other.unit)
        a, b = self._in_unit(scale), other._in_unit(scale)
        origin = np.where(a.n > 0, a.origin, b.origin)
        delta = (b.origin - origin) + (b.offset - a.offset)
        weight = b.n / np.maximum(a.n + b.n, 1)
        squares = a.squares + b.squares + a.n * weight * delta**2
        sxy = a.sxy + b.sxy + a.n * weight * delta.prod(axis=0)
        return _Sums(a.n + b.n, scale, origin, a.offset + weight * delta, squares, sxy)

    def _in_unit(self, scale: np.ndarray) -> "_Sums":
        factor = self.unit / scale
        products = self.squares * factor**2, self.sxy * factor.prod(axis=0)
        return _Sums(
            self.n, scale, self.origin * factor, self.offset * factor, *products
        )


def listed_pair_moments(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Return x, y, n, mean_x, mean_y, sxx, syy, sxy and r for each given column pair."""
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    positions = {name: divmod(i, COLUMNS_PER_BLOCK) for i, name in enumerate(names)}
    pairs_by_tile = defaultdict(list)
    for x, y in pairs:
        tile_key, pair_index = zip(positions[x], positions[y])
        pairs_by_tile[tile_key].append(pair_index)
    blocks = _split_into_blocks(names)
    tiles = {
        (i, j): _Tile(blocks[i], blocks[j], np.array(indices).T)
        for (i, j), indices in pairs_by_tile.items()
    }
    return _tiled_moments(df, tiles)


def all_pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `listed_pair_moments` for all unordered pairs without materializing the pair list."""
    blocks = _split_into_blocks(list(columns))
    tile_keys = combinations_with_replacement(range(len(blocks)), 2)
    return _tiled_moments(
        df, {(i, j): _Tile(blocks[i], blocks[j]) for i, j in tile_keys}
    )


def _split_into_blocks(names: list[str]) -> list[tuple[str, ...]]:
    return [
        tuple(names[i : i + COLUMNS_PER_BLOCK])
        for i in range(0, len(names), COLUMNS_PER_BLOCK)
    ]


def _tiled_moments(df: DataFrame, tiles: dict[tuple[int, int], _Tile]) -> DataFrame:
    tiles_by_scan = defaultdict(list)
    for (i, j), tile in tiles.items():
        tiles_by_scan[i // BLOCKS_PER_SCAN, j // BLOCKS_PER_SCAN].append(tile)
    scan_dfs = [_scan_tiles(df, scan_tiles) for scan_tiles in tiles_by_scan.values()]
    sums_df = reduce(
        DataFrame.union, scan_dfs or [create_small_table(df.sparkSession, [], _SCHEMA)]
    )
    return sums_df.withColumn(
        "r", correlation(*map(col, _MOMENT_COLUMNS[-3:]))
    ).selectExpr(
        *["x", "y", "n"],
        *[f"mean_{v} * unit_{v} AS mean_{v}" for v in "xy"],
        *[f"s{u}{v} * unit_{u} * unit_{v} AS s{u}{v}" for u, v in ("xx", "yy", "xy")],
        "r",
    )


def _scan_tiles(df: DataFrame, tiles: Sequence[_Tile]) -> DataFrame:
    """Compute scaled pairwise sums for the tiles in one pass, reading only their columns."""
    blocks = list(
        dict.fromkeys(block for tile in tiles for block in (tile.left, tile.right))
    )
    positions = {
        name: i for i, name in enumerate(name for block in blocks for name in block)
    }

    def summarize_batches(batches: Batches) -> Iterator[tuple[int, _Sums]]:
        tile_sums = {}
        for batch in batches:
            block_data = {
                b: _Band.of(batch_to_matrix(batch.select([positions[c] for c in b])))
                for b in blocks
            }
            for key, tile in enumerate(tiles):
                batch_sums = _Sums.of(
                    block_data[tile.left], block_data[tile.right], tile.pairs()
                )
                tile_sums[key] = (
                    tile_sums[key].merge(batch_sums) if key in tile_sums else batch_sums
                )
        yield from tile_sums.items()

    def expand_tile(key: int, sums: _Sums | None) -> pa.RecordBatch:
        tile = tiles[key]
        names = [
            pa.array(block).take(idx) for block, idx in zip(tile[:2], tile.pairs())
        ]
        n, *moments = np.zeros((1 + len(_MOMENT_COLUMNS), len(names[0])))
        if sums is not None:
            n, moments = sums.n, [
                *sums.unit,
                *(sums.origin + sums.offset),
                *sums.squares,
                sums.sxy,
            ]
        columns = [
            *names,
            n.astype("int64"),
            *[pa.array(values, mask=n == 0) for values in moments],
        ]
        return pa.record_batch(columns, names=["x", "y", "n", *_MOMENT_COLUMNS])

    numeric_df = df.selectExpr(
        *[f"double({quoted(name)}) AS c{i}" for name, i in positions.items()]
    )
    return Summaries.of(numeric_df, summarize_batches, _Sums.merge).expand(
        len(tiles), expand_tile, _SCHEMA
    )
