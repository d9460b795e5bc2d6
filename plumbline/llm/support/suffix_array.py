"""An enhanced suffix array over integer symbols, built with vectorized operations.

Memory is linear in the number of symbols, and no step takes more than about n log n comparisons,
even on highly repetitive input. The first and last symbols must be unique sentinels.
"""

from dataclasses import dataclass

import numpy as np

# Approximate limit on the number of symbols compared per batch.
COMPARISONS = 2**18


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array (`order`) with its inverse (`rank`) and longest common prefix array (`lcp`).

    `lcp[k]` is the common prefix length of the suffixes at ranks k - 1 and k. It is 0 at both ends.
    """

    order: np.ndarray
    rank: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixArray":
        order, rank = _build_suffix_array(symbols)
        return cls(
            order, rank, np.append(_build_lcp_array(symbols, order, rank)[order], 0)
        )

    def branchings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ranks (first, middle, end) for each boundary between children of an LCP interval.

        One child spans [`first`, `middle`) and its later siblings span [`middle`, `end`), so any
        two suffixes on opposite sides have a common prefix of exactly `lcp[middle]` symbols.
        """
        middle = np.flatnonzero(self.lcp)
        last = len(self.lcp) - 1
        depth = self.lcp[middle]
        first = last - _find_first_below(self.lcp[::-1], last - middle + 1, depth + 1)
        return first, middle, _find_first_below(self.lcp, middle + 1, depth)


def match_lengths(
    symbols: np.ndarray, a: np.ndarray, b: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length starting at each pair of distinct positions in `a` and `b`.

    `step` is 1 to compare forward or -1 to compare backward.
    """
    lengths, pending, width = np.zeros(len(a), np.int64), np.arange(len(a)), 1
    while len(pending):
        width = max(1, min(width, COMPARISONS // len(pending)))
        offsets = step * (lengths[pending, None] + np.arange(width))
        matches = np.equal(
            *(
                symbols.take(starts[pending, None] + offsets, mode="wrap")
                for starts in (a, b)
            )
        )
        all_match = matches.all(axis=1)
        lengths[pending] += np.where(all_match, width, matches.argmin(axis=1))
        pending, width = pending[all_match], 2 * width
    return lengths


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane 2007)."""
    order = np.argsort(symbols)
    rank = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols[order]
    prefix_len = 1
    while len(tied):
        is_boundary = np.ones(len(tied) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        rank[order[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        suffixes = order[tied]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_len]
        key_order = np.argsort(keys)
        order[tied], keys, prefix_len = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_len,
        )
    return order, rank


def _build_lcp_array(
    symbols: np.ndarray, order: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Compute each suffix's LCP with its sorted predecessor (Karkkainen et al. 2009).

    The result is in text order. If the same symbol precedes both suffixes, their match ends where
    that of the longer suffixes does, so only the remaining (irreducible) pairs are compared.
    """
    predecessors = order[rank - 1]
    prev_symbols = np.roll(symbols, 1)
    irreducible = np.flatnonzero(
        (prev_symbols != prev_symbols[predecessors]) | (rank == 0)
    )
    match_ends = np.zeros(len(symbols), np.int64)
    match_ends[irreducible] = irreducible + match_lengths(
        symbols, irreducible, predecessors[irreducible], 1
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(symbols))


def _find_first_below(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Find the first index at or after each start with a value below its limit. One must exist.

    Uses a min segment tree: skips progressively larger subtrees, then descends into the first one
    that contains a match.
    """
    size = 1 << (len(values) - 1).bit_length()
    min_tree = np.zeros(2 * size, np.int32)
    min_tree[size : size + len(values)] = values
    for level in range(size.bit_length() - 1, 0, -1):
        children = min_tree[2**level : 2 ** (level + 1)]
        min_tree[2 ** (level - 1) : 2**level] = np.minimum(
            children[::2], children[1::2]
        )

    nodes = starts + size
    pending = np.arange(len(starts))
    while len(pending := pending[min_tree[nodes[pending]] >= limits[pending]]):
        nodes[pending] = (nodes[pending] + 1) >> (nodes[pending] & 1)
    pending = np.arange(len(starts))
    while len(pending := pending[nodes[pending] < size]):
        nodes[pending] = 2 * nodes[pending] + (
            min_tree[2 * nodes[pending]] >= limits[pending]
        )
    return nodes - size
