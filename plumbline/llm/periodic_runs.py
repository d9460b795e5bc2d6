"""Detect and collapse tandem repeats in text, such as generation loops and scraped menus.

A *run* is a maximal periodic sequence of words, described by its smallest period. Runs of every
period are found with the branching tandem repeat test (Stoye and Gusfield 2002) on an enhanced
suffix array (Abouelhoda et al. 2004). Every run ends in a square uu that the next word does not
extend, so the suffixes at its two halves share exactly |u| words and branch in one LCP interval.
For each suffix in the smaller branch, the test checks whether the suffix |u| words before or after
it is in the other branch. Rotating the square left while it remains a square gives the run.

Every sufficiently short n-gram in a run (five words by default) recurs one period away. The suffix
array is therefore built only over passages whose n-grams all recur in the same text, found page by
page. No run extends beyond such a passage, and hash collisions can only make a passage longer.

This takes one pass and no shuffle. Words are split on ASCII whitespace and compared by bytes, not
by hash. Edge cases:

- Null text is treated as empty: it has no runs and its collapsed text is empty.
- Long texts are searched in full, since a period may span a quarter of the text. This takes about
  10 bytes per word, 140 per word of the longest repeated passage, and O(n log n) time on any input.
- Overlapping and nested runs are all listed. Runs with the same start are ordered by period.
- Every input row produces an output row, even if its id is null or duplicated.
- Other columns are not read, regardless of name. Empty input produces empty output.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, get

from plumbline.functions.columns import ColumnOrName, column
from plumbline.llm.support.arrays import (
    as_lists,
    hash_runs,
    mix,
    row_sums,
    run_offsets,
    ragged_indices,
)
from plumbline.llm.support.passages import Passages, find_covered_passages
from plumbline.llm.support.suffix_array import COMPARISONS, SuffixArray, match_lengths
from plumbline.llm.support.tables import select_id_and_text
from plumbline.llm.support.tasks import CHUNK_BYTES, Columns, chunk_bounds, map_texts
from plumbline.llm.support.texts import Page, Spans, Texts

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_dropped long, "
    "runs array<struct<start: long, length: long, period: long>>"
)


def collapse_runs(
    docs: DataFrame,
    min_words: int = 6,
    min_repeats: float = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Collapse runs, returning doc_id, text, n_words, n_dropped and `runs` for each document.

    A run must span at least `min_words` words and `min_repeats` periods. Each has a start (0-based
    word index), a length and a period. A word is dropped, along with its preceding whitespace, if
    it lies in any run beyond that run's first period. The rest of the text is unchanged.
    """
    if min_repeats < 2:
        raise ValueError(f"a run has at least two periods, got {min_repeats}")
    collapse = partial(_collapse_chunk, min_words, min_repeats)
    return map_texts(
        select_id_and_text(docs, id_col, text_col), collapse, _RESULT_SCHEMA
    )


def longest_run(runs: ColumnOrName) -> Column:
    """Return a document's longest run (the first if tied), or null if it has none."""
    lengths = column(runs)["length"]
    return get(
        column(runs), array_position(lengths, array_max(lengths)).cast("int") - 1
    )


def _collapse_chunk(
    min_words: int, min_repeats: float, chunk: pa.RecordBatch
) -> Columns:
    texts = Texts.of(chunk["text"])
    passages, n_words = _find_repeated_passages(
        texts, _phrase_length(min_words, min_repeats)
    )
    results = [np.zeros((2, 4, 0), np.int64)]
    for start, stop in chunk_bounds(
        passages.end_byte - passages.first_byte, CHUNK_BYTES
    ):
        batch = Passages(*(field[start:stop] for field in passages))
        results.append(_search(texts, batch, min_words, min_repeats))
    (run_rows, *runs), (drop_rows, n_dropped, *drop_ranges) = map(
        np.hstack, zip(*results)
    )
    rows = np.arange(len(chunk) + 1)
    runs = pa.StructArray.from_arrays(runs, ["start", "length", "period"])
    return {
        "doc_id": chunk["doc_id"],
        "text": texts.without(*drop_ranges),
        "n_words": n_words,
        "n_dropped": row_sums(n_dropped, np.searchsorted(drop_rows, rows)),
        "runs": as_lists(runs, np.searchsorted(run_rows, rows)),
    }


def _phrase_length(min_words: int, min_repeats: float) -> int:
    """Return the largest n for which every n-gram of a run is guaranteed to occur in it twice."""
    periods = range(1, max(min_words, 1) + 1)
    return min(max(min_words, math.ceil(min_repeats * q)) - 2 * q + 1 for q in periods)


def _find_repeated_passages(
    texts: Texts, ngram_size: int
) -> tuple[Passages, np.ndarray]:
    """Return the passages covered by n-grams repeated within a text, and each text's word count."""

    def hash_ngrams(page: Page) -> np.ndarray:
        row, starts = page.windows(ngram_size)
        return (hash_runs(page.spans.hashes(), starts, ngram_size) ^ mix(row)).astype(
            np.uint32
        )

    page_hashes = list(map(hash_ngrams, texts.paged(Texts.words, ngram_size)))
    all_hashes = np.concatenate(page_hashes)
    all_hashes.sort()
    duplicates = np.append(
        all_hashes[1:][all_hashes[1:] == all_hashes[:-1]], np.uint32(2**32 - 1)
    )

    def select_repeated_ngrams(page: Page) -> tuple[np.ndarray, np.ndarray]:
        (row, starts), hashes = page.windows(ngram_size), page_hashes.pop(0)
        matches = np.flatnonzero(
            duplicates[np.searchsorted(duplicates, hashes)] == hashes
        )
        return row[matches], starts[matches]

    return find_covered_passages(texts, ngram_size, select_repeated_ngrams)


def _search(
    texts: Texts, passages: Passages, min_words: int, min_repeats: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return runs (row, start, length, period) and spans to drop (row, word count, byte range)."""
    excerpts = texts.excerpts(passages.first_byte, passages.end_byte)
    words = excerpts.words()
    # Positions of the unique sentinel symbols before each passage and after the last one.
    sentinels = words.offsets + np.arange(len(words.offsets))
    position, length, period = _find_runs(_encode_words(words, sentinels))
    selected = np.flatnonzero(length >= np.maximum(min_words, min_repeats * period))
    selected = selected[np.lexsort((period[selected], position[selected]))]
    position = position[selected]
    length = length[selected]
    period = period[selected]
    passage = np.searchsorted(sentinels, position) - 1
    start = position - passage - 1
    runs = [
        passages.row[passage],
        passages.first[passage] + start - words.offsets[passage],
        length,
        period,
    ]

    is_dropped = _coverage_mask(len(words.starts), start + period, start + length)
    start, end = (
        np.flatnonzero(np.diff(is_dropped, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    passage = np.searchsorted(words.offsets, start) - 1
    byte_ranges = (
        words.ends[[start - 1, end - 1]]
        + passages.first_byte[passage]
        - excerpts.bounds[passage]
    )
    return np.array(runs), np.array([passages.row[passage], end - start, *byte_ranges])


def _encode_words(words: Spans, sentinels: np.ndarray) -> np.ndarray:
    """Encode words as integers that are equal only for identical words in the same text."""
    codes = words.as_bytes().dictionary_encode().indices.to_numpy()
    codes = np.repeat(np.arange(len(words.counts)) * len(codes), words.counts) + codes
    return np.insert(codes, words.offsets, -1 - sentinels)


def _find_runs(symbols: np.ndarray) -> np.ndarray:
    """Return the start, length and period of every run of two or more periods."""
    end, period = np.hstack(
        [np.zeros((2, 0), np.int64), *_find_branching_squares(symbols)]
    )
    order = np.lexsort((period, end))
    end = end[order]
    period = period[order]
    runs = [np.zeros((3, 0), np.int64)]
    # Among squares with the same end, the shortest has a minimal period. Any others contained in
    # its run have a multiple of that period, so they belong to the same run.
    while len(end):
        groups = run_offsets(end)
        run_end = end[groups[:-1]]
        run_period = period[groups[:-1]]
        length = 2 * run_period + match_lengths(
            symbols, run_end - 2 * run_period - 1, run_end - run_period - 1, -1
        )
        runs.append([run_end - length, length, run_period])
        exceeds_run = 2 * period > np.repeat(length, np.diff(groups))
        end = end[exceeds_run]
        period = period[exceeds_run]
    return np.hstack(runs)


def _find_branching_squares(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the end and period of each square that the next symbol does not extend."""
    suffixes = SuffixArray.of(symbols)
    first, middle, end = suffixes.branchings()
    left_is_smaller = middle - first <= end - middle
    smaller_start = np.where(left_is_smaller, first, middle)
    sizes = np.minimum(middle - first, end - middle)
    low = np.where(left_is_smaller, middle, first)
    high = np.where(left_is_smaller, end, middle)
    for start, stop in chunk_bounds(sizes, COMPARISONS):
        branch, offset = ragged_indices(sizes[start:stop])
        branch += start
        position = suffixes.order[smaller_start[branch] + offset]
        depth = suffixes.lcp[middle[branch]]
        for candidate in (position + depth, position - depth):
            rank = suffixes.rank[candidate]
            is_square = (candidate >= 0) & (low[branch] <= rank) & (rank < high[branch])
            yield np.array(
                [
                    np.maximum(position, candidate)[is_square] + depth[is_square],
                    depth[is_square],
                ]
            )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions in any [start, end) range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
