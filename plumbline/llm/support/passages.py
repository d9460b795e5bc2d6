"""Find the passages covered by selected word windows, processing texts page by page."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from plumbline.llm.support.texts import Page, Texts


class Passages(NamedTuple):
    """Sorted, disjoint, non-adjacent word ranges [`first`, `end`), each in the text at `row`.

    The byte ranges refer to `Texts.raw` and include the whitespace after the last word.
    """

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    first_byte: np.ndarray
    end_byte: np.ndarray


def find_covered_passages(
    texts: Texts,
    window_size: int,
    select_windows: Callable[[Page], tuple[np.ndarray, np.ndarray]],
) -> tuple[Passages, np.ndarray]:
    """Return the passages covered by the selected word windows, and the word count of each text.

    `select_windows` receives each page of `texts.paged(Texts.words, window_size)` and returns a
    subset of its `windows`.
    """
    page_passages = []
    for page in texts.paged(Texts.words, window_size):
        row, starts = select_windows(page)
        is_first, is_last = merge_ranges(row, starts, starts + window_size)
        row = row[is_first]
        merged_starts = starts[is_first]
        ends = starts[is_last] + window_size
        byte_offsets = page.base + np.append(page.spans.starts, len(page.spans.raw))
        byte_ranges = byte_offsets[merged_starts], np.minimum(
            byte_offsets[ends], texts.bounds[row + 1]
        )
        page_passages.append(
            [
                row,
                page.in_text(row, merged_starts),
                page.in_text(row, ends),
                *byte_ranges,
            ]
        )
    row, first, end, first_byte, end_byte = np.hstack(page_passages)
    is_first, is_last = merge_ranges(row, first, end)
    passages = Passages(
        row[is_first],
        first[is_first],
        end[is_last],
        first_byte[is_first],
        end_byte[is_last],
    )
    return passages, page.before + page.own


def merge_ranges(
    row: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted ranges that overlap or are adjacent within a row.

    Returns boolean masks marking the first and the last range of each group.
    """
    is_boundary = np.ones(len(row) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row[1:] != row[:-1])
    return is_boundary[:-1], is_boundary[1:]
