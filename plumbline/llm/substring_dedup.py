"""Deduplicate passages across documents using difference-cover anchors.

A word is removed if it lies in a window of consecutive words that also occurs in a document with a
smaller id. All windows are compared against the original input. Repeats within a document are kept.

A difference cover modulo a period is a set of residues such that any two positions can be shifted
into the set by a common offset of less than one period (Burkhardt and Kärkkäinen 2003). Short
*anchors* are hashed only at those positions (6 in 31 for 50-word windows), and any two identical
windows contain an identical anchor at the same offset. Each anchor shared by two documents is
extended to the full windows around it, which are matched by 96-bit hashes. Documents are never
compared pairwise, so a passage in a million documents costs a million rows. To avoid skew, passages
frequent enough to be detected by sampling are resolved map-side instead of in a single task.

Words are split on ASCII whitespace and compared without normalization. Edge cases:

- Null text is treated as empty. Texts shorter than the window are unchanged.
- Long texts are processed in full, in pages that overlap by one window.
- Rows with the same id are deduplicated, keeping the lexicographically greatest text.
- Rows with a null id are excluded from matching and pass through unchanged.
- Other columns are not read, regardless of name.
- Empty input produces empty output.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from plumbline.llm.support.arrays import (
    as_lists,
    hash_runs,
    mix,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)
from plumbline.llm.support.passages import find_covered_passages, merge_ranges
from plumbline.llm.support.tables import (
    broadcast_if_small,
    fits_broadcast,
    select_id_and_text,
    deduplicate_by_id,
)
from plumbline.llm.support.tasks import Columns, flat_map_texts, map_texts
from plumbline.llm.support.texts import Page, Texts
from plumbline.sources.scratch import staged

# Perfect difference sets by period (Singer 1938), which are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}

# The document sampling rate affects the plan, never the result. A hash with at least COMMON_ROWS
# rows in the sample is a hot key. The top MAX_COMMON hot keys are broadcast (at most about 28 MB).
SAMPLE_ONE_IN = 256
COMMON_ROWS = 4
MAX_COMMON = 500_000

_OCCURRENCES_SCHEMA = (
    "key long, check int, doc_id long, starts array<int>, matched boolean"
)
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return doc_id, the deduplicated text, n_words, n_removed and `removed` for each document.

    `removed` lists the removed passages as 0-based, half-open ranges of word positions. Whitespace
    following a removed passage is also removed; the rest of the text is unchanged.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    search = _DuplicateWindowSearch(window)
    texts = select_id_and_text(
        deduplicate_by_id(docs, id_col, text_col), id_col, text_col
    )
    with_id = texts.where("doc_id IS NOT NULL")
    without_id = texts.where("doc_id IS NULL")

    shared_anchors = staged(_find_shared_anchors(with_id, search))
    bitmap_bytes = 32 * size("marks")
    if fits_broadcast(shared_anchors, bitmap_bytes):
        duplicates = _find_repeated_windows(with_id, broadcast(shared_anchors), search)
        duplicates = broadcast_if_small(staged(duplicates), bitmap_bytes)
    else:
        # Keep both joins in one plan so that Spark shuffles the texts only once.
        duplicates = _find_repeated_windows(with_id, shared_anchors, search)

    marked = with_id.join(duplicates, "doc_id", "left").unionByName(
        without_id, allowMissingColumns=True
    )
    return map_texts(marked, search.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _DuplicateWindowSearch:
    """The anchor, extension and removal passes. Word indices run across all documents in a page."""

    window: int

    @property
    def period(self) -> int:
        """The largest period whose anchors span a third of the window, to limit spurious matches."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if 3 * (period - 1) <= 2 * self.window
        )

    def anchors(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        anchor_length = self.window - self.period + 1
        doc_ids = chunk["doc_id"].to_numpy()
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for page in Texts.of(chunk["text"]).paged(Texts.words, self.window):
            row, starts = page.windows(anchor_length)
            positions = page.in_text(row, starts)
            n_seen = page.before + page.spans.counts
            covered = np.flatnonzero(in_cover[positions % self.period])
            covered = covered[n_seen[row[covered]] >= self.window]
            keys = hash_runs(page.spans.hashes(), starts[covered], anchor_length)
            checksums = np.zeros(len(keys), np.int32)
            yield _combine(
                keys,
                checksums,
                doc_ids[row[covered]],
                positions[covered],
                first_matches=True,
            )

    def extend(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        doc_ids = chunk["doc_id"].to_numpy()
        for page in Texts.of(chunk["text"]).paged(Texts.words, self.window):
            words = page.spans
            n_windows = page.window_counts(self.window)
            row, anchors = _decode_match_bitmaps(
                chunk["marks"], page, n_windows + self.period - 1
            )
            range_starts = np.maximum(anchors - self.period + 1, words.offsets[row])
            range_ends = np.minimum(anchors + 1, words.offsets[row] + n_windows[row])
            first, last = merge_ranges(row, range_starts, range_ends)
            counts = range_ends[last] - range_starts[first]
            starts = concat_ranges(range_starts[first], counts)
            row = np.repeat(row[first], counts)
            keys = hash_runs(words.hashes(), starts, self.window)
            checksums = hash_runs(words.hashes(seed=1), starts, self.window).astype(
                np.int32
            )
            positions = page.in_text(row, starts)
            yield _combine(
                keys, checksums, doc_ids[row], positions, first_matches=False
            )

    def cut(self, chunk: pa.RecordBatch) -> Columns:
        texts = Texts.of(chunk["text"])
        removed, n_words = find_covered_passages(
            texts,
            self.window,
            lambda page: _decode_match_bitmaps(chunk["marks"], page, page.own),
        )
        row_offsets = np.searchsorted(removed.row, np.arange(len(chunk) + 1))
        ranges = pa.StructArray.from_arrays(
            [removed.first, removed.end], ["start", "end"]
        )
        return {
            "doc_id": chunk["doc_id"],
            "text": texts.without(removed.first_byte, removed.end_byte),
            "n_words": n_words,
            "n_removed": row_sums(removed.end - removed.first, row_offsets),
            "removed": as_lists(ranges, row_offsets),
        }


def _find_shared_anchors(texts: DataFrame, search: _DuplicateWindowSearch) -> DataFrame:
    """Return per-document bitmaps (`marks`) of anchors that also occur in another document."""
    anchors = _occurrences(texts, search.anchors, col("witness").isNotNull())
    is_shared = count("*").over(Window.partitionBy("key", "check")) > 1
    return _build_match_bitmaps(
        anchors.withColumn("matched", col("matched") | is_shared)
    )


def _find_repeated_windows(
    texts: DataFrame, shared_anchors: DataFrame, search: _DuplicateWindowSearch
) -> DataFrame:
    """Return bitmaps (`marks`) of windows around shared anchors that occur in an earlier document."""
    anchored = texts.join(shared_anchors, "doc_id")
    windows = _occurrences(anchored, search.extend, col("doc_id") > col("witness"))
    is_duplicate = col("doc_id") > F.min("doc_id").over(
        Window.partitionBy("key", "check")
    )
    return _build_match_bitmaps(
        windows.withColumn("matched", col("matched") | is_duplicate)
    )


def _occurrences(
    texts: DataFrame,
    find: Callable[[pa.RecordBatch], Iterator[Columns]],
    is_settled: Column,
) -> DataFrame:
    """Apply `find` to the texts and flag hot-key rows as `matched` where `is_settled` holds.

    A hot key is known to be shared, and its `witness` is the smallest sampled doc_id containing it.
    Flagged rows are salted by doc_id. About `SAMPLE_ONE_IN` earlier rows keep the unsalted key.
    """
    sample = texts.where(pmod(xxhash64("doc_id"), lit(SAMPLE_ONE_IN)) == 0)
    key_counts = flat_map_texts(sample, find, _OCCURRENCES_SCHEMA).groupBy(
        "key", "check"
    )
    key_counts = key_counts.agg(count("*").alias("n"), F.min("doc_id").alias("witness"))
    hot_keys = staged(key_counts.where(col("n") >= COMMON_ROWS))
    rows = flat_map_texts(texts, find, _OCCURRENCES_SCHEMA)
    if hot_keys.isEmpty():
        return rows
    top_keys = hot_keys.orderBy(desc("n"), "key", "check").limit(MAX_COMMON).drop("n")
    rows = rows.join(broadcast(top_keys), ["key", "check"], "left")
    salted_key = when(is_settled, xxhash64("key", "doc_id")).otherwise(col("key"))
    matched = col("matched") | is_settled.eqNullSafe(True)
    return rows.withColumns({"key": salted_key, "matched": matched}).drop("witness")


def _combine(
    keys: np.ndarray,
    checksums: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    first_matches: bool,
) -> Columns:
    """Pre-aggregate a page to one row per hash, regardless of how often the passage occurs.

    That row belongs to the first document with the hash. Later documents are already known to be
    `matched`, so each emits its matched starts in one row under a per-document key. With
    `first_matches`, the first document is also flagged as matched if a later one exists.
    """
    order = np.argsort(keys)
    keys = keys[order]
    checksums = checksums[order]
    doc_ids = doc_ids[order]
    starts = starts[order]
    group_offsets = run_offsets(keys, checksums)
    first_ids = np.minimum.reduceat(doc_ids, group_offsets[:-1])
    in_first_doc = doc_ids == np.repeat(first_ids, np.diff(group_offsets))
    n_first = row_sums(in_first_doc, group_offsets)

    later_idx = np.flatnonzero(~in_first_doc)
    later_idx = later_idx[np.argsort(doc_ids[later_idx])]
    later_ids, n_later = np.unique(doc_ids[later_idx], return_counts=True)
    has_later = n_first < np.diff(group_offsets)
    return {
        "key": np.append(keys[group_offsets[:-1]], mix(later_ids)).view(np.int64),
        "check": np.append(
            checksums[group_offsets[:-1]], np.zeros(len(later_ids), np.int32)
        ),
        "doc_id": np.append(first_ids, later_ids),
        "starts": as_lists(
            np.append(starts[in_first_doc], starts[later_idx]),
            counts_to_offsets(np.append(n_first, n_later)),
        ),
        "matched": np.append(has_later & first_matches, np.ones(len(later_ids), bool)),
    }


def _build_match_bitmaps(occurrences: DataFrame) -> DataFrame:
    """Aggregate each document's matched start positions into a sparse bitmap, `marks`."""
    starts = occurrences.where("matched").select(
        "doc_id", explode("starts").alias("start")
    )
    blocks = starts.groupBy("doc_id", shiftright("start", 6).alias("block")).agg(
        bit_or(expr("shiftleft(1L, start % 64)")).alias("bits")
    )
    marks = sort_array(collect_list(struct("block", "bits"))).alias("marks")
    return blocks.groupBy("doc_id").agg(marks)


def _decode_match_bitmaps(
    marks: pa.ListArray, page: Page, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and index of each marked word among a page's first `reach[row]`, in order."""
    rows = np.repeat(
        np.arange(len(marks)), pc.list_value_length(marks).fill_null(0).to_numpy()
    )
    blocks, bits = (field.to_numpy() for field in marks.flatten().flatten())
    block_starts = 64 * blocks - page.before[rows]
    overlapping = np.flatnonzero((block_starts > -64) & (block_starts < reach[rows]))
    flags = np.unpackbits(bits[overlapping].view(np.uint8), bitorder="little")
    entry, bit = np.divmod(np.flatnonzero(flags), 64)
    row = rows[overlapping[entry]]
    position = block_starts[overlapping[entry]] + bit
    in_range = (position >= 0) & (position < reach[row])
    return row[in_range], page.spans.offsets[row[in_range]] + position[in_range]
