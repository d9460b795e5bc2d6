"""Sparse document-level features for text quality classification, in three groups.

*Words* are hashed and weighted by the square root of their relative frequency, giving unit L2 norm
regardless of text length. *Structure statistics* are ratios in [0, 1], each encoded as both its
square root and a one-hot bin. *Metadata* are hashed categories. The last feature is a constant bias.
"""

import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa

from plumbline.llm.models.factorization import SparseRows
from plumbline.llm.support.arrays import (
    mix,
    counts_to_offsets,
    concat_ranges,
    reduce_rows,
    row_sums,
)
from plumbline.llm.support.texts import Texts, byte_class

WORD_BUCKETS = 2**15
METADATA_BUCKETS = 2**10
RANGES = 10

# Each statistic is a ratio of two counts: (numerator, denominator).
STATISTICS = (
    ("capitals", "bytes"),
    ("digits", "bytes"),
    ("punctuation", "bytes"),
    ("symbols", "bytes"),
    ("spaces", "bytes"),
    ("short_words", "words"),
    ("long_words", "words"),
    ("repeated_words", "words"),
    ("top_word", "words"),
    ("lines", "words"),
    ("unfinished_lines", "lines"),
    ("repeated_lines", "lines"),
)

_STRUCTURE_START = WORD_BUCKETS + METADATA_BUCKETS
N_FEATURES = _STRUCTURE_START + len(STATISTICS) * (1 + RANGES) + 1

_PUNCTUATION = b".,;:!?'\"()-"
_CLASSES = {
    "capitals": byte_class(string.ascii_uppercase.encode()),
    "digits": byte_class(string.digits.encode()),
    "punctuation": byte_class(_PUNCTUATION),
    "symbols": byte_class(string.punctuation.encode().translate(None, _PUNCTUATION)),
}
_LINE_BREAKS = byte_class(b"\r\n")
_SENTENCE_ENDS = np.frombuffer(byte_class(b'.!?"'), bool)


def quality_features(texts: pa.Array, metadata: np.ndarray) -> SparseRows:
    """Return one sparse feature row per text. `metadata` holds a row of hashes for each text."""
    counts, words = _count_text_features(Texts.of(texts))
    ratios = [
        counts[numer] / np.maximum(counts[denom], 1) for numer, denom in STATISTICS
    ]
    sqrt_ratios = np.sqrt(np.minimum(np.transpose(ratios), 1))
    stat_ids = np.tile(
        np.arange(_STRUCTURE_START, N_FEATURES - 1, 1 + RANGES), (len(texts), 1)
    )
    bin_ids = stat_ids + 1 + np.minimum(sqrt_ratios * RANGES, RANGES - 1).astype(int)
    bias = np.full((len(texts), 1), N_FEATURES - 1)
    indicator_ids = np.hstack(
        [bin_ids, WORD_BUCKETS + metadata % METADATA_BUCKETS, bias]
    )

    n_words = np.diff(words.offsets)
    n_others = stat_ids.shape[1] + indicator_ids.shape[1]
    offsets = counts_to_offsets(n_words + n_others)
    features = np.empty(offsets[-1], np.uint16)
    values = np.empty(offsets[-1], np.float32)
    word_idx = concat_ranges(offsets[:-1], n_words)
    other_idx = offsets[1:, None] + np.arange(-n_others, 0)
    features[word_idx] = words.features
    values[word_idx] = np.sqrt(words.values / np.repeat(counts["words"], n_words))
    features[other_idx] = np.hstack([stat_ids, indicator_ids])
    values[other_idx] = np.hstack([sqrt_ratios, np.ones(indicator_ids.shape)])
    return SparseRows(offsets, features, values)


def _count_text_features(texts: Texts) -> tuple[Counter, SparseRows]:
    """Return each text's structure counts and per-bucket word counts, aggregated across pages."""
    row_ids = np.arange(len(texts.bounds) - 1)
    counts = Counter()
    bucket_keys = []
    line_keys = []
    for page in texts.pages():
        words = replace(page, raw=page.raw.lower()).words()
        page_lines = page.spans(~page.among(_LINE_BREAKS))
        sizes = words.ends - words.starts
        ends_sentence = _SENTENCE_ENDS[
            np.frombuffer(page.raw, np.uint8)[page_lines.ends - 1]
        ]
        for name, char_class in _CLASSES.items():
            counts[name] += np.diff(
                np.flatnonzero(page.among(char_class)).searchsorted(page.bounds)
            )
        counts["spaces"] += np.diff(page.bounds) - row_sums(sizes, words.offsets)
        counts["words"] += words.counts
        counts["short_words"] += row_sums(sizes <= 3, words.offsets)
        counts["long_words"] += row_sums(sizes > 20, words.offsets)
        counts["lines"] += page_lines.counts
        counts["unfinished_lines"] += row_sums(~ends_sentence, page_lines.offsets)

        buckets = (words.hashes() % WORD_BUCKETS).view(np.int64)
        page_bucket_keys = np.repeat(row_ids * WORD_BUCKETS, words.counts) + buckets
        bucket_keys.append(np.unique(page_bucket_keys, return_counts=True))
        rows = np.repeat(row_ids, page_lines.counts)
        keys, first_idx = np.unique(page_lines.hashes() ^ mix(rows), return_index=True)
        line_keys.append([keys.view(np.int64), rows[first_idx]])

    (bucket_keys, sizes), (keys, rows) = np.hstack(bucket_keys), np.hstack(line_keys)
    bucket_keys, inverse = np.unique(bucket_keys, return_inverse=True)
    offsets = np.searchsorted(bucket_keys, np.arange(len(texts.bounds)) * WORD_BUCKETS)
    words = SparseRows(offsets, bucket_keys % WORD_BUCKETS, np.bincount(inverse, sizes))
    _, first_idx = np.unique(keys, return_index=True)
    counts["bytes"] = np.diff(texts.bounds)
    counts["repeated_words"] = counts["words"] - np.diff(offsets)
    counts["top_word"] = reduce_rows(np.maximum, words.values, offsets)
    counts["repeated_lines"] = counts["lines"] - np.bincount(
        rows[first_idx], minlength=len(row_ids)
    )
    return counts, words
