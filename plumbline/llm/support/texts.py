"""Vectorized word tokenization and hashing, without creating a Python object per word."""

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from plumbline.llm.support.arrays import (
    GOLDEN_RATIO_64,
    as_binary,
    mix,
    counts_to_offsets,
    reduce_rows,
    ragged_indices,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(members: bytes) -> bytes:
    """Build a lookup table for a set of byte values, for use with `Texts.among`."""
    return bytes(value in members for value in range(256))


WHITESPACE = byte_class(b" \t\n\v\f\r")

# Approximate number of bytes processed at a time, regardless of text length.
PAGE_BYTES = 2**21

_SPACE_OR_END = re.compile(rb"\s|\Z")


@dataclass(frozen=True)
class Spans:
    """Byte ranges of `raw`. The spans of text i are at indices `offsets[i]:offsets[i + 1]`."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def head(self, n: int) -> "Spans":
        """Return the first `n` spans."""
        return Spans(
            self.raw, self.starts[:n], self.ends[:n], np.minimum(self.offsets, n)
        )

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the selected spans to strings."""
        bounds = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.raw[start:end].decode(errors="replace") for start, end in bounds]

    def as_bytes(self) -> pa.LargeBinaryArray:
        """Convert the spans to an Arrow binary array. Spans must not overlap."""
        byte_offsets = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.raw)
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.raw)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        )
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each span. Different seeds give independent hashes."""
        return hash_bytes(self.raw, self.starts, self.ends - self.starts, seed)

    def keys(self) -> np.ndarray:
        """Return a collision-resistant 128-bit key for each span, as two 64-bit halves.

        Spans of up to 15 bytes are stored inline with their length. Longer spans use a BLAKE2 hash.
        """
        read_uint64 = _make_uint64_reader(self.raw)
        lengths = self.ends - self.starts
        keys = np.empty((len(lengths), 2), np.uint64)
        keys[:, 0], keys[:, 1] = (
            read_uint64(self.starts, lengths),
            lengths.view(np.uint64) << 56,
        )
        long_spans = np.flatnonzero(lengths > 8)
        keys[long_spans, 1] |= read_uint64(
            self.starts[long_spans] + 8, lengths[long_spans] - 8
        )
        hashed_spans = long_spans[lengths[long_spans] > 15]
        bounds = zip(
            self.starts[hashed_spans].tolist(), self.ends[hashed_spans].tolist()
        )
        digests = [
            hashlib.blake2s(self.raw[a:b]).digest()[:15] + b"\xff" for a, b in bounds
        ]
        keys[hashed_spans] = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
        return keys


@dataclass(frozen=True)
class Page:
    """A page of consecutive `spans` from a batch of texts, starting at byte offset `base`.

    For text i, `before[i]` spans are on earlier pages and the first `own[i]` spans here belong to
    this page. The rest are lookahead. `ending` selects the texts that end on this page.
    """

    spans: Spans
    base: int
    before: np.ndarray
    own: np.ndarray
    ending: slice

    def window_counts(self, size: int) -> np.ndarray:
        """Count, per text, the sliding windows of `size` spans that start on this page."""
        return np.clip(self.spans.counts - size + 1, 0, self.own)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first span index of each window that starts on this page."""
        row, position = ragged_indices(self.window_counts(size))
        return row, self.spans.offsets[row] + position

    def in_text(self, row: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Convert page-relative span indices to indices within their full texts."""
        return spans + (self.before - self.spans.offsets[:-1])[row]


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 buffer. Text i is `raw[bounds[i]:bounds[i + 1]]`."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build a batch from an Arrow string array, treating nulls as empty strings."""
        strings = strings.fill_null("").cast(pa.large_string())
        _, bounds, data = strings.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def pages(self) -> Iterator["Texts"]:
        """Yield pages of about `PAGE_BYTES`, each containing every row clipped to that page.

        Pages end at a text or line boundary, or at a word boundary if a line is longer than a page.
        """
        start = 0
        while (min_end := start + PAGE_BYTES) < len(self.raw):
            text_end = int(self.bounds[np.searchsorted(self.bounds, min_end)])
            newline_limit = min(text_end, min_end + PAGE_BYTES)
            end = self.raw.find(b"\n", min_end, newline_limit) + 1
            end = end or _SPACE_OR_END.search(self.raw, newline_limit, text_end).end()
            yield self._part(start, end)
            start = end
        yield self._part(start, len(self.raw))

    def paged(
        self, tokenize: Callable[["Texts"], Spans], lookahead: int = 0
    ) -> Iterator[Page]:
        """Yield the full texts' spans page by page, with `lookahead` extra spans per page.

        The output of `tokenize` from the start of any span onward must not depend on earlier bytes.
        A page grows beyond `PAGE_BYTES` only when needed to fit very long spans.
        """
        start = 0
        size = PAGE_BYTES
        n_finished = 0
        prior_counts = np.zeros(len(self.bounds) - 1, np.int64)
        while start + size < len(self.raw):
            spans = tokenize(self._part(start, start + size))
            # The last span may be truncated at the page boundary.
            n_complete = len(spans.starts) - 1
            if n_complete <= 2 * lookahead:
                size *= 2
                continue
            counts = spans.head(n_complete - lookahead).counts
            end = start + int(spans.starts[n_complete - lookahead])
            ending = slice(
                n_finished, int(np.searchsorted(self.bounds[1:], end, "right"))
            )
            yield Page(spans.head(n_complete), start, prior_counts, counts, ending)
            start = end
            size = PAGE_BYTES
            n_finished = ending.stop
            prior_counts = prior_counts + counts
        spans = tokenize(self._part(start, len(self.raw)))
        yield Page(
            spans,
            start,
            prior_counts,
            spans.counts,
            slice(n_finished, len(prior_counts)),
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each byte range as a separate text. Ranges must be sorted."""
        segments = Spans(
            self.raw, starts, ends, np.searchsorted(starts, self.bounds)
        ).as_bytes()
        return Texts.of(segments.view(pa.large_string()))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Return the texts with the given byte ranges removed.

        Ranges must be sorted and non-empty, and must not cross text boundaries.
        """
        remaining = self.excerpts(
            np.append(0, ends), np.append(starts, len(self.raw))
        ).raw
        removed_before = counts_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return as_binary(
            np.frombuffer(remaining, np.uint8), self.bounds - removed_before
        ).view(pa.utf8())

    def among(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def spans(self, mask: np.ndarray, cuts: np.ndarray | None = None) -> Spans:
        """Return the runs of bytes selected by `mask`, split between texts and before `cuts`."""
        is_boundary = np.zeros(len(self.raw) + 1, bool)
        is_boundary[1:-1] = mask[1:] != mask[:-1]
        is_boundary[self.bounds] = True
        if cuts is not None:
            is_boundary[cuts] = True
        starts = np.flatnonzero(is_boundary[:-1] & mask)
        ends = np.flatnonzero(is_boundary[1:] & mask) + 1
        return Spans(self.raw, starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Split the texts into words on ASCII whitespace."""
        return self.spans(~self.among(WHITESPACE))

    def _part(self, start: int, end: int) -> "Texts":
        return Texts(self.raw[start:end], np.clip(self.bounds, start, end) - start)


def hash_bytes(
    raw: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    read_uint64 = _make_uint64_reader(raw)

    def hash_block(data: np.ndarray, position: np.ndarray) -> np.ndarray:
        # `mix` is invertible. Adding the input back prevents solving directly for a collision.
        return (
            mix(data ^ (position + (seed << 48)).view(np.uint64) * GOLDEN_RATIO_64)
            + data
        )

    hashes = hash_block(read_uint64(starts, lengths), lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    row, block_idx = ragged_indices(tail_counts)
    byte_offsets = 8 * (block_idx + 1)
    tail_blocks = read_uint64(
        starts[long_spans][row] + byte_offsets, lengths[long_spans][row] - byte_offsets
    )
    hashes[long_spans] += reduce_rows(
        np.add, hash_block(tail_blocks, -byte_offsets), counts_to_offsets(tail_counts)
    )
    return hashes


def _make_uint64_reader(raw: bytes) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that reads up to eight bytes at each offset as a little-endian uint64."""
    uint64_view = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))
    return (
        lambda offsets, lengths: uint64_view[offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
