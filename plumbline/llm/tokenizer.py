"""A pretrained tokenizer wrapper that caches the encoding of each distinct pre-token per worker.

Texts are split only at boundaries that no token can cross, so the concatenated pre-token ids match
the library's output for the full text. If the tokenizer's settings guarantee no such boundary, the
full text is one pre-token, which is slower but still correct. Pre-tokens are keyed by `Spans.keys`.
"""

import hashlib
import json
import os
import string
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from plumbline.llm.support.arrays import counts_to_offsets, concat_ranges
from plumbline.llm.support.hash_table import KeyIndexer
from plumbline.llm.support.texts import WHITESPACE, Page, Spans, Texts, byte_class

# A worker's cache is cleared when it exceeds either limit: cached pre-tokens or cached token ids.
CACHE_ENTRIES = 2**21
CACHE_IDS = 2**24

_ENCODE_BATCH_SIZE = 8192

_LETTERS = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(b".,;:!?")
_SPACE = byte_class(b" ")
_VISIBLE = byte_class(bytes(range(33, 127)))

# Settings of a BPE tokenizer that lowercases, splits into words and drops whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class Tokenizer:
    """A tokenizer loaded from a `tokenizers` `.json` file or a `sentencepiece` `.model` file.

    Relative paths are resolved against `TOKENIZER_DIR`. The file contents are serialized with this
    object, so executors do not need the file. Broadcast it to reuse each worker's cache across
    tasks. No special tokens, padding or truncation are applied.
    """

    def __init__(self, path: str):
        path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        self.name = path.name
        self._definition = path.read_bytes()
        self.digest = hashlib.sha256(self._definition).hexdigest()
        backend = self._load()
        if path.suffix == ".json":
            self.n_ids = max(backend.get_vocab().values()) + 1
            self._cut = _select_hf_splitter(json.loads(self._definition))
        else:
            self.n_ids = backend.get_piece_size()
            self._cut = _select_sentencepiece_splitter(backend)

    def pretokens(self, texts: pa.Array) -> Iterator[Page]:
        """Split texts into pages of pre-tokens that can be encoded independently."""
        return Texts.of(texts).paged(self._cut)

    def lengths(
        self, pretokens: Spans, indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return the token counts of the pre-tokens at `indices`, given their keys."""
        return self._cache.locate(pretokens, indices, keys)[1]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each page's token ids and the offsets within them at which texts end."""
        for page in self.pretokens(texts):
            keys = page.spans.keys()
            starts, lengths = self._cache.locate(page.spans, np.arange(len(keys)), keys)
            ends = counts_to_offsets(lengths)[page.spans.offsets[1:][page.ending]]
            yield self._cache.ids[concat_ranges(starts, lengths)], ends

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_cache"}

    def _load(self):
        if self.name.endswith(".model"):
            return sentencepiece.SentencePieceProcessor(model_proto=self._definition)
        backend = tokenizers.Tokenizer.from_buffer(self._definition)
        backend.no_truncation()
        backend.no_padding()
        return backend

    @cached_property
    def _cache(self) -> "_Cache":
        backend = self._load()
        if self.name.endswith(".model"):
            return _Cache(lambda pretokens: backend.encode(pretokens, num_threads=1))
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = backend.encode_batch_fast
        return _Cache(
            lambda pretokens: [
                encoding.ids for encoding in encode(pretokens, add_special_tokens=False)
            ]
        )


class _Cache:
    """A cache of pre-token encodings, stored contiguously in `ids`."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._clear(CACHE_ENTRIES)

    def locate(
        self, pretokens: Spans, indices: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected pre-token's offset and length in `ids`, encoding cache misses."""
        if (
            self._size + len(keys) > self._table.capacity
            or self._offsets[self._size] > CACHE_IDS
        ):
            self._clear(max(CACHE_ENTRIES, len(keys)))
        entries, first_indices = self._table.add(keys)
        misses = indices[first_indices]
        for start in range(0, len(misses), _ENCODE_BATCH_SIZE):
            self._append(
                self._encode(
                    pretokens.strings(misses[start : start + _ENCODE_BATCH_SIZE])
                )
            )
        starts = self._offsets[entries]
        return starts, self._offsets[entries + 1] - starts

    def _clear(self, capacity: int) -> None:
        self._table, self._size = KeyIndexer(capacity), 0
        self._offsets = np.zeros(capacity + 1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _append(self, encoded: list[list[int]]) -> None:
        offsets = self._offsets[self._size] + counts_to_offsets(
            np.fromiter(map(len, encoded), np.int64)
        )
        if offsets[-1] > len(self.ids):
            self.ids = np.resize(self.ids, offsets[-1] * 3 // 2)
        self.ids[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._offsets[self._size : self._size + len(offsets)] = offsets
        self._size += len(encoded)


def _select_hf_splitter(settings: dict) -> Callable[[Texts], Spans]:
    for token in settings["added_tokens"]:
        is_single_span = (
            len(_split_words(Texts.of(pa.array([f"x{token['content']}x"]))).starts) == 1
        )
        if (
            not is_single_span
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        ):
            return _no_split
    normalizer = settings["normalizer"] or {}
    pre_tokenizer = settings["pre_tokenizer"] or {}
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    *_, last = first, *rest
    if last.get("type") != "ByteLevel" or last["add_prefix_space"]:
        return _no_split
    if normalizer.get("normalizers") == _WORD_NORMALIZERS and first == _WORD_SPLIT:
        return _split_words if rest == [last] else _no_split
    return (
        _split_before_spaces
        if not normalizer and not rest and last.get("use_regex")
        else _no_split
    )


def _select_sentencepiece_splitter(
    processor: sentencepiece.SentencePieceProcessor,
) -> Callable[[Texts], Spans]:
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    has_multiword_pieces = any("▁" in piece.lstrip("▁") for piece in pieces)
    adds_prefix_space = processor.encode("a b") == processor.encode(
        "a"
    ) + processor.encode("b")
    return (
        _split_on_spaces
        if adds_prefix_space and not has_multiword_pieces
        else _no_split
    )


def _find_class_transitions(texts: Texts, before: bytes, at: bytes) -> np.ndarray:
    """Return the offsets of bytes in class `at` that directly follow a byte in class `before`."""
    return np.flatnonzero(texts.among(before)[:-1] & texts.among(at)[1:]) + 1


def _split_words(texts: Texts) -> Spans:
    return texts.spans(
        ~texts.among(WHITESPACE), _find_class_transitions(texts, _LETTERS, _PUNCTUATION)
    )


def _split_before_spaces(texts: Texts) -> Spans:
    """Split texts for byte-level BPE, which attaches a space to the following word."""
    split_offsets = np.append(
        _find_class_transitions(texts, _VISIBLE, _SPACE),
        _find_class_transitions(texts, _LETTERS, _PUNCTUATION),
    )
    return texts.spans(np.ones(len(texts.raw), bool), split_offsets)


def _split_on_spaces(texts: Texts) -> Spans:
    """Split on spaces and drop the delimiter, since SentencePiece prepends one to each input."""
    span_mask = np.ones(len(texts.raw), bool)
    span_mask[
        np.setdiff1d(
            _find_class_transitions(texts, _VISIBLE, _SPACE),
            [texts.bounds, texts.bounds - 1],
        )
    ] = False
    return texts.spans(span_mask)


def _no_split(texts: Texts) -> Spans:
    return texts.spans(np.ones(len(texts.raw), bool))
