"""Learn a lexicon of words that predict a label, in any language, from labelled documents.

A *term* is a word, or its four-, five- or six-byte prefix, which approximates a stem. Its
*strength* is a lower confidence bound on the positive rate among its occurrences, counting each
word once per document. Benign words can also score highly through co-occurrence, so each positive
document votes for its strongest term, and terms with enough votes form the lexicon's *core*.
Every term in the sample is evaluated, however rare, and all qualifying terms are kept.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from plumbline.llm.support.arrays import mix, run_offsets
from plumbline.llm.support.hash_table import HashTable
from plumbline.llm.support.tasks import (
    Columns,
    map_partitions,
    map_texts,
    iter_text_chunks,
)
from plumbline.llm.support.texts import Spans, Texts, byte_class, hash_bytes
from plumbline.sources.scratch import staged

# Approximate number of terms broadcast and counted in one pass over the sample.
TERMS_PER_PASS = 400_000

_STEM_BYTES = (4, 5, 6)
_MIN_COUNT = 2
_CONFIDENCE_Z = 2.0

# Leetspeak characters and the letters they map to.
STAND_INS, _STOOD_FOR = b"013457@$", b"oieastas"

LETTER_BYTES = string.ascii_letters.encode() + bytes(range(128, 256))
_LETTERS = byte_class(LETTER_BYTES)


def iter_normalized_words(texts: pa.Array) -> Iterator[Spans]:
    """Yield the runs of letters in each page, lowercased and with leetspeak decoded."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")
    lowered = Texts.of(pc.utf8_lower(cleaned))
    normalized = replace(
        lowered, raw=lowered.raw.translate(bytes.maketrans(STAND_INS, _STOOD_FOR))
    )
    return (
        page.spans
        for page in normalized.paged(lambda part: part.spans(part.among(_LETTERS)))
    )


@dataclass(frozen=True)
class Terms:
    """Terms from a batch of texts: their hash `keys` and the index of each term's source `word`.

    Whole words come first, in order, followed by the prefixes.
    """

    words: Spans
    keys: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, words: Spans) -> "Terms":
        keys = [words.hashes()]
        word_idx = [np.arange(len(words.starts))]
        for size in _STEM_BYTES:
            word_idx.append(np.flatnonzero(words.ends - words.starts > size))
            keys.append(
                hash_bytes(
                    words.raw,
                    words.starts[word_idx[-1]],
                    np.full(len(word_idx[-1]), size),
                )
            )
        return cls(words, np.concatenate(keys), np.concatenate(word_idx))


def extract_term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and key of each term, deduplicating words within each text."""
    seen, occurrences = np.zeros(0, np.uint64), []
    for terms in map(Terms.of, iter_normalized_words(texts)):
        rows = np.repeat(np.arange(len(texts)), terms.words.counts)
        dedup_keys = terms.keys[: len(rows)] ^ mix(rows)
        order = np.argsort(dedup_keys)
        is_first = np.zeros(len(rows), bool)
        first_idx = order[run_offsets(dedup_keys[order])[:-1]]
        is_first[first_idx] = ~np.isin(dedup_keys[first_idx], seen, assume_unique=True)
        seen = np.append(seen, dedup_keys[is_first])
        term_mask = is_first[terms.word]
        occurrences.append((rows[terms.word[term_mask]], terms.keys[term_mask]))
    rows, keys = map(np.concatenate, zip(*occurrences))
    return rows, keys


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms sorted by descending strength."""

    keys: np.ndarray
    strength: np.ndarray
    core: np.ndarray

    @classmethod
    def of(cls, shards: Sequence[tuple[np.ndarray, np.ndarray]]) -> "Lexicon":
        """Build a lexicon from (keys, strengths) shards, with no core terms marked yet."""
        keys, strength = map(np.concatenate, zip(*shards))
        order = np.lexsort((keys, -strength))
        return cls(keys[order], strength[order], np.zeros(len(keys), bool))

    @cached_property
    def table(self) -> HashTable:
        """Lookup table from term key to lexicon index."""
        return HashTable.of(self.keys)

    def rate(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's maximum term strength and maximum core term strength."""
        entries = self.table.get(terms.keys)
        hits = np.flatnonzero(entries != HashTable.MISSING)
        strength, core_strength = np.zeros((2, len(terms.words.starts)))
        np.maximum.at(strength, terms.word[hits], self.strength[entries[hits]])
        np.maximum.at(
            core_strength, terms.word[hits], (self.strength * self.core)[entries[hits]]
        )
        return strength, core_strength


def learn_lexicons(sample: DataFrame, folds: int, max_terms: int) -> list[Lexicon]:
    """Learn one lexicon per held-out fold, then one on all folds, from (text, label, fold) rows.

    Lexicons are broadcast, so exceeding `max_terms` raises a ValueError. They are never truncated.
    """
    positives = sample.where("label = 1")
    sizes = np.zeros((folds, 2))
    for fold, label, n in sample.groupBy("fold", "label").count().collect():
        sizes[fold, label] = n

    train_masks = [np.arange(folds) != held_out for held_out in range(folds + 1)]
    lexicon_shards = [[] for _ in train_masks]
    for keys in _candidates(positives):
        counts = _use_counts(sample, keys, folds)
        for shards, mask in zip(lexicon_shards, train_masks):
            shards.append(
                _select_discriminative_terms(
                    keys, counts[mask].sum(0), sizes[mask].sum(0)
                )
            )
            if sum(len(shard_keys) for shard_keys, _ in shards) > max_terms:
                raise ValueError(f"more than {max_terms} terms mark the label")
    lexicons = list(map(Lexicon.of, lexicon_shards))
    sc = sample.sparkSession.sparkContext
    tables = sc.broadcast([HashTable.of(lexicon.keys) for lexicon in lexicons])

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            occurrences = extract_term_occurrences(chunk["text"])
            for held_out, table in enumerate(tables.value):
                strongest = np.full(len(chunk), max_terms, np.int32)
                np.minimum.at(strongest, *_lookup_terms(table, *occurrences))
                entries = strongest[
                    (strongest < max_terms) & (chunk["fold"].to_numpy() != held_out)
                ]
                yield {"left_out": np.full(len(entries), held_out), "entry": entries}

    votes = map_partitions(positives, emit_votes, "left_out int, entry int").groupBy(
        "left_out", "entry"
    )
    for held_out, entry, _ in votes.count().where(col("count") >= _MIN_COUNT).collect():
        lexicons[held_out].core[entry] = True
    return lexicons


def _lookup_terms(
    table: HashTable, rows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    entries = table.get(keys)
    is_match = entries != HashTable.MISSING
    return rows[is_match], entries[is_match]


def _candidates(positives: DataFrame) -> Iterator[np.ndarray]:
    """Yield the keys of terms occurring at least `_MIN_COUNT` times, in hash-partitioned shards."""

    def count_terms(chunk: pa.RecordBatch) -> Columns:
        keys, n = np.unique(
            extract_term_occurrences(chunk["text"])[1], return_counts=True
        )
        return {"key": keys.view(np.int64), "n": n}

    counts = (
        map_texts(positives, count_terms, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    keys = staged(counts.where(col("n") >= _MIN_COUNT).select("key"))
    n_shards = keys.count() // TERMS_PER_PASS + 1
    for shard in range(n_shards):
        shard_keys = keys.where(pmod("key", lit(n_shards)) == shard)
        yield shard_keys.toArrow()["key"].to_numpy().view(np.uint64)


def _use_counts(sample: DataFrame, keys: np.ndarray, folds: int) -> np.ndarray:
    """Count occurrences by fold, label and term."""
    shape = (folds, 2, len(keys))
    table = sample.sparkSession.sparkContext.broadcast(HashTable.of(keys))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape, np.int32)
        for chunk in iter_text_chunks(batches):
            rows, entries = _lookup_terms(
                table.value, *extract_term_occurrences(chunk["text"])
            )
            indices = (
                chunk["fold"].to_numpy()[rows],
                chunk["label"].to_numpy()[rows],
                entries,
            )
            np.add.at(counts.ravel(), np.ravel_multi_index(indices, shape), np.int32(1))
        yield {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

    counts = np.zeros(shape, np.int64)
    if len(keys):
        totals = (
            map_partitions(sample, count_terms, "cell int, n int")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _select_discriminative_terms(
    keys: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and strengths of terms whose Wilson bound implies a likelihood ratio above 2."""
    n = np.maximum(counts.sum(axis=0), 1)
    z_squared = _CONFIDENCE_Z**2
    margin = _CONFIDENCE_Z * np.sqrt(counts[0] * counts[1] / n + z_squared / 4)
    strength = (counts[1] + z_squared / 2 - margin) / (n + z_squared)
    is_selected = (counts[1] >= _MIN_COUNT) & (
        strength * sizes[0] > 2 * (1 - strength) * sizes[1]
    )
    return keys[is_selected], strength[is_selected]
