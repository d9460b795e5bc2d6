"""Dense document-level features for detecting abusive text."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa

from plumbline.llm.models.lexicon import (
    LETTER_BYTES,
    STAND_INS,
    Lexicon,
    Terms,
    iter_normalized_words,
)
from plumbline.llm.support.arrays import counts_to_offsets, reduce_rows
from plumbline.llm.support.hash_table import HashTable
from plumbline.llm.support.texts import Texts, byte_class

# Second-person pronouns in English, German, Spanish and French.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur "
    "du dich dir dein deine ihr euch euer "
    "tú te ti tus usted ustedes vosotros contigo "
    "tu toi ton ta tes vous votre vos"
)

# A core lexicon match within this many words of a second-person pronoun counts as targeted.
NEARBY_WORDS = 5

FEATURES = (
    "core_strength",
    "core_hits",
    "core_density",
    "strength",
    "lexicon_density",
    "strength_density",
    "second_person_rate",
    "second_person_proximity",
    "aimed_hits",
    "capital_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "masked_rate",
    "stretched_rate",
    "words",
)

_LETTERS = byte_class(LETTER_BYTES)
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
_EXCLAMATIONS = byte_class(b"!?")
_MASKS = byte_class(STAND_INS + b"*#!")
_PRONOUNS = HashTable.of(
    next(iter_normalized_words(pa.array([SECOND_PERSON]))).hashes()
)


def abuse_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of `FEATURES` per text. All features are 0 for an empty text."""
    features = _word_features(texts, lexicon) | _style_features(Texts.of(texts))
    return np.stack([features[name] for name in FEATURES], axis=1, dtype=float)


def _word_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute word features, keeping only sums, maxima and core/pronoun positions per page."""
    sums, maxima, positions, page_offset = Counter(), Counter(), [], 0
    for terms in map(Terms.of, iter_normalized_words(texts)):
        offsets, (strength, core_strength) = terms.words.offsets, lexicon.rate(terms)
        sums["words"] += terms.words.counts
        sums["known"] += _count_per_text(np.flatnonzero(strength), offsets)
        sums["strength"] += reduce_rows(np.add, strength, offsets)
        for name, values in (("strength", strength), ("core_strength", core_strength)):
            maxima[name] = np.maximum(
                maxima[name], reduce_rows(np.maximum, values, offsets)
            )
        is_pronoun = _PRONOUNS.get(terms.keys[: offsets[-1]]) != HashTable.MISSING
        positions.append(
            [
                page_offset + np.flatnonzero(values)
                for values in (core_strength, is_pronoun)
            ]
        )
        page_offset += offsets[-1]

    hits, pronouns = map(np.concatenate, zip(*positions))
    offsets = counts_to_offsets(sums["words"])
    n_words = np.maximum(sums["words"], 1)
    distances = _nearest_target_distances(hits, pronouns, offsets)
    hit_offsets = np.searchsorted(hits, offsets)
    return {
        **maxima,
        "core_hits": _count_per_text(hits, offsets),
        "core_density": _count_per_text(hits, offsets) / n_words,
        "lexicon_density": sums["known"] / n_words,
        "strength_density": sums["strength"] / n_words,
        "second_person_rate": _count_per_text(pronouns, offsets) / n_words,
        "second_person_proximity": reduce_rows(
            np.maximum, 1 / (1 + distances), hit_offsets
        ),
        "aimed_hits": _count_per_text(hits[distances <= NEARBY_WORDS], offsets),
        "words": sums["words"],
    }


def _style_features(texts: Texts) -> dict[str, np.ndarray]:
    counts = Counter()
    for page in texts.pages():
        for name, flags in _style_flags(page).items():
            counts[name] += _count_per_text(np.flatnonzero(flags), page.bounds)
    return {
        name: n / np.maximum(np.diff(texts.bounds), 1) for name, n in counts.items()
    }


def _style_flags(texts: Texts) -> dict[str, np.ndarray]:
    data = np.frombuffer(texts.raw, np.uint8)
    is_letter = texts.among(_LETTERS)
    is_upper = texts.among(_CAPITALS)

    def lag(values: np.ndarray) -> np.ndarray:
        """Return the value at the previous byte, or zero at the start of a text."""
        shifted = np.append(values.dtype.type(0), values)
        shifted[texts.bounds] = 0
        return shifted[:-1]

    is_repeat = is_letter & (data == lag(data))
    return {
        "capital_rate": is_upper,
        "shouting_rate": is_upper & lag(is_upper),
        "punctuation_rate": texts.among(_PUNCTUATION),
        "exclamation_rate": texts.among(_EXCLAMATIONS),
        "masked_rate": is_letter & lag(texts.among(_MASKS) & lag(is_letter)),
        "stretched_rate": is_repeat & lag(is_repeat),
    }


def _count_per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the positions that fall in each text. `positions` must be sorted ascending."""
    return np.diff(np.searchsorted(positions, offsets))


def _nearest_target_distances(
    positions: np.ndarray, targets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each position's distance to the nearest target in its text, or infinity if none."""
    row = np.searchsorted(offsets, positions, "right") - 1
    next_idx = np.searchsorted(targets, positions)
    neighbors = np.concatenate([[-np.inf], targets, [np.inf]])[
        np.stack([next_idx, next_idx + 1])
    ]
    same_text = (neighbors >= offsets[row]) & (neighbors < offsets[row + 1])
    return np.where(same_text, np.abs(neighbors - positions), np.inf).min(axis=0)
