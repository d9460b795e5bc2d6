"""Tests for periodic run detection against a brute-force search of all periods and positions."""

import hashlib
import random
from itertools import product
from os.path import commonprefix

import numpy as np
import pytest

from plumbline.llm.jobs import summarize_periodic_runs
from plumbline.llm.periodic_runs import collapse_runs
from plumbline.llm.support.suffix_array import SuffixArray
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, generate_words, words_of


def find_periodic_runs(
    words: list[str], min_words: int = 6, min_repeats: float = 4
) -> list[tuple]:
    """Return (start, length, period) for each periodic run, sorted by start and period."""
    word_ids = np.array([words.index(word) for word in words])
    periods = {}
    for period in range(1, int(len(words) / min_repeats) + 1):
        edges = np.diff(word_ids[period:] == word_ids[:-period], prepend=0, append=0)
        for start, end in np.flatnonzero(edges).reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                periods.setdefault((start, end + period - start), period)
    return sorted(
        [(*run, period) for run, period in periods.items()], key=lambda run: run[::2]
    )


def remove_periodic_runs(words: list[str], runs: list[tuple]) -> list[str]:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def report_of(words: list[str]) -> tuple:
    """Return the expected `summarize_periodic_runs` row, excluding the document ID."""
    runs = find_periodic_runs(words)
    retained_words = remove_periodic_runs(words, runs)
    longest_run = (None,) * 4
    if runs:
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]))
        longest_run = start, length, period, 1000 * length // period
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(retained_words)
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
    return len(runs), *longest_run, *digests, len(words) - len(retained_words)


def nested_repeats(seed: int) -> str:
    rng, words = random.Random(seed), []
    while len(words) < 150:
        words += rng.choices("abc", k=rng.randint(1, 3))
        words += words[-rng.randint(1, len(words)) :] * rng.randint(0, 4)
    return " ".join(words[:400])


def fibonacci_word(length: int) -> str:
    previous, current = "b", "a"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current)


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_matches_naive_sort(seed):
    symbols = [-1, *map(ord, nested_repeats(seed)[::2]), -2]

    actual = SuffixArray.of(np.array(symbols))

    suffixes = sorted(symbols[i:] for i in range(len(symbols)))
    assert [symbols[i:] for i in actual.order] == suffixes
    assert actual.lcp.tolist() == [
        0,
        *map(len, map(commonprefix, zip(suffixes, suffixes[1:]))),
        0,
    ]


@pytest.mark.parametrize("limits", [(2, 2), (6, 4), (3, 2.5)])
def test_each_run_is_detected_once_and_collapsed(corpus, limits):
    texts = [" ".join(letters) for letters in product("ab", repeat=9)]
    texts += [*map(nested_repeats, range(100)), fibonacci_word(600), *EDGE_CASE_TEXTS]

    actual = collect_by_id(collapse_runs(corpus(texts), *limits))

    for i, words in enumerate(map(words_of, texts)):
        runs = find_periodic_runs(words, *limits)
        expected = remove_periodic_runs(words, runs)
        assert actual[i].runs == runs and words_of(actual[i].text) == expected
        assert (actual[i].n_words, actual[i].n_dropped) == (
            len(words),
            len(words) - len(expected),
        )


def test_collapse_preserves_surrounding_whitespace_and_document_boundaries(corpus):
    texts = [" Go:\n\nno  no no\tno no no\nend ", "é é é", "é é é", "a A a a a a", None]

    actual = collect_by_id(collapse_runs(corpus(texts).coalesce(1)))

    assert [actual[i].text for i in range(5)] == [" Go:\n\nno\nend ", *texts[1:4], ""]


def test_handles_very_long_texts_and_periods(corpus):
    passage = [f"w{i}" for i in range(50_000)]
    texts = ["x " * 400_000, " ".join(["first", *passage * 4, "w0", "last"])]

    actual = collect_by_id(collapse_runs(corpus(texts)))

    assert actual[0].runs == [(0, 400_000, 1)] and actual[0].text == "x "
    assert actual[1].runs == [(1, 200_001, 50_000)]
    assert actual[1].text.split() == ["first", *passage, "last"]


def test_summary_breaks_ties_by_start_and_handles_edge_case_rows(corpus):
    tied_text = "z " + "a b " * 4 + "y " + "c " * 8
    rows = [
        (1, tied_text),
        (1, tied_text),
        (None, "q " * 7),
        (2, None),
        (3, " ".join(generate_words(50, 0))),
    ]

    actual = summarize_periodic_runs(collapse_runs(corpus(rows))).collect()

    expected = [(doc_id, *report_of(words_of(text))) for doc_id, text in rows]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert expected[0][1:6] == (2, 1, 8, 2, 4000)
    assert summarize_periodic_runs(collapse_runs(corpus([]))).count() == 0
