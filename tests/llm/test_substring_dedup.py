"""Tests for substring deduplication against a brute-force sliding window reference."""

import random
import re

import pytest

from plumbline.llm import substring_dedup
from plumbline.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from plumbline.sources.scratch import staged
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    HASH_COLLISION_TEXTS,
    collect_by_id,
    replace_random_words,
    generate_words,
    words_of,
)
from tests.support import physical_plan


def assert_exact_removal(corpus, texts: list, window_size: int):
    rows = list(enumerate(texts))
    shuffled = random.Random(0).sample(rows, len(rows))
    actual = collect_by_id(remove_repeated_passages(corpus(shuffled), window_size))

    seen = set()
    for doc_id, text in rows:
        words, row = words_of(text), actual.pop(doc_id)
        ngrams = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window_size)
        }
        seen.update(ngrams)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [i for start, end in row.removed for i in range(start, end)] == sorted(
            removed
        )
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row.text == (text or "")
    assert not actual


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_only_passages_of_at_least_fifty_words_at_any_offset(corpus):
    long_doc = generate_words(40_000, 1)
    word_lists = [
        long_doc,
        replace_random_words(long_doc, 500, 2),
        ["la"] * 300,
        ["la"] * 70,
        generate_words(60, 3) * 3,
    ]
    word_lists += [
        [*generate_words(49, 4), colliding_text]
        for colliding_text in HASH_COLLISION_TEXTS
    ]
    for offset in range(70):
        passage = long_doc[101 * offset :][: 49 + offset % 3]
        words = (
            generate_words(offset, 100 + offset)
            + passage
            + generate_words(offset % 4, 200 + offset)
        )
        word_lists += [words] * (1 + offset % 2)

    assert_exact_removal(corpus, [*map(" ".join, word_lists), *EDGE_CASE_TEXTS * 2], 50)


@pytest.mark.parametrize("window", [1, 12])
def test_handles_spurious_anchor_matches_with_small_vocabulary(
    corpus, no_broadcasts, window
):
    texts = [
        "\n ".join(generate_words(10 + seed, seed, vocabulary=2)) for seed in range(80)
    ]

    assert_exact_removal(corpus, texts + EDGE_CASE_TEXTS * 2, window)


def test_deduplicates_passage_in_every_document_without_key_skew(corpus, monkeypatch):
    texts = [
        " ".join([*generate_words(i % 31, i), *generate_words(70, 0), f"end{i}"])
        for i in range(300)
    ]
    original_occurrences = substring_dedup._occurrences
    captured_dfs = []

    def capture_occurrences(*args):
        captured_dfs.append(staged(original_occurrences(*args)))
        return captured_dfs[-1]

    monkeypatch.setattr(substring_dedup, "_occurrences", capture_occurrences)
    monkeypatch.setattr(substring_dedup, "SAMPLE_ONE_IN", 2)

    assert_exact_removal(lambda rows: corpus(rows).repartition(12), texts, 50)

    assert (
        max(
            row["count"]
            for df in captured_dfs
            for row in df.groupBy("key").count().collect()
        )
        <= 4
    )


def test_joins_reuse_text_shuffle_when_broadcast_is_disabled(corpus, no_broadcasts):
    text = " ".join(generate_words(80, 1))
    deduped_df = remove_repeated_passages(
        staged(corpus([(1, text), (2, text), (None, text)]))
    )

    assert {row.doc_id: row.n_removed for row in deduped_df.collect()} == {
        1: 0,
        2: 80,
        None: 0,
    }
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", physical_plan(deduped_df))


def test_whitespace_is_preserved_and_null_or_duplicate_ids_remove_no_passages(corpus):
    rows = [
        *[(1, "a b c")] * 2,
        (None, "a b c"),
        (None, "x y z"),
        (2, " é\ta b\nc  x y z\n"),
    ]

    actual = (
        remove_repeated_passages(corpus(rows), 3).select("doc_id", "text").collect()
    )

    assert sorted(actual, key=str) == [(1, "a b c"), (2, " é\tx y z\n"), *rows[2:4]]


def test_empty_corpus_returns_no_rows(corpus):
    assert remove_repeated_passages(corpus([])).collect() == []
