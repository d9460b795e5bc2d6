"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

import re

import pytest

from plumbline.llm.decontamination import Decontaminator
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, generate_words


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@pytest.fixture
def items(corpus):
    return lambda rows: corpus(rows).withColumnRenamed("doc_id", "item_id")


def assert_exact_report(
    corpus, items, texts: list, item_texts: list, decontaminator: Decontaminator
):
    ngram_index = {}
    for item_id, words in enumerate(map(plain_words, item_texts)):
        for start in range(max(len(words) - decontaminator.window + 1, bool(words))):
            ngram_index.setdefault(
                tuple(words[start : start + decontaminator.window]), set()
            ).add(str(item_id))

    result = collect_by_id(decontaminator.report(corpus(texts), items(item_texts)))

    assert len(result) == len(texts)
    for doc_id, words in enumerate(map(plain_words, texts)):
        spans = [
            (i, i + n)
            for n in set(map(len, ngram_index))
            for i in range(len(words) - n + 1)
        ]
        spans = [
            (start, end)
            for start, end in spans
            if tuple(words[start:end]) in ngram_index
        ]
        matched_positions = sorted(
            {i for start, end in spans for i in range(start, end)}
        )
        row = result[doc_id]
        assert (row.n_words, row.n_hit) == (len(words), len(matched_positions))
        assert [
            i for start, end in row.spans for i in range(start, end)
        ] == matched_positions
        assert row.item_ids == sorted(
            {i for a, b in spans for i in ngram_index[tuple(words[a:b])]}
        )


def test_matches_ngrams_at_any_offset_ignoring_case_and_punctuation(corpus, items):
    questions = [generate_words(25, seed) for seed in range(12)]
    word_lists = [
        generate_words(offset, 50 + offset)
        + questions[offset % 12][3:][: 9 + offset % 4]
        + ["end"] * (offset % 3)
        for offset in [*range(20), *range(240, 275)]
    ]
    long_doc = (
        generate_words(20_000, 40)
        + questions[10]
        + generate_words(20_000, 41)
        + questions[2]
        + questions[10]
    )
    texts = [
        *map(" ".join, [*word_lists, long_doc]),
        "-_".join(questions[0]).upper(),
        *EDGE_CASE_TEXTS,
    ]
    item_texts = [*map(" ".join, questions), " ".join(questions[0]), None, "?!"]

    assert_exact_report(corpus, items, texts, item_texts, Decontaminator())


def test_handles_short_items_and_hash_ties_without_broadcasts(
    corpus, items, no_broadcasts
):
    texts = [
        " ".join(generate_words(5 + 7 * seed, seed, vocabulary=2)) for seed in range(50)
    ]
    texts += ["wa " * 600, "École", "école", *EDGE_CASE_TEXTS]
    item_texts = [
        " ".join(generate_words(n, 100 + n, vocabulary=2)) for n in (6, 7, 9, 10, 16)
    ]
    item_texts += ["wa " * 30, "école", "one", "two spaces", "AND a break"]

    assert_exact_report(corpus, items, texts, item_texts, Decontaminator())


def test_detects_high_frequency_passage_without_broadcasts(
    corpus, items, no_broadcasts
):
    question = generate_words(14, 1)
    texts = [
        " ".join(generate_words(i % 9, 10 + i) + question[: 14 if i % 4 else 9])
        for i in range(120)
    ]

    assert_exact_report(corpus, items, texts, [" ".join(question)], Decontaminator())


def test_rows_with_null_or_duplicate_ids_are_checked_independently(corpus, items):
    docs_df = corpus(
        [(1, "a leak"), (1, "a leak"), (1, "fine"), (None, "leak!"), (None, None)]
    )
    benchmark_df = items([(None, "leak"), (7, "a leak"), (7, "a leak")])

    report_df = (
        Decontaminator()
        .report(docs_df, benchmark_df)
        .select("doc_id", "n_hit", "item_ids")
    )
    clean_df = Decontaminator().clean(docs_df, benchmark_df)

    expected = [(1, 0, []), (1, 2, ["7"]), (1, 2, ["7"]), (None, 0, []), (None, 1, [])]
    assert sorted(report_df.collect(), key=str) == expected
    assert clean_df.dtypes == docs_df.dtypes
    assert {key: row.text for key, row in collect_by_id(clean_df).items()} == {
        1: "fine",
        None: None,
    }


def test_handles_empty_corpus_or_benchmark(corpus, items):
    assert Decontaminator().report(corpus([]), items(["a b"])).collect() == []
    assert Decontaminator().report(corpus(["a b"]), items([])).collect() == [
        (0, 2, 0, [], [])
    ]
