"""Test the MinHash join against brute-force pairwise Jaccard similarity of n-gram sets."""

import numpy as np
import pytest

from plumbline.llm import jaccard_join
from plumbline.llm.jaccard_join import JaccardJoin, choose_banding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    HASH_COLLISION_TEXTS,
    collect_by_id,
    connected_components,
    replace_random_words,
    generate_words,
    words_of,
)
from tests.support import traffic


def similarities(texts: list, n: int = 5) -> np.ndarray:
    word_lists = [words_of((text or "").lower()) for text in texts]
    ngram_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} for w in word_lists
    ]
    return np.array([[len(a & b) / len(a | b) for b in ngram_sets] for a in ngram_sets])


def make_varied_texts() -> list:
    base = generate_words(200, 1)
    long_doc = generate_words(30_000, 2)
    chain_words = generate_words(400, 3)
    variants = [replace_random_words(base, 1 + seed % 4, seed) for seed in range(60)]
    chain = [chain_words[start : start + 100] for start in range(0, 200, 8)]
    exactly_at_threshold = [
        generate_words(14, 4),
        generate_words(14, 4)[:12],
        generate_words(14, 4)[3:],
    ]
    unrelated = [generate_words(40, seed) + base[:30] for seed in range(100, 130)]
    word_lists = [
        *variants,
        *chain,
        *exactly_at_threshold,
        *unrelated,
        long_doc,
        replace_random_words(long_doc, 200, 5),
    ]
    duplicates = [" ".join(base)] * 40 + ["\n".join(base).upper()]
    return [
        *map(" ".join, word_lists),
        *duplicates,
        *EDGE_CASE_TEXTS,
        *HASH_COLLISION_TEXTS,
        "one",
        "ONE two",
    ]


def assert_exact_classes(corpus, join: JaccardJoin):
    texts = make_varied_texts()
    ids = np.random.default_rng(0).permutation(len(texts)) * 2**33 - 5

    result = collect_by_id(join.classes(corpus(list(zip(ids.tolist(), texts)))))

    expected = connected_components(
        ids.tolist(), similarities(texts, join.n) >= join.threshold
    )
    assert {key: (row.n_links, row.class_id) for key, row in result.items()} == expected
    assert all(row.kept == (key == row.class_id) for key, row in result.items())


def test_classes_and_link_counts_match_brute_force(corpus):
    assert_exact_classes(corpus, JaccardJoin())


def test_sliced_buckets_and_shuffle_joins_match_brute_force(
    corpus, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SLICE_TEXTS", 9)

    assert_exact_classes(corpus, JaccardJoin(n=3, threshold=0.85, seed=7))


def test_templated_pages_keep_all_links_with_bounded_shuffle(corpus):
    template = generate_words(300, 0)
    pages = [template + generate_words(100, seed) for seed in range(1, 8001)]
    texts = list(
        map(" ".join, pages + [replace_random_words(page, 2, 0) for page in pages[:20]])
    )
    docs_df = corpus(texts)

    with traffic(docs_df.sparkSession) as metrics:
        matched_rows = JaccardJoin().classes(docs_df).where("n_links > 0").collect()

    assert sorted(matched_rows) == [
        (i + j, 1, i, j == 0) for j in (0, 8000) for i in range(20)
    ]
    assert metrics.shuffled_bytes < 2 * sum(map(len, texts))


def test_similarity_threshold_is_inclusive(corpus):
    pairs = [
        (words, words[:44])
        for words in (generate_words(54, seed) for seed in range(3000))
    ]

    result = JaccardJoin().pairs(
        corpus(" ".join(words) for pair in pairs for words in pair)
    )

    assert sorted(result.collect()) == [(2 * i, 2 * i + 1, 0.8) for i in range(3000)]


def test_pairs_use_lowest_id_among_duplicates_and_report_exact_similarity(corpus):
    texts = [
        " ".join(replace_random_words(generate_words(150, 1), seed % 3 + 1, seed))
        for seed in range(25)
    ]
    expected = similarities(texts)

    pairs = JaccardJoin().pairs(corpus(texts + texts)).collect()

    expected_pairs = np.argwhere(np.triu(expected >= 0.8, 1))
    assert sorted(pairs) == [(a, b, expected[a, b]) for a, b in expected_pairs] != []


def test_deduplicate_removes_duplicates_and_preserves_schema_and_null_ids(corpus):
    text = " ".join(generate_words(80, 1))
    other_text = " ".join(generate_words(80, 2))
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (3, other_text),
        (None, text),
        (4, None),
        (5, ""),
    ]
    docs_df = corpus(rows)

    deduped_df = JaccardJoin().deduplicate(docs_df)

    assert deduped_df.dtypes == docs_df.dtypes
    assert set(collect_by_id(deduped_df)) == {1, 3, 4, None}


def test_empty_input_returns_no_classes(corpus):
    assert JaccardJoin().classes(corpus([])).collect() == []


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall_within_hash_budget(threshold):
    bands, rows_per_band = choose_banding(threshold, 0.999, 128)

    assert bands * rows_per_band <= 128
    assert 1 - (1 - threshold**rows_per_band) ** bands >= 0.999


def test_raises_on_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoin(threshold=0.5, max_hashes=4)
