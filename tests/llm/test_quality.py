"""Tests for the quality classifier using reference implementations and held-out documents."""

import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm import quality
from plumbline.llm.models import quality_features as features
from plumbline.llm.models.factorization import Machine, SparseRows
from plumbline.llm.quality import QualityClassifier, QualityModel
from plumbline.llm.support import texts as text_support
from plumbline.sources.tables import create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, generate_words, words_of
from tests.support import assert_close

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(word + "###" for word in words),
    lambda words: "!! ".join(words).upper(),
    lambda words: "\n".join([" ".join(words[:6]) + "."] * 9),
    lambda words: " ".join(words[:1] * 40) + ".",
)

ROWS = SparseRows(
    np.array([0, 3, 4, 8]), np.array([0, 2, 5, 1, 0, 1, 3, 5]), np.linspace(-1, 2, 8)
)


def make_labels(spark, rows):
    return create_small_table(spark, rows, "doc_id long, quality int")


def extract_features(texts: list) -> SparseRows:
    return features.quality_features(
        pa.array(texts, pa.utf8()), np.zeros((len(texts), 1), int)
    )


def reference_counts(text: str) -> dict[str, int]:
    raw = text.encode()
    words = [w.encode().lower() for w in words_of(text)]
    lines = re.findall(rb"[^\r\n]+", raw)
    patterns = {
        "capitals": rb"[A-Z]",
        "digits": rb"\d",
        "punctuation": rb"""[.,;:!?'"()-]""",
        "symbols": rb"[#$%&*+/<=>@[\\\]^_`{|}~]",
        "spaces": rb"\s",
    }
    return {
        name: len(re.findall(pattern, raw)) for name, pattern in patterns.items()
    } | {
        "bytes": len(raw),
        "words": len(words),
        "short_words": sum(len(word) <= 3 for word in words),
        "long_words": sum(len(word) > 20 for word in words),
        "repeated_words": len(words) - len(set(words)),
        "top_word": max(Counter(words).values(), default=0),
        "lines": len(lines),
        "unfinished_lines": sum(line[-1] not in b'.!?"' for line in lines),
        "repeated_lines": len(lines) - len(set(lines)),
    }


def test_linear_time_score_matches_pairwise_sum():
    parameters = np.random.default_rng(0).normal(size=(4, 6))

    margins = Machine(parameters).margins(ROWS)

    for margin, start, end in zip(margins, ROWS.offsets, ROWS.offsets[1:]):
        terms = [
            parameters[:, ROWS.features[i]] * ROWS.values[i] for i in range(start, end)
        ]
        interactions = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        assert_close(margin, sum(term[0] for term in terms) + interactions)


def test_gradient_matches_finite_differences():
    parameters = np.random.default_rng(1).normal(size=(3, 6))
    labels = np.array([1, 0, 0.5])

    def loss(weights: np.ndarray) -> float:
        margins = Machine(weights).margins(ROWS)
        return np.sum(np.logaddexp(0, margins) - labels * margins)

    active_features, gradient = Machine(parameters).gradient(ROWS, labels)

    deltas = 1e-6 * np.eye(18).reshape(18, 3, 6)
    numerical_gradient = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6 for delta in deltas
    ]
    assert active_features.tolist() == [0, 1, 2, 3, 5]
    assert_close(
        gradient, np.reshape(numerical_gradient, (3, 6))[:, active_features], atol=1e-7
    )


@pytest.mark.parametrize("page_bytes", [100, 2**21])
def test_features_match_reference_counts_regardless_of_page_size(
    monkeypatch, page_bytes
):
    monkeypatch.setattr(text_support, "PAGE_BYTES", page_bytes)
    texts = [*EDGE_CASE_TEXTS, "Twice 12% said.\r\nand again\n" * 30, "And and AND\n\n"]

    actual = extract_features(texts)

    for i, text in enumerate(texts):
        row, counts = actual.take(np.array([i])), reference_counts(text or "")
        word_values, other_values = np.split(
            row.values, [np.sum(row.features < features.WORD_BUCKETS)]
        )
        term_counts = Counter(word.encode().lower() for word in words_of(text)).values()
        assert_close(
            sorted(word_values**2 * counts["words"]), sorted(term_counts), rtol=1e-6
        )
        ratios = [min(counts[a] / max(counts[b], 1), 1) for a, b in features.STATISTICS]
        assert_close(other_values[: len(ratios)] ** 2, ratios, rtol=1e-6)


def test_working_memory_does_not_grow_with_text_length():
    line = " ".join(generate_words(200, 0)) + ".\n"
    peaks = []
    for megabytes in (6, 24):
        texts = pa.array([line * (megabytes * 2**20 // len(line))])
        tracemalloc.start()
        features.quality_features(texts, np.zeros((1, 1), int))
        peaks.append(tracemalloc.get_traced_memory()[1] - texts.nbytes)
        tracemalloc.stop()

    assert peaks[1] < 1.1 * peaks[0]


def test_filters_held_out_low_quality_docs_regardless_of_partitioning(
    spark, corpus, monkeypatch, tmp_path
):
    monkeypatch.setattr(quality, "SHARD_ROWS", 150)
    is_good = [i % 5 > 0 for i in range(600)]
    texts = [
        " ".join(words) + "." if good else TEXT_CORRUPTIONS[i % 4](words)
        for i, good in enumerate(is_good)
        for words in [generate_words(30 + i % 90, i)]
    ]
    docs = corpus(texts)
    labels = make_labels(spark, enumerate(map(int, is_good[:400])))

    model = QualityClassifier(epochs=4).fit(docs, labels)

    model.save(f"{tmp_path}/model")
    filtered_df = QualityModel.load(f"{tmp_path}/model").clean(docs, 0.3)
    assert filtered_df.columns == docs.columns
    assert sorted(collect_by_id(filtered_df)) == np.flatnonzero(is_good).tolist()
    refitted_model = QualityClassifier(epochs=4).fit(docs.repartition(5), labels)
    assert_close(refitted_model.machine.parameters, model.machine.parameters, atol=1e-5)


def test_learns_word_metadata_interactions_that_linear_model_cannot(spark, corpus):
    topics = ("recipe flour oven", "kernel driver patch")
    sources = ("cooking", None)
    rows = [
        (i, " ".join([topics[i % 2]] * 3 + generate_words(3, i)), sources[i // 2 % 2])
        for i in range(400)
    ]
    is_on_topic = [int(i % 2 == i // 2 % 2) for i in range(400)]
    docs = corpus(rows)
    labels = make_labels(spark, enumerate(is_on_topic[:300]))

    def compute_held_out_accuracy(rank: int) -> float:
        model = QualityClassifier("source", rank, epochs=4).fit(docs, labels)
        scores = collect_by_id(model.transform(docs))
        return np.mean(
            [(scores[i].score > 0.5) == is_on_topic[i] for i in range(300, 400)]
        )

    assert (
        compute_held_out_accuracy(rank=8) == 1
        and compute_held_out_accuracy(rank=0) < 0.8
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [
            (0, 1),
            (0, 0),
            (1, 1),
            (1, 1),
            (2, None),
            (None, 0),
            (999, 0),
            (3, 7),
            (4, 0),
        ],
    ],
    ids=["none", "odd"],
)
def test_scores_all_edge_case_rows(spark, corpus, labels):
    docs = corpus(
        [*EDGE_CASE_TEXTS, (3, "one"), (None, "one", None), (50, "long " * 700_000)]
    )

    model = QualityClassifier(epochs=1).fit(docs, make_labels(spark, labels))
    rows = (
        model.transform(docs)
        .selectExpr("left(ifnull(text, ''), 9) AS text", "score")
        .collect()
    )

    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert len({row for row in rows if row.text in ("", "one")}) == 2
    assert labels or {row.score for row in rows} == {0.5}
    empty_model = QualityClassifier().fit(corpus([]), make_labels(spark, labels))
    assert empty_model.transform(corpus([])).count() == 0
