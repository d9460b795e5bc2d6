"""Test the pigeonhole-based similarity join against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from plumbline.llm import embedding_dedup
from plumbline.llm.embedding_dedup import CosineJoin
from plumbline.sources.tables import create_small_table
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_by_id, connected_components
from tests.support import by_key, traffic


@pytest.fixture
def embeddings(spark):
    def build(rows):
        df = create_small_table(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
        return df.select(
            "*", *[lit(1).alias(name) for name in (*CONFLICTING_COLUMNS, "vector")]
        )

    return build


def clustered(dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate clustered vectors, their labels and their within-label cosine similarities.

    Some vectors are exact duplicates, and many similarities fall on each side of the 0.93 threshold.
    """
    rng = np.random.default_rng(dims)
    centers = rng.normal(size=(6, dims))[rng.choice(6, 360, p=[0.5, *[0.1] * 5])]
    vectors = (centers + 0.28 * rng.normal(size=centers.shape)) * rng.uniform(
        1, 9, (360, 1)
    )
    vectors[300:] = vectors[0]
    labels = rng.choice(2, 360, p=[0.8, 0.2])
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        vectors,
        labels,
        np.where(labels[:, None] == labels, normalized @ normalized.T, 0),
    )


def assert_exact_components(embeddings, dims: int):
    vectors, labels, similarities = clustered(dims)
    ids = np.random.default_rng(0).permutation(360).tolist()

    df = embeddings(zip(ids, vectors.tolist(), labels.tolist()))
    result = collect_by_id(CosineJoin().components(df), "vec_id")

    expected = connected_components(ids, similarities >= 0.93)
    assert {
        key: (row.n_links, row.component_id) for key, row in result.items()
    } == expected


def test_components_and_link_counts_match_brute_force(embeddings):
    assert_exact_components(embeddings, 64)


def test_sliced_join_with_uneven_blocks_matches_brute_force(
    embeddings, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "SLICE_VALUES", 25 * 21)

    assert_exact_components(embeddings, 21)


def test_sliced_large_label_group_matches_brute_force(embeddings, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SLICE_VALUES", 50 * 64)

    assert_exact_components(embeddings, 64)


def test_label_group_spanning_multiple_sweeps_keeps_all_links_with_bounded_shuffle(
    spark, embeddings
):
    vectors = np.random.default_rng(0).normal(size=(12_000, 16))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    df = embeddings((i, vector, 0) for i, vector in enumerate(vectors.tolist()))

    with traffic(spark) as metrics:
        result = by_key(CosineJoin().components(df))

    expected = [
        (batch @ normalized.T >= 0.93).sum(axis=1) - 1
        for batch in np.split(normalized, 24)
    ]
    assert (
        result.n_links.tolist() == np.concatenate(expected).tolist()
        and result.n_links.any()
    )
    assert metrics.shuffled_bytes < 3 * vectors.nbytes


def test_pairs_report_exact_cosine_similarity_without_labels(embeddings):
    vectors = clustered(16)[0][:100]
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    df = embeddings([(i, vector, i) for i, vector in enumerate(vectors.tolist())])

    pairs = sorted(CosineJoin(0.95, label_col=None).pairs(df).collect())

    expected_pairs = np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1))
    assert (
        pairs
        == [
            (a, b, pytest.approx(normalized[a] @ normalized[b]))
            for a, b in expected_pairs
        ]
        != []
    )


def test_invalid_vectors_are_unmatched_and_extreme_magnitudes_match_by_direction(
    embeddings,
):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    singletons = (
        [(v, 0) for v in invalid_vectors * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 0)]
    )
    rows = [(10 + i, vector, label) for i, (vector, label) in enumerate(singletons)]
    rows += [(1, [1.0, 2.0], 0)] * 2 + [
        (2, [1e300, 2e300], 0),
        (3, [1e-300, 2e-300], 0),
    ]

    result = collect_by_id(
        CosineJoin().components(embeddings([*rows, (None, [1.0, 2.0], 0)])), "vec_id"
    )

    assert [result.pop(key)[1:] for key in (1, 2, 3)] == [
        (2, 1, True),
        (2, 1, False),
        (2, 1, False),
    ]
    assert len(result) == len(singletons) + 1
    assert all(row == (key, 0, key, True) for key, row in result.items())


def test_similarity_threshold_is_inclusive(embeddings):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.000001], 0)]

    assert CosineJoin(0.8).pairs(embeddings(rows)).collect() == [(1, 2, 0.8)]


def test_empty_input_returns_no_components(embeddings):
    assert CosineJoin().components(embeddings([])).collect() == []
