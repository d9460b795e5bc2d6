"""Tests for the cube sampling invariants and the resulting source mixes."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from plumbline.llm import mixing
from plumbline.llm.mixing import (
    LANDING_ROWS,
    SourceMixer,
    run_flight_phase,
    run_landing_phase,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.lognormal(3, 1, 60).round(-1)
    probs = rng.uniform(0.05, 0.95, 60)

    samples = np.array([run_flight_phase(probs, sizes, rng) for _ in range(1500)])

    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= LANDING_ROWS
    assert np.allclose(samples.sum(axis=1), probs.sum())
    assert np.allclose(samples @ sizes, probs @ sizes)
    assert np.abs(samples.mean(axis=0) - probs).max() < 0.05


def test_landing_phase_selects_rounding_that_meets_target():
    sizes = np.array([10.0, 7, 4, 1, 100])
    probs = np.array([0.5, 0.5, 0.5, 0.5, 1])

    roundings = {
        tuple(run_landing_phase(probs, sizes, 0, np.random.default_rng(seed)))
        for seed in range(20)
    }

    assert roundings == {(1, 0, 0, 1, 1), (0, 1, 1, 0, 1)}


def test_small_sources_get_optimal_rounding_of_reference_targets(corpus):
    sizes = np.random.default_rng(2).integers(1, 50, (4, 7)) * [[1], [30], [2], [9]]
    rows = [
        (7 * s + i, "w " * size, "abcd"[s]) for (s, i), size in np.ndenumerate(sizes)
    ]
    weights = np.array([5, 2, 1, 5])
    caps = 3 * sizes.sum(axis=1)
    targets = sizes.sum() * weights / weights.sum()
    while excess := np.maximum(targets - caps, 0).sum():
        uncapped_weights = weights * (targets < caps)
        targets = (
            np.minimum(targets, caps)
            + excess * uncapped_weights / uncapped_weights.sum()
        )

    plan = SourceMixer([5, 2, 1]).plan(corpus(rows)).toPandas().groupby("source")

    assert plan.target.first().tolist() == pytest.approx(targets)
    for doc_sizes, target, sampled_size in zip(sizes, targets, plan.taken.sum()):
        totals = (
            np.array(list(product([0, 1], repeat=7))) + target // doc_sizes.sum()
        ) @ doc_sizes
        assert abs(sampled_size - target) <= max(
            np.abs(totals - target).min() + 1e-6, 1e-4 * target
        )


def test_targets_use_code_point_order_and_redistribute_excess(corpus):
    sizes = {"B": 10, "a": 60, "é": 500, None: 430, "z": 0}
    docs = corpus(
        [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())]
    )

    plan = SourceMixer([5, 2, 1]).plan(docs).collect()

    # B, a and z are capped; é and null split the remaining 790 words in a 5:2 ratio.
    expected = {"B": 30, "a": 180, "z": 0, "é": 790 * 5 / 7, None: 790 * 2 / 7}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert {row.source: row.copies for row in plan} == {
        "B": 3,
        "a": 3,
        "z": 0,
        "é": 1,
        None: 1,
    }


def test_totals_are_balanced_regardless_of_partitioning(
    corpus, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    texts = [
        "w " * size for size in rng.lognormal(3, 1, 3000).astype(int)
    ] + EDGE_CASE_TEXTS
    sources = rng.choice(["a", "b", "hot", None], len(texts), p=[0.2, 0.2, 0.45, 0.15])
    rows = list(zip(range(len(texts)), texts, sources))

    plan, repartitioned_plan = (
        SourceMixer([5, 2, 1])
        .plan(docs)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
        for docs in (corpus(rows), corpus(rows[::-1]).repartition(5))
    )

    assert plan.equals(repartitioned_plan)
    assert plan["size"].tolist() == [len(words_of(text)) for text in texts]
    for _, source in plan.groupby("source", dropna=False):
        rate = source["target"].iloc[0] / source["size"].sum()
        assert source["taken"].sum() == pytest.approx(
            source["target"].iloc[0], rel=0.01
        )
        assert abs(source["copies"].sum() - rate * len(source)) < LANDING_ROWS / 2
        assert source["copies"].between(np.floor(rate), np.ceil(rate)).all()


def test_mix_upsamples_whole_rows_with_null_and_duplicate_ids(corpus):
    long_text = "w " * 200_000
    rows = [
        (1, "x", "a"),
        (1, "x", "a"),
        (None, "y", "a"),
        (2, None, "a"),
        (3, long_text, "b"),
    ]
    docs = corpus([*rows, (4, long_text, "unwanted")])

    mixed_df = SourceMixer({"a": 1, "b": 1}).mix(docs)

    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row[:3] for row in mixed_df.collect()) == dict(
        zip(rows[1:], [6, 3, 3, 2])
    )


def test_empty_corpus_returns_empty_mix(corpus):
    assert SourceMixer([1]).mix(corpus([])).collect() == []


@pytest.mark.parametrize("weights", [[], [1, -1], {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        SourceMixer(weights)
