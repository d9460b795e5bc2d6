"""Tests for Karmarkar-Karp differencing and shard assignment invariants."""

import numpy as np
import pandas as pd
import pytest

from plumbline.llm import sharding
from plumbline.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS


def shard_bytes(corpus, texts: list, n_shards: int) -> pd.Series:
    """Return bytes per shard after checking sizes, slots and co-location of duplicate texts."""
    assignments = (
        assign_shards(corpus(texts), n_shards).toPandas().sort_values("doc_id")
    )

    assert assignments["doc_id"].tolist() == list(range(len(texts)))
    assert assignments["size"].tolist() == [
        len((text or "").encode()) + 1 for text in texts
    ]
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    groups = assignments.assign(text=[text or "" for text in texts]).groupby("text")
    assert (groups["shard"].nunique() == 1).all()
    assert (groups["slot"].max() - groups["slot"].min() + 1 == groups.size()).all()
    return assignments.groupby("shard")["size"].sum()


def make_distinct_texts(n: int) -> list[str]:
    sizes = np.random.default_rng(0).lognormal(4, 1, n).astype(int)
    return [f"{i}" + "x" * size for i, size in enumerate(sizes)]


@pytest.mark.parametrize(
    ("sizes", "k", "sums"),
    [
        ([8, 7, 6, 5, 4], 2, [16, 14]),
        ([8, 7, 6, 5, 4], 3, [11, 11, 8]),
        ([3, 3], 4, [3, 3]),
        ([], 2, []),
    ],
)
def test_differencing_matches_known_partitions(sizes, k, sums):
    assert [
        sum(sizes[i] for i in members)
        for members in partition_by_differencing(sizes, k)
    ] == sums


@pytest.mark.parametrize("k", [2, 3, 8])
def test_differencing_matches_reference_implementation(k):
    sizes = np.random.default_rng(k).integers(1, 10**12, 60).tolist()
    partitions = [np.array([size, *[0] * (k - 1)]) for size in sizes]
    while len(partitions) > 1:
        *partitions, second_widest, widest = sorted(partitions, key=np.ptp)
        partitions.append(np.sort(widest) + np.sort(second_widest)[::-1])

    actual = partition_by_differencing(sizes, k)

    assert sorted(sum(actual, [])) == list(range(60))
    assert [sum(sizes[i] for i in members) for members in actual[::-1]] == sorted(
        partitions[0]
    )


def test_very_long_text_gets_dedicated_shard(corpus):
    assert shard_bytes(corpus, ["é" * 3_000_000, "a", "bc"], 2).tolist() == [
        6_000_001,
        5,
    ]


def test_multilevel_partitioning_balances_shards_with_large_duplicate_group(
    corpus, monkeypatch
):
    monkeypatch.setattr(sharding, "BLOCK_ITEMS", 100)

    sizes = shard_bytes(
        corpus, make_distinct_texts(4000) + ["copy" * 20] * 400 + EDGE_CASE_TEXTS, 8
    )

    assert sizes.index.tolist() == list(range(8))
    assert sizes.max() - sizes.min() <= 10


def test_skewed_duplicate_group_gets_dedicated_shard(corpus, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ITEMS", 200)

    skewed_size, *other_sizes = shard_bytes(
        corpus, make_distinct_texts(2000) + ["y" * 99] * 1000, 8
    )

    assert skewed_size == 100_000
    assert max(other_sizes) - min(other_sizes) <= 10


def test_write_preserves_edge_case_rows_and_columns(spark, corpus, tmp_path):
    docs = corpus(
        [(1, "same"), (1, "same"), (None, "same"), (None, None), (2, "other")]
    )

    write_shards(docs, str(tmp_path / "shards"), 8)

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assignments = written_df.select("shard", "slot").collect()
    assert sorted(assignments) == [(0, 0), (0, 1), (0, 2), (1, 0), (2, 0)]
    assert sorted(written_df.select("row.*").collect(), key=str) == sorted(
        docs.collect(), key=str
    )


def test_empty_corpus_returns_no_assignments(corpus):
    assert assign_shards(corpus([]), 8).collect() == []
