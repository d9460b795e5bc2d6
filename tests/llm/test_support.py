"""Tests for the utilities shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id

from plumbline.llm.support import bloom, components
from plumbline.llm.support.arrays import GOLDEN_RATIO_64, hash_runs, mix
from plumbline.llm.support.hash_table import HashTable, KeyIndexer
from plumbline.llm.support.tables import (
    skew_safe_join,
    add_row_offsets,
    deduplicate_by_id,
)
from plumbline.llm.support.texts import Texts
from plumbline.sources.tables import create_small_table
from tests.llm.corpora import connected_components, words_of
from tests.support import settings


@given(st.lists(st.none() | st.text("ab é\n\t\x00 ", max_size=60), max_size=8))
def test_words_match_reference_and_map_one_to_one_to_hashes(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    actual = words.strings(np.arange(len(words.starts)))

    assert actual == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_run_hashes_are_position_independent():
    values = np.random.default_rng(0).integers(0, 2, 3000)
    runs = [tuple(values[start : start + 8]) for start in range(2990)]

    hashes = hash_runs(mix(values), np.arange(2990), 8)

    assert len(set(zip(runs, hashes))) == len(set(runs)) == len(set(hashes))


def test_hash_table_finds_only_inserted_keys():
    keys = mix(np.arange(100_000))

    table = HashTable.of(keys[:65_536])

    assert table.get(keys).tolist() == [
        *range(65_536),
        *[HashTable.MISSING] * (100_000 - 65_536),
    ]


def test_colliding_keys_get_distinct_indices():
    high_bits = np.random.default_rng(0).integers(0, 60, 500).astype(np.uint64)
    keys = np.stack([high_bits * GOLDEN_RATIO_64, high_bits], axis=1)
    indexer = KeyIndexer(100)

    indices, first_positions = indexer.add(keys)

    assert (
        len(first_positions) == len(set(high_bits))
        and (keys[first_positions][indices] == keys).all()
    )
    assert (indexer.get(keys) == indices).all() and len(indexer.add(keys)[1]) == 0
    assert (indexer.get(keys + np.uint64(1)) == KeyIndexer.MISSING).all()


def test_connected_components_of_path_star_and_random_graphs_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    rng = np.random.default_rng(1)
    path = rng.permutation(60)
    edges = [*zip(path, path[1:]), *[(199, i) for i in range(100, 199)]]
    edges += [(a, b) for a, b in rng.integers(200, 400, (120, 2)) if a != b]
    adjacency = np.zeros((400, 400), bool)
    adjacency[tuple(np.transpose(edges))] = True
    rows = [(int(max(edge)), int(min(edge))) for edge in edges]

    result_df = components.connected_components(
        create_small_table(spark, rows, "id long, parent long")
    )

    expected = connected_components(list(range(400)), adjacency | adjacency.T)
    assert sorted(result_df.collect()) == [
        (i, root) for i, (_, root) in expected.items() if root < i
    ]


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(500).select((col("id") * 37 % 500).alias("value"))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        rows = add_row_offsets(df, desc("value"), "number").collect()

    assert sorted(rows) == [(value, 499 - value) for value in range(500)]


def test_deduplicate_keeps_one_row_per_id_and_all_null_ids(corpus):
    docs = corpus(
        [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d"), (None, "d")]
    )

    deduped_df = deduplicate_by_id(docs, "doc_id", "text")

    assert deduped_df.columns == docs.columns
    assert sorted(row.text for row in deduped_df.collect()) == ["b", "c", "d", "d"]


def test_skewed_join_key_is_spread_across_partitions(spark, no_broadcasts):
    skewed_df = spark.range(1200).selectExpr("id", "IF(id < 800, 0, id) AS value")
    lookup_df = spark.range(0, 1200, 2).selectExpr("id AS value", "id + 1 AS found")

    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = skew_safe_join(skewed_df, lookup_df, "value", "id", "left")
        rows = joined_df.select(
            "id", "found", spark_partition_id().alias("task")
        ).collect()

    expected = [1] * 800 + [None if i % 2 else i + 1 for i in range(800, 1200)]
    assert sorted(joined_df.columns) == ["found", "id", "value"]
    assert [row.found for row in sorted(rows)] == expected
    assert np.bincount([row.task for row in rows]).max() < 400


def test_star_graph_resolves_to_smallest_id_without_broadcasts(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    edges_df = spark.range(1, 100).selectExpr("id", "bigint(id > 1) AS parent")

    result_df = components.connected_components(edges_df)

    assert sorted(result_df.collect()) == [(i, 0) for i in range(1, 100)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    # Match the load factor of the full-size filter with ten million members.
    monkeypatch.setattr(bloom, "BLOCKS", 64)
    df = spark.range(-1, 100_000).selectExpr(
        "id", "IF(id < 0, NULL, xxhash64(id)) AS hash"
    )

    flagged_df = bloom.flag_possible_members(
        df, df.where("id < 10000"), "hash", "passes"
    )

    matched_ids = {row.id for row in flagged_df.where("passes").collect()}
    assert flagged_df.columns == ["id", "hash", "passes"]
    assert matched_ids >= set(range(10_000)) and -1 not in matched_ids
    assert len(matched_ids) - 10_000 < 0.015 * 90_000
