"""Test that splits have exact sizes, are random, and depend only on the key and seed."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from plumbline.operators import grouping
from plumbline.operators.splits import (
    sample_rows,
    separate_splits,
    stable_split,
    three_way_split,
    train_test_split,
)
from tests.support import by_key, physical_plan


def sizes(df) -> list[int]:
    counts = dict(df.groupBy("split").count().collect())
    return [counts.get(name, 0) for name in ("train", "validate", "test")]


@pytest.mark.parametrize(
    ("n", "test", "validate", "expected"),
    [
        (0, 0.2, 0.3, [0, 0, 0]),
        (1, 0.2, 0.3, [0, 0, 1]),
        (2, 0.2, 0.3, [0, 1, 1]),
        (10, 0.2, 0.3, [5, 3, 2]),
        (244, 0.2, 0.3, [136, 59, 49]),
        (244, 0.12, 0.12, [188, 26, 30]),
        (100, 0.07, 0, [93, 0, 7]),
        (10, 0, 1, [0, 10, 0]),
        (1_000_000, 0.2, 0.3, [560_000, 240_000, 200_000]),
    ],
)
def test_split_sizes_are_exact(spark, n, test, validate, expected):
    assert sizes(three_way_split(spark.range(n), "id", test, validate)) == expected


def test_split_supports_composite_string_keys_with_nulls(spark):
    df = spark.range(200).selectExpr(
        "IF(id < 100, string(id), NULL) AS a",
        "IF(id < 100, NULL, string(id - 100)) AS b",
    )

    assert sizes(train_test_split(df, ["a", "b"], test=0.205)) == [159, 0, 41]


@pytest.mark.parametrize("stratify", [(), "g"])
def test_split_is_independent_of_row_order_partitioning_and_integer_key_type(
    spark, stratify
):
    df = spark.range(500).withColumn("g", col("id") % 7)
    shuffled_df = (
        df.withColumn("id", col("id").cast("int")).orderBy(desc("id")).repartition(3)
    )

    expected, result = (
        by_key(train_test_split(input_df, "id", stratify=stratify))
        for input_df in (df, shuffled_df)
    )

    assert list(expected.split) == list(result.split)


def test_splits_are_uniform_over_ids_and_independent_across_seeds(spark):
    test_mask_1, test_mask_2 = (
        (
            by_key(train_test_split(spark.range(50_000), "id", seed=seed)).split
            == "test"
        ).to_numpy()
        for seed in (1, 2)
    )

    assert np.abs(test_mask_1.reshape(10, -1).mean(axis=1) - 0.2).max() < 0.02
    assert np.abs(test_mask_1.reshape(-1, 10).mean(axis=0) - 0.2).max() < 0.02
    assert abs((test_mask_1 & test_mask_2).mean() - 0.04) < 0.004


def test_split_assignment_avoids_shuffle(spark):
    splits = separate_splits(three_way_split(spark.range(100), "id"))

    assert [split_df.count() for split_df in splits] == [56, 24, 20]
    assert "Exchange" not in physical_plan(splits.train)


def test_stratified_quotas_handle_class_skew_and_ties(spark, monkeypatch, any_join):
    df = spark.range(301).selectExpr(
        "id", "IF(id < 100, NULL, IF(id < 114, -1, id)) AS g"
    )

    split_pdf = by_key(train_test_split(df, "id", stratify="g"))
    monkeypatch.setattr(grouping, "SMALL_GROUP_ROWS", 50)
    rank_search_df = train_test_split(df, "id", stratify="g")

    assert "Window" not in physical_plan(rank_search_df) and by_key(
        rank_search_df
    ).equals(split_pdf)
    test_counts = (split_pdf.split == "test").groupby(split_pdf.g.fillna(-2)).sum()
    assert len(split_pdf) == 301
    assert (test_counts.sum(), test_counts[-2], test_counts[-1]) == (61, 21, 3)


def test_stable_split_preserves_assignments_as_table_grows(spark):
    small_pdf, large_pdf = (
        by_key(stable_split(spark.range(n), "id")) for n in (1000, 5000)
    )

    assert large_pdf.head(1000).equals(small_pdf)


def test_smaller_sample_is_prefix_of_larger_sample(spark):
    df = spark.range(100_000)

    small_sample, large_sample = (
        list(by_key(sample_rows(df, "id", n)).id) for n in (10, 300)
    )

    assert len(set(large_sample)) == 300 and large_sample[:10] == small_sample
    assert list(by_key(sample_rows(df, "id", 10, seed=1)).id) != small_sample


def test_split_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        train_test_split(spark.range(5), "id", test=20)
