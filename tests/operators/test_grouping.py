"""Test per-group joins and rankings on skewed data."""

import pytest
from pyspark.sql.functions import count, desc, spark_partition_id

from plumbline.operators import grouping
from plumbline.operators.grouping import join_per_group, latest_per_key, top_per_group
from tests.support import by_key, physical_plan, settings


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, a third of which have a null group key."""
    return spark.range(9000).selectExpr("id", "IF(id % 3 = 0, NULL, id % 1000) AS g")


def count_by_group(df):
    return df.groupBy("g").agg(count("*").alias("_n"))


def test_join_per_group_matches_each_row_exactly_once(skewed, any_join):
    joined = by_key(join_per_group(skewed, count_by_group(skewed), "g", "id"))

    assert list(joined.index) == list(range(9000))
    assert (joined._n == joined.groupby("g", dropna=False)._n.transform("size")).all()


def test_shuffle_join_spreads_hot_key_across_all_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(grouping, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(grouping, "ROWS_PER_SLICE", 30)
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }

    with settings(spark, shuffle_conf):
        joined_df = join_per_group(skewed, count_by_group(skewed), "g", "id")
        partition_sizes = by_key(joined_df.groupBy(spark_partition_id()).count())[
            "count"
        ]

    assert (
        len(partition_sizes) == 8
        and partition_sizes.max() < 1.3 * partition_sizes.mean()
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = physical_plan(top_per_group(skewed, "g", ["id"], 3, "rank"))

    assert "row_number(), 3, Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("k", [2, 1500])
def test_top_rows_per_group(skewed, k):
    top_rows = by_key(top_per_group(skewed, "g", [desc("id")], k, "place"))

    ranks = by_key(skewed).groupby("g", dropna=False).cumcount(ascending=False) + 1
    assert top_rows.place.to_dict() == ranks[ranks <= k].to_dict()


def test_latest_per_key_keeps_latest_row_and_breaks_ties_by_secondary_column(numbers):
    df = numbers(key=[1, 1, 1, None, None], at=[2, 2, 1, 5, 4])

    assert {row.id for row in latest_per_key(df, "key", ["at", "id"]).collect()} == {
        1,
        3,
    }
