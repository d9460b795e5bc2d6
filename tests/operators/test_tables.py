"""Test column selection, joins and table profiling."""

import numpy as np
import pytest

from plumbline.operators import profiling, relational, schema
from plumbline.sources.tables import create_small_table
from tests.support import assert_close, by_key, collect_column


@pytest.mark.parametrize(
    "step",
    [
        lambda df: schema.select_columns(df, ["x", "typo"]),
        lambda df: schema.drop_columns(df, "typo"),
        lambda df: schema.rename_columns(df, {"typo": "y"}),
        lambda df: schema.mark_categorical(df, "typo"),
        lambda df: schema.features_and_target(df, "id", "typo"),
    ],
)
def test_unknown_column_raises_value_error(numbers, step):
    with pytest.raises(ValueError, match=r"lacks the columns \['typo'\]"):
        step(numbers(x=[1]))


def test_features_include_only_non_categorical_numeric_columns(spark):
    schema_ddl = "id int, `a.b` decimal(5, 2), text string, code int, leak float, y double, on date"
    df = schema.mark_categorical(create_small_table(spark, [], schema_ddl), "code")

    features_df, target_df = schema.features_and_target(df, "id", "y", exclude="leak")

    assert (features_df.columns, target_df.columns) == (["id", "a.b"], ["id", "y"])


@pytest.mark.parametrize("max_inlined", [0, 100])
def test_flags_members_with_join_or_inlined_values(numbers, max_inlined):
    df = numbers(k=[1, 2, None, 3])
    members_df = numbers(k=[3, 1, 1, None])

    flagged_df = relational.flag_members(df, members_df, "k", "found", max_inlined)

    assert flagged_df.columns == ["id", "k", "found"]
    assert collect_column(flagged_df, "found") == [True, False, False, True]


def test_describe_computes_summary_statistics(numbers):
    df = numbers(x=[1, 2, 3, 10, np.nan], same=[0.1] * 5, one=[None] * 4 + [7])

    summary = by_key(profiling.describe(df, ["x", "same", "one"])).loc[:, "n_present":]

    assert_close(summary.loc["x"], [4, 4, 4.0824829046, 1, 1.75, 2.5, 4.75, 10, 9])
    assert list(summary.loc["same"]) == [5, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1, 0]
    assert_close(summary.loc["one"], [1, 7, np.nan, 7, 7, 7, 7, 7, 0])


@pytest.mark.parametrize("slots", [profiling.LEVEL_SLOTS, 2])
def test_features_with_at_most_eight_distinct_values_are_categorical(
    numbers, monkeypatch, slots
):
    monkeypatch.setattr(profiling, "LEVEL_SLOTS", slots)
    df = numbers(eight=[*range(8), -0.0, np.nan], nine=[*range(9), 0], none=[None] * 10)

    assert profiling.profile_features(df, ["eight", "nine", "none"]) == [
        profiling.Feature("eight", 0, 7, 8),
        profiling.Feature("nine", 0, 8, None),
        profiling.Feature("none", None, None, 0),
    ]


def test_equally_frequent_values_share_a_rank(numbers, any_join):
    df = numbers(x=[0, -0.0, 0, 1, 1, 2, 2, *range(3, 23), None, np.nan, np.inf, None])

    counts_df = profiling.value_counts(df, ["x"], keep_missing=False)
    ranks = by_key(
        profiling.rank_by_frequency(counts_df), "number_value"
    ).frequency_rank

    assert list(ranks) == [1, 2, 2] + [4] * 20
