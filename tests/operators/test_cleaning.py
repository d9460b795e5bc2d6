"""Test outlier filtering and missing value handling."""

import numpy as np
import pytest

from plumbline.operators import grouping
from plumbline.operators.missing import (
    ModeImputer,
    filter_complete_rows,
    missing_counts,
    nullify_non_finite,
)
from plumbline.operators.outliers import (
    OutlierFilter,
    remove_outliers,
    remove_outliers_by_group,
)
from plumbline.operators.schema import feature_columns, mark_categorical
from plumbline.plans.cleaning import outliers_by_zip
from plumbline.sources.tables import read_table, create_small_table
from tests.support import by_key, physical_plan, collect_column


def test_outlier_removal_depends_on_column_order(numbers):
    df = numbers(a=[1, 2, 3, 4, 5, 6, 7, 100], b=[1, 2, 3, 4, 5, 6, 12, 13])

    assert remove_outliers(df, ["a", "b"]).count() == 6
    assert remove_outliers(df, ["b", "a"]).count() == 7


@pytest.mark.parametrize(
    ("values", "options", "kept"),
    [
        ([1, 2, 3, 4, 7], {}, [1, 2, 3, 4]),
        ([1, 2, 3, 4, 7], {"inclusive": True}, [1, 2, 3, 4, 7]),
        ([1, 2, 3, 4, 7], {"k": 0.25}, [2, 3, 4]),
        ([5, 5, 5, 5, 9], {}, []),
        ([5, 5, 5, 5, 9], {"inclusive": True}, [5, 5, 5, 5]),
        ([1, None, 2, np.nan, 3, np.inf, -np.inf], {}, [1, 2, 3]),
        ([None, np.nan], {}, []),
    ],
)
def test_outlier_removal_keeps_values_within_iqr_bounds(numbers, values, options, kept):
    df = numbers(**{"x.1": values, "g": [None] * len(values)})

    assert collect_column(remove_outliers(df, ["x.1"], **options), "x.1") == kept
    assert (
        collect_column(
            remove_outliers_by_group(df, ["x.1"], "g", "id", **options), "x.1"
        )
        == kept
    )


def test_only_small_groups_are_shuffled_and_only_once(spark):
    df = spark.range(120_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 997) g", "id a", "-id b"
    )

    small_groups_df, large_groups_df = grouping.separate_large_groups(df, "g", "id")
    filtered_df = remove_outliers_by_group(df, ["a", "b"], "g", "id")

    assert (small_groups_df.count(), large_groups_df.count()) == (80_000, 40_000)
    assert physical_plan(filtered_df).count("Exchange hashpartitioning") == 1


def test_audit_applies_training_bounds_to_new_rows(numbers):
    model = OutlierFilter(["x"]).fit(numbers(x=[1, 2, 3, 10]))

    (audit,) = model.audit(numbers(x=[-2.75, 0, 9.25, 50, np.nan])).collect()

    assert tuple(audit) == (1, "x", 5, 1.75, 4.75, -2.75, 9.25, 1, 1, 2, 1)


def test_outlier_and_completeness_filters_are_pushed_down(spark, awkward):
    tips_df = read_table(spark, awkward.folder, "tips").select("tip")

    for filtered_df in (
        remove_outliers(tips_df, ["tip"]),
        filter_complete_rows(tips_df, "tip"),
    ):
        plan = physical_plan(filtered_df)
        assert (
            "GreaterThan(tip," in plan
            and "LessThan(tip," in plan
            and "Exchange" not in plan
        )


def test_mode_ignores_missing_values_and_breaks_ties_by_smallest_value(numbers):
    df = numbers(x=[3, 3, 1, 1, 2, None, np.nan, np.nan, np.nan], none=[None] * 9)

    imputed_df = ModeImputer(["x", "none"], count_column="n").fit(df).transform(df)

    assert collect_column(imputed_df, "x") == [3, 3, 1, 1, 2, 1, 1, 1, 1]
    assert collect_column(imputed_df, "none") == [None] * 9
    assert collect_column(imputed_df, "n") == [0] * 5 + [1] * 4


def test_mode_preserves_type_and_breaks_string_ties_by_code_point(spark):
    rows = [
        (2**62 + 1, "\U0001f355", True),
        (2**62 + 2, "\uff21", False),
        (None, None, None),
    ]
    df = create_small_table(spark, rows, "big bigint, text string, flag boolean")

    modes = ModeImputer(df.columns).fit(df).modes

    assert modes == {"big": 2**62 + 1, "text": "\uff21", "flag": False}


def test_cleaning_preserves_categorical_metadata(numbers):
    df = mark_categorical(numbers(year=[1990, np.nan], x=[1, 2]), "year")

    imputed_df = ModeImputer(["year"]).fit(df).transform(nullify_non_finite(df))

    assert feature_columns(imputed_df, "id") == ["x"]


def test_missing_values_are_counted_per_column(numbers):
    counts = by_key(missing_counts(numbers(x=[1, None, np.nan, -np.inf])))

    assert counts.n_missing.to_dict() == {"id": 0, "x": 3}
