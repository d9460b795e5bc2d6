"""Tests for the splitting and sampling jobs."""

import math

import numpy as np

from plumbline.plans import splitting
from plumbline.sources.store import Store
from tests import brute_force
from tests.support import by_key


def test_two_way_split_has_exact_sizes(spark, tables, tmp_path):
    result = by_key(splitting.two_way_split(spark, tables.folder, tmp_path))

    bills = tables.frame("tips")
    assert result[["total_bill", "tip"]].equals(bills[["total_bill", "tip"]])
    assert result.split.value_counts().to_dict() == brute_force.split_sizes(
        len(bills), 20, 0
    )
    assert by_key(Store(spark, tmp_path).read("sets")).equals(
        bills.assign(split=result.split)
    )


def test_stratified_split_allocates_zip_quotas_by_largest_remainder(spark, tables):
    result = by_key(splitting.stratified_split(spark, tables.folder))

    properties = tables.frame("properties_2017")
    assert result.regionidzip.equals(properties.regionidzip)
    n_test = math.ceil(len(properties) / 5)
    strata = (
        (result.split == "test")
        .groupby(result.regionidzip, dropna=False)
        .agg(["size", "sum"])
    )
    base_quota, remainder = np.divmod(n_test * strata["size"], len(properties))
    extra = strata["sum"] - base_quota
    assert strata["sum"].sum() == n_test
    assert set(extra) == {0, 1}
    assert remainder[extra == 1].min() >= remainder[extra == 0].max()


def test_hash_split_is_consistent_per_parcel_across_sources(spark, tables):
    result = by_key(
        splitting.stable_hash_split(spark, tables.folder), "origin", "parcelid"
    ).split

    assert list(result["roll"].index) == list(tables.frame("properties_2017").index)
    revised_ids = set(tables.frame("property_revisions").parcelid)
    assert list(result["revisions"].index) == sorted(revised_ids)
    assert result.groupby("parcelid").nunique().max() == 1
    n = len(result["roll"])
    for name, fraction in {"train": 0.56, "validate": 0.24, "test": 0.2}.items():
        assert abs((result["roll"] == name).mean() - fraction) < 4 * math.sqrt(
            fraction * (1 - fraction) / n
        )


def test_sample_has_distinct_parcels_and_preserves_values(spark, tables):
    sample = by_key(splitting.exploration_sample(spark, tables.folder))

    properties = tables.frame("properties_2017")
    assert list(sample.index) == list(range(1, min(5000, len(properties)) + 1))
    assert sample.parcelid.is_unique
    sample_by_parcel = sample.set_index("parcelid")
    assert sample_by_parcel.equals(
        properties.loc[sample_by_parcel.index, sample_by_parcel.columns]
    )
    assert abs(np.corrcoef(sample.index, sample.parcelid)[0, 1]) < 4 / math.sqrt(
        len(sample)
    )
