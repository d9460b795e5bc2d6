"""Tests for caching, quarantine, filter pushdown and schema validation in the acquisition jobs."""

from pathlib import Path

import pytest

from plumbline.plans import acquisition
from plumbline.plans.homes import prepare_homes
from plumbline.sources.store import Store
from tests import made_up_tables
from tests.support import assert_same_rows, physical_plan


def test_missing_required_columns_raise_descriptive_error(spark, tmp_path):
    tables = made_up_tables.awkward()
    tables["properties_2017"] = tables["properties_2017"].drop_columns(
        ["fips", "yearbuilt"]
    )
    made_up_tables.write_all(tables, tmp_path)

    with pytest.raises(
        ValueError, match=r"properties_2017 lacks .*\['yearbuilt', 'fips'\]"
    ):
        acquisition.acquire_homes(spark, str(tmp_path))


def test_land_use_filter_is_pushed_down_without_join(spark, awkward):
    roll, land_uses = (
        spark.read.parquet(f"{awkward.folder}/{name}.parquet")
        for name in ("properties_2017", "propertylandusetype")
    )
    plan = physical_plan(acquisition.select_homes(roll, land_uses))

    assert "In(propertylandusetypeid" in plan
    assert "Join" not in plan and "propertyzoningdesc" not in plan


def test_malformed_lines_are_quarantined_unchanged(spark, tables, tmp_path):
    acquisition.load_cache_files(spark, tables.folder, tmp_path)

    line_kinds = tables.defined("classified_lines").drop_columns("numbers")
    lines = tables.query("FROM cache_lines").join(line_kinds, ["file_name", "line_no"])
    bad_lines = lines.filter(
        [kind == "bad" for kind in lines["kind"].to_pylist()]
    ).drop_columns("kind")
    assert bad_lines.num_rows > 0
    assert_same_rows(Store(spark, tmp_path).read("quarantine"), bad_lines)


def test_jobs_cache_one_copy_per_file_format(spark, awkward, tmp_path):
    for job in [acquisition.acquire_homes, prepare_homes] * 2:
        job(spark, awkward.folder, tmp_path)

    cached_copies = {(file.parent, file.suffix) for file in tmp_path.rglob("part-*")}
    assert sorted(suffix for _, suffix in cached_copies) == [".csv", ".parquet"]
