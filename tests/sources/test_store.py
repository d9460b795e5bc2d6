"""Tests that table overwrites and appends are atomic."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import count
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, xxhash64

from plumbline.operators.schema import feature_columns, mark_categorical
from plumbline.sources import files
from plumbline.sources.keyed_table import KeyedTable
from plumbline.sources.scratch import get_checkpoint_folder
from plumbline.sources.store import CSV, PARQUET, Store, WriteConflict
from plumbline.sources.tables import create_small_table


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path)


def with_write_failure(df):
    """Return `df` with a failing assertion so that writing it raises an error."""
    return df.where(
        assert_true(xxhash64(*df.columns) == 0, "stopped on purpose").isNull()
    )


def test_failed_write_preserves_previous_version(spark, store):
    original_df = store.write("t", spark.range(3))

    for write in (store.write, store.append):
        with pytest.raises(Exception, match="stopped on purpose"):
            write("t", with_write_failure(spark.range(9)))
        assert store.read("t").count() == 3

    assert store.append("t", spark.range(2)).count() == 5
    assert store.write("t", spark.range(1)).count() == 1
    assert original_df.count() == 3


def test_raises_on_missing_table_or_schema_mismatch(spark, store):
    store.write("t", spark.range(1))

    with pytest.raises(FileNotFoundError, match="no complete 'other'"):
        store.read("other")
    with pytest.raises(ValueError, match="cannot append"):
        store.append("t", spark.range(1).toDF("renamed"))


@pytest.mark.parametrize("file_format", [PARQUET, CSV])
def test_column_roles_are_persisted(numbers, store, file_format):
    store.write("t", mark_categorical(numbers(code=[1], x=[2]), "code"), file_format)

    assert feature_columns(store.read("t"), "id") == ["x"]


def test_default_folder_is_unique_and_under_checkpoint_dir(spark):
    first = Store(spark).folder
    second = Store(spark).folder

    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("max_change_sets", [1, 2, 16])
def test_late_arriving_changes_do_not_override_newer_upserts_or_deletes(
    spark, store, max_change_sets
):
    def create_changes_df(*rows):
        return create_small_table(spark, rows, "k int, v string, at int, gone boolean")

    def read_snapshot():
        return {row.k: row.v for row in table.read().collect()}

    table = KeyedTable(store, "t", ["k"], ["at"], "gone", max_change_sets)
    table.load_once(
        lambda: create_small_table(
            spark, [(1, "a"), (2, "b"), (3, "c")], "k int, v string"
        )
    )
    assert read_snapshot() == {1: "a", 2: "b", 3: "c"}

    table.merge(
        create_changes_df((1, "new", 5, False), (2, None, 5, True), (9, None, 5, True))
    )
    table.merge(create_changes_df((None, "no key", 1, False), (1, "new", 5, False)))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.merge(with_write_failure(create_changes_df((3, "lost", 9, False))))
    table.merge(create_changes_df((1, "late", 4, False)))
    table.merge(create_changes_df((2, "late", 4, False), (None, "again", 2, False)))
    assert read_snapshot() == {1: "new", 3: "c", None: "again"}

    table.merge(create_changes_df((2, "back", 6, False)))
    assert table.read().count() == 4 and read_snapshot()[2] == "back"
    assert len(store.paths("t/changes")) <= max_change_sets


def make_changes(spark, *rows):
    return create_small_table(spark, rows, "k int, v string, at int, gone boolean")


@pytest.mark.parametrize("base_share", [0.0, 100.0])
def test_read_during_compaction_returns_one_live_row_per_key(
    spark, store, monkeypatch, base_share
):
    writer = KeyedTable(store, "t", ["k"], ["at"], "gone", 2, base_share)
    reader = replace(writer, store=Store(spark, store.folder))
    writer.load_once(
        lambda: create_small_table(
            spark, [(1, "a"), (2, "b"), (3, "c")], "k int, v string"
        )
    )
    writer.merge(make_changes(spark, (1, "old", 0, False), (2, "old", 0, False)))
    get_latest_manifest = reader.store._newest

    for step in range(1, 5):
        writer.merge(
            make_changes(spark, (1, f"v{step}", step, False), (2, None, step, True))
        )
        lookup_counter = count(1)

        def get_manifest_then_compact(name):
            manifest = get_latest_manifest(name)
            if next(lookup_counter) == step:
                writer.merge(
                    make_changes(spark, (1, "late", -1, False), (2, "late", -1, False))
                )
            return manifest

        monkeypatch.setattr(reader.store, "_newest", get_manifest_then_compact)
        assert sorted(reader.read().select("k", "v").collect()) == [
            (1, f"v{step}"),
            (3, "c"),
        ]
        assert store.read("t/changes").count() == (2 if base_share else 0)


def test_latest_version_lookup_avoids_linear_scan(spark, store, monkeypatch):
    for _ in range(100):
        store.save_model("m", SimpleNamespace(save=lambda path: None))
    original_exists, exists_calls = files.exists, []
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )

    latest_paths = store.paths("m")
    assert len(exists_calls) == 1
    assert (
        Store(spark, store.folder).paths("m") == latest_paths
        and len(exists_calls) <= 15
    )


def run_racing_writers(monkeypatch, writers):
    """Run writers concurrently so all see the first manifest as missing before any publishes it."""
    original_publish = files._publish
    barrier = Barrier(len(writers), timeout=120)
    call_counter = count()

    def publish_after_barrier(*args):
        if next(call_counter) < len(writers):
            barrier.wait()
        original_publish(*args)

    monkeypatch.setattr(files, "_publish", publish_after_barrier)
    with ThreadPoolExecutor(len(writers)) as pool:
        return [pool.submit(writer) for writer in writers]


@pytest.mark.parametrize("formats", [(PARQUET,) * 4, (CSV, PARQUET)])
def test_concurrent_cache_writers_return_same_rows(spark, store, monkeypatch, formats):
    def make_writer(writer_id, file_format):
        writer_store = Store(spark, store.folder)
        return lambda: writer_store.cached(
            "t", lambda: spark.range(writer_id, writer_id + 1), file_format
        )

    futures = run_racing_writers(
        monkeypatch, [make_writer(*args) for args in enumerate(formats)]
    )

    assert all(
        future.result().collect() == store.read("t").collect() for future in futures
    )
    assert store.read("t").count() == 1


def test_cache_populated_during_slow_build_is_not_overwritten(spark, store):
    def slow_build():
        Store(spark, store.folder).cached("t", lambda: spark.range(2))
        return spark.range(5)

    assert store.cached("t", slow_build).count() == store.read("t").count() == 2


def test_concurrent_appends_preserve_all_rows(spark, store, monkeypatch):
    def make_writer(writer_id):
        return lambda: Store(spark, store.folder).append(
            "t", spark.range(writer_id, writer_id + 1)
        )

    for future in run_racing_writers(
        monkeypatch, [make_writer(writer_id) for writer_id in range(3)]
    ):
        future.result()

    assert sorted(row.id for row in store.read("t").collect()) == [0, 1, 2]


def test_one_of_two_concurrent_overwrites_raises_write_conflict(
    spark, store, monkeypatch, tmp_path
):
    def make_writer(num_rows):
        return lambda: Store(spark, store.folder).write("t", spark.range(num_rows))

    failed, succeeded = sorted(
        run_racing_writers(monkeypatch, [make_writer(1), make_writer(2)]),
        key=lambda f: not f.exception(),
    )

    assert isinstance(failed.exception(), WriteConflict)
    assert succeeded.result().count() == store.read("t").count()
    assert not list(tmp_path.rglob("*_draft*"))
