"""Shared fixtures: the Spark session and the datasets that jobs are tested against."""

import os

import pytest

from plumbline.operators import grouping
from plumbline.session import build_session
from plumbline.sources.tables import create_small_table
from tests import made_up_tables
from tests.support import Tables

SAMPLE = "sf0.01"


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="try the jobs on the Parquet tables in this folder only"
    )


def pytest_generate_tests(metafunc):
    """Parametrize `tables` with datasets big enough to fit on; `any_tables` adds degenerate ones."""
    data_dir = metafunc.config.getoption("--tables")
    for fixture, dataset_names in (
        ("tables", [SAMPLE, "awkward"]),
        ("any_tables", [SAMPLE, "awkward", "constant", "empty"]),
    ):
        if fixture in metafunc.fixturenames:
            metafunc.parametrize(
                fixture, [data_dir] if data_dir else dataset_names, indirect=True
            )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        settings={
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Retained plans from thousands of small queries would otherwise fill the heap.
            "spark.sql.ui.retainedExecutions": "20",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_named(tmp_path_factory):
    cache = {}

    def load_dataset(name: str) -> Tables:
        if name not in cache:
            if name in made_up_tables.DATASETS:
                data_dir = tmp_path_factory.mktemp(name)
                made_up_tables.write_all(made_up_tables.DATASETS[name](), data_dir)
            elif "TEST_DATA_DIR" in os.environ or os.path.isabs(name):
                data_dir = os.path.join(os.environ.get("TEST_DATA_DIR", ""), name)
            else:
                pytest.fail(
                    f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False
                )
            cache[name] = Tables(str(data_dir))
        return cache[name]

    return load_dataset


@pytest.fixture
def tables(request, tables_named) -> Tables:
    return tables_named(request.param)


@pytest.fixture
def any_tables(request, tables_named) -> Tables:
    return tables_named(request.param)


@pytest.fixture
def awkward(tables_named) -> Tables:
    return tables_named("awkward")


@pytest.fixture(scope="session")
def numbers(spark):
    """Return a factory for multi-partition DataFrames with an `id` and a double column per kwarg."""

    def create_df(**columns):
        values = [
            [None if v is None else float(v) for v in column]
            for column in columns.values()
        ]
        schema = ", ".join(["id bigint", *[f"`{name}` double" for name in columns]])
        return create_small_table(
            spark, [(i, *row) for i, row in enumerate(zip(*values))], schema
        )

    return create_df


@pytest.fixture(params=["broadcast", "salted"])
def any_join(request, monkeypatch):
    """Run a test twice, joining per-group values with a broadcast join and with a salted join."""
    if request.param == "salted":
        monkeypatch.setattr(grouping, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(grouping, "ROWS_PER_SLICE", 5)
        monkeypatch.setattr(grouping, "MAX_SLICED_GROUPS", 3)
