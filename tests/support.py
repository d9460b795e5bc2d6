"""Test helpers for comparing results and querying the test tables without Spark."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from plumbline.definitions import load_sql_definition


class Tables:
    """A folder of Parquet tables registered as DuckDB views."""

    def __init__(self, folder: str):
        self.folder = folder
        self._database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self._database.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )

    def query(self, sql: str) -> pa.Table:
        return pa.table(self._database.sql(sql))

    def defined(self, name: str) -> pa.Table:
        """Run the library's SQL definition `name` against these tables."""
        return self.query(load_sql_definition(name))

    def frame(self, name: str) -> pd.DataFrame:
        """Load a table into pandas, indexed by its first column, replacing infinities with NaN."""
        return by_key(self.query(f"FROM {name}")).replace([np.inf, -np.inf], np.nan)


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def by_key(table: DataFrame | pa.Table, *key: str) -> pd.DataFrame:
    """Convert a table to pandas, indexed and sorted by `key` (default: the first column)."""
    pdf = _to_arrow(table).to_pandas()
    return pdf.set_index(list(key) or pdf.columns[0]).sort_index()


def collect_column(df: DataFrame, name: str) -> list:
    """Collect one column of a `numbers` fixture DataFrame, ordered by `id`."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.id)]


def assert_close(actual, expected, rtol: float = 1e-8, atol: float = 1e-8) -> None:
    """Assert that values match within tolerance and are missing in the same positions."""
    actual = np.asarray(actual, dtype=float)
    expected = np.asarray(expected, dtype=float)
    np.testing.assert_allclose(actual, expected, rtol=rtol, atol=atol, equal_nan=True)


def assert_same_rows(
    df: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that schemas and rows match, in any row order. `tolerance` applies only to floats."""
    actual = _to_arrow(df)
    expected_fields = [(field.name, field.type) for field in expected.schema]
    assert [(field.name, field.type) for field in actual.schema] == expected_fields
    assert actual.num_rows == expected.num_rows
    float_columns = [
        name for name, dtype in expected_fields if pa.types.is_floating(dtype)
    ]
    exact_columns = [name for name, _ in expected_fields if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], tolerance, tolerance, err_msg=name
        )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass
class DataTransferMetrics:
    """Rows and bytes shuffled, and result bytes sent to the driver, for a group of Spark jobs."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    largest_result: int = 0
    result_bytes: int = 0


@contextmanager
def traffic(spark: SparkSession) -> Iterator[DataTransferMetrics]:
    """Aggregate stage metrics for jobs run in the `with` block. Values are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = DataTransferMetrics()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = []
    job_ids = tracker.getJobIdsForGroup(job_group)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Long sessions evict skipped stages first. These transfer no data; all others must exist.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    num_completed = sum(stage.status().toString() == "COMPLETE" for stage in stages)
    assert num_completed == sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    for stage in stages:
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.largest_result = max(metrics.largest_result, stage.resultSize())
        metrics.result_bytes += stage.resultSize()


def create_parquet_table(
    spark: SparkSession, pdf: pd.DataFrame, folder: Path, parts: int = 4
) -> DataFrame:
    """Load a wide pandas DataFrame into Spark via `parts` Parquet files, with its index as `id`."""
    table = pa.Table.from_pandas(pdf.rename_axis("id").reset_index())
    for part, row_indices in enumerate(np.array_split(np.arange(len(pdf)), parts)):
        pq.write_table(table.take(row_indices), folder / f"part-{part}.parquet")
    return spark.read.parquet(str(folder))


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override Spark configuration values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
