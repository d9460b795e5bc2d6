"""Spark session setup and concurrency helpers. The library also works with an existing session."""

import os
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session with `local_cores` threads, or use the `spark-submit` master."""
    local_conf = {}
    if local_cores:
        local_conf = {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    builder = SparkSession.builder.appName("plumbline")
    return builder.config(
        map={**_SETTINGS, **local_conf, **(settings or {})}
    ).getOrCreate()


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add the library root to the workers' PYTHONPATH. Required to run from a source checkout."""
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so executors don't idle while one step finishes.

    Results are returned in input order. Spark jobs inherit the caller's job group.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_concurrently_by_name(
    spark: SparkSession, names: Collection[str], step: Callable[[str], Result]
) -> dict[str, Result]:
    """Run `step` concurrently for each name and return the results keyed by name."""
    return dict(
        zip(names, run_concurrently(spark, *[partial(step, name) for name in names]))
    )
