"""A versioned store of named results with atomic commits.

Each write goes to a new directory under `<store>/<name>/` and becomes visible only once a manifest
references it. Manifests are numbered consecutively, so the latest is found with a few existence
checks and no directory listing. Nothing is overwritten or deleted, so a rerun can replace a result
without affecting readers of the previous version.

Writers use optimistic concurrency: only one can create a given manifest number. On conflict, a
cache write returns the committed version, an append retries on top of it, and a replacement
raises `WriteConflict`.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Mapping
from typing import TypeVar
from uuid import uuid4

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.functions.columns import quoted
from plumbline.session import run_concurrently_by_name
from plumbline.sources import files
from plumbline.sources.csv_files import LINE_BREAK, read_csv, write_csv
from plumbline.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

PARQUET, CSV = "parquet", "csv"

Loaded = TypeVar("Loaded", bound=MLReadable)


class WriteConflict(FileExistsError):
    """Another writer committed a version of the same name first."""


class Store:
    """Tables and fitted models in `folder`, by default a new one under `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(root_dir).rstrip("/")
            if root_dir
            else new_scratch_path(spark, "results")
        )
        self._last_seen: dict[str, dict] = {}

    def has(self, name: str) -> bool:
        """Return whether a committed version of the table or model exists."""
        return self._newest(name) is not None

    def paths(self, name: str) -> list[str]:
        """Return the current version's data directories. Any others under `name` are superseded."""
        return [self._path(name, part) for part in self._manifest(name)["parts"]]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table, preserving its data types and column roles."""
        return self.snapshot(name)[0]

    def snapshot(self, name: str) -> tuple[DataFrame, int]:
        """Return the current version of a table and its part count (one per write or append)."""
        manifest = self._manifest(name)
        return self._open(name, manifest), len(manifest["parts"])

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = PARQUET,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Replace a table and return the stored version.

        With `partition_by`, each partition directory can also be read as a standalone table.
        """
        return self._write_after(
            self._newest(name), name, df, file_format, partition_by
        )

    def write_all(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        partition_by: str | None = None,
    ) -> dict[str, DataFrame]:
        """Build and `write` independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name](), partition_by=partition_by)

        return run_concurrently_by_name(self.spark, builders, build_and_write)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically append rows to a Parquet table and return the full table."""
        previous = self._appendable(name, df)
        version = self._version_after(previous)
        df.write.parquet(self._path(name, version))
        while True:
            manifest = previous or {
                "format": PARQUET,
                "schema": df.schema.jsonValue(),
                "parts": [],
            }
            try:
                parts = [*manifest["parts"], version]
                return self._open(
                    name, self._commit(name, {**manifest, "parts": parts}, previous)
                )
            except WriteConflict:
                previous = self._appendable(name, df)

    def cached(
        self, name: str, build: Callable[[], DataFrame], file_format: str = PARQUET
    ) -> DataFrame:
        """Return a cached table, calling `build` only if no committed version exists.

        On concurrent cache misses, each job builds the table and all return the first commit.
        A table cached in the other format is converted once without `build`; both copies are kept.
        """
        if not self.has(name):
            try:
                return self._write_after(None, name, build(), file_format)
            except WriteConflict:
                log.info(
                    "another job has filled the cache %s in %s first", name, self.folder
                )
        log.info("using the cached %s in %s", name, self.folder)
        manifest = self._manifest(name)
        df = self._open(name, manifest)
        if manifest["format"] == file_format:
            return df
        return self.cached(
            f"{name}/{file_format}-{manifest['number']}", lambda: df, file_format
        )

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save a fitted model or `PipelineModel` as the new current version."""
        previous = self._newest(name)
        version = self._version_after(previous)
        model.save(self._path(name, version))
        self._commit(name, {"parts": [version]}, previous)

    def load_model(self, name: str, model_class: type[Loaded]) -> Loaded:
        """Load the current version of a saved model as `model_class`."""
        return model_class.load(self.paths(name)[0])

    def _path(self, name: str, version: str) -> str:
        return f"{self.folder}/{name}/{version}"

    def _manifest_path(self, name: str, number: int) -> str:
        return self._path(name, f"_manifests/{number:010d}.json")

    def _version_after(self, previous: dict | None) -> str:
        # The random suffix prevents collisions between concurrent writers, and between a retry
        # and an interrupted run that may still be writing.
        return f"{_next_version_number(previous):010d}-{uuid4().hex[:8]}"

    def _write_after(
        self,
        previous: dict | None,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: str | None = None,
    ) -> DataFrame:
        version = self._version_after(previous)
        if file_format == PARQUET:
            df.write.parquet(self._path(name, version), partitionBy=partition_by)
        elif file_format == CSV and partition_by is None:
            write_csv(df, self._path(name, version))
        else:
            raise ValueError(
                f"tables are stored as {PARQUET} or as unpartitioned {CSV}"
            )
        manifest = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "parts": [version],
        }
        return self._open(name, self._commit(name, manifest, previous))

    def _appendable(self, name: str, df: DataFrame) -> dict | None:
        """Return the latest manifest, if any, requiring Parquet and a schema that matches `df`."""
        if manifest := self._newest(name):
            expected_schema = StructType.fromJson(manifest["schema"]).simpleString()
            new_schema = df.schema
            if (
                manifest["format"] != PARQUET
                or expected_schema != new_schema.simpleString()
            ):
                raise ValueError(
                    f"cannot append {new_schema.simpleString()} to {name!r} of {expected_schema}"
                )
        return manifest

    def _commit(self, name: str, manifest: dict, previous: dict | None) -> dict:
        """Commit the version after `previous`, raising `WriteConflict` if it already exists."""
        manifest = {**manifest, "number": _next_version_number(previous)}
        path = self._manifest_path(name, manifest["number"])
        try:
            files.write_text(self.spark, path, json.dumps(manifest))
        except FileExistsError as error:
            raise WriteConflict(
                f"another job has just stored {name!r} in {self.folder}"
            ) from error
        self._last_seen[name] = manifest
        log.info("stored %s in %s", name, self.folder)
        return manifest

    def _newest(self, name: str) -> dict | None:
        """Find the latest manifest by exponential search, starting from the last one seen."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(name, number))

        manifest = self._last_seen.get(name)
        latest = manifest["number"] if manifest else 0
        step = 1
        while not is_missing(latest + step):
            latest, step = latest + step, 2 * step
        if step > 1:
            latest += bisect_left(
                range(latest + 1, latest + step), True, key=is_missing
            )
            text = files.read_text(self.spark, self._manifest_path(name, latest))
            manifest = self._last_seen[name] = json.loads(text)
        return manifest

    def _manifest(self, name: str) -> dict:
        manifest = self._newest(name)
        if manifest is None:
            raise FileNotFoundError(f"{self.folder} holds no complete {name!r}")
        return manifest

    def _open(self, name: str, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [self._path(name, part) for part in manifest["parts"]]
        if manifest["format"] == CSV:
            return read_csv(self.spark, paths[0], schema, LINE_BREAK)
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .selectExpr(*map(quoted, schema.names))
        )


def _next_version_number(manifest: dict | None) -> int:
    return manifest["number"] + 1 if manifest else 1
