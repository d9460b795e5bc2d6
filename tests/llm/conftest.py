"""Shared fixtures for building test corpora and configuring Spark."""

import pytest
from pyspark.sql.functions import lit

from plumbline.llm.support import tables
from plumbline.operators import grouping
from plumbline.sources.tables import create_small_table
from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 3}):
        yield


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that builds a documents DataFrame from texts or (doc_id, text[, source]) tuples.

    Extra columns with conflicting names are added to catch column name collisions.
    """

    def build(rows):
        rows = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        rows = [(*row, "web")[:3] for row in rows]
        docs_df = create_small_table(
            spark, rows, "doc_id long, text string, source string"
        )
        return docs_df.select(
            "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
        )

    return build


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Treat every table that grows with the corpus as too large to broadcast."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(grouping, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(grouping, "ROWS_PER_SLICE", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
