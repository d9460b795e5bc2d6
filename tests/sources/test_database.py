"""Tests for JDBC reads, using Spark's bundled Derby as an embedded in-memory database."""

from uuid import uuid4

import pytest
from plumbline.plans.acquisition import acquire_homes
from plumbline.sources.database import SETTINGS_PREFIX, Database
from tests.support import settings


@pytest.fixture
def database(spark, tmp_path) -> Database:
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(f"jdbc:derby:memory:test{uuid4().hex};create=true", connections=4)


def load(database: Database, table_name: str, df) -> None:
    df = df.toDF(*map(str.upper, df.columns))
    df.write.format("jdbc").options(**database.options, dbtable=table_name).save()


def test_partitioned_read_returns_each_row_exactly_once(spark, database):
    load(
        database,
        "t",
        spark.range(100).selectExpr("id", "nullif(id * id - 50, 14) AS k"),
    )

    df = database.read(spark, "SELECT id, k FROM t", split_on="k")

    assert df.rdd.getNumPartitions() == 4
    assert sorted(row.ID for row in df.collect()) == list(range(100))
    assert (
        database.read(spark, "SELECT k FROM t WHERE id < 0", split_on="k").count() == 0
    )


def test_credentials_are_read_from_spark_conf_and_hidden_from_repr(spark):
    # Dummy credentials for this test only.
    credentials = {
        "url": "jdbc:example:homes",
        "user": "reader",
        "password": "not-a-real-one",
    }

    with settings(
        spark,
        {f"{SETTINGS_PREFIX}.{name}": value for name, value in credentials.items()},
    ):
        database = Database.from_settings(spark)

    assert database.options == credentials and credentials["password"] not in repr(
        database
    )
    with pytest.raises(ValueError, match="set spark.plumbline.database.url"):
        Database.from_settings(spark)
