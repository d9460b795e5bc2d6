"""Parallel reads from a SQL database over JDBC."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SETTINGS_PREFIX = "spark.plumbline.database"


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its credentials and the maximum number of concurrent connections per job."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, prefix: str = SETTINGS_PREFIX
    ) -> "Database":
        """Read `<prefix>.url`, `.user`, `.password` and `.connections` from the Spark config."""
        url = spark.conf.get(f"{prefix}.url", None)
        if not url:
            raise ValueError(f"set {prefix}.url to the JDBC address of the database")
        return cls(
            url,
            spark.conf.get(f"{prefix}.user", None),
            spark.conf.get(f"{prefix}.password", None),
            int(spark.conf.get(f"{prefix}.connections", str(cls.connections))),
        )

    @property
    def options(self) -> dict[str, str]:
        """Connection options for Spark's JDBC reader and writer."""
        jdbc_options = {"url": self.url, "user": self.user, "password": self.password}
        return {
            name: value for name, value in jdbc_options.items() if value is not None
        }

    def read(
        self,
        spark: SparkSession,
        query: str,
        split_on: str,
        bounds_from: str | None = None,
    ) -> DataFrame:
        """Read a query result, range-partitioned on the integer column `split_on`.

        Bounds come from the query itself or, more cheaply, from the `bounds_from` table. The first
        and last partitions are open-ended, so the bounds never exclude rows. Predicate pushdown is
        disabled because the database's collation may ignore case or trailing spaces.
        """
        reader = spark.read.format("jdbc").options(
            **self.options, fetchsize=10_000, pushDownPredicate=False
        )
        subquery = f"({query}) query_result"
        bounds_query = (
            f"(SELECT MIN({split_on}) AS first_key, MAX({split_on}) AS last_key"
            f" FROM {bounds_from or subquery}) key_range"
        )
        lower_bound, upper_bound = reader.load(dbtable=bounds_query).collect()[0]
        if lower_bound is None:
            return reader.load(dbtable=subquery)
        return reader.load(
            dbtable=subquery,
            partitionColumn=split_on,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )
