"""JDBC reads and writes for ledger tables. Spark opens and closes each task's connection."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

JDBC_CONF_PREFIX = "spark.hearthbook.jdbc."
DEFAULT_BATCH_SIZE = 1_000
DEFAULT_CONNECTIONS = 8


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database that uses ANSI identifier quoting, such as PostgreSQL.

    ``properties`` holds ``user``, ``password`` and any other connection properties.
    ``connections`` limits the number of tasks that access the database concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    batch_size: int = DEFAULT_BATCH_SIZE

    def read(
        self, spark: SparkSession, table: str, schema: StructType, key: str
    ) -> DataFrame:
        """Read ``table`` in parallel with the types in ``schema``, range-partitioned on ``key``."""
        bounds_query = f'SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {table}'
        min_key, max_key = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        reader = self._reader(spark).options(
            dbtable=table,
            customSchema=schema.toDDL(),
            partitionColumn=key,
            lowerBound=min_key or 0,
            upperBound=max_key or 0,
            numPartitions=self.connections,
        )
        return reader.load()

    def append(self, df: DataFrame, table: str, key: str) -> None:
        """Batch-insert the rows whose ``key`` is not yet in ``table``, creating it if needed.

        Each task commits independently, so a failed job may leave a partial write. A retry
        inserts only the remaining rows.
        """
        self._write(df.limit(0), table, "ignore")
        existing_df = self.read(df.sparkSession, table, df.select(key).schema, key)
        new_df = df.join(existing_df.select(key), key, "left_anti")
        self._write(new_df.repartition(self.connections, key), table, "append")

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **self.properties,
            url=self.url,
            fetchsize=self.batch_size,
            preferTimestampNTZ=True,
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.format("jdbc").mode(mode).options(
            **self.properties, url=self.url, dbtable=table, batchsize=self.batch_size
        ).save()


def get_configured_database(spark: SparkSession) -> JdbcDatabase:
    """Return the database configured by the ``spark.hearthbook.jdbc.*`` settings.

    ``url`` is required and ``connections`` limits the number of concurrent tasks. All other
    settings with that prefix are passed as connection properties.
    """
    settings = {
        name.removeprefix(JDBC_CONF_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(JDBC_CONF_PREFIX)
    }
    if "url" not in settings:
        raise RuntimeError(
            f"set {JDBC_CONF_PREFIX}url to a database that all executors can reach"
        )
    connections = int(settings.pop("connections", DEFAULT_CONNECTIONS))
    return JdbcDatabase(settings.pop("url"), settings, connections)
