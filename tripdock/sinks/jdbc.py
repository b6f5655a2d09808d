"""Tables in a relational database, written in parallel over JDBC."""

import logging
from collections.abc import Mapping
from contextlib import closing
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripdock import storage
from tripdock.errors import RowCountError
from tripdock.frames import observe_metrics
from tripdock.sinks.database import Database

log = logging.getLogger(__name__)

STAGING_ATTEMPTS = 3

DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}

POSTGRES_OPTIONS = {"driver": "org.postgresql.Driver", "reWriteBatchedInserts": "true"}

# Databases that store unquoted identifiers in upper case.
_UPPER_CASE_URLS = ("jdbc:db2:", "jdbc:derby:", "jdbc:h2:", "jdbc:oracle:")


class JdbcDatabase(Database):
    """A database schema accessed through Spark's JDBC catalog.

    ``options`` are Spark JDBC source options, such as ``user`` and ``password``. A write opens at
    most ``max_connections`` connections at a time. The JDBC driver must be on Spark's classpath.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        namespace: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 16,
    ):
        super().__init__(spark, f"jdbc_{storage.unique_suffix()}", namespace)
        self.url = url
        self.max_connections = max_connections
        driver_defaults = POSTGRES_OPTIONS if url.startswith("jdbc:postgresql:") else {}
        self._options = {**DEFAULT_OPTIONS, **driver_defaults, **(options or {})}
        config_key = f"spark.sql.catalog.{self.catalog}"
        spark.conf.set(
            config_key,
            "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
        )
        for option, value in {**self._options, "url": url}.items():
            spark.conf.set(f"{config_key}.{option}", value)

    @classmethod
    def postgres(
        cls,
        spark: SparkSession,
        *,
        host: str,
        database: str,
        user: str,
        password: str,
        port: int = 5432,
        namespace: str = "public",
    ) -> Self:
        options = {"user": user, "password": password}
        return cls(
            spark, f"jdbc:postgresql://{host}:{port}/{database}", namespace, options
        )

    def query(self, sql: str) -> DataFrame:
        """Run a query on the database in its native SQL dialect.

        Spark wraps it in a subquery, so computed columns need an alias.
        """
        return self.spark.read.format("jdbc").load(
            url=self.url, query=sql, **self._options
        )

    def table_names(self) -> list[str]:
        names = super().table_names()
        return (
            [name.lower() for name in names]
            if self.url.startswith(_UPPER_CASE_URLS)
            else names
        )

    def read_in_ranges(self, table: str, column: str) -> DataFrame:
        """Read a large table in parallel, range-partitioned on a numeric or temporal column."""
        lower_bound, upper_bound = (
            self.read(table).agg(F.min(column), F.max(column)).first()
        )
        if lower_bound is None:
            return self.read(table)
        return self.spark.read.format("jdbc").load(
            url=self.url,
            dbtable=self._native_name(table),
            partitionColumn=column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=self.max_connections,
            **self._options,
        )

    def _stored_name(self, table: str) -> str:
        return table.upper() if self.url.startswith(_UPPER_CASE_URLS) else table

    def _native_name(self, table: str) -> str:
        parts = (self.namespace, self._stored_name(table))
        return ".".join('"' + part.replace('"', '""') + '"' for part in parts)

    def _create(self, table: str, df: DataFrame) -> None:
        # Each task commits independently. If its executor is lost right after the commit, the task
        # is retried and inserts duplicates, which only a row count check can detect.
        for _ in range(STAGING_ATTEMPTS):
            observed_df, get_metrics = observe_metrics(df, count("*").alias("n_rows"))
            self._send(table, observed_df)
            expected_count = get_metrics()["n_rows"]
            actual_count = self.read(table).count()
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
            self.drop(table)
        raise RowCountError(
            f"{table} held {actual_count} rows after {expected_count} were sent"
        )

    def _send(self, table: str, df: DataFrame) -> None:
        df.coalesce(self.max_connections).writeTo(self.qualified(table)).create()

    def _insert(self, table: str, df: DataFrame) -> None:
        with self._staged(table, df) as staging_table:
            source = self._native_name(staging_table)
            target = self._native_name(table)
            self._execute(f"INSERT INTO {target} SELECT * FROM {source}")

    def _execute(self, sql: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for option, value in self._options.items():
            properties.setProperty(option, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(sql)
