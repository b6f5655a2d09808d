"""Parquet tables in Spark's session catalog: managed, partitioned and external."""

import threading
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripdock import storage
from tripdock.errors import SchemaError
from tripdock.functions.sql_text import identifier, literal
from tripdock.sinks.database import Database, make_staging_name
from tripdock.sources.parquet import read_folder_schema

_STORED_IN_PROPERTY = "tripdock.stored_in"
_CURRENT_DATABASE_LOCK = threading.Lock()


class CatalogDatabase(Database):
    """A namespace in the session catalog, created at ``location`` if it doesn't exist."""

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        super().__init__(spark, "spark_catalog", namespace)
        location_sql = (
            f"LOCATION {literal(storage.qualify(spark, location))}" if location else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.catalog, namespace)} {location_sql}"
        )

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> Self:
        """Create an empty, uniquely named namespace in the cluster's shared folder."""
        return cls(
            spark,
            f"{prefix}_{storage.unique_suffix()}",
            storage.new_temp_folder(spark, prefix),
        )

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table, so that writes from other sessions are visible."""
        backing_table = self.stored_in(table)
        self.spark.catalog.refreshTable(self.qualified(backing_table))
        return super().read(backing_table)

    def query(self, sql: str) -> DataFrame:
        catalog = self.spark.catalog
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(identifier(self.namespace))
            try:
                return self.spark.sql(sql)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def drop(self, table: str) -> None:
        if self.exists(table):
            backing_table = self.stored_in(table)
            if backing_table != table:
                self.spark.sql(f"DROP VIEW {self.qualified(table)}")
            super().drop(backing_table)

    def replace_partitioned(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Replace the schema and rows of a large, partitioned table.

        Renaming a table moves its files, which requires a copy on object stores. To avoid that,
        ``table`` is a view, repointed only after a new backing table has been fully written.
        """
        previous_table = self.stored_in(table) if self.exists(table) else None
        if previous_table == table:
            raise SchemaError(
                f"{table} exists and was not built as a partitioned table"
            )
        new_table = make_staging_name(table)
        try:
            df.write.partitionBy(*partition_by).saveAsTable(
                self.qualified(new_table), "parquet"
            )
            # A later INSERT OVERWRITE replaces only the partitions that it writes to.
            self.spark.sql(
                f"ALTER TABLE {self.qualified(new_table)} "
                "SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.qualified(table)} "
                f"TBLPROPERTIES ('{_STORED_IN_PROPERTY}' = {literal(new_table)}) "
                f"AS SELECT * FROM {self.qualified(new_table)}"
            )
        except Exception:
            self.drop(new_table)
            raise
        if previous_table:
            self.drop(previous_table)

    def stored_in(self, table: str) -> str:
        """Return the name of the view's backing table, or ``table`` itself if it has none."""
        return self.properties(table).get(_STORED_IN_PROPERTY, table)

    def properties(self, table: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )

    def register_external(
        self, table: str, path: str, schema: StructType | None = None
    ) -> None:
        """Register all Parquet files at or below ``path`` as an external table, without copying.

        Registering again is safe and picks up new files, a new path or a new schema. If ``schema``
        is omitted, the schemas of all files are merged, and conflicting column types raise
        ``SchemaError``.
        """
        qualified_name = self.qualified(table)
        location = storage.qualify(self.spark, path)
        if schema is None:
            schema = read_folder_schema(self.spark, location)
        if self.exists(table):
            if not self._is_external(table):
                raise SchemaError(f"{table} exists and is not an external table")
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {literal(location)}"
            )
            if self.read(table).schema == schema:
                return
            self.drop(table)
        self.spark.catalog.createTable(
            qualified_name, location, "parquet", schema, recursiveFileLookup="true"
        )

    def drop_external(self, table: str) -> None:
        """Drop a table only if it is external, so that no data files are deleted."""
        if self.exists(table) and self._is_external(table):
            self.drop(table)

    def _is_external(self, table: str) -> bool:
        return (
            self.spark.catalog.getTable(self.qualified(table)).tableType == "EXTERNAL"
        )

    def _create(self, table: str, df: DataFrame) -> None:
        df.write.saveAsTable(self.qualified(table), format="parquet")

    def _insert(self, table: str, df: DataFrame) -> None:
        df.write.insertInto(self.qualified(self.stored_in(table)))
