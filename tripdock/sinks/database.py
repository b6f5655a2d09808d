"""Table operations within a namespace, including a replace that keeps the old table on failure."""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tripdock import storage
from tripdock.concurrency import map_concurrently
from tripdock.errors import SchemaError
from tripdock.frames import create_local_df, union_all
from tripdock.functions.sql_text import identifier

_STAGING_NAME_PATTERN = re.compile(r".*__[0-9a-f]{12}", re.IGNORECASE)


def make_staging_name(table: str) -> str:
    """Generate a unique staging table name. Staging tables are excluded from table listings."""
    return f"{table[:48]}__{storage.unique_suffix()}"


def _backup_table_name(table: str) -> str:
    """Return the deterministic name used to back up a table while it is being replaced."""
    return f"{table[:48]}__{hashlib.sha256(table.lower().encode()).hexdigest()[:12]}"


class Database(ABC):
    """Base class for load targets, such as Spark's catalog or a JDBC database."""

    def __init__(self, spark: SparkSession, catalog: str, namespace: str):
        self.spark = spark
        self.catalog = catalog
        self.namespace = namespace

    def qualified(self, table: str) -> str:
        """Return the fully qualified table name, quoted for Spark SQL."""
        return identifier(self.catalog, self.namespace, self._stored_name(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    @abstractmethod
    def query(self, sql: str) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this namespace."""

    def table_names(self) -> list[str]:
        listing = self.spark.sql(
            f"SHOW TABLES IN {identifier(self.catalog, self.namespace)}"
        )
        names = [row.tableName for row in listing.collect() if not row.isTemporary]
        return sorted(
            name for name in names if not _STAGING_NAME_PATTERN.fullmatch(name)
        )

    def inventory(self) -> DataFrame:
        """Return ``table_name``, ``n_rows`` and ``n_columns`` per table, using one aggregation."""
        names = self.table_names()
        tables = dict(zip(names, map_concurrently(self.read, names), strict=True))
        column_counts = [(name, 0, len(df.columns)) for name, df in tables.items()]
        metadata_df = create_local_df(
            self.spark, column_counts, "table_name string, n bigint, width bigint"
        )
        count_dfs = [
            df.select(lit(name), lit(1), lit(0)) for name, df in tables.items()
        ]
        combined_df = union_all(
            df.toDF(*metadata_df.columns) for df in [metadata_df, *count_dfs]
        )
        agg_exprs = F.sum("n").alias("n_rows"), F.max("width").alias("n_columns")
        return combined_df.groupBy("table_name").agg(*agg_exprs)

    def drop(self, table: str) -> None:
        """Drop a table if it exists. An external table's data files are not deleted."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def create_empty(self, table: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self.replace(table, create_local_df(self.spark, [], schema))

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or replace a table with the schema and rows of ``df``.

        The data is written to a staging table first, so a failed write leaves the old table intact.
        """
        self.recover(table)
        with self._staged(table, df) as staging_table:
            if self.exists(table):
                self._swap(staging_table, table)
            else:
                self._rename(staging_table, table)

    def recover(self, table: str) -> bool:
        """Roll back any ``replace`` interrupted mid-swap, and return whether the table exists."""
        if self.exists(table):
            return True
        if has_backup := self.exists(_backup_table_name(table)):
            self._rename(_backup_table_name(table), table)
        return has_backup

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows by column name, keeping duplicates.

        Columns missing from ``df`` are set to null. Columns not in the table raise ``SchemaError``.
        """
        self.recover(table)
        schema = self.read(table).schema
        input_columns = {name.lower() for name in df.columns}
        if extra_columns := input_columns.difference(
            name.lower() for name in schema.names
        ):
            raise SchemaError(f"{table} has no columns {sorted(extra_columns)}")
        columns = [
            (
                col(identifier(field.name))
                if field.name.lower() in input_columns
                else lit(None).cast(field.dataType)
            )
            for field in schema
        ]
        self._insert(table, df.select(columns).toDF(*schema.names))

    @contextmanager
    def _staged(self, table: str, df: DataFrame) -> Iterator[str]:
        staging_table = make_staging_name(table)
        try:
            self._create(staging_table, df)
            yield staging_table
        finally:
            self.drop(staging_table)

    def _swap(self, staging_table: str, table: str) -> None:
        backup_table = _backup_table_name(table)
        self.drop(backup_table)
        self._rename(table, backup_table)
        try:
            self._rename(staging_table, table)
        except Exception:
            self._rename(backup_table, table)
            raise
        self.drop(backup_table)

    def _rename(self, table: str, new_name: str) -> None:
        target = identifier(self.namespace, self._stored_name(new_name))
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} RENAME TO {target}")

    def _stored_name(self, table: str) -> str:
        return table

    @abstractmethod
    def _create(self, table: str, df: DataFrame) -> None:
        """Create a table from ``df``. The table must not already exist."""

    @abstractmethod
    def _insert(self, table: str, df: DataFrame) -> None:
        """Insert ``df`` atomically and exactly once. Its columns must match the table's."""
