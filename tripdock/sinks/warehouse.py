"""Warehouse tables, partitioned by the date of a timestamp column."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tripdock.errors import SchemaError
from tripdock.frames import create_local_df
from tripdock.functions.periods import date_of
from tripdock.functions.sql_text import identifier, literal
from tripdock.sinks.catalog import CatalogDatabase

DAY = "pickup_date"
SOURCE = "file_name"
SOURCE_ID = "source_id"

_SOURCE_PROPERTY_PREFIX = "tripdock.source."
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = tuple[str | None, int]


@dataclass(frozen=True)
class DayTable:
    """A table partitioned by the date of ``time_column``. Null timestamps share one partition.

    If the data has a ``file_name`` column, each day is subpartitioned by source file, so a source
    can be added or replaced without reading or rewriting any other. The output of
    ``with_hidden_source`` is partitioned the same way, without exposing a source column.
    """

    database: CatalogDatabase
    name: str
    time_column: str

    def exists(self) -> bool:
        return self.database.exists(self.name)

    def rebuild(self, df: DataFrame) -> None:
        """Replace the table's schema and rows. A failed rebuild leaves the table unchanged."""
        has_source = SOURCE in df.columns or SOURCE_ID in df.columns
        partition_by = [DAY, SOURCE_ID] if has_source else [DAY]
        self.database.replace_partitioned(self.name, self._arranged(df), partition_by)
        if has_source:
            backing_table = self._stored_by_source()
            self._remember(
                backing_table, {source for _, source in self._partitions(backing_table)}
            )

    def read(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        *,
        with_day: bool = False,
    ) -> DataFrame:
        """Read rows from ``start`` (inclusive) to ``end`` (exclusive), both timezone-naive.

        Spark can't prune partitions from a timestamp filter, so the bounds are also applied to
        the date partition column. That column is returned only if ``with_day`` is true.
        """
        df = self.database.read(self.name).drop(SOURCE_ID)
        timestamp = col(self.time_column)
        day = col(DAY)
        if start is not None:
            lower_bound = _timestamp_ntz_literal(start)
            df = df.filter((timestamp >= lower_bound) & (day >= date_of(lower_bound)))
        if end is not None:
            upper_bound = _timestamp_ntz_literal(end - timedelta.resolution)
            df = df.filter((timestamp <= upper_bound) & (day <= date_of(upper_bound)))
        return df if with_day else df.drop(DAY)

    def missing_sources(self, sources: Sequence[str]) -> list[str]:
        """Return the ``sources`` that have not yet been fully loaded into the table."""
        if not self.exists():
            return list(sources)
        properties = self.database.properties(self.database.stored_in(self.name))
        ids = self._source_ids(sources)
        return [
            name
            for name in sources
            if f"{_SOURCE_PROPERTY_PREFIX}{ids[name]}" not in properties
        ]

    def replace_sources(self, df: DataFrame, sources: Sequence[str]) -> None:
        """Replace all rows from the given sources with ``df``, across all date partitions.

        New partitions are committed first, then the sources' stale partitions are dropped. Both
        steps are idempotent, so an interrupted run can safely be retried. The table is created if
        it doesn't exist.
        """
        if not self.exists():
            self.rebuild(df)
            self._remember(self._stored_by_source(), self._source_ids(sources).values())
            return
        backing_table = self._stored_by_source()
        ids = set(self._source_ids(sources).values())
        existing = {
            (day, source)
            for day, source in self._partitions(backing_table)
            if source in ids
        }
        self._overwrite_partitions(backing_table, df)
        if existing and (stale := existing - self._partitions_filled_by(df)):
            partition_specs = ", ".join(
                f"PARTITION ({DAY} = {literal(day) if day else 'null'}, {SOURCE_ID} = '{source}')"
                for day, source in stale
            )
            self._spark.sql(f"ALTER TABLE {backing_table} DROP {partition_specs}")
        self._remember(backing_table, ids)

    @property
    def _spark(self) -> SparkSession:
        return self.database.spark

    def _with_partition(self, df: DataFrame) -> DataFrame:
        dated_df = df.withColumn(DAY, date_of(col(self.time_column)))
        return (
            dated_df.withColumn(SOURCE_ID, xxhash64(SOURCE))
            if SOURCE in df.columns
            else dated_df
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance by day to avoid small files.

        Unlike a repartition by day, a rebalance splits a skewed day across many tasks.
        """
        return self._with_partition(df).hint("rebalance", DAY)

    def _overwrite_partitions(self, backing_table: str, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``.

        Columns missing from ``df`` are set to null. Columns not in the table raise ``SchemaError``.
        """
        rebalanced_df = self._arranged(df)
        columns = self._spark.table(backing_table).columns
        input_columns = {name.lower() for name in rebalanced_df.columns}
        if extra_columns := input_columns.difference([SOURCE], map(str.lower, columns)):
            raise SchemaError(
                f"{self.name} has no columns {sorted(extra_columns)}, so rebuild it"
            )
        exprs = [
            identifier(name) if name.lower() in input_columns else "NULL"
            for name in columns
        ]
        rebalanced_df.selectExpr(*exprs).write.insertInto(backing_table, overwrite=True)

    def _partitions_filled_by(self, df: DataFrame) -> set[Partition]:
        partitions_df = self._with_partition(df).select(DAY, SOURCE_ID).distinct()
        return set(
            map(tuple, partitions_df.withColumn(DAY, col(DAY).cast("string")).collect())
        )

    def _partitions(self, backing_table: str) -> set[Partition]:
        partitions = set()
        for (spec,) in self._spark.sql(f"SHOW PARTITIONS {backing_table}").collect():
            day, source = (
                unquote(segment.partition("=")[2]) for segment in spec.split("/")
            )
            partitions.add((None if day == _NULL_PARTITION else day, int(source)))
        return partitions

    def _remember(self, backing_table: str, source_ids: Iterable[int]) -> None:
        if entries := ", ".join(
            f"'{_SOURCE_PROPERTY_PREFIX}{source}' = 'true'" for source in source_ids
        ):
            self._spark.sql(
                f"ALTER TABLE {backing_table} SET TBLPROPERTIES ({entries})"
            )

    def _source_ids(self, sources: Sequence[str]) -> dict[str, int]:
        names_df = create_local_df(
            self._spark, [(name,) for name in sources], f"{SOURCE} string"
        )
        return dict(names_df.select(SOURCE, xxhash64(SOURCE)).collect())

    def _stored_by_source(self) -> str:
        backing_table = self.database.qualified(self.database.stored_in(self.name))
        if SOURCE_ID not in self._spark.table(backing_table).columns:
            raise SchemaError(
                f"{self.name} was built without {SOURCE}, so it can only be rebuilt"
            )
        return backing_table


def with_hidden_source(df: DataFrame, source_column: str) -> DataFrame:
    """Replace a file name column with a hashed source ID that ``DayTable.rebuild`` partitions by."""
    if conflicts := {DAY, SOURCE, SOURCE_ID}.intersection(df.columns):
        raise SchemaError(
            f"The warehouse uses the column names {sorted(conflicts)} itself"
        )
    return df.withColumn(SOURCE_ID, xxhash64(source_column)).drop(source_column)


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    if timestamp.tzinfo is not None:
        raise ValueError("Trip times have no zone, so a bound must not have one either")
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
