"""Incremental updates to a warehouse table and its daily totals as objects land in the lake."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripdock import storage
from tripdock.feeds import Feed
from tripdock.frames import create_local_df, union_all
from tripdock.functions.periods import date_of
from tripdock.plans.to_warehouse import get_source_file_name, warehouse_table
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.lake import Lake
from tripdock.sinks.snapshots import SnapshotTable
from tripdock.sinks.warehouse import DAY, SOURCE, DayTable
from tripdock.sources.parquet import read_if_present
from tripdock.streaming.runner import BatchReport, run_on_new_files


@dataclass(frozen=True)
class WarehouseStream:
    """Loads the warehouse table incrementally, replacing the daily full rebuild.

    There is no watermark, so late-arriving rows are always assigned to their pickup date. The
    checkpoint and totals are stored under ``state_root``. When a file is added to a lake object,
    the object's current contents replace its previously loaded rows and totals. As a result, lake
    backfills propagate to the warehouse and replays are idempotent.
    """

    lake: Lake
    database: CatalogDatabase
    feed: Feed
    state_root: str

    @property
    def table(self) -> DayTable:
        return warehouse_table(
            self.database, self.feed.lake_prefix, self.feed.pickup_column
        )

    def run(self, files_per_batch: int | None = None) -> list[BatchReport]:
        """Ingest the lake objects added or changed since the last run, then stop."""
        spark = self.lake.spark
        source_dir = self.lake.path(self.feed.lake_prefix)
        if not self.table.exists():
            self.table.rebuild(self._rows_of([]))
        checkpoint_path = storage.join(self.state_root, "checkpoint")
        return run_on_new_files(
            spark, source_dir, checkpoint_path, self._take_in, files_per_batch
        )

    def daily_totals(self) -> DataFrame:
        """Return the row count, source object count and total amount per ``pickup_date``."""
        return (
            self._totals.read()
            .groupBy(DAY)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                count("*").alias("n_objects"),
                F.sum("total_amount").alias("total_amount"),
            )
        )

    @property
    def _totals(self) -> SnapshotTable:
        schema = f"{DAY} date, {SOURCE} string, n_rows bigint, total_amount double"
        path = storage.join(self.state_root, "totals")
        return SnapshotTable(self.lake.spark, path, schema, [DAY, SOURCE])

    def _take_in(self, new_objects: dict[str, list[str]], batch_id: int) -> int:
        df = self._rows_of(new_objects)
        sources = [get_source_file_name(obj) for obj in new_objects]
        self.table.replace_sources(df, sources)
        pickup_date = date_of(col(self.feed.pickup_column)).alias(DAY)
        total_amount = F.sum("total_amount").alias("total_amount")
        totals_df = df.groupBy(pickup_date, SOURCE).agg(
            count("*").alias("n_rows"), total_amount
        )
        stale_sources_df = create_local_df(
            self.lake.spark, zip(sources), f"{SOURCE} string"
        )
        self._totals.upsert(totals_df, batch_id, stale_sources_df)
        return df.count()

    def _rows_of(self, object_names: Iterable[str]) -> DataFrame:
        spark = self.lake.spark
        prefix = self.feed.lake_prefix
        schema = self.feed.schema
        dfs = [
            create_local_df(spark, [], schema).withColumn(
                SOURCE, lit(None).cast("string")
            )
        ]
        for name in object_names:
            object_df = read_if_present(
                spark, self.lake.path(f"{prefix}/{name}"), schema
            )
            dfs.append(object_df.withColumn(SOURCE, lit(get_source_file_name(name))))
        return union_all(dfs)
