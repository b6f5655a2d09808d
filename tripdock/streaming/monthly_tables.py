"""Streaming ingestion of CSV records into monthly tables, routed by source file name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripdock import storage
from tripdock.feeds import Feed
from tripdock.plans.intake import take_and_divide
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.folders import replace_folders
from tripdock.sinks.rejects import RejectStore
from tripdock.sources.csv_files import FILE_NAME
from tripdock.streaming.runner import BatchReport, run_available


def stream_to_monthly_tables(
    records_df: DataFrame, feed: Feed, database: CatalogDatabase, root: str
) -> list[BatchReport]:
    """Append streamed text records whose ``file_name`` matches the feed to monthly tables.

    ``root`` contains the ``checkpoint``, the ``rejected`` records and one directory per table. Each
    micro-batch writes all months in a single job and overwrites its own subdirectory in each table,
    so retries are idempotent. A monthly table is created when its first rows arrive.
    """
    reject_store = RejectStore(database.spark, storage.join(root, "rejected"))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with take_and_divide(batch_df, feed.column_types, null_markers=True) as intake:
            reject_store.replace_batch(intake.rejected, str(batch_id))
            tables_by_file = {
                file_name: feed.table_name.of(feed.file_name.period_in(file_name))
                for file_name, n_rows in intake.rows_per_file.items()
                if n_rows
            }
            output_paths_by_file = {
                file_name: storage.join(root, table, f"batch={batch_id}")
                for file_name, table in tables_by_file.items()
            }
            replace_folders(intake.rows, FILE_NAME, output_paths_by_file)
        for table in tables_by_file.values():
            database.register_external(table, storage.join(root, table), feed.schema)

    feed_records_df = records_df.filter(feed.file_name.matches(col(FILE_NAME)))
    return run_available(
        feed_records_df, storage.join(root, "checkpoint"), append_batch
    )
