"""Build the day-partitioned warehouse tables and update them in place."""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tripdock import storage
from tripdock.concurrency import run_jobs_concurrently
from tripdock.errors import MissingSourceError, RowCountError, SchemaError
from tripdock.feeds import TAXI_FEEDS, Feed
from tripdock.frames import create_lookup_df
from tripdock.plans.intake import LoadReport, take_and_divide, take_files
from tripdock.plans.to_lake import load_months
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.lake import Lake
from tripdock.sinks.rejects import RejectStore
from tripdock.sinks.warehouse import DayTable, with_hidden_source
from tripdock.sources.monthly import MonthlySource
from tripdock.sources.parquet import (
    DATASET,
    count_rows,
    list_datasets,
    merge_schemas,
    read_widened,
    read_schemas,
)

log = logging.getLogger(__name__)

TAXI_TIME_COLUMNS = {feed.lake_prefix: feed.pickup_column for feed in TAXI_FEEDS}


def warehouse_table(
    database: CatalogDatabase, prefix: str, time_column: str
) -> DayTable:
    """Return the warehouse table for a lake prefix."""
    return DayTable(database, f"{prefix}_tripdata_partitioned_table", time_column)


def rebuild_from_lake(
    lake: Lake,
    database: CatalogDatabase,
    prefix: str,
    time_column: str,
    schema: StructType | None = None,
) -> DayTable:
    """Rebuild the warehouse table from a prefix's objects and register them as an external table.

    The warehouse table has the union of all objects' columns, each cast to its widest type, and
    tracks each row's source file to allow in-place updates. External tables don't support type
    widening, so the external table is dropped if types conflict. Columns in ``schema`` that are
    missing from every object are filled with null.
    """
    spark, folder = lake.spark, lake.path(prefix)
    schemas = read_schemas(spark, list_datasets(spark, folder))
    if not schemas and not schema:
        raise MissingSourceError(f"{folder} holds no objects")
    df = read_widened(spark, schemas)
    existing_columns = {name.lower() for name in df.columns}
    missing_fields = [
        field for field in schema or [] if field.name.lower() not in existing_columns
    ]
    df = df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    if time_column.lower() not in map(str.lower, df.columns):
        raise SchemaError(f"No object under {folder} has the column {time_column}")
    table = warehouse_table(database, prefix, time_column)
    source_files = [(path, get_source_file_name(path)) for path in schemas]
    lookup_df = create_lookup_df(
        spark, source_files, f"{DATASET} string, `source file` string"
    )
    table.rebuild(
        with_hidden_source(df.join(lookup_df, DATASET).drop(DATASET), "source file")
    )

    external_table = f"{prefix}_tripdata_external_table"
    try:
        merged_schema = merge_schemas(schemas.values() or [schema])
    except SchemaError as error:
        log.warning("There is no %s, since %s", external_table, error)
        database.drop_external(external_table)
    else:
        database.register_external(external_table, folder, merged_schema)
    return table


def get_source_file_name(lake_object: str) -> str:
    """Return the source CSV file name for a lake object or the month folder that contains it."""
    name = re.sub(r"_([0-9]{4})_([0-9]{2})$", r"_\1-\2", storage.base_name(lake_object))
    return name.removesuffix(".parquet") + ".csv"


def lake_to_warehouse(
    lake: Lake,
    database: CatalogDatabase,
    time_columns: Mapping[str, str] = TAXI_TIME_COLUMNS,
) -> dict[str, DayTable]:
    """Run ``rebuild_from_lake`` for each prefix and its time column, isolating failures."""

    def rebuild_table(prefix: str) -> DayTable:
        return rebuild_from_lake(lake, database, prefix, time_columns[prefix])

    return run_jobs_concurrently(lake.spark, rebuild_table, time_columns)


def csv_to_warehouse(
    lake: Lake,
    database: CatalogDatabase,
    sources: Sequence[MonthlySource],
    start: str | None = None,
    end: str | None = None,
) -> dict[MonthlySource, DayTable]:
    """Load each source's monthly files into the lake, then rebuild its warehouse table.

    A feed fails with ``RowCountError`` unless its stored and rejected row counts add up to the
    number of records read.
    """
    spark = lake.spark

    def run_pipeline(source: MonthlySource) -> DayTable:
        feed = source.feed
        reports = load_months(lake, source, source.periods(spark, start, end))
        table = rebuild_from_lake(
            lake, database, feed.lake_prefix, feed.pickup_column, feed.schema
        )
        n_read = sum(report.n_read for report in reports.values())
        n_rejected = sum(report.n_rejected for report in reports.values())
        n_stored = table.read().count() - _count_rows_in_other_months(
            lake, feed, list(reports)
        )
        if n_read != n_stored + n_rejected:
            raise RowCountError(
                f"Of {n_read} {feed} records, {n_stored} were stored and {n_rejected} rejected"
            )
        return table

    return run_jobs_concurrently(spark, run_pipeline, sources)


def add_months(
    table: DayTable, source: MonthlySource, rejects: RejectStore
) -> list[str]:
    """Append the monthly files not yet loaded into the table, and return their names.

    Every row goes to the partition for its date, even if it arrives late. Existing data files are
    not rewritten.
    """
    spark = table.database.spark
    file_name = source.feed.file_name
    new_files = table.missing_sources(
        [file_name.of(period) for period in source.periods(spark)]
    )
    if new_files:
        replace_months(
            table, source, [file_name.period_in(name) for name in new_files], rejects
        )
    return new_files


def replace_months(
    table: DayTable, source: MonthlySource, periods: Sequence[str], rejects: RejectStore
) -> LoadReport:
    """Load the given months' files, replacing any rows from earlier versions of those files."""
    files = source.locate(table.database.spark, periods)
    with take_files(files, source.feed) as ingestion:
        table.replace_sources(ingestion.rows, files.names)
        ingestion.keep_rejects(rejects, files.names)
        return ingestion.report(table.name)


def merge_records(
    table: DayTable, records: DataFrame, feed: Feed, rejects: RejectStore
) -> LoadReport:
    """Like ``replace_months``, but for complete files already parsed into string columns."""
    with take_and_divide(records, feed.column_types) as ingestion:
        table.replace_sources(ingestion.rows, ingestion.file_names)
        ingestion.keep_rejects(rejects, ingestion.file_names)
        return ingestion.report(table.name)


def _count_rows_in_other_months(lake: Lake, feed: Feed, periods: Sequence[str]) -> int:
    loaded_names = {feed.lake_key.of(period).split("/")[1] for period in periods}
    entries = storage.list_entries(lake.spark, lake.path(feed.lake_prefix))
    other_paths = [entry.path for entry in entries if entry.name not in loaded_names]
    return sum(count_rows(lake.spark, other_paths).values())
