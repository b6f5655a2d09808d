"""Load trip files into database tables.

Null markers such as ``NA`` are loaded as null, including in string columns.
"""

import logging
from dataclasses import dataclass
from enum import StrEnum, auto

from pyspark.sql import DataFrame

from tripdock.concurrency import run_jobs_concurrently
from tripdock.errors import LoadError, MissingSourceError
from tripdock.feeds import YELLOW, Feed
from tripdock.functions.periods import month_range
from tripdock.operators.inference import create_table_statement, infer_column_types
from tripdock.plans.intake import LoadReport, take_files
from tripdock.sinks.database import Database
from tripdock.sinks.rejects import RejectStore
from tripdock.sources.csv_files import FILE_NAME, CsvFiles
from tripdock.sources.monthly import MonthlySource

log = logging.getLogger(__name__)


class Verdict(StrEnum):
    LOADED = auto()
    UNPUBLISHED = auto()
    FAILED = auto()


@dataclass(frozen=True)
class LoadAttempt:
    """The status of a monthly load, with its report on success or its error on failure."""

    verdict: Verdict
    outcome: LoadReport | LoadError


@dataclass(frozen=True)
class InspectionReport:
    """The result of an initial load.

    ``sample_statement`` is the DDL inferred from the sample alone, and ``table_statement`` is the
    DDL of the table that was created. ``n_rows`` and ``preview`` come from the written table.
    """

    sample_shape: tuple[int, int]
    sample_statement: str
    table_statement: str
    load: LoadReport
    preview: DataFrame
    n_rows: int


def load_csv_to_table(
    database: Database,
    location: str,
    table: str,
    feed: Feed = YELLOW,
    rejects: RejectStore | None = None,
) -> LoadReport:
    """Overwrite a table with the typed records of the CSV file at a path or URL.

    Unless a ``rejects`` store is given, an invalid record raises ``InvalidRecordError`` and leaves
    the existing table unchanged.
    """
    files = CsvFiles.locate(database.spark, [location])
    with take_files(
        files, feed, strict=rejects is None, null_markers=True
    ) as ingestion:
        database.replace(table, ingestion.rows.drop(FILE_NAME))
        if rejects:
            ingestion.keep_rejects(rejects, files.names)
        return ingestion.report(table)


def load_monthly_tables(
    database: Database,
    source: MonthlySource,
    start: str,
    end: str | None = None,
    rejects: RejectStore | None = None,
) -> dict[str, LoadReport]:
    """Load each available month from ``start`` into its own table, and return reports by period.

    A failed month does not block the others, which are loaded before ``PartialFailure`` is raised.
    """

    def load_month(period: str) -> LoadReport:
        table = source.feed.table_name.of(period)
        return load_csv_to_table(
            database, source.location(period), table, source.feed, rejects
        )

    return run_jobs_concurrently(
        database.spark, load_month, source.periods(database.spark, start, end)
    )


def catch_up_monthly_tables(
    database: Database,
    source: MonthlySource,
    start: str,
    end: str,
    rejects: RejectStore | None = None,
) -> dict[str, LoadAttempt]:
    """Load the months from ``start`` (inclusive) to ``end`` (exclusive) that have no table yet.

    Progress is tracked only by table existence, and files for loaded months are not opened.
    An unpublished or failed month gets no table and does not block the others; it is logged and
    retried on the next run. Returns the load attempts by period.
    """
    feed = source.feed

    def try_load_month(period: str) -> LoadAttempt:
        table = feed.table_name.of(period)
        try:
            report = load_csv_to_table(
                database, source.location(period), table, feed, rejects
            )
        except LoadError as error:
            status = (
                Verdict.UNPUBLISHED
                if isinstance(error, MissingSourceError)
                else Verdict.FAILED
            )
            log.warning("%s: %s. %s", table, status, error)
            return LoadAttempt(status, error)
        return LoadAttempt(Verdict.LOADED, report)

    pending = [
        p
        for p in month_range(start, end)
        if not database.recover(feed.table_name.of(p))
    ]
    return run_jobs_concurrently(database.spark, try_load_month, pending)


def inspect_and_load(
    database: Database,
    location: str,
    table: str,
    rejects: RejectStore,
    feed: Feed = YELLOW,
    sample_size: int = 100,
    preview_size: int = 10,
) -> InspectionReport:
    """Run a new file's initial load: sample it, then create, populate and read back the table."""
    files = CsvFiles.locate(database.spark, [location])
    sample_df = files.head(sample_size)
    sample_statement = create_table_statement(table, infer_column_types(sample_df))
    with take_files(files, feed, null_markers=True) as ingestion:
        database.create_empty(table, feed.schema)
        database.append(table, ingestion.rows.drop(FILE_NAME))
        ingestion.keep_rejects(rejects, files.names)
        load_report = ingestion.report(table)
    table_df = database.read(table)
    return InspectionReport(
        sample_shape=(sample_df.count(), len(sample_df.columns)),
        sample_statement=sample_statement,
        table_statement=create_table_statement(table, feed.column_types),
        load=load_report,
        preview=table_df.limit(preview_size),
        n_rows=table_df.count(),
    )
