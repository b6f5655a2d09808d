"""Convert trip files to Parquet objects in the lake.

String values are stored verbatim in the lake. Conversion needs no shuffle or intermediate copy.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tripdock.concurrency import map_concurrently, run_jobs_concurrently
from tripdock.feeds import YELLOW, Feed
from tripdock.frames import create_local_df
from tripdock.functions.periods import month_range
from tripdock.plans.intake import LoadReport, take_files
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.lake import Lake
from tripdock.sources.csv_files import FILE_NAME, CsvFiles
from tripdock.sources.csv_location import get_file_name, parquet_name, require_csv_name
from tripdock.sources.monthly import MonthlySource

DEFAULT_RUN = "load"


def load_months(
    lake: Lake, source: MonthlySource, periods: Sequence[str], run: str = DEFAULT_RUN
) -> dict[str, LoadReport]:
    """Overwrite the given months of a feed in the lake, and return the load reports by period.

    All files are checked before anything is written. Each month then runs as a separate parallel
    job and is committed independently. Invalid records are written to the lake's reject store.
    """
    require_csv_name(source.feed.file_name.template)
    files = map_concurrently(
        lambda period: source.locate(lake.spark, [period]), periods
    )
    files_by_period = dict(zip(periods, files, strict=True))
    return run_jobs_concurrently(
        lake.spark,
        lambda p: _load_month(lake, source.feed, p, files_by_period[p], run),
        periods,
    )


def backfill(
    lake: Lake, source: MonthlySource, start: str, end: str, run: str = DEFAULT_RUN
) -> dict[str, LoadReport]:
    """Load or reload only the months from ``start`` (inclusive) to ``end`` (exclusive)."""
    return load_months(lake, source, month_range(start, end), run)


def resume(
    lake: Lake,
    source: MonthlySource,
    start: str | None = None,
    end: str | None = None,
    run: str = DEFAULT_RUN,
) -> dict[str, LoadReport]:
    """Load the available months that no previous run has completed.

    A missing or invalid month does not block the others: ``PartialFailure`` is raised after they
    have been loaded, and the next run retries the failed month.
    """
    spark, feed = lake.spark, source.feed
    require_csv_name(feed.file_name.template)
    completed = lake.finished_months(feed)
    pending = [
        period
        for period in source.periods(spark, start, end)
        if period not in completed
    ]
    return run_jobs_concurrently(
        spark,
        lambda p: _load_month(lake, feed, p, source.locate(spark, [p]), run),
        pending,
    )


def publish_file(
    lake: Lake,
    database: CatalogDatabase,
    location: str,
    table: str = "external_table",
    feed: Feed = YELLOW,
) -> LoadReport:
    """Write a file to the lake's ``raw`` folder under the same stem and register it as a table."""
    key = _raw_key(location)
    with take_files(CsvFiles.locate(lake.spark, [location]), feed) as ingestion:
        lake.write(key, ingestion.rows.drop(FILE_NAME))
        ingestion.keep_rejects(lake.rejects, [get_file_name(location)])
        database.register_external(table, lake.path(key), feed.schema)
        return ingestion.report(key)


def measure_loads(lake: Lake, locations: Mapping[Feed, str]) -> DataFrame:
    """Write one file per feed to ``raw``, collecting load metrics in the same pass.

    Returns one row per ``feed`` with ``n_read``, ``n_loaded``, ``n_rejected`` and
    ``elapsed_seconds``. Rejected records are not stored.
    """

    def load_feed(feed: Feed) -> LoadReport:
        key = _raw_key(locations[feed])
        files = CsvFiles.locate(lake.spark, [locations[feed]], read_once=True)
        with take_files(files, feed) as ingestion:
            lake.write(key, ingestion.rows.drop(FILE_NAME))
            return ingestion.report(key)

    rows = [
        (
            feed.name,
            report.n_read,
            report.n_loaded,
            report.n_rejected,
            report.elapsed_seconds,
        )
        for feed, report in run_jobs_concurrently(
            lake.spark, load_feed, locations
        ).items()
    ]
    counts_ddl = "n_read bigint, n_loaded bigint, n_rejected bigint"
    return create_local_df(
        lake.spark, rows, f"feed string, {counts_ddl}, elapsed_seconds double"
    )


def _load_month(
    lake: Lake, feed: Feed, period: str, files: CsvFiles, run: str
) -> LoadReport:
    with take_files(files, feed) as ingestion:
        write_rejects = partial(ingestion.keep_rejects, lake.rejects, files.names)
        lake.write_month(
            feed, period, ingestion.rows.drop(FILE_NAME), run, write_rejects
        )
        return ingestion.report(feed.lake_key.of(period))


def _raw_key(location: str) -> str:
    return f"raw/{parquet_name(get_file_name(location))}"
