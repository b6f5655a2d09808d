"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tripdock.audits import downloads, lake, raw_files, records, refetches, schemas
from tripdock.errors import LoadError
from tripdock.feeds import FEEDS_BY_NAME, TAXI_FEEDS, Feed
from tripdock.plans import (
    drifted,
    from_downloads,
    from_tables,
    to_lake,
    to_table,
    to_warehouse,
    unknown_csv,
)
from tripdock.reports import estimates, fares, loads, profiles, samples, trips
from tripdock.session import build_session
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.database import Database
from tripdock.sinks.jdbc import JdbcDatabase
from tripdock.sinks.lake import Lake
from tripdock.sinks.rejects import RejectStore
from tripdock.sinks.warehouse import DayTable
from tripdock.sources.monthly import MonthlySource
from tripdock.streaming.catch_up import catch_up

log = logging.getLogger(__name__)

DEFAULT_NAMESPACE = "trips_data_all"
PASSWORD_ENV_VAR = "TRIPDOCK_DB_PASSWORD"

Args = argparse.Namespace

DATA_FOLDER_JOBS = {
    job.__name__: job
    for job in (
        downloads.download_validation,
        downloads.header_drift_report,
        downloads.missing_months,
        estimates.approx_amount_quantiles,
        estimates.approx_distinct_counts,
        estimates.approx_frequent_values,
        fares.fare_consistency_model,
        from_downloads.latest_download_to_lake,
        from_downloads.malformed_line_quarantine,
        from_tables.unified_trips,
        lake.partition_gap_report,
        lake.period_label,
        lake.repeated_trip_report,
        lake.stray_date_report,
        lake.unexpected_flags,
        profiles.column_profile,
        profiles.plausible_value_ranges,
        profiles.row_count,
        raw_files.raw_file_records,
        records.load_reconciliation,
        records.misfit_cell_report,
        records.parse_timestamps,
        records.reissue_diff,
        refetches.unchanged_downloads,
        samples.csv_head_sample,
        samples.random_inspection_sample,
        samples.table_preview,
        schemas.infer_file_schemas,
        schemas.infer_table_ddl,
        schemas.merge_feed_schema,
        schemas.sample_schema_check,
        trips.daily_trip_summary,
        trips.fhv_base_coverage,
        trips.monthly_zone_revenue,
        trips.top_routes_by_month,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit status is 1 if a load was rejected or failed."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripdock").setLevel(logging.INFO)
    try:
        args.run(build_session(dict(args.conf)), args)
    except LoadError as error:
        log.error("%s", error)
        return 1
    return 0


def _load_table(spark: SparkSession, args: Args) -> None:
    """Replace a table by one CSV file of a feed."""
    database = _get_database(spark, args)
    reject_store = _get_reject_store(spark, args)
    to_table.load_csv_to_table(
        database, args.url, args.table, _get_feed(args), reject_store
    )


def _load_monthly_tables(spark: SparkSession, args: Args) -> None:
    """Load each month of a feed into a table of its own."""
    database = _get_database(spark, args)
    reject_store = _get_reject_store(spark, args)
    to_table.load_monthly_tables(
        database, _get_source(args), args.start, args.end, reject_store
    )


def _catch_up_tables(spark: SparkSession, args: Args) -> None:
    """Load the months of a feed that have no table yet. An unpublished month is no failure."""
    database = _get_database(spark, args)
    reject_store = _get_reject_store(spark, args)
    source = _get_source(args)
    attempts = to_table.catch_up_monthly_tables(
        database, source, args.start, args.end, reject_store
    )
    if failed_periods := [
        period
        for period, attempt in attempts.items()
        if attempt.verdict == to_table.Verdict.FAILED
    ]:
        raise LoadError(f"These months failed: {', '.join(failed_periods)}")


def _first_load(spark: SparkSession, args: Args) -> None:
    """Inspect a new file, load it, and show and count the result."""
    database = _get_database(spark, args)
    reject_store = _get_reject_store(spark, args)
    result = to_table.inspect_and_load(
        database, args.url, args.table, reject_store, _get_feed(args)
    )
    print(
        f"A sample of shape {result.sample_shape} suggests: {result.sample_statement}"
    )
    print(f"Created, and filled with {result.n_rows} rows: {result.table_statement}")
    result.preview.show(truncate=False)


def _load_unknown(spark: SparkSession, args: Args) -> None:
    """Replace a table by a CSV file of any layout, inferring its types."""
    database = _get_database(spark, args)
    reject_store = _get_reject_store(spark, args)
    locations = {args.table: args.url}
    unknown_csv.load_into_tables(
        database, locations, reject_store, multiline=args.multiline
    )


def _convert(spark: SparkSession, args: Args) -> None:
    """Convert a CSV file, or a folder of them, to Parquet under the same stems."""
    reject_store = _get_reject_store(spark, args)
    report = unknown_csv.convert_folder(
        spark, args.source, args.destination, reject_store, multiline=args.multiline
    )
    _write_or_show(report, args)


def _load_lake(spark: SparkSession, args: Args) -> None:
    """Load the months of a feed that the lake doesn't hold yet."""
    to_lake.resume(Lake(spark, args.lake), _get_source(args), args.start, args.end)


def _backfill(spark: SparkSession, args: Args) -> None:
    """Load or reload a range of months into the lake."""
    to_lake.backfill(Lake(spark, args.lake), _get_source(args), args.start, args.end)


def _catch_up(spark: SparkSession, args: Args) -> None:
    """Stream the files that have landed in a folder into the lake, then stop."""
    catch_up(Lake(spark, args.lake), _get_source(args))


def _publish_file(spark: SparkSession, args: Args) -> None:
    """Store one file in the lake and expose it as an external table."""
    database = CatalogDatabase(spark, args.namespace)
    to_lake.publish_file(
        Lake(spark, args.lake), database, args.url, args.table, _get_feed(args)
    )


def _build_warehouse(spark: SparkSession, args: Args) -> None:
    """Rebuild the day-partitioned tables from the lake."""
    time_columns = dict(args.time_column) or to_warehouse.TAXI_TIME_COLUMNS
    database = CatalogDatabase(spark, args.namespace)
    to_warehouse.lake_to_warehouse(Lake(spark, args.lake), database, time_columns)


def _load_warehouse(spark: SparkSession, args: Args) -> None:
    """Carry both taxi feeds from their CSV files through the lake into the warehouse."""
    feeds = [replace(feed, multiline=args.multiline) for feed in TAXI_FEEDS]
    sources = [MonthlySource(feed, args.source) for feed in feeds]
    database = CatalogDatabase(spark, args.namespace)
    to_warehouse.csv_to_warehouse(
        Lake(spark, args.lake), database, sources, args.start, args.end
    )


def _load_drifted(spark: SparkSession, args: Args) -> None:
    """Carry any feed through the lake into the warehouse, whatever columns each month has."""
    feed = replace(
        drifted.feed_from_time_columns(args.feed_name, *args.times),
        multiline=args.multiline,
    )
    source = MonthlySource(feed, args.source)
    database = CatalogDatabase(spark, args.namespace)
    target_lake = Lake(spark, args.lake)
    drifted.load_feed_with_schema_drift(
        target_lake, database, source, args.start, args.end
    )


def _update_warehouse(spark: SparkSession, args: Args) -> None:
    """Add a feed's new months to a day-partitioned table in place, and replace corrected ones."""
    source = _get_source(args)
    reject_store = _get_reject_store(spark, args)
    table = DayTable(
        CatalogDatabase(spark, args.namespace), args.table, source.feed.pickup_column
    )
    if args.corrected:
        to_warehouse.replace_months(table, source, args.corrected, reject_store)
    to_warehouse.add_months(table, source, reject_store)


def _lake_status(spark: SparkSession, args: Args) -> None:
    """List a feed's finished months in the lake with their totals and rejects."""
    monthly_summary = loads.summarize_lake_months(
        Lake(spark, args.lake), FEEDS_BY_NAME[args.feed]
    )
    _write_or_show(monthly_summary.orderBy("period"), args)


def _sql(spark: SparkSession, args: Args) -> None:
    """Answer a SQL query against the loaded tables."""
    _write_or_show(_get_database(spark, args).query(args.query), args)


def _tables(spark: SparkSession, args: Args) -> None:
    """List the tables with their row and column counts."""
    _write_or_show(_get_database(spark, args).inventory(), args)


def _report(spark: SparkSession, args: Args) -> None:
    """Run an audit or a report over the tables of a data folder."""
    _write_or_show(DATA_FOLDER_JOBS[args.name](spark, args.data_dir), args)


def _get_feed(args: Args) -> Feed:
    return replace(FEEDS_BY_NAME[args.feed], multiline=args.multiline)


def _get_source(args: Args) -> MonthlySource:
    return MonthlySource(_get_feed(args), args.source)


def _get_reject_store(spark: SparkSession, args: Args) -> RejectStore | None:
    return RejectStore(spark, args.rejects) if args.rejects else None


def _get_database(spark: SparkSession, args: Args) -> Database:
    if not args.jdbc_url:
        return CatalogDatabase(spark, args.namespace)
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    options = {key: value for key, value in credentials.items() if value}
    return JdbcDatabase(spark, args.jdbc_url, args.jdbc_schema, options)


def _write_or_show(df: DataFrame, args: Args) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_OPTIONS = {
    "url": {"help": "path or URL of the CSV file"},
    "source": {"help": "folder or URL prefix that holds the CSV files"},
    "destination": {"help": "folder for the Parquet datasets"},
    "feed": {"choices": list(FEEDS_BY_NAME), "default": "yellow"},
    "feed-name": {"help": "what the names of the feed's files start with"},
    "times": {
        "nargs": 2,
        "metavar": ("PICKUP", "DROPOFF"),
        "help": "the two time columns",
    },
    "multiline": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "whether a quoted cell may hold a line break",
    },
    "start": {"metavar": "YYYY-MM", "help": "first month"},
    "end": {"metavar": "YYYY-MM", "help": "first month that is not loaded"},
    "corrected": {
        "action": "append",
        "metavar": "YYYY-MM",
        "help": "a month to load again",
    },
    "lake": {"help": "root of the lake"},
    "table": {"help": "name of the table"},
    "rejects": {
        "help": "folder for records that don't fit; without it, they fail the load"
    },
    "namespace": {"default": DEFAULT_NAMESPACE, "help": "namespace in Spark's catalog"},
    "jdbc-url": {"help": "use this database instead of Spark's catalog"},
    "jdbc-schema": {"default": "public", "help": "schema in that database"},
    "user": {"help": f"database user; the password is read from ${PASSWORD_ENV_VAR}"},
    "time-column": {
        "action": "append",
        "type": _pair,
        "default": [],
        "metavar": "PREFIX=COLUMN",
        "help": "a lake prefix and the column to partition it by; both taxi feeds by default",
    },
    "query": {"help": "the SQL text"},
    "name": {
        "choices": sorted(DATA_FOLDER_JOBS),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data-dir": {"help": "folder with the Parquet tables"},
    "output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "show": {
        "type": int,
        "default": 50,
        "metavar": "ROWS",
        "help": "number of rows to show",
    },
    "conf": {
        "action": "append",
        "type": _pair,
        "default": [],
        "metavar": "SPARK_SETTING=VALUE",
    },
}

_FEED_OPTIONS = ["feed", "multiline"]
_MONTH_RANGE_OPTIONS = ["start", "end"]
_TARGET_OPTIONS = ["namespace", "jdbc-url", "jdbc-schema", "user"]
_OUTPUT_OPTIONS = ["output", "show"]

# Maps each subcommand to (handler, required options, optional options).
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Args], None], list[str], list[str]]
] = {
    "load-table": (
        _load_table,
        ["url", "table"],
        [*_FEED_OPTIONS, *_TARGET_OPTIONS, "rejects"],
    ),
    "load-monthly-tables": (
        _load_monthly_tables,
        ["source", "start"],
        [*_FEED_OPTIONS, *_TARGET_OPTIONS, "end", "rejects"],
    ),
    "catch-up-tables": (
        _catch_up_tables,
        ["source", *_MONTH_RANGE_OPTIONS],
        [*_FEED_OPTIONS, *_TARGET_OPTIONS, "rejects"],
    ),
    "first-load": (
        _first_load,
        ["url", "table", "rejects"],
        [*_FEED_OPTIONS, *_TARGET_OPTIONS],
    ),
    "load-unknown": (
        _load_unknown,
        ["url", "table"],
        [*_TARGET_OPTIONS, "multiline", "rejects"],
    ),
    "convert": (
        _convert,
        ["source", "destination"],
        ["multiline", "rejects", *_OUTPUT_OPTIONS],
    ),
    "load-lake": (
        _load_lake,
        ["source", "lake"],
        [*_FEED_OPTIONS, *_MONTH_RANGE_OPTIONS],
    ),
    "backfill": (_backfill, ["source", "lake", *_MONTH_RANGE_OPTIONS], _FEED_OPTIONS),
    "catch-up": (_catch_up, ["source", "lake"], _FEED_OPTIONS),
    "publish-file": (
        _publish_file,
        ["url", "lake", "table"],
        [*_FEED_OPTIONS, "namespace"],
    ),
    "build-warehouse": (_build_warehouse, ["lake"], ["namespace", "time-column"]),
    "load-warehouse": (
        _load_warehouse,
        ["source", "lake"],
        ["namespace", "multiline", *_MONTH_RANGE_OPTIONS],
    ),
    "load-drifted": (
        _load_drifted,
        ["source", "lake", "feed-name", "times"],
        ["namespace", "multiline", *_MONTH_RANGE_OPTIONS],
    ),
    "update-warehouse": (
        _update_warehouse,
        ["source", "table", "rejects"],
        [*_FEED_OPTIONS, "namespace", "corrected"],
    ),
    "lake-status": (_lake_status, ["lake"], ["feed", *_OUTPUT_OPTIONS]),
    "sql": (_sql, ["query"], [*_TARGET_OPTIONS, *_OUTPUT_OPTIONS]),
    "tables": (_tables, [], [*_TARGET_OPTIONS, *_OUTPUT_OPTIONS]),
    "report": (_report, ["name", "data-dir"], _OUTPUT_OPTIONS),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripdock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*required, *optional, "conf"]:
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser
