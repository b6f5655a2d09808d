"""Load monthly files with schema drift into the warehouse.

No predefined schema is required. Each month is stored in the lake with its own columns and inferred
types, and the warehouse table holds the union of all columns, matched by name.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_json, when

from tripdock.concurrency import map_concurrently, run_jobs_concurrently
from tripdock.errors import SourceError
from tripdock.feeds import Feed
from tripdock.frames import filter_without_pushdown
from tripdock.functions.cells import STRING, TIMESTAMP
from tripdock.functions.csv_lines import normalize_column_name
from tripdock.functions.periods import month_range
from tripdock.operators.conform import (
    INVALID_VALUES,
    RECORD_TEXT,
    conform_to_schema,
    parse_columns,
)
from tripdock.operators.record_parsing import MALFORMED
from tripdock.plans.intake import MALFORMED_REASON
from tripdock.plans.to_lake import DEFAULT_RUN
from tripdock.plans.to_warehouse import rebuild_from_lake
from tripdock.plans.unknown_csv import CsvLayout, infer_layouts
from tripdock.progress import reporting_progress
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.lake import Lake
from tripdock.sinks.rejects import REJECT_SCHEMA
from tripdock.sinks.warehouse import DayTable
from tripdock.sources.csv_files import CsvFiles
from tripdock.sources.monthly import MonthlySource
from tripdock.sources.parquet import widest_type

log = logging.getLogger(__name__)

UNREADABLE_TIME_REASON = "unreadable time, loaded as null"


@dataclass(frozen=True)
class SchemaDriftLoadResult:
    """The rebuilt table, each loaded month's column types, and each skipped month's error."""

    table: DayTable
    column_types: Mapping[str, Mapping[str, str]]
    passed_over: Mapping[str, str]


def feed_from_time_columns(name: str, pickup_column: str, dropoff_column: str) -> Feed:
    """Create a feed whose only known columns are the pickup and dropoff timestamps."""
    column_types = dict.fromkeys([pickup_column, dropoff_column], TIMESTAMP)
    return Feed(name, column_types, pickup_column, dropoff_column)


def load_feed_with_schema_drift(
    lake: Lake,
    database: CatalogDatabase,
    source: MonthlySource,
    start: str | None = None,
    end: str | None = None,
) -> SchemaDriftLoadResult:
    """Load the months from ``start`` up to but excluding ``end``, then rebuild the feed's table.

    Only the source feed's names and time columns are used. A month whose file is missing or not CSV
    is reported and skipped without blocking the others. Unnamed columns are dropped, and only the
    first of any duplicate column names is kept. Malformed records go to the lake's rejects. An
    unparseable timestamp is loaded as null, and its raw text is saved in the rejects.
    """
    spark, feed = lake.spark, source.feed
    periods = (
        month_range(start, end) if start and end else source.periods(spark, start, end)
    )

    def get_source_error(period: str) -> str | None:
        try:
            CsvFiles.locate(spark, [source.location(period)]).files[
                0
            ].require_csv_header()
        except SourceError as error:
            log.warning("%s %s is passed over: %s", feed, period, error)
            return str(error)
        return None

    source_errors = zip(
        periods, map_concurrently(get_source_error, periods), strict=True
    )
    skip_reasons = {period: reason for period, reason in source_errors if reason}
    valid_periods = [period for period in periods if period not in skip_reasons]
    locations = [source.location(period) for period in valid_periods]
    with CsvFiles.locate(spark, locations, quoted_names=feed.multiline) as files:
        layouts = infer_layouts(files, multiline=feed.multiline)

        def load_period(period: str) -> dict[str, str]:
            file_index = valid_periods.index(period)
            column_types = _resolve_column_types(
                layouts[file_index], list(layouts.values()), feed
            )
            return _load_month(
                lake, feed, period, files.only([file_index]), column_types
            )

        types_by_period = run_jobs_concurrently(spark, load_period, valid_periods)
    table = rebuild_from_lake(
        lake, database, feed.lake_prefix, feed.pickup_column, feed.schema
    )
    return SchemaDriftLoadResult(table, types_by_period, skip_reasons)


def _resolve_column_types(
    layout: CsvLayout, all_layouts: Sequence[CsvLayout], feed: Feed
) -> dict[str, str]:
    """Resolve a month's column types. Empty columns use other months' types to avoid widening."""

    def resolve_type(name: str) -> str:
        if name in feed.time_columns:
            return TIMESTAMP
        candidates = [layout] if name in layout.filled_columns else all_layouts
        observed_types = [
            candidate.column_types[name]
            for candidate in candidates
            if name in candidate.filled_columns
        ]
        return widest_type(observed_types or [STRING])

    return {name: resolve_type(name) for name in layout.column_types}


def _load_month(
    lake: Lake,
    feed: Feed,
    period: str,
    files: CsvFiles,
    column_types: Mapping[str, str],
) -> dict[str, str]:
    (file,) = files.files.values()
    names = [normalize_column_name(field) for field in file.header_fields]
    # Parquet requires at least one column, so fall back to the pickup column if all are unnamed.
    output_types = {name: column_types[name] for name in names if name} or {
        feed.pickup_column: TIMESTAMP
    }

    def extract_column(name: str) -> Column:
        return (col("cells")[names.index(name)] if name in names else lit("")).alias(
            name
        )

    with reporting_progress(lake.spark, file.name):
        records = files.cells(multiline=feed.multiline)
        valid_df = filter_without_pushdown(
            records.select("cells"), col("cells").isNotNull()
        )
        parsed_df = parse_columns(
            valid_df.select(*map(extract_column, output_types)), output_types
        )
        timestamps_df = records.select(
            MALFORMED, *map(extract_column, feed.time_columns)
        )
        rejected_df = _get_rejected_records(timestamps_df, feed, file.name)

        def write_rejects() -> None:
            lake.rejects.replace_files(rejected_df, [file.name])

        lake.write_month(feed, period, parsed_df, DEFAULT_RUN, write_rejects)
    return output_types


def _get_rejected_records(records: DataFrame, feed: Feed, file_name: str) -> DataFrame:
    validated_df = conform_to_schema(
        records, dict.fromkeys(feed.time_columns, TIMESTAMP)
    )
    reason = when(col(MALFORMED).isNull(), UNREADABLE_TIME_REASON).otherwise(
        MALFORMED_REASON
    )
    text = coalesce(MALFORMED, to_json(INVALID_VALUES))
    annotated_df = validated_df.select(lit(file_name), reason, text).toDF(
        *REJECT_SCHEMA.names
    )
    return filter_without_pushdown(annotated_df, col(RECORD_TEXT).isNotNull())
