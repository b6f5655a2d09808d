"""Locate and read a feed's monthly files under a directory or URL prefix."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripdock import storage
from tripdock.errors import SourceError
from tripdock.feeds import Feed
from tripdock.frames import union_all
from tripdock.functions.periods import month_range
from tripdock.operators.conform import parse_columns
from tripdock.operators.trips import normalize_trip_columns
from tripdock.sources.csv_files import FILE_NAME, CsvFiles
from tripdock.sources.csv_location import as_path
from tripdock.sources.web import is_web_url

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthlySource:
    """The location where a feed publishes its monthly files."""

    feed: Feed
    root: str

    def location(self, period: str) -> str:
        return storage.join(self.root, self.feed.file_name.of(period))

    def periods(
        self, spark: SparkSession, start: str | None = None, end: str | None = None
    ) -> list[str]:
        """Return the available months from ``start`` (inclusive) to ``end`` (exclusive).

        Months are discovered by listing the directory. An HTTP source can't be listed, so it is
        assumed to have every completed month from ``start`` onwards.
        """
        if is_web_url(self.root):
            if start is None:
                raise SourceError(
                    f"{self.root} can't be listed, so name the first month to load"
                )
            return month_range(start, end or max(start, f"{date.today():%Y-%m}"))
        entries = storage.list_entries(spark, as_path(self.root))
        available = filter(
            None, (self.feed.file_name.period_in(entry.name) for entry in entries)
        )
        return sorted(
            period
            for period in available
            if (start is None or start <= period) and (end is None or period < end)
        )

    def locate(self, spark: SparkSession, periods: Sequence[str]) -> CsvFiles:
        """Locate the files for these months. Each must exist and have the feed's columns."""
        files = CsvFiles.locate(spark, [self.location(period) for period in periods])
        files.require_columns(self.feed.columns)
        return files


def scan_periods(
    spark: SparkSession,
    sources: Sequence[MonthlySource],
    start: str,
    end: str,
    *,
    skip_missing: bool = False,
) -> DataFrame:
    """Read the sources' typed records from ``start`` (inclusive) to ``end`` (exclusive).

    Rows include their ``feed`` and their file's ``period``, with the trip timestamps renamed to
    ``pickup_at`` and ``dropoff_at``. The range selects files and never filters rows. Unparseable
    values become null. A missing month raises ``SourceError``, or logs a warning if
    ``skip_missing`` is set.
    """
    expected_periods = month_range(start, end)

    def scan_source(source: MonthlySource) -> DataFrame:
        feed = source.feed
        periods = source.periods(spark, start, end)
        if missing := [period for period in expected_periods if period not in periods]:
            message = f"{source.root} has no {feed} file for {', '.join(missing)}"
            if not skip_missing:
                raise SourceError(message)
            log.warning(message)
        files = source.locate(spark, periods)
        records_df = files.records(
            feed.column_types, multiline=feed.multiline, strict=True
        )
        period_col = feed.file_name.leading_period(col(FILE_NAME)).alias("period")
        typed_df = parse_columns(records_df, feed.column_types).select(
            period_col, *feed.columns
        )
        return normalize_trip_columns(typed_df, feed)

    return union_all(map(scan_source, sources))
