"""Incrementally load monthly files from a landing directory into the lake, exactly once."""

import logging
from collections.abc import Sequence

from pyspark.sql.functions import lit

from tripdock.concurrency import map_concurrently, run_jobs_concurrently
from tripdock.errors import SchemaError, SourceError
from tripdock.feeds import Feed
from tripdock.frames import create_local_df
from tripdock.plans.intake import take_files
from tripdock.sinks.lake import Lake
from tripdock.sinks.rejects import REJECT_SCHEMA
from tripdock.sources.csv_files import FILE_NAME, CsvFiles
from tripdock.sources.csv_location import as_path
from tripdock.sources.monthly import MonthlySource
from tripdock.sources.web import is_web_url
from tripdock.streaming.runner import BatchReport, run_on_new_files

log = logging.getLogger(__name__)

RUN = "catch-up"
UNUSABLE_REASON = "unusable file"


def catch_up(
    lake: Lake, source: MonthlySource, files_per_batch: int | None = None
) -> list[BatchReport]:
    """Load the feed's files that have landed since the last run, then stop.

    The streaming checkpoint is stored in the lake, so the two stay in sync. Files are validated
    and read the same way as in batch loads. A file that doesn't match the feed, such as an error
    page, is logged, recorded in the rejects and skipped. A month's part files may arrive at
    different times. Months already loaded by a batch job are skipped, and a corrected file with an
    already processed name requires a backfill.
    """
    if is_web_url(source.root):
        raise SourceError(f"{source.root} can't be watched; only a folder can")
    spark, feed = lake.spark, source.feed

    def load_batch(parts_by_file: dict[str, list[str]], batch_id: int) -> int:
        run_by_period = lake.finished_months(feed)
        batch_periods = filter(None, map(feed.file_name.period_in, parts_by_file))
        pending = [
            period for period in batch_periods if run_by_period.get(period, RUN) == RUN
        ]

        def load_period(period: str) -> int:
            return _append_to_month(
                lake,
                feed,
                period,
                parts_by_file[feed.file_name.of(period)],
                f"{feed}-{batch_id}",
            )

        return sum(run_jobs_concurrently(spark, load_period, pending).values())

    checkpoint = lake.path(f"checkpoints/{feed}")
    return run_on_new_files(
        spark, as_path(source.root), checkpoint, load_batch, files_per_batch
    )


def _append_to_month(
    lake: Lake, feed: Feed, period: str, parts: Sequence[str], batch_name: str
) -> int:
    """Append the valid part files to their month and return the number of records read."""
    spark = lake.spark
    file_name = feed.file_name.of(period)

    def get_validation_error(part: str) -> str | None:
        try:
            CsvFiles.locate(spark, [part]).require_columns(feed.columns)
        except (SourceError, SchemaError) as error:
            log.warning("%s is passed over: %s", part, error)
            return str(error)
        return None

    errors = dict(
        zip(parts, map_concurrently(get_validation_error, parts), strict=True)
    )
    if reject_rows := [
        (file_name, UNUSABLE_REASON, msg) for msg in errors.values() if msg
    ]:
        rejected_files_df = create_local_df(spark, reject_rows, REJECT_SCHEMA)
        lake.rejects.add_to_file(rejected_files_df, file_name, f"{batch_name}-unusable")
    if not (valid_parts := [part for part in parts if not errors[part]]):
        return 0
    with take_files(CsvFiles.locate(spark, valid_parts), feed) as intake:
        lake.add_batch(feed, period, intake.rows.drop(FILE_NAME), RUN, batch_name)
        if intake.counts().n_rejected:
            rejected_records_df = intake.rejected.withColumn(FILE_NAME, lit(file_name))
            lake.rejects.add_to_file(rejected_records_df, file_name, batch_name)
        return intake.report(feed.lake_key.of(period)).n_read
