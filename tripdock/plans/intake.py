"""The ingestion step shared by all loads: cast records, reject invalid ones and collect counts."""

import logging
import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tripdock.errors import InvalidRecordError
from tripdock.feeds import Feed
from tripdock.frames import cached, observe_metrics, filter_without_pushdown
from tripdock.functions.sql_text import identifier, literal
from tripdock.operators.conform import INVALID_VALUES, RECORD_TEXT, conform_to_schema
from tripdock.operators.record_parsing import IS_FAST_PATH, MALFORMED
from tripdock.progress import reporting_progress
from tripdock.sinks.rejects import REJECT_SCHEMA, RejectStore
from tripdock.sources.csv_files import FILE_NAME, CsvFiles

log = logging.getLogger(__name__)

MALFORMED_REASON = "malformed record"

_SCHEMA_MISMATCH_PREFIX = "A record does not fit the schema: "


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a load. The counts are collected while it runs, without an extra scan."""

    n_read: int
    n_rejected: int
    elapsed_seconds: float

    @property
    def n_loaded(self) -> int:
        return self.n_read - self.n_rejected

    def __str__(self) -> str:
        return (
            f"{self.n_loaded} rows loaded and {self.n_rejected} rejected "
            f"in {self.elapsed_seconds:.3f} seconds"
        )


@dataclass(frozen=True)
class RecordCounts:
    n_read: int
    n_rejected: int


@dataclass(frozen=True)
class Ingestion:
    """A load's accepted ``rows`` (typed, with ``file_name``) and its ``rejected`` records."""

    rows: DataFrame
    rejected: DataFrame
    counts: Callable[[], RecordCounts]
    started: float

    def keep_rejects(self, store: RejectStore, file_names: Sequence[str]) -> None:
        """Replace the stored rejects for the loaded files. Call this after replacing their rows."""
        if self.counts().n_rejected:
            store.replace_files(self.rejected, file_names)
        else:
            store.clear_files(file_names)

    def report(self, target: str) -> LoadReport:
        """Log and return the report for the load into ``target``."""
        counts = self.counts()
        report = LoadReport(
            counts.n_read, counts.n_rejected, time.perf_counter() - self.started
        )
        log.info("%s: %s", target, report)
        return report


@dataclass(frozen=True)
class PerFileIngestion(Ingestion):
    """An ``Ingestion`` that also tracks the number of accepted rows per file."""

    rows_per_file: Mapping[str, int]

    @property
    def file_names(self) -> list[str]:
        return sorted(self.rows_per_file)


@contextmanager
def take_files(
    files: CsvFiles, feed: Feed, *, strict: bool = False, null_markers: bool = False
) -> Iterator[Ingestion]:
    """Validate a feed's CSV files without caching. A record with any invalid value is rejected.

    Rejects are counted by the job that writes the rows, so the write must run before the counts
    are accessed. Reading ``rejected`` requires another scan, which casts only the few records that
    miss the fast path. With ``strict``, the first invalid record aborts the write with
    ``InvalidRecordError``.
    """
    start_time = time.perf_counter()
    column_types = feed.column_types
    with files, reporting_progress(files.spark, ", ".join(files.names)):
        records = files.records(column_types, multiline=feed.multiline)
        validated_df = _validate_records(records, column_types, null_markers)
        observed_df, get_metrics = observe_metrics(validated_df, *_count_columns())
        rejected_df = _get_rejected_records(validated_df.filter(~records[IS_FAST_PATH]))
        try:
            yield Ingestion(
                _get_accepted_records(observed_df, strict),
                rejected_df,
                lambda: RecordCounts(**get_metrics()),
                start_time,
            )
        except Exception as error:
            if error_match := re.search(
                f"USER_RAISED_EXCEPTION] ({_SCHEMA_MISMATCH_PREFIX}.*)", str(error)
            ):
                raise InvalidRecordError(
                    error_match[1].partition(" SQLSTATE")[0]
                ) from error
            raise


@contextmanager
def take_and_divide(
    records: DataFrame, column_types: Mapping[str, str], *, null_markers: bool = False
) -> Iterator[PerFileIngestion]:
    """Validate raw string records whose source files are identified only by ``file_name``.

    The records are read and cast once, then cached for both the accepted and rejected outputs.
    The cache is materialized on entry, so an unreadable source fails before any data is replaced.
    """
    start_time = time.perf_counter()
    with cached(_validate_records(records, column_types, null_markers)) as validated_df:
        file_counts = validated_df.groupBy(FILE_NAME).agg(*_count_columns()).collect()
        counts = RecordCounts(
            sum(row.n_read for row in file_counts),
            sum(row.n_rejected for row in file_counts),
        )
        yield PerFileIngestion(
            rows=_get_accepted_records(validated_df, strict=False),
            rejected=_get_rejected_records(
                validated_df if counts.n_rejected else validated_df.limit(0)
            ),
            counts=lambda: counts,
            started=start_time,
            rows_per_file={
                row[FILE_NAME]: row.n_read - row.n_rejected for row in file_counts
            },
        )


def _validate_records(
    records: DataFrame, column_types: Mapping[str, str], null_markers: bool
) -> DataFrame:
    """Cast the records and add ``reason`` and ``record_text``, which are null for valid rows."""
    malformed_expr = MALFORMED if MALFORMED in records.columns else "NULL"
    invalid_reason_expr = (
        f"'misfit in ' || array_join(map_keys({INVALID_VALUES}), ', ')"
    )
    return conform_to_schema(
        records, column_types, null_markers=null_markers
    ).selectExpr(
        *map(identifier, column_types),
        FILE_NAME,
        f"IF({malformed_expr} IS NULL, {invalid_reason_expr}, {literal(MALFORMED_REASON)}) AS reason",
        f"coalesce({malformed_expr}, {RECORD_TEXT}) AS {RECORD_TEXT}",
    )


def _get_accepted_records(validated_df: DataFrame, strict: bool) -> DataFrame:
    message_expr = f"{literal(_SCHEMA_MISMATCH_PREFIX)} || reason || ' of ' || {FILE_NAME} || ': ' || {RECORD_TEXT}"
    condition = (
        f"IF(reason IS NULL, true, raise_error({message_expr}))"
        if strict
        else "reason IS NULL"
    )
    return validated_df.filter(condition).drop("reason", RECORD_TEXT)


def _get_rejected_records(validated_df: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        validated_df.select(REJECT_SCHEMA.names), col("reason").isNotNull()
    )


def _count_columns() -> list[Column]:
    return [expr("count(*) AS n_read"), expr("count(reason) AS n_rejected")]
