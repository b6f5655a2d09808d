"""Convenience CSV readers for exploration and queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripdock.frames import create_lookup_df
from tripdock.functions.cells import TYPES_WITH_TIMES, TYPES_WITHOUT_TIMES
from tripdock.operators.conform import parse_columns
from tripdock.operators.inference import infer_column_types
from tripdock.operators.record_parsing import MALFORMED
from tripdock.sources.csv_files import FILE_NO, CsvFiles


def scan_csv(
    spark: SparkSession,
    locations: Sequence[str],
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files that share a schema using database load rules: markers like ``NA`` become null.

    Without ``column_types``, numeric and boolean types are inferred from all records, and
    timestamps remain strings. Unparseable values become null, and a record with the wrong number
    of fields fails the read.
    """
    files = CsvFiles.locate(spark, locations)
    column_types = column_types or _infer_types(files, TYPES_WITHOUT_TIMES)
    return files.typed(column_types, null_markers=True)


def scan_csv_typed(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read files that share a schema using lake load rules.

    Type inference includes timestamps, and strings are kept verbatim.
    """
    files = CsvFiles.locate(spark, locations)
    return files.typed(_infer_types(files, TYPES_WITH_TIMES), null_markers=False)


def sample_csv(spark: SparkSession, location: str, limit: int = 100) -> DataFrame:
    """Read the first ``limit`` records like ``scan_csv``, inferring types from that sample only."""
    sample_df = CsvFiles.locate(spark, [location]).head(limit)
    column_types = infer_column_types(sample_df, TYPES_WITHOUT_TIMES)
    return parse_columns(sample_df, column_types, null_markers=True)


def scan_urls(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Read records from file, http or https URLs on the executors. Schemas may differ.

    Each row has ``file_no`` (the URL's zero-based index in ``urls``), ``url`` and ``cells``.
    Headers are split on every comma, and malformed lines are skipped. A missing file, an error
    status or a first line that is not a CSV header raises ``SourceError``, so an error page is
    never ingested as data, even if it is served with status 200.
    """
    files = CsvFiles.locate(spark, urls, quoted_names=False)
    for file in files.files.values():
        file.require_csv_header()
    records_df = files.cells(multiline=False)
    urls_df = create_lookup_df(
        spark, list(enumerate(urls)), f"{FILE_NO} int, url string"
    )
    valid_df = records_df.filter(col(MALFORMED).isNull())
    return valid_df.join(urls_df, FILE_NO).select(FILE_NO, "url", "cells")


def _infer_types(files: CsvFiles, candidate_types: Sequence[str]) -> dict[str, str]:
    return infer_column_types(files.table(files.files[0].column_names), candidate_types)
