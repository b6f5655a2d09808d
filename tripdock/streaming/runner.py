"""Helpers for processing all available data in a stream as micro-batches."""

import logging
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tripdock import storage

log = logging.getLogger(__name__)

POLL_SECONDS = 2
MAX_FILES_PER_BATCH = 10_000

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class BatchReport:
    batch_id: int
    n_rows: int
    seconds: float


def file_stream(
    spark: SparkSession, schema: str | StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that discovers files recursively under a directory."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    return file_stream(spark, schema, files_per_batch).parquet(
        storage.escape_glob(path)
    )


def run_on_new_files(
    spark: SparkSession,
    source_dir: str,
    checkpoint_path: str,
    process_files: Callable[[dict[str, list[str]], int], int],
    files_per_batch: int | None = None,
) -> list[BatchReport]:
    """Call ``run_available`` on the paths of new files under ``source_dir``.

    ``process_files`` receives each micro-batch's paths grouped by top-level entry (a file or a
    directory of part files). It reads them in batch mode and returns their total row count.
    """
    source_depth = storage.depth(storage.qualify(spark, source_dir))
    row_counts = {}

    def process_batch(paths_df: DataFrame, batch_id: int) -> None:
        paths_by_entry = defaultdict(list)
        for (path,) in sorted(paths_df.collect()):
            paths_by_entry[path.split("/")[source_depth]].append(path)
        row_counts[batch_id] = process_files(paths_by_entry, batch_id)

    reader = file_stream(spark, _LISTING_SCHEMA, files_per_batch or MAX_FILES_PER_BATCH)
    files_df = reader.load(
        storage.escape_glob(source_dir), "binaryFile", ignoreMissingFiles=True
    )
    reports = run_available(files_df.select("path"), checkpoint_path, process_batch)
    return [replace(report, n_rows=row_counts[report.batch_id]) for report in reports]


def run_available(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> list[BatchReport]:
    """Run ``process_batch`` on all new data since the last checkpoint, then stop.

    After a failure, the last micro-batch is replayed with the same ID and rows, so the handler must
    key its writes by batch ID. Each batch's row count and duration are logged and returned.
    """
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    reports: dict[int, BatchReport] = {}
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(POLL_SECONDS)
            for progress in query.recentProgress:
                if (
                    "addBatch" in progress.durationMs
                    and progress.batchId not in reports
                ):
                    seconds = progress.durationMs["triggerExecution"] / 1000
                    report = BatchReport(
                        progress.batchId, progress.numInputRows, seconds
                    )
                    log.info("%s: %s", checkpoint_path, report)
                    reports[report.batch_id] = report
    finally:
        query.stop()
    return list(reports.values())
