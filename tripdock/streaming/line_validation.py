"""Streaming validation of downloaded lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length, when
from pyspark.sql.types import StructType

from tripdock import storage
from tripdock.frames import cached
from tripdock.operators.downloads import (
    is_malformed,
    validate_lines,
    filter_usable_downloads,
)
from tripdock.sinks.snapshots import SnapshotTable
from tripdock.sources.parquet import read_if_present
from tripdock.streaming.runner import BatchReport, run_available

QUARANTINE_SCHEMA = (
    "download_id bigint, line_no bigint, reason string, line_text string"
)
PROGRESS_SCHEMA = (
    "download_id bigint, n_records bigint, n_empty bigint, n_malformed bigint, "
    "n_bytes bigint, first_bad_line bigint"
)


@dataclass(frozen=True)
class LineValidation:
    """Maintains quarantined lines, running counts per download and a checkpoint under ``root``."""

    spark: SparkSession
    root: str

    def run(self, lines_df: DataFrame, downloads: DataFrame) -> list[BatchReport]:
        """Validate the stream's available lines, skipping unusable or unknown downloads."""
        usable_downloads_df = filter_usable_downloads(downloads)

        def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Retain the text only for malformed lines to keep the cached batch small.
            validated_df = validate_lines(batch_df, usable_downloads_df).withColumns(
                {
                    "n_bytes": octet_length("line_text"),
                    "line_text": when(is_malformed(), col("line_text")),
                }
            )
            with cached(validated_df):
                self._set_aside(validated_df, batch_id)
                self._count(validated_df, batch_id)

        return run_available(
            lines_df, storage.join(self.root, "checkpoint"), validate_batch
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines quarantined so far, without duplicates."""
        path = storage.join(self.root, "quarantine")
        return read_if_present(self.spark, path, StructType.fromDDL(QUARANTINE_SCHEMA))

    def progress(self) -> DataFrame:
        """Return the running counts for each download with at least one processed line."""
        return self._progress.read()

    @property
    def _progress(self) -> SnapshotTable:
        path = storage.join(self.root, "progress")
        return SnapshotTable(self.spark, path, PROGRESS_SCHEMA, ["download_id"])

    def _set_aside(self, validated_df: DataFrame, batch_id: int) -> None:
        malformed_df = validated_df.filter(is_malformed()).select(
            "download_id", "line_no", col("defect").alias("reason"), "line_text"
        )
        path = storage.join(self.root, "quarantine", f"batch={batch_id}")
        malformed_df.write.parquet(path, mode="overwrite")

    def _count(self, validated_df: DataFrame, batch_id: int) -> None:
        counts_df = validated_df.groupBy("download_id").agg(
            count_if(col("defect").isNull()).alias("n_records"),
            count_if(col("defect") == "empty").alias("n_empty"),
            count_if(is_malformed()).alias("n_malformed"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min(when(is_malformed(), col("line_no"))).alias("first_bad_line"),
        )
        sum_exprs = [
            F.sum(c).alias(c)
            for c in ("n_records", "n_empty", "n_malformed", "n_bytes")
        ]
        first_bad_line = F.min("first_bad_line").alias("first_bad_line")
        self._progress.accumulate(counts_df, batch_id, [*sum_exprs, first_bad_line])
