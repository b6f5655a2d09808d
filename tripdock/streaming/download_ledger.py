"""Streaming ledger of download attempts and the latest successful download per source file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tripdock import storage
from tripdock.frames import cached
from tripdock.operators.downloads import is_csv_response, count_lines, recency_key
from tripdock.operators.selection import semi_join
from tripdock.sinks.snapshots import SnapshotTable
from tripdock.streaming.runner import BatchReport, run_available

LEDGER_SCHEMA = (
    "file_name string, n_attempts bigint, n_failed bigint, last_status int, "
    "current_id bigint, n_lines bigint"
)


@dataclass(frozen=True)
class DownloadLedger:
    """Maintains the ledger table and its streaming checkpoint under ``root``."""

    spark: SparkSession
    root: str

    def run(self, attempts_df: DataFrame, lines_df: DataFrame) -> list[BatchReport]:
        """Upsert available attempts into the ledger. ``lines_df`` is a static table of their lines.

        The aggregation state holds two counts and two maxima per file name. All are independent of
        arrival order, so a late-arriving older attempt never overwrites a newer one.
        """
        latest_attempt = F.max(struct(recency_key().alias("recency"), "http_status"))
        latest_success = F.max(when(is_csv_response(), recency_key()))
        file_stats_df = attempts_df.groupBy("file_name").agg(
            count("*").alias("n_attempts"),
            count_if(~is_csv_response()).alias("n_failed"),
            latest_attempt["http_status"].alias("last_status"),
            latest_success["download_id"].alias("download_id"),
        )

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            # Spark can't cache a batch that still has the partitioning of its state store.
            with cached(
                batch_df.coalesce(self.spark.sparkContext.defaultParallelism)
            ) as df:
                counts_df = count_lines(semi_join(lines_df, df, "download_id"))
                n_lines = when(
                    col("download_id").isNotNull(), coalesce("n_lines", lit(0))
                )
                updates = df.join(counts_df, "download_id", "left").withColumn(
                    "n_lines", n_lines
                )
                self._table.upsert(
                    updates.withColumnRenamed("download_id", "current_id"), batch_id
                )

        return run_available(
            file_stats_df, storage.join(self.root, "checkpoint"), upsert, "update"
        )

    def read(self) -> DataFrame:
        """Return one row per file name.

        ``current_id`` and ``n_lines`` are null if the file has no successful download.
        """
        return self._table.read()

    @property
    def _table(self) -> SnapshotTable:
        path = storage.join(self.root, "ledger")
        return SnapshotTable(self.spark, path, LEDGER_SCHEMA, ["file_name"])
