"""The Parquet lake: one object per feed and month, stored under a key derived from the month."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from tripdock import storage
from tripdock.feeds import Feed
from tripdock.sinks.folders import replace_folder, replace_folders
from tripdock.sinks.rejects import RejectStore
from tripdock.sources.parquet import read_datasets

COMMIT_MARKER = "_LOADED_BY"


@dataclass(frozen=True)
class Lake:
    """Parquet objects under a root path on any file system.

    An object is a folder of part files, so many tasks can write one month in parallel. A completed
    month gets a commit marker recording the run that loaded it. The marker is stored inside the
    object and is replaced with it, so a stale marker can never mark newer data as committed.
    """

    spark: SparkSession
    root: str

    @property
    def rejects(self) -> RejectStore:
        return RejectStore(self.spark, self.path("rejected"))

    def path(self, key: str) -> str:
        if {"", ".", ".."}.intersection(key.split("/")):
            raise ValueError(f"{key!r} is not a key inside the lake")
        return storage.join(self.root, key)

    def write(self, key: str, df: DataFrame) -> None:
        """Overwrite the object at ``key``, preserving the existing data if the write fails."""
        replace_folder(df, self.path(key))

    def write_month(
        self,
        feed: Feed,
        period: str,
        df: DataFrame,
        run: str,
        before_commit: Callable[[], None] = lambda: None,
    ) -> None:
        """Overwrite a month, writing its commit marker only after ``before_commit`` returns."""
        self.write(feed.lake_key.of(period), df)
        before_commit()
        self._sign(feed, [period], run)

    def write_months(
        self, feed: Feed, periods: Sequence[str], df: DataFrame, run: str
    ) -> None:
        """Overwrite months in one job, routing rows by ``period``. Months with no rows end up empty."""
        replace_folders(df, "period", {p: self.month_path(feed, p) for p in periods})
        self._sign(feed, periods, run)

    def add_batch(
        self, feed: Feed, period: str, df: DataFrame, run: str, batch_name: str
    ) -> None:
        """Append a micro-batch to a month under ``batch_name``. Replays are idempotent."""
        replace_folder(
            df, storage.join(self.month_path(feed, period), f"batch={batch_name}")
        )
        self._sign(feed, [period], run)

    def month_path(self, feed: Feed, period: str) -> str:
        return self.path(feed.lake_key.of(period))

    def finished_months(self, feed: Feed) -> dict[str, str]:
        """Map each of a feed's committed periods to the run that loaded it."""
        root = storage.qualify(self.spark, self.root)
        key_glob = feed.lake_key.template.format(year="????", month="??")
        pattern = storage.join(storage.escape_glob(root), key_glob, COMMIT_MARKER)
        runs_by_period = {}
        for marker in storage.glob(self.spark, pattern):
            key = storage.parent(marker.path).removeprefix(root).lstrip("/")
            if period := feed.lake_key.period_in(key):
                runs_by_period[period] = storage.read_first_line(
                    self.spark, marker.path
                )
        return runs_by_period

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed's committed months, with ``period`` and ``lake_key`` as the first columns."""
        paths = [self.month_path(feed, period) for period in self.finished_months(feed)]
        file_uri = col("_metadata.file_path") if paths else lit(None).cast("string")
        key_start = len(storage.to_uri(self.spark, self.root).rstrip("/")) + 2
        period = feed.lake_key.leading_period(substr(file_uri, lit(key_start)))
        df = read_datasets(self.spark, paths, feed.schema).withColumn("period", period)
        lake_key = feed.lake_key.column_of(col("period")).alias("lake_key")
        return df.select("period", lake_key, *feed.columns)

    def _sign(self, feed: Feed, periods: Sequence[str], run: str) -> None:
        for period in periods:
            marker_path = storage.join(self.month_path(feed, period), COMMIT_MARKER)
            storage.write_marker(self.spark, marker_path, run)
