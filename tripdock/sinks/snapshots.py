"""A small keyed table maintained by a streaming query, such as a ledger or running totals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripdock import storage
from tripdock.sources.parquet import read_datasets

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class SnapshotTable:
    """A table with one row per key, stored as one Parquet snapshot per micro-batch.

    Each batch builds on the last committed snapshot preceding it, so replays are idempotent and
    readers never see a partial snapshot. Old snapshots are retained as history.
    """

    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        pattern = storage.join(
            storage.escape_glob(self.root), "batch=*", _COMMIT_MARKER
        )
        folders = (
            storage.parent(marker.path) for marker in storage.glob(self.spark, pattern)
        )
        return self._snapshot(
            max((int(f.rpartition("=")[2]) for f in folders), default=None)
        )

    def upsert(
        self, updates: DataFrame, batch_id: int, delete_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``updates``, replacing rows that match ``delete_keys`` (by default, their keys)."""
        delete_keys = updates.select(*self.keys) if delete_keys is None else delete_keys
        unchanged_df = self._before(batch_id).join(
            delete_keys, delete_keys.columns, "left_anti"
        )
        self._commit(unchanged_df.unionByName(updates), batch_id)

    def accumulate(
        self, batch_df: DataFrame, batch_id: int, agg_exprs: Sequence[Column]
    ) -> None:
        """Merge a batch's partial aggregates into the table by applying ``agg_exprs`` per key."""
        combined_df = self._before(batch_id).unionByName(batch_df)
        self._commit(combined_df.groupBy(*self.keys).agg(*agg_exprs), batch_id)

    def _commit(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(self._folder(batch_id), mode="overwrite")
        storage.write_marker(self.spark, self._marker(batch_id), "")

    def _before(self, batch_id: int) -> DataFrame:
        previous_ids = reversed(range(batch_id))
        committed_ids = (
            i for i in previous_ids if storage.exists(self.spark, self._marker(i))
        )
        return self._snapshot(next(committed_ids, None))

    def _snapshot(self, batch_id: int | None) -> DataFrame:
        folders = [] if batch_id is None else [self._folder(batch_id)]
        return read_datasets(self.spark, folders, StructType.fromDDL(self.schema))

    def _folder(self, batch_id: int) -> str:
        return storage.join(self.root, f"batch={batch_id}")

    def _marker(self, batch_id: int) -> str:
        return storage.join(self._folder(batch_id), _COMMIT_MARKER)
