"""Storage for records rejected during a load."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from tripdock import storage
from tripdock.frames import create_local_df
from tripdock.functions.cells import STRING, build_schema
from tripdock.sinks.folders import replace_folder, replace_folders
from tripdock.sources.parquet import read_if_present

REJECT_SCHEMA = build_schema(
    {"file_name": STRING, "reason": STRING, "record_text": STRING}
)


@dataclass(frozen=True)
class RejectStore:
    """A store of rejected records with their ``file_name``, ``reason`` and ``record_text``.

    Each source file or micro-batch has its own folder, which its next load overwrites. Reruns are
    therefore idempotent, and loading a corrected file clears its earlier rejects.
    """

    spark: SparkSession
    root: str

    def replace_files(self, rejected_df: DataFrame, file_names: Sequence[str]) -> None:
        """Overwrite the rejects for the given files with ``rejected_df``."""
        if len(file_names) == 1:
            replace_folder(rejected_df, self._file_folder(file_names[0]))
        else:
            routed = rejected_df.withColumn("digest", sha2("file_name", 256))
            folders = {
                _hash_file_name(name): self._file_folder(name) for name in file_names
            }
            replace_folders(routed, "digest", folders, create_empty=False)

    def clear_files(self, file_names: Sequence[str]) -> None:
        """Clear the rejects for the given files. No job runs for files that never had any."""
        for folder in map(self._file_folder, file_names):
            if storage.exists(self.spark, folder):
                create_local_df(self.spark, [], REJECT_SCHEMA).write.parquet(
                    folder, mode="overwrite"
                )

    def add_to_file(
        self, rejected_df: DataFrame, file_name: str, batch_name: str
    ) -> None:
        """Append a micro-batch to a file's rejects. The file's next full load overwrites them."""
        replace_folder(
            rejected_df,
            storage.join(self._file_folder(file_name), f"batch-{batch_name}"),
        )

    def replace_batch(self, rejected_df: DataFrame, batch_name: str) -> None:
        """Overwrite the rejects for a micro-batch with ``rejected_df``."""
        rejected_df.write.parquet(
            storage.join(self.root, f"batch-{batch_name}"), mode="overwrite"
        )

    def read(self) -> DataFrame:
        return read_if_present(self.spark, self.root, REJECT_SCHEMA)

    def _file_folder(self, file_name: str) -> str:
        sanitized_name = re.sub(r"[^A-Za-z0-9._-]", "_", file_name)[:100]
        return storage.join(
            self.root, f"file-{sanitized_name}-{_hash_file_name(file_name)[:16]}"
        )


def _hash_file_name(file_name: str) -> str:
    return hashlib.sha256(file_name.encode()).hexdigest()
