"""Read CSV files from storage or HTTP in parallel blocks of lines and parse their records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripdock import storage
from tripdock.frames import create_local_df, union_all
from tripdock.functions.cells import STRING
from tripdock.operators.record_parsing import cell_names, parse_records
from tripdock.operators.stitching import filter_data_lines, merge_multiline_records
from tripdock.sources import web
from tripdock.sources.csv_location import CsvFile, list_part_files


@dataclass(frozen=True)
class CsvReader:
    """A reader for CSV files that share the same header and path depth."""

    spark: SparkSession
    files: Sequence[CsvFile]
    web_chunks: DataFrame | None

    def parse(
        self, column_types: Mapping[str, str], *, multiline: bool, strict: bool
    ) -> DataFrame:
        """Parse each record into a row with ``parse_records``, keeping its file's ``uri``."""
        return parse_records(
            self.records(multiline=multiline), column_types, strict=strict
        )

    def records(self, *, multiline: bool) -> DataFrame:
        """Return each record's raw text as ``line``, with its file's ``uri``."""
        dfs = [self.stored_lines] if self._paths else []
        if urls := [file.uri for file in self.files if file.on_web]:
            dfs.append(self._web_lines(urls))
        lines_df = union_all(dfs)
        if multiline:
            records_df = self._stitched(
                lines_df, search=bool(urls) or self.splits_stored_files
            )
        else:
            records_df = filter_data_lines(lines_df, self.files[0].header)
        depth = storage.depth(self.files[0].uri)
        return records_df.selectExpr(
            "line", f"substring_index(path, '/', {depth}) AS uri"
        )

    def first_records(self, limit: int) -> DataFrame:
        """Parse the first ``limit`` records of the first file, usually without a full scan."""
        file, records = self.files[0], []
        if file.on_web:
            dfs = [self._web_lines([file.uri])]
        else:
            dfs = (
                self._stored_lines([part])
                for part in list_part_files(self.spark, file.path)
            )
        for df in dfs:
            # Only a record with unbalanced quotes can continue in another block.
            for search in (False, True):
                rows = (
                    self._stitched(df, search=search)
                    .drop("path")
                    .take(limit - len(records))
                )
                if not any(text.count('"') % 2 for (text,) in rows):
                    break
            records += rows
            if len(records) == limit:
                break
        columns = cell_names(len(file.header_fields))
        raw_df = create_local_df(self.spark, records, "line string")
        return parse_records(
            raw_df, dict.fromkeys(columns, STRING), strict=False
        ).select(columns)

    @property
    def stored_lines(self) -> DataFrame:
        """All lines of the stored (non-HTTP) files, with their ``path`` and ``block``."""
        return self._stored_lines(self._paths)

    @property
    def splits_stored_files(self) -> bool:
        """Whether any stored file is splittable and large enough to span multiple input splits."""
        min_split_bytes = storage.min_split_bytes(self.spark)
        parts = (
            part
            for path in self._paths
            for part in storage.list_files(self.spark, path)
        )
        return any(
            part.size > min_split_bytes and not part.name.endswith(".gz")
            for part in parts
        )

    @property
    def _paths(self) -> list[str]:
        return list({file.uri: file.path for file in self.files if file.path}.values())

    def _stitched(self, lines_df: DataFrame, *, search: bool) -> DataFrame:
        header = self.files[0].header
        n_fields = len(self.files[0].header_fields)
        if search:
            storage.pin_splits(self.spark)
        return merge_multiline_records(lines_df, header, n_fields, search=search)

    def _stored_lines(self, paths: Sequence[str]) -> DataFrame:
        patterns = [storage.escape_glob(path) for path in paths]
        return self.spark.read.text(
            patterns, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "value AS line",
        )

    def _web_lines(self, urls: Sequence[str]) -> DataFrame:
        return web.chunk_lines(self.web_chunks.filter(col("path").isin(urls)))
