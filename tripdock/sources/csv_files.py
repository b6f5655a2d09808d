"""Read CSV files with headers as string columns, from any file system or over HTTP."""

import urllib.request
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tripdock import storage
from tripdock.concurrency import map_concurrently
from tripdock.errors import SchemaError
from tripdock.frames import create_local_df, create_lookup_df, union_all
from tripdock.functions.cells import STRING
from tripdock.functions.csv_lines import (
    field_count,
    normalize_column_name,
    split_fields,
)
from tripdock.functions.sql_text import identifier
from tripdock.operators.conform import parse_columns
from tripdock.operators.record_parsing import (
    IS_FAST_PATH,
    MALFORMED,
    FAST_PATH_RECORD,
    cell_names,
    parse_to_array,
    text_schema,
)
from tripdock.sources import web
from tripdock.sources.csv_location import CsvFile, locate_file
from tripdock.sources.csv_reader import CsvReader

FILE_NO = "file_no"
FILE_NAME = "file_name"

SPLIT_BYTES = 128 << 20


@dataclass(frozen=True)
class CsvFiles:
    """A collection of existing CSV files, numbered from 0 and read as one DataFrame.

    Inside a ``with`` block, HTTP files are cached so they are downloaded only once.
    With ``read_once``, stored files that span multiple input splits are cached too.
    """

    spark: SparkSession
    files: Mapping[int, CsvFile]
    split_bytes: int
    web_chunks: DataFrame | None
    read_once: bool

    @classmethod
    def locate(
        cls,
        spark: SparkSession,
        locations: Sequence[str],
        *,
        split_bytes: int = SPLIT_BYTES,
        quoted_names: bool = True,
        read_once: bool = False,
        opener: web.Opener | None = None,
    ) -> Self:
        """Resolve the paths or URLs and read their headers, raising ``SourceError`` on failure.

        If the server supports range requests, each task fetches at most about ``split_bytes``.
        ``opener`` replaces ``urllib.request.urlopen``, e.g. to add a proxy or authentication.
        """
        opener = opener or urllib.request.urlopen
        located = map_concurrently(
            lambda location: locate_file(spark, location, opener), locations
        )
        files = [replace(file, quoted_names=quoted_names) for file in located]
        web_files = list(
            {file.uri: file.on_web for file in files if file.on_web}.values()
        )
        chunks = (
            web.fetch_chunks(spark, web_files, opener, split_bytes)
            if web_files
            else None
        )
        return cls(spark, dict(enumerate(files)), split_bytes, chunks, read_once)

    def __enter__(self) -> Self:
        for df in self._caches:
            df.persist()
        return self

    def __exit__(self, *_: object) -> None:
        for df in self._caches:
            df.unpersist()

    @property
    def names(self) -> list[str]:
        return [file.name for file in self.files.values()]

    def only(self, file_numbers: Iterable[int]) -> Self:
        return replace(
            self, files={file_no: self.files[file_no] for file_no in file_numbers}
        )

    def require_columns(self, columns: Sequence[str]) -> None:
        """Raise ``SchemaError`` unless every header has exactly these columns, in this order."""
        expected = [normalize_column_name(name) for name in columns]
        for file in self.files.values():
            if file.column_names != expected:
                raise SchemaError(
                    f"{file.name} has columns {file.column_names}, not {expected}"
                )

    def table(self, columns: Sequence[str], *, multiline: bool = True) -> DataFrame:
        """Return one row per record, with ``columns`` as strings and blank cells as null.

        A record with the wrong number of fields fails the read.
        """
        return _select_named_columns(
            self._parse(dict.fromkeys(columns, STRING), multiline, strict=True), columns
        )

    def typed(
        self, column_types: Mapping[str, str], *, null_markers: bool
    ) -> DataFrame:
        """Return the same rows as ``table``, with types converted by ``parse_columns``."""
        parsed_df = self._parse(column_types, multiline=True, strict=True)
        records_df = _select_named_columns(
            parsed_df, list(column_types), FAST_PATH_RECORD
        )
        return parse_columns(records_df, column_types, null_markers=null_markers)

    def records(
        self,
        column_types: Mapping[str, str],
        *,
        multiline: bool = True,
        strict: bool = False,
    ) -> DataFrame:
        """Return records with their ``file_name``, for ``parse_columns`` or ``conform_to_schema``.

        Unless ``strict`` is set, a record with the wrong number of fields is kept, with its raw
        text in ``malformed_text``.
        """
        df = self._label(self._parse(column_types, multiline, strict))
        return _select_named_columns(
            df, list(column_types), MALFORMED, FILE_NAME, FAST_PATH_RECORD, IS_FAST_PATH
        )

    def cells(self, *, multiline: bool) -> DataFrame:
        """Return ``file_no``, ``file_name``, ``cells`` and ``malformed_text`` for each record.

        The files may have different schemas. ``cells`` is a string array with blanks as empty
        strings. For a malformed record it is null and ``malformed_text`` holds the raw text.
        Unless ``multiline`` is set, each line is validated independently and strictly against
        RFC 4180, so a malformed line never affects adjacent lines.
        """
        if not self.files:
            schema = f"{FILE_NO} int, {FILE_NAME} string, cells array<string>, {MALFORMED} string"
            return create_local_df(self.spark, [], schema)
        if multiline:
            parsed_df = self._label(union_all(map(_parse_to_array, self._readers())))
        else:
            lines_df = union_all(
                reader.records(multiline=False) for reader in self._readers()
            )
            parsed_df = self._label(lines_df).withColumns(_line_columns(self.spark))
        cells_expr = f"IF({MALFORMED} IS NULL, cells, NULL) AS cells"
        return parsed_df.selectExpr(FILE_NO, FILE_NAME, cells_expr, MALFORMED)

    def head(self, limit: int) -> DataFrame:
        """Return the first ``limit`` records of the first file, in order, as string columns."""
        reader = self._readers()[0]
        return reader.first_records(limit).toDF(*reader.files[0].column_names)

    @cached_property
    def _caches(self) -> list[DataFrame]:
        web_dfs = [] if self.web_chunks is None else [self.web_chunks]
        readers = self._readers() if self.read_once else []
        return web_dfs + [
            reader.stored_lines for reader in readers if reader.splits_stored_files
        ]

    def _readers(self) -> list[CsvReader]:
        groups = defaultdict(list)
        for file in self.files.values():
            groups[file.header, storage.depth(file.uri)].append(file)
        return [
            CsvReader(self.spark, files, self.web_chunks) for files in groups.values()
        ]

    def _parse(
        self, column_types: Mapping[str, str], multiline: bool, strict: bool
    ) -> DataFrame:
        self.require_columns(list(column_types))
        if not self.files:
            schema = text_schema([*cell_names(len(column_types)), MALFORMED, "uri"])
            return create_local_df(self.spark, [], schema)
        return union_all(
            reader.parse(column_types, multiline=multiline, strict=strict)
            for reader in self._readers()
        )

    def _label(self, df: DataFrame) -> DataFrame:
        """Add ``file_no``, ``file_name`` and the header's ``n_fields``, looked up by ``uri``."""
        metadata = [
            (f.uri, i, f.name, len(f.header_fields)) for i, f in self.files.items()
        ]
        if len(metadata) == 1:
            literals = zip([FILE_NO, FILE_NAME, "n_fields"], metadata[0][1:])
            return df.withColumns({name: lit(value) for name, value in literals})
        schema = f"uri string, {FILE_NO} int, {FILE_NAME} string, n_fields int"
        return df.join(create_lookup_df(self.spark, metadata, schema), "uri", "left")


@lru_cache(maxsize=1)
def _line_columns(session: SparkSession) -> dict[str, Column]:
    """Build expressions to validate and split a line, cached per session for reuse across files."""
    line = col("line")
    is_valid = field_count(line).eqNullSafe(col("n_fields"))
    return {MALFORMED: when(~is_valid, line), "cells": split_fields(line)}


def _select_named_columns(
    df: DataFrame, columns: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select the parsed cells aliased to ``columns``, plus any ``extra_columns`` that exist."""
    aliases = zip(cell_names(len(columns)), map(identifier, columns))
    passthrough = [identifier(name) for name in extra_columns if name in df.columns]
    return df.selectExpr(*[f"{cell} AS {name}" for cell, name in aliases], *passthrough)


def _parse_to_array(reader: CsvReader) -> DataFrame:
    return parse_to_array(
        reader.records(multiline=True), len(reader.files[0].header_fields)
    )
