"""Locate a CSV file and read its header before any Spark job reads its records."""

import csv
import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from tripdock import storage
from tripdock.errors import MissingSourceError, SourceError
from tripdock.functions.csv_lines import make_unique_column_names
from tripdock.sources import web

_WEB_PAGE = re.compile(r"\s*<(!doctype|html|[?]xml)", re.IGNORECASE)


@dataclass(frozen=True)
class CsvFile:
    """A CSV file that is known to exist.

    ``path`` is set for a stored file and ``on_web`` for an HTTP file; ``uri`` identifies either.
    A stored file may be a directory of part files that each repeat the header, as Spark writes
    them. If ``quoted_names`` is false, the header is split on every comma, even inside quotes.
    """

    name: str
    uri: str
    header: str
    path: str | None = None
    on_web: web.WebFile | None = None
    quoted_names: bool = True

    @property
    def header_fields(self) -> list[str]:
        return (
            parse_header_fields(self.header)
            if self.quoted_names
            else self.header.split(",")
        )

    @property
    def column_names(self) -> list[str]:
        return make_unique_column_names(self.header_fields)

    def require_csv_header(self) -> None:
        """Raise ``SourceError`` if the first line has no comma or looks like HTML or XML."""
        if "," not in self.header or _WEB_PAGE.match(self.header):
            raise SourceError(
                f"{self.name} is not a CSV file; it starts {self.header[:80]!r}"
            )


def parse_header_fields(line: str) -> list[str]:
    return next(csv.reader([re.sub("[\N{BYTE ORDER MARK}\r\n]", "", line)]))


def locate_file(spark: SparkSession, location: str, opener: web.Opener) -> CsvFile:
    """Resolve a path or URL, raising ``SourceError`` unless it points to a file with a header."""
    name = get_file_name(location)
    if web.is_web_url(location):
        web_file = web.probe(location, opener)
        return CsvFile(
            name,
            location,
            _validate_header(location, web_file.first_line),
            on_web=web_file,
        )
    path = as_path(location)
    first_part = next(list_part_files(spark, path), None)
    first_line = storage.read_first_line(spark, first_part) if first_part else None
    return CsvFile(
        name,
        storage.to_uri(spark, path),
        _validate_header(location, first_line),
        path=path,
    )


def list_part_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Return the paths of the non-empty part files at or under ``path``, in order."""
    return (entry.path for entry in storage.list_files(spark, path) if entry.size)


def get_file_name(location: str) -> str:
    """Return the last segment of a path or URL."""
    path = (
        unquote(urlsplit(location).path)
        if web.is_web_url(location)
        else as_path(location)
    )
    return storage.base_name(path)


def as_path(location: str) -> str:
    """Convert a location to a file system path, percent-decoding ``file://`` URLs."""
    return unquote(location) if location.startswith("file://") else location


def require_csv_name(file_name: str) -> None:
    if not file_name.endswith(".csv"):
        raise SourceError(f"{file_name!r} does not end in .csv")


def parquet_name(file_name: str) -> str:
    """Replace the ``.csv`` suffix with ``.parquet``. Any other suffix raises ``SourceError``."""
    require_csv_name(file_name)
    return file_name.removesuffix(".csv") + ".parquet"


def _validate_header(location: str, first_line: str | None) -> str:
    header = (first_line or "").removeprefix("\N{BYTE ORDER MARK}")
    if not header:
        raise MissingSourceError(f"{location} is missing or has no header")
    return header
