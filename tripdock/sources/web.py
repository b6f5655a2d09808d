"""Fetch text over HTTP on the executors using parallel range requests, without staging to disk."""

import math
import re
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPResponse
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, split

from tripdock.errors import MissingSourceError, SourceError

Opener = Callable[..., HTTPResponse]

TIMEOUT_SECONDS = 120
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class WebFile:
    """Metadata from probing a URL. ``size`` is None if the server doesn't report it."""

    url: str
    first_line: str
    size: int | None
    serves_ranges: bool
    etag: str | None


def is_web_url(location: str) -> bool:
    return urlsplit(location).scheme in ("http", "https")


def probe(url: str, opener: Opener) -> WebFile:
    """Read a URL's first line and check whether the server supports range requests."""
    with _request(opener, url, {"Range": "bytes=0-"}) as response:
        first_line = response.readline().decode("utf-8", "replace")
        is_partial = response.status == HTTPStatus.PARTIAL_CONTENT
        size_header = response.headers.get(
            "Content-Range" if is_partial else "Content-Length", ""
        )
        etag = response.headers.get("ETag")
    size_match = re.search(r"(?:^|/)([0-9]+)$", size_header)
    return WebFile(
        url=url,
        first_line=re.split("[\r\n]", first_line)[0],
        size=int(size_match.group(1)) if size_match else None,
        serves_ranges=is_partial and size_match is not None,
        etag=etag if etag and not etag.startswith("W/") else None,
    )


def fetch_chunks(
    spark: SparkSession, files: Sequence[WebFile], opener: Opener, split_bytes: int
) -> DataFrame:
    """Fetch the files as chunks of complete lines, with ``path``, ``block`` and ``content``.

    Each task fetches one byte range as one block. Without range support, a file must be downloaded
    over a single connection. If such a file exceeds ``split_bytes`` or has an unknown size, each
    chunk becomes its own block and the chunks are repartitioned across the cluster.
    """
    ranges = [
        (file, *span)
        for file in files
        for span in _split_byte_ranges(file, split_bytes)
    ]
    needs_repartition = any(end - start > split_bytes for _, start, end in ranges)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                file, start, end = ranges[index]
                for offset, content in read_range(file, start, end, opener):
                    block = offset if needs_repartition else start
                    chunk = {"path": [file.url], "block": [block], "content": [content]}
                    yield pa.record_batch(chunk)

    tasks_df = spark.range(0, len(ranges), 1, len(ranges))
    chunks_df = tasks_df.mapInArrow(
        fetch_partition, "path string, block bigint, content binary"
    )
    return chunks_df.repartition("path", "block") if needs_repartition else chunks_df


def chunk_lines(chunks_df: DataFrame) -> DataFrame:
    """Split chunks on line feeds into rows of ``path``, ``block`` and ``line``."""
    line_col = explode(split(col("content").cast("string"), "\n"))
    return chunks_df.select("path", "block", line_col.alias("line"))


def read_range(
    file: WebFile, start: int, end: float, opener: Opener
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, chunk)`` pairs covering the lines that start within ``[start, end)``.

    Each chunk's trailing line feed is removed. Raises ``SourceError`` if the download is truncated
    or the file has changed since it was probed, so a retried task can't mix two file versions.
    """
    position = max(start - 1, 0)
    headers = {"If-Match": file.etag} if file.etag else {}
    if start:
        headers["Range"] = f"bytes={position}-"
    with _request(opener, file.url, headers) as response:
        if start and response.status != HTTPStatus.PARTIAL_CONTENT:
            raise SourceError(f"{file.url} no longer serves byte ranges")
        # Skip any partial first line, which belongs to the previous range.
        last_read = response.readline() if start else b""
        position += len(last_read)
        while position < end and (
            chunk := response.read(min(CHUNK_BYTES, end - position))
        ):
            last_read = chunk if chunk.endswith(b"\n") else chunk + response.readline()
            yield position, last_read.removesuffix(b"\n")
            position += len(last_read)
    is_complete = position >= end and last_read.endswith(b"\n")
    if file.size is not None and position < file.size and not is_complete:
        raise SourceError(
            f"{file.url} was cut off after {position} of {file.size} bytes"
        )


def _split_byte_ranges(file: WebFile, split_bytes: int) -> list[tuple[int, float]]:
    if not file.serves_ranges:
        return [(0, math.inf if file.size is None else file.size)]
    starts = range(0, file.size, split_bytes)
    return [(start, min(start + split_bytes, file.size)) for start in starts]


def _request(opener: Opener, url: str, headers: dict[str, str]) -> HTTPResponse:
    try:
        response = opener(
            urllib.request.Request(url, headers=headers), timeout=TIMEOUT_SECONDS
        )
    except OSError as error:
        is_missing = getattr(error, "code", None) == HTTPStatus.NOT_FOUND
        error_class = MissingSourceError if is_missing else SourceError
        raise error_class(f"Could not fetch {url}: {error}") from error
    if response.status not in (HTTPStatus.OK, HTTPStatus.PARTIAL_CONTENT):
        response.close()
        raise SourceError(f"Could not fetch {url}: status {response.status}")
    return response
