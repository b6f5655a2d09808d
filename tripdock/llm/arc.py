"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from tripdock.errors import SourceError

# Header line fields. Legacy crawlers left spaces in URLs and content types.
_COMMON_FIELDS_PATTERN = rb"(?P<url>\S.*?) (?P<address>[\da-fA-F.:-]+) (?P<date>\d{14}) (?P<content_type>.+?)"
_V2_FIELDS_PATTERN = (
    rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) (?P<file>\S+)"
)
_LENGTH_PATTERN = rb"(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    b"1": re.compile(b" ".join([_COMMON_FIELDS_PATTERN, _LENGTH_PATTERN])),
    b"2": re.compile(
        b" ".join([_COMMON_FIELDS_PATTERN, _V2_FIELDS_PATTERN, _LENGTH_PATTERN])
    ),
}
_FILE_HEADER = re.compile(rb"filedesc://.* " + _LENGTH_PATTERN)
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24


@dataclass(frozen=True)
class ArcRecord:
    """A single capture. ``offset`` is the byte offset of its header in the uncompressed file."""

    offset: int
    url: str
    address: str
    captured_at: datetime
    content_type: str
    content: bytes
    truncated: bool


class ArcReader:
    """Iterate over the records of an ARC stream, using the length declared in each header.

    Content is never scanned for headers, so it may contain arbitrary bytes. After a malformed
    header, lines are skipped until the next valid one and counted in ``n_skipped_bytes``. A record
    cut off by EOF is marked as truncated. An empty file yields no records; any other file without
    an ARC version block raises ``SourceError``.
    """

    def __init__(self, stream: BinaryIO, name: str):
        self.n_skipped_bytes = 0
        self._stream, self._name = stream, name

    def __iter__(self) -> Iterator[ArcRecord]:
        if not (line := self._stream.readline(_MAX_LINE_BYTES)):
            return
        file_header = _FILE_HEADER.fullmatch(line)
        version_block = self._read(int(file_header["length"])) if file_header else b""
        header_pattern = _HEADER_PATTERNS.get(version_block.partition(b" ")[0])
        if header_pattern is None:
            raise SourceError(f"{self._name} is not an ARC file of version 1 or 2")
        offset = len(line) + len(version_block)
        while line := self._stream.readline(_MAX_LINE_BYTES):
            record = self._record(offset, header_pattern.fullmatch(line))
            offset += len(line)
            if record:
                offset += len(record.content)
                yield record
            elif line.strip():
                self.n_skipped_bytes += len(line)

    def _record(self, offset: int, header: re.Match | None) -> ArcRecord | None:
        if header is None:
            return None
        url, address, date, content_type = (
            header[field].decode(errors="backslashreplace")
            for field in ("url", "address", "date", "content_type")
        )
        try:
            captured_at = datetime.fromisoformat(f"{date[:8]}T{date[8:]}")
        except ValueError:
            return None
        content = self._read(length := int(header["length"]))
        truncated = len(content) < length
        return ArcRecord(
            offset, url, address, captured_at, content_type, content, truncated
        )

    def _read(self, length: int) -> bytes:
        """Read up to ``length`` bytes in chunks, to avoid preallocating for a corrupt length."""
        chunks = []
        while length and (chunk := self._stream.read(min(length, _READ_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
        return b"".join(chunks)
