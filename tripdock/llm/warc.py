"""Read and write records in the WARC 1.1 web archive format (ISO 28500)."""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from tripdock.errors import SourceError

HTTP_RESPONSE = "application/http; msgtype=response"
# The standard profile URI for a revisit record whose payload matches an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_GZIP_FORMAT = 31
_GZIP_LEVEL = 4


def compute_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def split_response(content: bytes) -> tuple[bytes, bytes]:
    """Split into HTTP headers (with the blank line) and payload. Non-HTTP data has no headers."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    separator = _END_OF_HEADERS.search(content)
    header_end = separator.end() if separator else len(content)
    return content[:header_end], content[header_end:]


def compress_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting null or empty fields."""
    headers = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {' '.join(value.split())}\r\n"
        for name, value in headers.items()
        if value
    ]
    record = b"".join(
        [b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_FORMAT)


def read_records(
    stream: BinaryIO, source_name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ``SourceError`` if a block is truncated or does not match its SHA-256 digest.
    """
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/"):
            raise SourceError(
                f"{source_name} has something else where a WARC record is due"
            )
        fields = {}
        while field := stream.readline().decode(errors="replace").strip():
            key, _, value = field.partition(":")
            fields[key.lower()] = value.strip()
        length = fields.get("content-length", "")
        digest = fields.get("warc-block-digest", "")
        block = stream.read(int(length)) if length.isdecimal() else b""
        digest_mismatch = re.fullmatch(
            r"sha256:[\da-f]{64}", digest
        ) and digest != compute_digest(block)
        if not length.isdecimal() or len(block) < int(length) or digest_mismatch:
            raise SourceError(
                f"Record {fields.get('warc-record-id')} of {source_name} is damaged"
            )
        yield fields, block
