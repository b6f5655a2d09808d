"""Streaming binary file I/O on executors, for local disk, HDFS and object stores."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from tripdock import storage

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(uri: str) -> io.BufferedReader:
    """Open a file for reading, decompressing it based on its extension."""
    file_system, path = _resolve_filesystem(uri)
    return io.BufferedReader(file_system.open_input_stream(path), 1 << 16)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so task retries are safe."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(storage.parent(path))
    temp_path = storage.join(storage.parent(path), f"_draft-{storage.unique_suffix()}")
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``storage.qualify`` to an Arrow file system and path."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )
