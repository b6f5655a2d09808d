"""Helpers for listings, marker files and temporary directories on Hadoop-compatible file systems.

This module only handles metadata. Rows are always read and written by Spark itself.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripdock.errors import LoadError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_HADOOP_PATH = "org.apache.hadoop.fs.Path"


@dataclass(frozen=True)
class Entry:
    """A file or directory in a listing."""

    path: str
    size: int
    is_folder: bool

    @property
    def name(self) -> str:
        return base_name(self.path)


def join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def parent(path: str) -> str:
    return path.rstrip("/").rpartition("/")[0]


def depth(path: str) -> int:
    return len(path.split("/"))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI that Spark reports in ``_metadata.file_path``."""
    return _get_jvm_class(spark, _HADOOP_PATH)(qualify(spark, path)).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def min_split_bytes(spark: SparkSession) -> int:
    """Return the size in bytes at or below which Spark never splits a file across tasks."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())


def pin_splits(spark: SparkSession) -> None:
    """Keep input splits stable across scans of the same files, even if the cluster resizes."""
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)


def glob(spark: SparkSession, pattern: str) -> Iterator[Entry]:
    """List the entries that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve(spark, pattern)
    return map(_status_to_entry, fs.globStatus(hadoop_path) or [])


def list_entries(spark: SparkSession, path: str) -> Iterator[Entry]:
    """List a directory's non-hidden entries, sorted by name.

    A file path yields the file itself, and a missing path yields nothing.
    """
    fs, hadoop_path = _resolve(spark, path)
    pattern = (
        join(escape_glob(path), "*")
        if fs.isDirectory(hadoop_path)
        else escape_glob(path)
    )
    return (
        entry for entry in glob(spark, pattern) if not entry.name.startswith(("_", "."))
    )


def list_files(spark: SparkSession, path: str) -> Iterator[Entry]:
    """Recursively list the non-hidden files at or under a path."""
    for entry in list_entries(spark, path):
        yield from list_files(spark, entry.path) if entry.is_folder else [entry]


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read a file's first non-blank line, inferring the compression codec from its extension."""
    fs, hadoop_path = _resolve(spark, path)
    codec_factory = _get_jvm_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as raw_stream:
        stream = raw_stream if codec is None else codec.createInputStream(raw_stream)
        reader = _get_jvm_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
        lines = iter(
            _get_jvm_class(spark, "java.io.BufferedReader")(reader).readLine, None
        )
        return next((line for line in lines if line.strip()), None)


def write_marker(spark: SparkSession, path: str, line: str) -> None:
    """Atomically create a one-line marker file, unless it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        return
    temp_path = hadoop_path.suffix(f".{unique_suffix()}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(bytearray(line + "\n", "utf-8"))
    if not fs.rename(temp_path, hadoop_path):
        raise LoadError(f"Could not create {path}")


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return qualify(spark, join(shared_folder(spark), f"{prefix}-{unique_suffix()}"))


@contextmanager
def scratch_folder(spark: SparkSession, inside: str | None = None) -> Iterator[str]:
    """Create a temporary directory and delete it on exit.

    It is created in the shared directory by default. If ``inside`` is given, it is created there
    instead, with an underscore prefix that hides it from readers.
    """
    if inside is None:
        path = new_temp_folder(spark, "scratch")
    else:
        path = qualify(spark, join(inside, f"_scratch-{unique_suffix()}"))
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise LoadError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripdock-"))
    return sc.getCheckpointDir()


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _status_to_entry(status) -> Entry:
    return Entry(status.getPath().toString(), status.getLen(), status.isDirectory())
