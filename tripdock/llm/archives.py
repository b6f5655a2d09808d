"""Convert a directory of legacy ARC files to WARC, and read WARC files into a DataFrame.

Each file is streamed record by record in a single task. Deduplication shuffles only record
metadata, never the payloads.
"""

import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, struct, substr

from tripdock import storage
from tripdock.errors import LoadError
from tripdock.frames import materialize_to_parquet
from tripdock.llm import files, warc
from tripdock.llm.arc import ArcReader, ArcRecord
from tripdock.llm.corpus import aggregate_by_key
from tripdock.llm.tasks import map_files

MIN_REVISIT_BYTES = 100

_RECORD_METADATA_SCHEMA = (
    "record_id string, url string, date string, http_head string, payload_digest string"
)
_BATCH_BYTES = 1 << 20
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file NAME to ``NAME.warc.gz`` in an empty ``target``.

    Record ids are derived from the file name, offset, URL and capture time, so reruns produce
    identical bytes. HTTP captures become ``response`` records and all others ``resource`` records.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first is stored and the rest
    become ``revisit`` records that refer to it. Duplicates are ordered by ``precedence``, an
    expression over ``url``, ``date`` and ``http_head`` that defaults to the date. Nulls sort
    first, and ties are broken by file name and offset.

    Empty and very large payloads get no special handling; see ``ArcReader`` for corrupt input.
    Returns ``name``, ``n_records``, ``n_revisits`` and ``n_skipped_bytes`` per file, or an empty
    DataFrame if there are no archives.
    """
    source, target = storage.qualify(spark, source), storage.qualify(spark, target)
    if any(storage.list_entries(spark, target)):
        raise LoadError(f"{target} is not empty")

    def read_metadata(archive: dict) -> Iterator[list]:
        name = archive["name"]
        with files.open_file(storage.join(source, name)) as stream:
            yield from _to_columnar_batches(
                _extract_record_metadata(name, record)
                for record in ArcReader(stream, name)
            )

    def convert_archive(archive: dict) -> Iterator[list]:
        originals = {
            entry["offset"]: entry["original"] for entry in archive["revisits"] or []
        }
        yield from _to_columnar_batches(
            [_convert_file(source, target, archive["name"], originals)]
        )

    with storage.scratch_folder(spark) as scratch_dir:
        archives = materialize_to_parquet(
            _list_file_names(spark, source, "*.{arc,arc.gz}"), scratch_dir
        )
        n_archives = archives.count()
        schema = f"name string, offset bigint, {_RECORD_METADATA_SCHEMA}, payload_bytes bigint"
        records = map_files(archives, n_archives, read_metadata, schema)
        candidates = records.filter(col("payload_bytes") >= min_revisit_bytes)
        ranked = candidates.withColumn(
            "rank", col("date") if precedence is None else precedence
        )
        revisits = _find_revisits(
            materialize_to_parquet(ranked.drop("http_head"), scratch_dir)
        )
        conversion_plan = archives.join(revisits, "name", "left")
        schema = (
            "name string, n_records bigint, n_revisits bigint, n_skipped_bytes bigint"
        )
        report = materialize_to_parquet(
            map_files(conversion_plan, n_archives, convert_archive, schema)
        )
    storage.write_marker(spark, storage.join(target, "_SUCCESS"), source)
    return report


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read captures from ``.warc`` and ``.warc.gz`` files, verifying their digests.

    Columns: ``name``, ``record_type``, ``record_id``, ``url``, ``date``, ``http_head``,
    ``payload_digest``, ``refers_to`` and ``payload``. Revisit records have an empty payload and
    carry the digest and id of the original record.
    """
    folder = storage.qualify(spark, folder)

    def read_captures(archive: dict) -> Iterator[list]:
        name = archive["name"]
        with files.open_file(storage.join(folder, name)) as stream:
            yield from _to_columnar_batches(
                (name, *_parse_capture(fields, block))
                for fields, block in warc.read_records(stream, name)
                if fields.get("warc-type") in ("response", "resource", "revisit")
            )

    archives = materialize_to_parquet(
        _list_file_names(spark, folder, "*.{warc,warc.gz}")
    )
    schema = f"name string, record_type string, {_RECORD_METADATA_SCHEMA}, refers_to string, payload binary"
    return map_files(archives, archives.count(), read_captures, schema)


def _list_file_names(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    file_listing = spark.read.load(
        storage.escape_glob(folder),
        "binaryFile",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    return file_listing.select(substr("path", lit(len(folder) + 2)).alias("name"))


def _find_revisits(records: DataFrame) -> DataFrame:
    """Collect the offset and ``original`` of each record with a duplicate payload, per file."""
    sort_key = struct("rank", "name", "offset", "record_id", "url", "date")
    digest_stats = aggregate_by_key(
        records, "payload_digest", first=F.min(sort_key), n=count("*")
    )
    duplicates = records.join(digest_stats.filter(col("n") > 1), "payload_digest")
    revisits = duplicates.filter(col("record_id") != col("first.record_id"))
    original = struct("first.record_id", "first.url", "first.date").alias("original")
    return revisits.groupBy("name").agg(
        collect_list(struct("offset", original)).alias("revisits")
    )


def _convert_file(
    source: str, target: str, name: str, originals: dict[int, dict]
) -> tuple:
    n_records = 0
    with (
        files.open_file(storage.join(source, name)) as stream,
        files.new_file(storage.join(target, f"{name}.warc.gz")) as out,
    ):
        for record in (reader := ArcReader(stream, name)):
            if not n_records:
                out.write(_build_warcinfo_record(name, _format_warc_date(record)))
            out.write(_convert_record(name, record, originals.get(record.offset)))
            n_records += 1
    return name, n_records, len(originals), reader.n_skipped_bytes


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _urn(name),
        "WARC-Date": date,
        "WARC-Filename": f"{storage.base_name(name)}.warc.gz",
        "Content-Type": "application/warc-fields",
    }
    block = f"format: WARC File Format 1.1\r\ndescription: converted from {name}\r\n"
    return warc.compress_record(fields, block.encode())


def _convert_record(name: str, record: ArcRecord, original: dict | None) -> bytes:
    http_head, payload = warc.split_response(record.content)
    fields = {
        "WARC-Type": "response" if http_head else "resource",
        "WARC-Record-ID": _record_id(name, record),
        "WARC-Warcinfo-ID": _urn(name),
        "WARC-Date": _format_warc_date(record),
        "WARC-Target-URI": _encode_url(record),
        "WARC-IP-Address": (
            None if record.address in ("-", "0", "0.0.0.0") else record.address
        ),
        "WARC-Payload-Digest": warc.compute_digest(payload),
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": warc.HTTP_RESPONSE if http_head else record.content_type,
    }
    if original is None:
        return warc.compress_record(fields, record.content)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return warc.compress_record(fields | revisit_fields, http_head)


def _extract_record_metadata(name: str, record: ArcRecord) -> tuple:
    http_head, payload = warc.split_response(record.content)
    id_fields = (
        name,
        record.offset,
        _record_id(name, record),
        _encode_url(record),
        _format_warc_date(record),
    )
    return (
        *id_fields,
        http_head.decode("latin-1"),
        warc.compute_digest(payload),
        len(payload),
    )


def _parse_capture(fields: dict[str, str], block: bytes) -> tuple:
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, payload = warc.split_response(block) if is_http else (b"", block)
    id_fields = (
        fields.get(f"warc-{name}")
        for name in ("type", "record-id", "target-uri", "date")
    )
    digest = fields.get("warc-payload-digest")
    refers_to = fields.get("warc-refers-to")
    return *id_fields, http_head.decode("latin-1"), digest, refers_to, payload


def _record_id(name: str, record: ArcRecord) -> str:
    return _urn(f"{name} {record.offset} {_format_warc_date(record)} {record.url}")


def _urn(key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, key).urn}>"


def _encode_url(record: ArcRecord) -> str:
    return quote(record.url, _URL_SAFE_CHARS)


def _format_warc_date(record: ArcRecord) -> str:
    return f"{record.captured_at.isoformat()}Z"


def _to_columnar_batches(rows: Iterable[tuple]) -> Iterator[list]:
    """Group rows into batches of about 1 MiB and yield each as a list of columns."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, str | bytes))
        if n_bytes >= _BATCH_BYTES:
            yield list(zip(*batch, strict=True))
            batch, n_bytes = [], 0
    if batch:
        yield list(zip(*batch, strict=True))
