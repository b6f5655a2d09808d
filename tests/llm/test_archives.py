"""Tests for ARC and WARC archives. All captures and corruption are synthetic."""

import gzip
import hashlib
import io

import pytest

from tripdock.errors import LoadError, SourceError
from tripdock.llm import warc
from tripdock.llm.arc import ArcReader
from tripdock.llm.archives import convert_archives, read_archives

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGE_BODY = (
    bytes(range(256))
    + b"\r\n\r\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 5\n"
)


def make_arc_record(version, url, date, content, content_type="text/html"):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    header = f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n"
    return header.encode() + content + b"\n"


def make_arc_file(version, *captures):
    version_block = f"{version} 0 Test\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    file_header = make_arc_record(
        version, "filedesc://old.arc", "19960101000000", version_block, "text/plain"
    )
    return file_header + b"".join(
        make_arc_record(version, *capture) for capture in captures
    )


@pytest.mark.parametrize("version", [1, 2])
def test_arc_reader_splits_records_by_declared_length(version):
    content = make_arc_file(
        version,
        (
            "http://a.example/with space",
            "19961104142103",
            PAGE_BODY,
            "text/html; charset=x",
        ),
        ("http://b.example/", "19961104142104", b""),
    )
    first, second = ArcReader(io.BytesIO(content), "old.arc")
    assert (first.url, first.content) == ("http://a.example/with space", PAGE_BODY)
    assert (first.content_type, first.address) == ("text/html; charset=x", "192.0.2.1")
    assert (second.captured_at.isoformat(), second.content) == (
        "1996-11-04T14:21:04",
        b"",
    )
    assert content[second.offset :].startswith(b"http://b.example/")


def test_arc_reader_recovers_from_corruption_and_counts_skipped_bytes():
    valid_record = make_arc_record(
        1, "http://b.example/", "19970101000000", b"0123456789"
    )
    invalid_record = make_arc_record(1, "http://c.example/", "19971301000000", b"lost")
    reader = ArcReader(
        io.BytesIO(
            make_arc_file(1) + invalid_record + valid_record + valid_record[:-5]
        ),
        "old.arc",
    )
    records = [(record.content, record.truncated) for record in reader]
    assert records == [(b"0123456789", False), (b"012345", True)]
    assert reader.n_skipped_bytes == len(invalid_record)


@pytest.mark.parametrize("content", [b"<html>Not found</html>\n", make_arc_file(3)])
def test_arc_reader_rejects_unsupported_formats(content):
    with pytest.raises(SourceError, match="not an ARC file"):
        list(ArcReader(io.BytesIO(content), "old.arc"))


def test_warc_reader_rejects_corrupt_or_truncated_records():
    record = gzip.decompress(
        warc.compress_record({"WARC-Type": "resource"}, b"payload")
    )
    for corrupt_record in (record.replace(b"payload", b"PAYLOAD"), record[:-6]):
        with pytest.raises(SourceError, match="damaged"):
            list(warc.read_records(io.BytesIO(corrupt_record), "new.warc"))


def test_conversion_preserves_captures_and_deduplicates_payloads(spark, tmp_path):
    source_dir = tmp_path / "old crawl"
    large_payload = b"x" * 3_000_000
    (source_dir / "1997").mkdir(parents=True)
    late_capture = ("http://late.example/", "19980101000000", HTTP_HEADERS + PAGE_BODY)
    small_capture = ("http://small.example/", "19980101000001", HTTP_HEADERS + b"tiny")
    dns_capture = ("dns:a.example", "19980101000002", large_payload, "text/dns")
    (source_dir / "a.arc").write_bytes(
        make_arc_file(
            1, late_capture, late_capture, small_capture, small_capture, dns_capture
        )
    )
    early_archive = make_arc_file(
        2, ("http://early.example/a b", "19970203040506", HTTP_HEADERS + PAGE_BODY)
    )
    (source_dir / "1997" / "a.arc.gz").write_bytes(gzip.compress(early_archive))
    (source_dir / "notes.txt").write_text("not an archive")

    report_df = convert_archives(spark, str(source_dir), str(tmp_path / "new"))
    assert sorted(report_df.collect()) == [
        ("1997/a.arc.gz", 1, 0, 0),
        ("a.arc", 5, 2, 0),
    ]
    records = read_archives(spark, str(tmp_path / "new")).orderBy("date").collect()
    original, *later_records = records
    assert (original.url, original.date) == (
        "http://early.example/a%20b",
        "1997-02-03T04:05:06Z",
    )
    assert (original.http_head, original.payload) == (HTTP_HEADERS.decode(), PAGE_BODY)
    assert [(row.record_type, row.refers_to, row.payload) for row in later_records] == [
        *[("revisit", original.record_id, b"")] * 2,
        *[("response", None, b"tiny")] * 2,
        ("resource", None, large_payload),
    ]
    digests = {row.payload_digest for row in records[:3]}
    assert digests == {f"sha256:{hashlib.sha256(PAGE_BODY).hexdigest()}"}
    assert len({row.record_id for row in records}) == 6

    convert_archives(spark, str(source_dir), str(tmp_path / "again"))
    distinct_outputs = {
        (tmp_path / name / "a.arc.warc.gz").read_bytes() for name in ("new", "again")
    }
    assert len(distinct_outputs) == 1
    with pytest.raises(LoadError, match="not empty"):
        convert_archives(spark, str(source_dir), str(tmp_path / "new"))


def test_directory_without_archives_yields_no_records(spark, tmp_path):
    assert convert_archives(spark, str(tmp_path), str(tmp_path / "new")).collect() == []
    assert read_archives(spark, str(tmp_path / "new")).collect() == []
