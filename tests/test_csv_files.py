"""CSV source tests using synthetic data, some of it intentionally malformed."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.awkward_data import VALID_CELLS, INVALID_CELLS, MISSING_VALUES
from tests.comparison import assert_same_rows
from tests.fake_web import FakeWeb
from tests.plans import get_query_plan
from tests.trip_files import (
    CAB,
    FEBRUARY,
    JANUARY,
    MARCH,
    INVALID_TYPES_LINE,
    DST_GAP_TIMESTAMP,
    EXTRA_FIELD_LINE,
    write_monthly_files,
    write_lines,
)
from tripdock.errors import SchemaError, SourceError
from tripdock.operators.conform import conform_to_schema
from tripdock.operators.record_parsing import FAST_PATH_RECORD
from tripdock.sources import web
from tripdock.sources.csv_files import CsvFiles
from tripdock.sources.monthly import MonthlySource, scan_periods
from tripdock.sources.scans import sample_csv, scan_csv, scan_csv_typed, scan_urls

URL = "https://feeds.example/trip+files/notes.csv"
COLUMNS = ["id", "first", "second"]
STRING_COLUMN_TYPES = dict.fromkeys(COLUMNS, "string")


def generate_edge_case_records(count, alphabet='ab ,"\\\n\r#é🚕'):
    rng = random.Random(count)

    def generate_cell():
        return "".join(rng.choices(alphabet, k=rng.randrange(8))) or None

    return [
        (str(record_id), generate_cell(), generate_cell()) for record_id in range(count)
    ]


def to_csv_bytes(records, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([COLUMNS, *records])
    return buffer.getvalue().encode()


def write_file(directory, content, name="notes [1] 100%.csv"):
    (directory / name).write_bytes(content)
    return str(directory / name)


@pytest.mark.parametrize("split_bytes", [1 << 20, 256])
def test_records_round_trip_regardless_of_split_size(
    spark, tmp_path, setting, split_bytes
):
    records = generate_edge_case_records(400)
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    files = CsvFiles.locate(
        spark, [write_file(tmp_path, to_csv_bytes(records))], split_bytes=split_bytes
    )
    assert_same_rows(files.table(COLUMNS).collect(), records)


def test_reads_large_and_small_files_together(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 512)
    rows_by_file = {
        "small.csv": generate_edge_case_records(5),
        "one line each.csv": generate_edge_case_records(200, alphabet='a,"'),
        "with breaks.csv": generate_edge_case_records(201, alphabet='a,"\n'),
    }
    paths = [
        write_file(tmp_path, to_csv_bytes(rows, "\r\n"), name)
        for name, rows in rows_by_file.items()
    ]
    records_df = CsvFiles.locate(spark, paths, split_bytes=512).records(
        STRING_COLUMN_TYPES
    )
    expected = [
        (*row, None, name) for name, rows in rows_by_file.items() for row in rows
    ]
    assert_same_rows(records_df.collect(), expected)


def test_large_file_without_multiline_records_is_split_without_shuffle(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", 512)
    path = write_file(
        tmp_path, to_csv_bytes(generate_edge_case_records(300, alphabet='a,"'))
    )
    records_df = CsvFiles.locate(spark, [path], split_bytes=512).table(COLUMNS)
    assert "Exchange" not in get_query_plan(records_df)
    assert records_df.select(spark_partition_id()).distinct().count() > 4


def test_unescaped_quote_in_split_file_does_not_merge_adjacent_records(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", 64)
    lines = ['1,5" nail,a', *["2,b,c"] * 40, '3,"two\nlines",d', "4,too short", ""] * 3
    path = write_lines(tmp_path / "notes.csv", lines, ",".join(COLUMNS))
    unsplit, split = (
        CsvFiles.locate(spark, [path], split_bytes=size) for size in (1 << 20, 64)
    )
    assert_same_rows(
        split.records(STRING_COLUMN_TYPES).collect(),
        unsplit.records(STRING_COLUMN_TYPES).collect(),
    )


def test_unclosed_quote_marks_only_its_line_as_malformed(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 64)
    path = write_lines(
        tmp_path / "notes.csv", ['1,"open,a', *["2,b,c"] * 60], ",".join(COLUMNS)
    )
    records_df = (
        CsvFiles.locate(spark, [path])
        .cells(multiline=True)
        .select("cells", "malformed_text")
    )
    assert_same_rows(
        records_df.collect(), [(None, '1,"open,a'), *[(["2", "b", "c"], None)] * 60]
    )


@pytest.mark.parametrize(
    ("block_bytes", "server"),
    [(1 << 20, None), (37, None), (37, {}), (37, {"serves_ranges": False})],
)
def test_malformed_csv_parses_consistently_across_read_strategies(
    spark, tmp_path, setting, block_bytes, server
):
    long_note = "x,y\n" * 40
    cells_by_record = {
        "   ": None,
        '1,"p" ,a': ["1", '"p" ', "a"],
        '2,"x""y"z,a': ["2", '"x""y"z', "a"],
        '3,"a\r\nb",c': ["3", "a\r\nb", "c"],
        '4,"never closed,a': None,
        "5,b,c": ["5", "b", "c"],
        '6,d,"second stray': None,
        f'7,"{long_note}","\n"': ["7", long_note, "\n"],
        '8,"one field': None,
        'too many",a,b': ['too many"', "a", "b"],
        '9,e,"cut off': None,
    }
    body = "\r\n".join([",".join(COLUMNS), "", *cells_by_record]).encode()
    setting("spark.sql.files.maxPartitionBytes", block_bytes)
    location = write_file(tmp_path, body) if server is None else URL
    opener = FakeWeb({URL: body}, **server or {})
    files = CsvFiles.locate(spark, [location], split_bytes=block_bytes, opener=opener)
    assert_same_rows(
        files.cells(multiline=True).select("cells", "malformed_text").collect(),
        [(cells, None if cells else text) for text, cells in cells_by_record.items()],
    )


def test_reads_compressed_files_and_part_file_directories(spark, tmp_path):
    records = generate_edge_case_records(30)
    parts_dir = tmp_path / "parts.csv"
    parts_dir.mkdir()
    write_file(parts_dir, to_csv_bytes(records[:10]), "part-1")
    write_file(parts_dir, to_csv_bytes(records[10:]), "part-2")
    write_file(parts_dir, b"", "_SUCCESS")
    gzip_path = write_file(
        tmp_path, gzip.compress(to_csv_bytes(records)), "notes.csv.gz"
    )
    for location in (parts_dir.as_uri(), gzip_path):
        files = CsvFiles.locate(spark, [location], split_bytes=200)
        assert_same_rows(files.table(COLUMNS).collect(), records)
        assert files.head(12).collect() == records[:12]


@pytest.mark.parametrize(
    "server",
    [{}, {"serves_ranges": False}, {"serves_ranges": False, "tells_size": False}],
)
def test_reads_all_records_over_http(spark, server):
    records = generate_edge_case_records(150)
    opener = FakeWeb({URL: to_csv_bytes(records)}, **server)
    with CsvFiles.locate(spark, [URL], split_bytes=400, opener=opener) as files:
        assert_same_rows(files.table(COLUMNS).collect(), records)
        assert files.head(20).collect() == records[:20]


@pytest.mark.parametrize("body", [b"h\n\nab\ncde\n\nf", b"h\nlong line here\nx\n"])
def test_byte_ranges_cover_each_line_exactly_once(body):
    opener = FakeWeb({URL: body})
    file = web.probe(URL, opener)
    for size in range(1, len(body) + 1):
        spans = [
            (start, min(start + size, len(body))) for start in range(0, len(body), size)
        ]
        chunks = [
            chunk for span in spans for _, chunk in web.read_range(file, *span, opener)
        ]
        assert b"\n".join(chunks) == body.removesuffix(b"\n")


def test_read_range_fails_on_truncated_transfer_or_modified_file():
    body = b"a,b\n1,2\n3,4\n"
    file = web.probe(URL, FakeWeb({URL: body}))
    for truncate_at in (8, 10):
        with pytest.raises(SourceError, match="cut off"):
            list(
                web.read_range(file, 0, 9, FakeWeb({URL: body}, cut_off_at=truncate_at))
            )
    with pytest.raises(SourceError, match="412"):
        list(web.read_range(file, 0, 12, FakeWeb({URL: body + b"5,6\n"})))


def test_scan_urls_reads_mixed_schemas_line_by_line(spark, tmp_path, monkeypatch):
    body = b'\xef\xbb\xbfa,b\r\n1,"x ""y"""\r\n"open,2\r\n\r\na,b\r\n,\r\n1,2,3\r\n'
    monkeypatch.setattr("urllib.request.urlopen", FakeWeb({URL: body}))
    write_file(tmp_path, body, "same body.csv")
    write_file(tmp_path, b"x,y,z\n NA ,\\,\n", "wide.csv")
    copy_url = (tmp_path / "same body.csv").as_uri()
    wide_url = (tmp_path / "wide.csv").as_uri()
    narrow_rows = [["1", 'x "y"'], ["a", "b"], ["", ""]]
    expected = [
        (i, url, cells)
        for i, url in enumerate([URL, copy_url, URL])
        for cells in narrow_rows
    ]
    expected += [(i, wide_url, [" NA ", "\\", ""]) for i in (3, 4)]
    assert_same_rows(
        scan_urls(spark, [URL, copy_url, URL, wide_url, wide_url]).collect(), expected
    )


def test_locate_fails_fast_on_http_error_and_missing_or_empty_file(spark, tmp_path):
    for location in (
        URL,
        (tmp_path / "absent.csv").as_uri(),
        write_file(tmp_path, b""),
    ):
        with pytest.raises(SourceError):
            CsvFiles.locate(spark, [location], opener=FakeWeb({}))


@pytest.mark.parametrize(
    "page", [b"<html>\n<body>Not found</body>\n", b"<!DOCTYPE html>No, sorry"]
)
def test_rejects_html_response_with_status_200(spark, monkeypatch, page):
    monkeypatch.setattr("urllib.request.urlopen", FakeWeb({URL: page}))
    with pytest.raises(SourceError, match="not a CSV file"):
        scan_urls(spark, [URL])


def test_probe_does_not_truncate_long_header():
    header = ",".join(["a_long_column_name"] * 100_000)
    assert web.probe(URL, FakeWeb({URL: header.encode()})).first_line == header


def test_scan_csv_keeps_timestamps_as_strings_and_applies_null_markers(spark, tmp_path):
    trips_df = scan_csv(spark, [write_lines(tmp_path / "trips.csv", JANUARY)])
    assert dict(trips_df.dtypes) == {
        **CAB.column_types,
        "pickup": "string",
        "dropoff": "string",
    }
    assert [row.flag for row in trips_df.collect()] == ["N", "Y", "Y", None, None, "N"]


def test_scan_csv_typed_infers_timestamps_and_preserves_strings(spark, tmp_path):
    trips_df = scan_csv_typed(
        spark, [write_lines(tmp_path / "trips.csv", JANUARY + MARCH)]
    )
    assert dict(trips_df.dtypes) == CAB.column_types
    assert [row.flag for row in trips_df.collect()] == [
        "N",
        "Y",
        "Y",
        "",
        "NA",
        "N",
        "N",
    ]
    assert trips_df.collect()[-1].pickup == DST_GAP_TIMESTAMP


def test_sample_csv_infers_schema_from_sampled_rows_only(spark, tmp_path):
    sample_df = sample_csv(
        spark, write_lines(tmp_path / "trips.csv", FEBRUARY + JANUARY), limit=2
    )
    assert [row.total_amount for row in sample_df.collect()] == [20, 35]
    assert dict(sample_df.dtypes)["total_amount"] == "bigint"


def test_scan_csv_fails_on_record_with_extra_fields(spark, tmp_path):
    trips_df = scan_csv(
        spark,
        [write_lines(tmp_path / "trips.csv", [EXTRA_FIELD_LINE])],
        CAB.column_types,
    )
    with pytest.raises(Exception, match="Malformed CSV record"):
        trips_df.count()


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    parts_dir = tmp_path / "parts.csv"
    first_path = write_lines(parts_dir / "part-1", ["1,2"], "a,b")
    swapped_path = write_lines(parts_dir / "part-2", ["2,1"], "b,a")
    with pytest.raises(SchemaError):
        scan_csv(spark, [first_path, swapped_path])
    for multiline in (True, False):
        with pytest.raises(Exception, match="has another header"):
            CsvFiles.locate(spark, [str(parts_dir)]).cells(
                multiline=multiline
            ).collect()


def test_scan_periods_prunes_files_without_filtering_rows(spark, tmp_path):
    lines_by_month = {
        "2021-01": JANUARY,
        "2021-02": [*FEBRUARY, INVALID_TYPES_LINE],
        "2021-03": MARCH,
    }
    source = write_monthly_files(tmp_path, lines_by_month)
    trips_df = scan_periods(spark, [source], "2021-01", "2021-03")
    assert not any("2021-03" in path for path in trips_df.inputFiles())
    assert_same_rows(
        trips_df.select("feed", "period", "trip_id").collect(),
        [("cab", "2021-01", trip_id) for trip_id in (1, 2, 2, 3, 4, 5)]
        + [("cab", "2021-02", trip_id) for trip_id in (6, 7, 9)],
    )


def test_missing_month_raises_or_is_logged_when_skipped(spark, tmp_path, caplog):
    source = write_monthly_files(tmp_path, {"2021-01": JANUARY})
    with pytest.raises(SourceError, match="2021-02"):
        scan_periods(spark, [source], "2021-01", "2021-03")
    assert (
        scan_periods(spark, [source], "2021-01", "2021-03", skip_missing=True).count()
        == 6
    )
    assert "no cab file for 2021-02" in caplog.text


def test_http_source_lists_completed_months(spark):
    source = MonthlySource(CAB, "https://feeds.example/trips/")
    periods = source.periods(spark, "2021-01")
    assert periods[0] == "2021-01" and periods[-1] < f"{date.today():%Y-%m}"
    assert (
        source.location("2021-01")
        == "https://feeds.example/trips/cab_tripdata_2021-01.csv"
    )
    with pytest.raises(SourceError, match="first month"):
        source.periods(spark)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_fast_path_parsing_matches_slow_path(spark, tmp_path, quoting):
    rng, buffer = random.Random(5), io.StringIO()

    def generate_cell(cell_type):
        edge_cases = MISSING_VALUES + INVALID_CELLS.get(cell_type, [])
        choices = edge_cases if rng.random() < 0.1 else VALID_CELLS[cell_type]
        return rng.choice([cell for cell in choices if "\n" not in (cell or "")])

    records = [list(map(generate_cell, CAB.column_types.values())) for _ in range(600)]
    csv.writer(buffer, quoting=quoting).writerows(
        [CAB.columns, *records, ["1"] * 5, ["1"] * 7]
    )
    path = write_file(tmp_path, buffer.getvalue().encode())
    files = CsvFiles.locate(spark, [path])
    fast_path_df = files.records(CAB.column_types)
    slow_path_df = files.records(dict.fromkeys(CAB.columns, "string"))
    assert FAST_PATH_RECORD not in slow_path_df.columns
    assert 100 < fast_path_df.filter(col(FAST_PATH_RECORD).isNotNull()).count() < 500
    assert_same_rows(
        *(
            conform_to_schema(df, CAB.column_types).collect()
            for df in (fast_path_df, slow_path_df)
        )
    )


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "character", ["\x00", "#", "\t", "\x1a", "\x85", "\ufeff", "\uffff"]
)
def test_parsing_preserves_special_characters(spark, tmp_path, character, multiline):
    texts = [character, f"{character}a", f"a{character}b", f'"{character},{character}']
    records = [(text, number, text) for text in texts for number in ("1", " 1")]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("first", "number", "last"), *records])
    files = CsvFiles.locate(spark, [write_file(tmp_path, buffer.getvalue().encode())])
    column_types = {"first": "string", "number": "bigint", "last": "string"}
    parsed_df = conform_to_schema(
        files.records(column_types, multiline=multiline), column_types
    )
    assert [row[:4] for row in parsed_df.collect()] == [
        (text, 1, text, None) for text, *_ in records
    ]
