import logging

import pytest

from tests.fake_web import FakeWeb
from tests.trip_files import (
    CAB,
    FEBRUARY,
    HEADER,
    JANUARY,
    MARCH,
    INVALID_TYPES_LINE,
    EXTRA_FIELD_LINE,
    write_monthly_files,
    collect_trip_ids,
    write_lines,
)
from tripdock.errors import InvalidRecordError, PartialFailure, SchemaError, SourceError
from tripdock.plans.to_table import (
    catch_up_monthly_tables,
    inspect_and_load,
    load_csv_to_table,
    load_monthly_tables,
)


def test_loads_file_from_url(database, monkeypatch):
    url = "https://feeds.example/cab_tripdata_2021-01.csv?edition=2"
    body = "\n".join([HEADER, *JANUARY]).encode()
    monkeypatch.setattr("urllib.request.urlopen", FakeWeb({url: body}))
    report = load_csv_to_table(database, url, "trips", CAB)
    assert (report.n_read, report.n_loaded) == (6, 6) and report.elapsed_seconds > 0
    flags = dict(database.read("trips").select("trip_id", "flag").collect())
    assert flags == {1: "N", 2: "Y", 3: None, 4: None, 5: "N"}


def test_invalid_records_are_quarantined_until_file_is_corrected(
    database, rejects, tmp_path
):
    path = write_lines(
        tmp_path / "trips.csv", [*FEBRUARY, INVALID_TYPES_LINE, EXTRA_FIELD_LINE]
    )
    for _ in range(2):
        report = load_csv_to_table(database, path, "trips", CAB, rejects)
    assert (report.n_loaded, report.n_rejected) == (2, 2)
    assert sorted(rejects.read().collect()) == [
        ("trips.csv", "malformed record", EXTRA_FIELD_LINE),
        ("trips.csv", "misfit in pickup, riders", INVALID_TYPES_LINE),
    ]
    write_lines(tmp_path / "trips.csv", FEBRUARY + MARCH)
    load_csv_to_table(database, path, "trips", CAB, rejects)
    assert collect_trip_ids(database.read("trips")) == [6, 7, 8]
    assert rejects.read().count() == 0


def test_header_only_file_creates_empty_table(database, tmp_path):
    report = load_csv_to_table(
        database, write_lines(tmp_path / "trips.csv", []), "trips", CAB
    )
    assert report.n_read == 0
    assert database.inventory().collect() == [("trips", 0, 6)]


def test_missing_file_or_error_page_creates_no_table(database, tmp_path):
    with pytest.raises(SourceError):
        load_csv_to_table(database, str(tmp_path / "absent.csv"), "trips", CAB)
    with pytest.raises(SchemaError):
        load_csv_to_table(
            database, write_lines(tmp_path / "page.csv", [], "<html>"), "trips", CAB
        )
    assert database.table_names() == []


def test_failed_month_is_isolated_and_preserves_existing_table(database, tmp_path):
    source = write_monthly_files(
        tmp_path, {"2020-12": MARCH, "2021-01": JANUARY, "2021-02": FEBRUARY}
    )
    assert list(load_monthly_tables(database, source, "2021-01")) == [
        "2021-01",
        "2021-02",
    ]

    write_monthly_files(
        tmp_path,
        {
            "2021-02": [*MARCH, INVALID_TYPES_LINE],
            "2021-03": MARCH,
            "2021-04": [INVALID_TYPES_LINE],
        },
    )
    with pytest.raises(PartialFailure) as exc_info:
        load_monthly_tables(database, source, "2021-01")
    assert list(exc_info.value.finished) == ["2021-01", "2021-03"]
    assert [type(error) for error in exc_info.value.failed.values()] == [
        InvalidRecordError,
        InvalidRecordError,
    ]
    assert {
        name: collect_trip_ids(database.read(name)) for name in database.table_names()
    } == {
        "cab_taxi_2021_01": [1, 2, 2, 3, 4, 5],
        "cab_taxi_2021_02": [6, 7],
        "cab_taxi_2021_03": [8],
    }


def test_inspect_and_load_reports_sample_and_table(database, rejects, tmp_path):
    path = write_lines(
        tmp_path / "trips.csv", [*FEBRUARY, *JANUARY, INVALID_TYPES_LINE]
    )
    report = inspect_and_load(
        database, path, "trips", rejects, CAB, sample_size=2, preview_size=3
    )
    assert report.sample_shape == (2, 6)
    assert "total_amount BIGINT" in report.sample_statement
    assert "total_amount DOUBLE" in report.table_statement
    assert (report.preview.count(), report.n_rows, report.load.n_rejected) == (3, 8, 1)


def test_unclosed_quote_rejects_one_record_or_fails_strict_load(
    database, rejects, tmp_path
):
    path = write_lines(tmp_path / "trips.csv", [*MARCH, '9,,,1,2,"open', *JANUARY * 50])
    report = load_csv_to_table(database, path, "trips", CAB, rejects)
    assert (report.n_loaded, report.n_rejected) == (301, 1)
    with pytest.raises(
        InvalidRecordError, match='malformed record of trips.csv: 9,,,1,2,"open$'
    ):
        load_csv_to_table(database, path, "trips", CAB)
    assert database.read("trips").count() == 301


def test_catch_up_attempts_only_months_without_a_table(
    database, tmp_path, monkeypatch, caplog
):
    def run_catch_up(lines_by_period):
        source = write_monthly_files(tmp_path, lines_by_period)
        attempts = catch_up_monthly_tables(database, source, "2021-01", "2021-04")
        return [attempt.verdict for attempt in attempts.values()]

    monkeypatch.setattr("tripdock.progress.REPORT_SECONDS", 0.05)
    caplog.set_level(logging.INFO, "tripdock")
    initial_statuses = run_catch_up(
        {"2021-01": JANUARY, "2021-02": [INVALID_TYPES_LINE]}
    )
    assert initial_statuses == ["loaded", "failed", "unpublished"]
    assert database.table_names() == ["cab_taxi_2021_01"]
    assert "of 1 tasks done after" in caplog.text
    assert (
        run_catch_up({"2021-01": [], "2021-02": FEBRUARY, "2021-03": MARCH})
        == ["loaded"] * 2
    )
    assert [row.n_rows for row in sorted(database.inventory().collect())] == [6, 2, 1]


def test_table_recovers_from_replace_interrupted_between_renames(
    spark, database, monkeypatch
):
    database.replace("trips", spark.range(3))
    original_rename = database._rename

    def rename_and_interrupt(*names):
        original_rename(*names)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(database, "_rename", rename_and_interrupt)
        database.replace("trips", spark.range(5))
    assert database.table_names() == []
    database.append("trips", spark.range(1))
    assert database.read("trips").count() == 4
