"""Streaming tests for restarts and for recovery from a micro-batch that fails after its write.

The trips and lines are synthetic, and some are deliberately malformed.
"""

from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.comparison import assert_same_rows
from tests.trip_files import (
    CAB,
    INJECTED_ERROR_MESSAGE,
    FEBRUARY,
    HEADER,
    JANUARY,
    MARCH,
    INVALID_TYPES_LINE,
    get_file_mtimes,
    write_monthly_files,
    collect_trip_ids,
    write_lines,
)
from tripdock import RejectStore
from tripdock.frames import create_local_df
from tripdock.plans.to_lake import backfill, resume
from tripdock.sources.data_folder import DOWNLOADS_SCHEMA, LINES_SCHEMA, record_schema
from tripdock.streaming.catch_up import catch_up
from tripdock.streaming.download_ledger import DownloadLedger
from tripdock.streaming.line_validation import LineValidation
from tripdock.streaming.monthly_tables import stream_to_monthly_tables
from tripdock.streaming.runner import parquet_stream
from tripdock.streaming.warehouse_days import WarehouseStream


@contextmanager
def batch_that_fails_at_its_end():
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, handle_batch):
        def handle_and_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise OSError(INJECTED_ERROR_MESSAGE)

        return original_foreach_batch(writer, handle_and_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match=INJECTED_ERROR_MESSAGE
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        yield


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends rows to a landing folder and reads the folder as a stream."""
    landing_dir = str(tmp_path / "landing")

    def append_rows(rows, schema):
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(
            landing_dir, mode="append"
        )
        return parquet_stream(spark, landing_dir, schema, files_per_batch=1)

    return append_rows


def test_catch_up_loads_each_file_exactly_once(lake, tmp_path):
    source_dir = tmp_path / "in box"
    source = write_monthly_files(source_dir, {"2021-03": MARCH})
    write_lines(source_dir / "notes.csv", ["not,a,trip"], "another,header,here")
    catch_up(lake, source)
    march_mtimes = get_file_mtimes(lake.month_path(CAB, "2021-03"))

    write_monthly_files(
        source_dir, {"2021-01": JANUARY, "2021-02": [*FEBRUARY, INVALID_TYPES_LINE]}
    )
    with batch_that_fails_at_its_end():
        catch_up(lake, source)
    assert [report.n_rows for report in catch_up(lake, source)] == [9]
    assert catch_up(lake, source) == []
    assert collect_trip_ids(lake.read(CAB)) == [1, 2, 2, 3, 4, 5, 6, 7, 8]
    assert collect_trip_ids(lake.read(CAB).filter("period = '2021-02'")) == [6, 7]
    assert [row.record_text for row in lake.rejects.read().collect()] == [
        INVALID_TYPES_LINE
    ]
    assert get_file_mtimes(lake.month_path(CAB, "2021-03")) == march_mtimes


def test_catch_up_appends_late_and_large_part_files_to_month(lake, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 400)
    source = write_monthly_files(tmp_path / "in box", {})
    january_dir = tmp_path / "in box" / CAB.file_name.of("2021-01")
    write_lines(january_dir / "part-1", JANUARY[:1])
    catch_up(lake, source)
    write_lines(january_dir / "part-2", JANUARY[1:3])
    write_lines(january_dir / "part-3", ['9,,,1,2,"two\nlines"'] * 60)
    catch_up(lake, source)
    setting("spark.sql.files.maxPartitionBytes", 1 << 20)
    assert catch_up(lake, source) == []
    assert collect_trip_ids(lake.read(CAB)) == [1, 2, 2] + [9] * 60


def test_catch_up_and_batch_loads_share_lake_without_duplicates(lake, tmp_path):
    source = write_monthly_files(tmp_path / "in", {"2021-02": FEBRUARY})
    resume(lake, source)
    write_monthly_files(tmp_path / "in", {"2021-03": MARCH})
    catch_up(lake, source)
    assert collect_trip_ids(lake.read(CAB)) == [6, 7, 8]
    backfill(lake, source, "2021-03", "2021-04")
    assert collect_trip_ids(lake.read(CAB)) == [6, 7, 8]


def test_invalid_file_is_skipped_and_backfill_does_not_duplicate_rejects(
    lake, tmp_path
):
    source = write_monthly_files(tmp_path / "in", {"2021-04": []})
    write_lines(
        tmp_path / "in" / CAB.file_name.of("2021-01"), ["<body>Gone</body>"], "<html>"
    )
    padded_header = HEADER.replace(",", " , ")
    write_lines(
        tmp_path / "in" / CAB.file_name.of("2021-02"),
        [*FEBRUARY, INVALID_TYPES_LINE],
        padded_header,
    )
    catch_up(lake, source)
    assert list(lake.finished_months(CAB)) == ["2021-02", "2021-04"]
    assert collect_trip_ids(lake.read(CAB)) == [6, 7]
    backfill(lake, source, "2021-02", "2021-03")
    reasons = sorted(row.reason for row in lake.rejects.read().collect())
    assert reasons == ["misfit in pickup, riders", "unusable file"]


def test_backfill_replaces_rows_ingested_by_warehouse_stream(lake, database, tmp_path):
    stream = WarehouseStream(lake, database, CAB, str(tmp_path / "state"))
    for lines in (FEBRUARY, FEBRUARY[:1] + MARCH):
        backfill(
            lake,
            write_monthly_files(tmp_path, {"2021-02": lines}),
            "2021-02",
            "2021-03",
        )
        stream.run()
    assert collect_trip_ids(stream.table.read()) == [6, 8]
    expected_totals = [(date(2021, 2, 1), 1, 1, 20.0), (date(2021, 3, 14), 1, 1, 7.25)]
    assert_same_rows(stream.daily_totals().collect(), expected_totals)


def test_records_are_written_to_monthly_tables_exactly_once(
    spark, database, land, tmp_path
):
    def make_records(file_name, lines):
        return [(0, file_name, *line.split(",")) for line in lines]

    def run_stream(stream_df):
        return stream_to_monthly_tables(
            stream_df, CAB, database, str(tmp_path / "tables")
        )

    january_file, february_file, march_file = map(
        CAB.file_name.of, ["2021-01", "2021-02", "2021-03"]
    )
    run_stream(
        land(
            make_records(january_file, JANUARY[:2]) + make_records("notes.csv", MARCH),
            record_schema(CAB),
        )
    )
    assert database.table_names() == ["cab_taxi_2021_01"]

    land(
        make_records(january_file, JANUARY[2:])
        + make_records(march_file, [INVALID_TYPES_LINE]),
        record_schema(CAB),
    )
    stream_df = land(
        make_records(february_file, FEBRUARY) + make_records(january_file, MARCH),
        record_schema(CAB),
    )
    with batch_that_fails_at_its_end():
        run_stream(stream_df)
    assert [report.batch_id for report in run_stream(stream_df)] == [1, 2]
    assert {
        name: collect_trip_ids(database.read(name)) for name in database.table_names()
    } == {
        "cab_taxi_2021_01": [1, 2, 2, 3, 4, 5, 8],
        "cab_taxi_2021_02": [6, 7],
    }
    assert database.read("cab_taxi_2021_01").schema == CAB.schema
    assert RejectStore(spark, str(tmp_path / "tables" / "rejected")).read().count() == 1


def test_late_rows_update_day_partitions_and_daily_totals(lake, database, tmp_path):
    stream = WarehouseStream(lake, database, CAB, str(tmp_path / "state"))
    resume(lake, write_monthly_files(tmp_path, {"2021-02": FEBRUARY, "2021-03": MARCH}))
    stream.run()
    assert stream.daily_totals().count() == 3

    resume(lake, write_monthly_files(tmp_path, {"2021-01": JANUARY}))
    with batch_that_fails_at_its_end():
        stream.run()
    stream.run()
    assert collect_trip_ids(stream.table.read()) == [1, 2, 2, 3, 4, 5, 6, 7, 8]
    assert_same_rows(
        stream.daily_totals().collect(),
        [
            (None, 1, 1, 0.0),
            (date(2020, 12, 31), 1, 1, 9.0),
            (date(2021, 1, 1), 3, 1, 21.0),
            (date(2021, 1, 2), 2, 2, 31.5),
            (date(2021, 2, 1), 1, 1, 20.0),
            (date(2021, 3, 14), 1, 1, 7.25),
        ],
    )


def test_warehouse_stream_writes_one_file_per_day(spark, lake, database, tmp_path):
    trip = (1, datetime(2021, 1, 1), None, 1, 2.0, "N")
    lake.write(
        "cab_taxi/many parts",
        create_local_df(spark, [trip] * 40, CAB.schema).repartition(6),
    )
    stream = WarehouseStream(lake, database, CAB, str(tmp_path / "state"))
    stream.run()
    assert len(stream.table.read().inputFiles()) == 1


def test_older_download_attempt_does_not_overwrite_newer(spark, land, tmp_path):
    def append_attempts(*attempts):
        rows = [
            (download_id, "", file_name, datetime(2020, 1, day), status, "a,b")
            for download_id, file_name, day, status in attempts
        ]
        return land(rows, DOWNLOADS_SCHEMA)

    lines_df = create_local_df(
        spark, [(1, 2, "x"), (1, 3, ""), (4, 2, "y")], LINES_SCHEMA
    )
    ledger = DownloadLedger(spark, str(tmp_path / "ledger"))
    ledger.run(
        append_attempts(
            (1, "a.csv", 5, 200), (2, "b.csv", 1, 404), (3, "c.csv", 1, 200)
        ),
        lines_df,
    )
    stream_df = append_attempts(
        (4, "a.csv", 1, 200), (5, "a.csv", 6, None), (6, "d.csv", 1, 500)
    )
    with batch_that_fails_at_its_end():
        ledger.run(stream_df, lines_df)
    ledger.run(stream_df, lines_df)
    assert sorted(ledger.read().collect()) == [
        ("a.csv", 3, 1, None, 1, 2),
        ("b.csv", 1, 1, 404, None, None),
        ("c.csv", 1, 0, 200, 3, 0),
        ("d.csv", 1, 1, 500, None, None),
    ]


def test_line_validation_counts_and_quarantines_exactly_once(spark, land, tmp_path):
    valid_download = (
        1,
        "",
        "fhv_tripdata_2019-01.csv",
        datetime(2020, 1, 1),
        200,
        "a,b",
    )
    downloads_df = create_local_df(spark, [valid_download], DOWNLOADS_SCHEMA)
    validation = LineValidation(spark, str(tmp_path / "validation"))
    assert validation.progress().count() == validation.quarantine().count() == 0

    stream_df = land([(1, 9, "1"), (1, 2, "é,2"), (7, 2, "x")], LINES_SCHEMA)
    (report,) = validation.run(stream_df, downloads_df)
    assert report.n_rows == 3 and report.seconds > 0
    stream_df = land([(1, 4, '"1,2'), (1, 5, ""), (1, 6, "é,2")], LINES_SCHEMA)
    with batch_that_fails_at_its_end():
        validation.run(stream_df, downloads_df)
    validation.run(stream_df, downloads_df)
    assert validation.progress().collect() == [(1, 2, 1, 2, 13, 4)]
    assert sorted(validation.quarantine().collect()) == [
        (1, 4, "bad_quoting", '"1,2'),
        (1, 9, "too_few_fields", "1"),
    ]
