"""Tests for CSV files with unknown schemas. The data is synthetic and sometimes intentionally malformed."""

from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.trip_files import CAB, FEBRUARY, JANUARY, write_lines
from tripdock.errors import InvalidRecordError, SchemaError
from tripdock.plans.unknown_csv import convert_files, convert_folder, load_into_tables
from tripdock.sources.parquet import read_with_schema_drift

EDGE_CASE_HEADER = 'ID,"Paid, or not",id,,file_name'
EDGE_CASE_LINES = ['1,true,2021-01-31,,"two\nlines"', "2,NA,,,NA"]


def test_loads_file_into_table_with_inferred_schema(database, tmp_path):
    path = write_lines(tmp_path / "odd.csv", EDGE_CASE_LINES, EDGE_CASE_HEADER)
    layout = load_into_tables(database, {"odd": path})["odd"]
    assert (layout.n_records, layout.n_malformed) == (2, 0)
    assert database.read("odd").dtypes == [
        ("id", "bigint"),
        ("paidornot", "boolean"),
        ("id_3", "date"),
        ("column_4", "string"),
        ("file_name", "string"),
    ]
    assert_same_rows(
        database.read("odd").collect(),
        [(1, True, date(2021, 1, 31), None, "two\nlines"), (2, None, None, None, None)],
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_malformed_records_fail_load_or_are_quarantined(
    database, rejects, tmp_path, multiline
):
    locations = {
        "pairs": write_lines(tmp_path / "pairs.csv", ["1,2", "x", "3,4"], "a,b")
    }
    with pytest.raises(InvalidRecordError, match="pairs.csv"):
        load_into_tables(database, locations, multiline=multiline)
    assert database.table_names() == []
    load_into_tables(database, locations, rejects, multiline=multiline)
    assert_same_rows(database.read("pairs").collect(), [(1, 2), (3, 4)])
    assert rejects.read().collect() == [("pairs.csv", "malformed record", "x")]


def test_convert_folder_converts_each_csv_separately(spark, tmp_path):
    source = tmp_path / "in.csv.d"
    destination = tmp_path / "out"
    files = {
        "a.csv": JANUARY,
        "b.csv.v2.csv": JANUARY[:2],
        "c.csv": FEBRUARY,
        "d.csv": [],
    }
    for name, lines in {**files, "e.CSV": JANUARY, "f.txt": JANUARY}.items():
        write_lines(source / name, lines)
    for _ in range(2):
        report_df = convert_folder(spark, str(source), str(destination))
    assert sorted(report_df.collect()) == [
        ("a.csv", True, "a.parquet", 6, 6),
        ("b.csv.v2.csv", True, "b.csv.v2.parquet", 2, 6),
        ("c.csv", True, "c.parquet", 2, 6),
        ("d.csv", True, "d.parquet", 0, 6),
        ("e.CSV", False, None, None, None),
        ("f.txt", False, None, None, None),
    ]
    assert spark.read.parquet(str(destination / "a.parquet")).schema == CAB.schema
    assert ("total_amount", "bigint") in spark.read.parquet(
        str(destination / "c.parquet")
    ).dtypes


def test_reads_files_with_schema_drift_as_one_dataframe(spark, tmp_path):
    path_a = str(tmp_path / "one.parquet")
    path_b = str(tmp_path / "deeper" / "two.parquet")
    locations = {
        path_a: write_lines(tmp_path / "one.csv", ["1,20,7"], "zone,fare,code"),
        path_b: write_lines(
            tmp_path / "two.csv", ["x,2.5,2,1.25", "8,3,3.0,"], "code,Fare,zone,fee"
        ),
    }
    convert_files(spark, locations)
    assert_same_rows(
        read_with_schema_drift(spark, [path_a, path_b]).collect(),
        [
            (1.0, 20.0, "7", None, path_a),
            (2.0, 2.5, "x", 1.25, path_b),
            (3.0, 3.0, "8", None, path_b),
        ],
    )

    target_types = {"zone": "bigint", "code": "bigint"}
    with pytest.raises(SchemaError, match="zone is stored as double"):
        read_with_schema_drift(spark, [path_a, path_b], target_types)
    convert_files(spark, locations, read_as=target_types)
    assert_same_rows(
        read_with_schema_drift(spark, [path_a, path_b], target_types).collect(),
        [(1, 7, path_a), (2, None, path_b), (None, 8, path_b)],
    )
