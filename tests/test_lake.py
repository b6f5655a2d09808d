from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.fake_web import FakeWeb
from tests.trip_files import (
    CAB,
    INJECTED_ERROR_MESSAGE,
    FEBRUARY,
    HEADER,
    JANUARY,
    MARCH,
    INVALID_TYPES_LINE,
    with_failing_task,
    get_file_mtimes,
    write_monthly_files,
    collect_trip_ids,
    write_lines,
)
from tripdock import Lake
from tripdock.errors import PartialFailure, SourceError
from tripdock.feeds import FEED_FOLDER_LAYOUT, FLAT_LAYOUT, MONTH_FOLDER_LAYOUT
from tripdock.plans.to_lake import backfill, measure_loads, publish_file, resume
from tripdock.sinks.folders import replace_folders
from tripdock.sources.monthly import MonthlySource

MONTHS = {
    "2021-01": JANUARY,
    "2021-02": [*FEBRUARY, INVALID_TYPES_LINE],
    "2021-03": MARCH,
}


@pytest.mark.parametrize(
    ("layout", "february_key"),
    [
        (FEED_FOLDER_LAYOUT, "cab_taxi/cab_tripdata_2021-02.parquet"),
        (MONTH_FOLDER_LAYOUT, "raw/cab_tripdata_2021_02/cab_tripdata_2021-02.parquet"),
        (FLAT_LAYOUT, "raw/cab_tripdata_2021-02.parquet"),
    ],
)
def test_lake_key_is_derived_from_file_name(
    spark, lake, tmp_path, layout, february_key
):
    feed = replace(CAB, key_template=layout)
    backfill(lake, write_monthly_files(tmp_path, MONTHS, feed), "2021-01", "2021-03")
    february_df = spark.read.parquet(lake.path(february_key))
    assert (february_df.schema, collect_trip_ids(february_df)) == (CAB.schema, [6, 7])
    rows_by_id = {row.trip_id: row for row in lake.read(feed).collect()}
    assert (rows_by_id[7].period, rows_by_id[7].lake_key) == ("2021-02", february_key)
    assert (rows_by_id[3].flag, rows_by_id[4].flag, 8 in rows_by_id) == (
        "",
        "NA",
        False,
    )
    assert [row.file_name for row in lake.rejects.read().collect()] == [
        "cab_tripdata_2021-02.csv"
    ]


def test_backfill_overwrites_only_requested_months(lake, tmp_path):
    source = write_monthly_files(tmp_path, MONTHS)
    resume(lake, source)
    january_mtimes = get_file_mtimes(lake.month_path(CAB, "2021-01"))
    write_monthly_files(
        tmp_path, {"2021-01": [], "2021-02": FEBRUARY[:1], "2021-03": []}
    )
    for _ in range(2):
        backfill(lake, source, "2021-02", "2021-04")
        assert collect_trip_ids(lake.read(CAB)) == [1, 2, 2, 3, 4, 5, 6]
    assert get_file_mtimes(lake.month_path(CAB, "2021-01")) == january_mtimes
    assert lake.rejects.read().count() == 0
    assert not list(Path(lake.root).rglob("_scratch*"))


def test_missing_month_or_invalid_extension_fails_before_writing(
    lake, database, tmp_path
):
    with pytest.raises(SourceError, match="2021-04"):
        backfill(lake, write_monthly_files(tmp_path, MONTHS), "2021-01", "2021-05")
    uppercase_source = write_monthly_files(
        tmp_path, MONTHS, replace(CAB, file_template="{year}-{month}.CSV")
    )
    with pytest.raises(SourceError, match="does not end in .csv"):
        backfill(lake, uppercase_source, "2021-01", "2021-02")
    with pytest.raises(SourceError, match="does not end in .csv"):
        publish_file(lake, database, uppercase_source.location("2021-01"), feed=CAB)
    assert not Path(lake.root).exists()


def test_resume_after_failure_skips_completed_months(lake, tmp_path, monkeypatch):
    source = write_monthly_files(tmp_path, MONTHS)
    original_write = Lake.write

    def write_with_february_failure(self, key, df):
        original_write(self, key, with_failing_task(df) if "2021-02" in key else df)

    with monkeypatch.context() as patch, pytest.raises(PartialFailure):
        patch.setattr(Lake, "write", write_with_february_failure)
        resume(lake, source, end="2021-03", run="first")
    assert collect_trip_ids(lake.read(CAB)) == [1, 2, 2, 3, 4, 5]

    january_mtimes = get_file_mtimes(lake.month_path(CAB, "2021-01"))
    assert list(resume(lake, source, run="second")) == ["2021-02", "2021-03"]
    expected_runs = {"2021-01": "first", "2021-02": "second", "2021-03": "second"}
    assert lake.finished_months(CAB) == expected_runs
    assert collect_trip_ids(lake.read(CAB)) == [1, 2, 2, 3, 4, 5, 6, 7, 8]
    assert get_file_mtimes(lake.month_path(CAB, "2021-01")) == january_mtimes
    assert resume(lake, source) == {}


def test_failed_month_overwrite_preserves_existing_data(lake, tmp_path):
    backfill(lake, write_monthly_files(tmp_path, MONTHS), "2021-03", "2021-04")
    updated_df = (
        lake.read(CAB).withColumn("trip_id", lit(99).cast("bigint")).select(CAB.columns)
    )
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        lake.write_month(CAB, "2021-03", with_failing_task(updated_df), "second")
    assert collect_trip_ids(lake.read(CAB)) == [8]


@pytest.mark.parametrize("key", ["", "..", "raw/../..", "/raw", "raw/"])
def test_write_rejects_malformed_keys_and_path_traversal(spark, lake, key):
    with pytest.raises(ValueError, match="not a key"):
        lake.write(key, spark.range(1))


def test_write_overwrites_single_parquet_file_from_another_tool(spark, lake):
    path = Path(lake.path("raw/trips.parquet"))
    path.parent.mkdir(parents=True)
    pq.write_table(spark.range(5).toArrow(), path)
    lake.write("raw/trips.parquet", spark.range(2))
    assert spark.read.parquet(str(path)).count() == 2


def test_publish_file_creates_queryable_table_and_is_idempotent(
    lake, database, tmp_path
):
    path = write_lines(tmp_path / "a.csv.d" / "trips.csv.v2.csv", JANUARY)
    for _ in range(2):
        publish_file(lake, database, path, feed=CAB)
        assert collect_trip_ids(database.query("SELECT * FROM external_table")) == [
            1,
            2,
            2,
            3,
            4,
            5,
        ]
    assert get_file_mtimes(lake.path("raw/trips.csv.v2.parquet"))


def test_load_metrics_match_written_row_counts(spark, lake, tmp_path):
    path = write_lines(tmp_path / "trips.csv", [*JANUARY, INVALID_TYPES_LINE])
    (metrics,) = measure_loads(lake, {CAB: path}).collect()
    assert metrics[:4] == ("cab", 7, 6, 1) and metrics.elapsed_seconds > 0
    assert spark.read.parquet(lake.path("raw/trips.parquet")).count() == 6


def test_measure_loads_reads_split_file_only_once(lake, tmp_path, setting, monkeypatch):
    setting("spark.sql.files.maxPartitionBytes", 200)
    path = write_lines(tmp_path / "trips.csv", ['9,,,1,2,"a\nb"'] * 40)
    original_write = Lake.write

    def modify_source_then_write(*args):
        write_lines(tmp_path / "trips.csv", [INVALID_TYPES_LINE] * 40)
        original_write(*args)

    monkeypatch.setattr(Lake, "write", modify_source_then_write)
    assert measure_loads(lake, {CAB: path}).first()[1:4] == (40, 40, 0)


def test_resume_continues_past_unpublished_month(lake, monkeypatch):
    source = MonthlySource(CAB, "https://feeds.example")
    responses = {source.location("2021-03"): "\n".join([HEADER, *MARCH]).encode()}
    monkeypatch.setattr("urllib.request.urlopen", FakeWeb(responses))
    with pytest.raises(PartialFailure, match="2021-02"):
        resume(lake, source, "2021-02", "2021-04")
    assert collect_trip_ids(lake.read(CAB)) == [8]


def test_failed_backfill_preserves_existing_rows_and_rejects(
    lake, tmp_path, monkeypatch
):
    backfill(lake, write_monthly_files(tmp_path, MONTHS), "2021-02", "2021-03")
    original_write = Lake.write
    monkeypatch.setattr(
        Lake,
        "write",
        lambda self, key, df: original_write(self, key, with_failing_task(df)),
    )
    with pytest.raises(PartialFailure):
        backfill(
            lake,
            write_monthly_files(tmp_path, {"2021-02": MARCH}),
            "2021-02",
            "2021-03",
        )
    assert (collect_trip_ids(lake.read(CAB)), lake.rejects.read().count()) == (
        [6, 7],
        1,
    )


def test_replace_folders_routes_rows_by_key_and_clears_unmatched_folders(
    spark, tmp_path
):
    folders = {key: str(tmp_path / f"it's {key}") for key in (0, 1, 2)}

    def read_ids_by_folder():
        return [
            sorted(row.id for row in spark.read.parquet(f).collect())
            for f in folders.values()
        ]

    replace_folders(spark.range(6).withColumn("route", col("id") % 3), "route", folders)
    assert read_ids_by_folder() == [[0, 3], [1, 4], [2, 5]]
    replace_folders(spark.range(2).withColumn("route", lit(1)), "route", folders)
    assert read_ids_by_folder() == [[], [0, 1], []]
    with pytest.raises(Exception, match="no folder"):
        replace_folders(spark.range(5).withColumn("route", col("id")), "route", folders)
    assert read_ids_by_folder() == [[], [0, 1], []]
