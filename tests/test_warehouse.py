from collections import Counter
from datetime import UTC, date, datetime

import pytest

from tests.plans import get_query_plan
from tests.trip_files import (
    CAB,
    INJECTED_ERROR_MESSAGE,
    FEBRUARY,
    JANUARY,
    MARCH,
    INVALID_TYPES_LINE,
    DST_GAP_TIMESTAMP,
    with_failing_task,
    get_file_mtimes,
    write_monthly_files,
    collect_trip_ids,
    write_lines,
)
from tripdock import DayTable
from tripdock.errors import PartialFailure, RowCountError, SchemaError
from tripdock.plans.drifted import load_feed_with_schema_drift, feed_from_time_columns
from tripdock.plans.to_lake import resume
from tripdock.plans.to_warehouse import (
    add_months,
    csv_to_warehouse,
    lake_to_warehouse,
    replace_months,
)
from tripdock.sources.monthly import MonthlySource

MONTHS = {
    "2021-01": JANUARY,
    "2021-02": [*FEBRUARY, INVALID_TYPES_LINE],
    "2021-03": MARCH,
}
ALL_TRIP_IDS = [1, 2, 2, 3, 4, 5, 6, 7, 8]


def count_rows_per_day(table):
    return dict(table.read(with_day=True).groupBy("pickup_date").count().collect())


def get_warehouse_file_mtimes(table):
    database = table.database
    return get_file_mtimes(
        database.spark.catalog.getDatabase(database.namespace).locationUri
    )


@pytest.fixture
def rebuilt(lake, database, tmp_path):
    source = write_monthly_files(tmp_path, MONTHS)
    return csv_to_warehouse(lake, database, [source])[source]


@pytest.fixture
def by_source(database):
    return DayTable(database, "trips", "pickup")


def test_rows_are_partitioned_by_pickup_date(rebuilt, database):
    assert rebuilt.read().schema == CAB.schema
    assert count_rows_per_day(rebuilt) == {
        None: 1,
        date(2020, 12, 31): 1,
        date(2021, 1, 1): 3,
        date(2021, 1, 2): 2,
        date(2021, 2, 1): 1,
        date(2021, 3, 14): 1,
    }
    assert database.table_names() == [
        "cab_taxi_tripdata_external_table",
        "cab_taxi_tripdata_partitioned_table",
    ]


def test_time_range_read_prunes_partitions(rebuilt):
    df = rebuilt.read(datetime(2021, 1, 1, 23, 59, 59), datetime(2021, 1, 2))
    assert collect_trip_ids(df) == [2, 2]
    plan = get_query_plan(df, "formatted").splitlines()
    (partition_filters,) = [line for line in plan if "PartitionFilters" in line]
    assert ">= 2021-01-01" in partition_filters and "<= 2021-01-01" in partition_filters
    assert collect_trip_ids(rebuilt.read(start=DST_GAP_TIMESTAMP)) == [8]
    with pytest.raises(ValueError, match="zone"):
        rebuilt.read(end=datetime(2021, 1, 1, tzinfo=UTC))


def test_rebuild_preserves_table_on_failure_and_removes_old_files_on_success(rebuilt):
    original_mtimes = get_warehouse_file_mtimes(rebuilt)
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        rebuilt.rebuild(with_failing_task(rebuilt.read()))
    assert (collect_trip_ids(rebuilt.read()), get_warehouse_file_mtimes(rebuilt)) == (
        ALL_TRIP_IDS,
        original_mtimes,
    )
    rebuilt.rebuild(rebuilt.read().filter("trip_id = 8").drop("flag"))
    assert (
        collect_trip_ids(rebuilt.read()),
        len(get_warehouse_file_mtimes(rebuilt)),
    ) == ([8], 1)


def test_pipeline_can_be_rerun_for_selected_months(rebuilt, lake, database, tmp_path):
    source = write_monthly_files(tmp_path, {"2021-03": MARCH * 2})
    csv_to_warehouse(lake, database, [source], start="2021-03")
    assert collect_trip_ids(rebuilt.read()) == [*ALL_TRIP_IDS, 8]


def test_pipeline_detects_row_count_mismatch(lake, database, tmp_path, monkeypatch):
    original_rebuild = DayTable.rebuild
    monkeypatch.setattr(
        DayTable, "rebuild", lambda table, df: original_rebuild(table, df.limit(1))
    )
    with pytest.raises(PartialFailure) as exc_info:
        csv_to_warehouse(
            lake, database, [write_monthly_files(tmp_path, {"2021-02": FEBRUARY})]
        )
    assert isinstance(exc_info.value.__cause__, RowCountError)


def test_failed_feed_does_not_block_other_feeds(lake, database, tmp_path):
    resume(lake, write_monthly_files(tmp_path, {"2021-03": MARCH}))
    with pytest.raises(PartialFailure) as exc_info:
        lake_to_warehouse(
            lake, database, {"absent_taxi": "pickup", "cab_taxi": "pickup"}
        )
    assert collect_trip_ids(exc_info.value.finished["cab_taxi"].read()) == [8]


def test_skewed_partition_is_written_by_multiple_tasks(spark, database, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    pickup_expr = (
        "timestamp_ntz '2021-01-01 00:00:00' + make_dt_interval(IF(id % 10 = 0, 1, 0))"
    )
    table = DayTable(database, "trips", "pickup")
    table.rebuild(
        spark.range(0, 100_000, 1, 8).selectExpr("id", f"{pickup_expr} AS pickup")
    )
    files_per_day = Counter(
        path.split("/")[-2] for path in get_warehouse_file_mtimes(table)
    )
    assert files_per_day["pickup_date=2021-01-01"] >= 4


def test_add_months_is_idempotent_and_preserves_existing_files(
    by_source, rejects, tmp_path
):
    source = write_monthly_files(tmp_path, {"2021-01": JANUARY})
    add_months(by_source, source, rejects)
    january_mtimes = get_warehouse_file_mtimes(by_source)

    write_monthly_files(tmp_path, {**MONTHS, "2021-04": [INVALID_TYPES_LINE]})
    assert len(add_months(by_source, source, rejects)) == 3
    assert collect_trip_ids(by_source.read()) == ALL_TRIP_IDS
    assert count_rows_per_day(by_source)[date(2021, 1, 2)] == 2
    assert january_mtimes.items() < get_warehouse_file_mtimes(by_source).items()
    assert add_months(by_source, source, rejects) == []
    assert rejects.read().count() == 2
    assert not any("2021-03" in path for path in get_file_mtimes(rejects.root))


def test_corrected_file_replaces_its_rows_in_all_partitions(
    by_source, rejects, tmp_path
):
    source = write_monthly_files(tmp_path, MONTHS)
    add_months(by_source, source, rejects)
    write_monthly_files(tmp_path, {"2021-01": JANUARY[:1], "2021-03": []})
    for _ in range(2):
        replace_months(by_source, source, ["2021-01", "2021-03"], rejects)
        assert collect_trip_ids(by_source.read()) == [1, 6, 7]
    assert len(get_warehouse_file_mtimes(by_source)) == 3


def test_interrupted_merge_is_retried(by_source, rejects, tmp_path, monkeypatch):
    add_months(by_source, write_monthly_files(tmp_path, {"2021-03": MARCH}), rejects)
    source = write_monthly_files(tmp_path, {"2021-01": JANUARY})
    original_overwrite = DayTable._overwrite_partitions

    def overwrite_and_fail(*args):
        original_overwrite(*args)
        raise OSError(INJECTED_ERROR_MESSAGE)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match=INJECTED_ERROR_MESSAGE
    ):
        patch.setattr(DayTable, "_overwrite_partitions", overwrite_and_fail)
        add_months(by_source, source, rejects)
    write_monthly_files(tmp_path, {"2021-01": JANUARY[1:3]})
    assert add_months(by_source, source, rejects) == ["cab_tripdata_2021-01.csv"]
    assert collect_trip_ids(by_source.read()) == [2, 2, 8]


def test_table_without_source_tracking_cannot_be_updated_in_place(
    rebuilt, rejects, tmp_path
):
    rebuilt.rebuild(rebuilt.read())
    with pytest.raises(SchemaError, match="only be rebuilt"):
        add_months(rebuilt, write_monthly_files(tmp_path, MONTHS), rejects)


def test_table_built_from_lake_is_updated_in_place(rebuilt, rejects, tmp_path):
    source = write_monthly_files(tmp_path, {"2021-01": JANUARY[:1], "2021-04": MARCH})
    assert add_months(rebuilt, source, rejects) == ["cab_tripdata_2021-04.csv"]
    replace_months(rebuilt, source, ["2021-01"], rejects)
    assert (rebuilt.read().schema, collect_trip_ids(rebuilt.read())) == (
        CAB.schema,
        [1, 6, 7, 8, 8],
    )


def test_reports_counts_for_month_with_only_invalid_records(
    by_source, rejects, tmp_path
):
    source = write_monthly_files(tmp_path, {"2021-01": [INVALID_TYPES_LINE]})
    report = replace_months(by_source, source, ["2021-01"], rejects)
    assert (report.n_read, report.n_rejected, rejects.read().count()) == (1, 1, 1)


def test_schema_drift_load_loses_no_rows_or_columns(lake, database, tmp_path):
    feed = feed_from_time_columns("cab", "pickup", "dropoff")
    lines_by_period = {
        "2021-01": [
            "Trip_ID,pickup,fare,tip",
            "1,2021-01-01 08:00:00,7,",
            "2,soon,8,",
            "3,short",
        ],
        "2021-02": [
            "fare,fee,,trip_id,fee,pickup,tip",
            "7.5,true,x,4,y,2021-02-01 09:00:00,1",
        ],
        "2021-03": ["<html>"],
    }
    for period, (header, *lines) in lines_by_period.items():
        write_lines(tmp_path / feed.file_name.of(period), lines, header)
    source = MonthlySource(feed, str(tmp_path))
    result = load_feed_with_schema_drift(lake, database, source, "2021-01", "2021-05")
    assert list(result.passed_over) == ["2021-03", "2021-04"]
    assert sorted(result.table.read().drop("dropoff").collect()) == [
        (1, datetime(2021, 1, 1, 8), 7.0, None, None),
        (2, None, 8.0, None, None),
        (4, datetime(2021, 2, 1, 9), 7.5, 1, True),
    ]
    rejected_records = sorted(row.record_text for row in lake.rejects.read().collect())
    assert rejected_records == ["3,short", '{"pickup":"soon"}']
    with pytest.raises(SchemaError, match="fare is stored as bigint and as double"):
        database.register_external("trips", lake.path(feed.lake_prefix))
