from datetime import datetime

from tests.trip_files import (
    CAB,
    FEBRUARY,
    JANUARY,
    INVALID_TYPES_LINE,
    write_monthly_files,
)
from tripdock.plans.to_lake import resume
from tripdock.plans.to_table import load_monthly_tables
from tripdock.plans.to_warehouse import rebuild_from_lake
from tripdock.reports.loads import (
    summarize_lake_months,
    summarize_monthly_tables,
    summarize_pickup_months,
    summarize_warehouse_days,
)

FEBRUARY_TOTALS = (
    2,
    datetime(2021, 1, 2, 12),
    datetime(2021, 2, 1, 7),
    datetime(2021, 2, 1, 7, 20),
    55.0,
)
EMPTY_TOTALS = (0, None, None, None, None)


def test_lake_summary_includes_months_with_only_rejected_records(lake, tmp_path):
    assert summarize_lake_months(lake, CAB).count() == 0
    resume(
        lake,
        write_monthly_files(
            tmp_path, {"2021-02": FEBRUARY, "2021-03": [INVALID_TYPES_LINE]}
        ),
        run="nightly",
    )
    assert sorted(summarize_lake_months(lake, CAB).collect()) == [
        ("2021-02", "cab", "nightly", *FEBRUARY_TOTALS, 0),
        ("2021-03", "cab", "nightly", *EMPTY_TOTALS, 1),
    ]


def test_monthly_table_summary_reports_missing_tables(database, tmp_path):
    load_monthly_tables(
        database, write_monthly_files(tmp_path, {"2021-02": FEBRUARY}), "2021-01"
    )
    database.create_empty("another_table", CAB.schema)
    february_summary = ("cab_taxi_2021_02", True, *FEBRUARY_TOTALS)
    assert summarize_monthly_tables(database, CAB).collect() == [february_summary]
    assert sorted(
        summarize_monthly_tables(database, CAB, ["2021-01", "2021-02"]).collect()
    ) == [
        ("cab_taxi_2021_01", False, *EMPTY_TOTALS),
        february_summary,
    ]


def test_daily_and_monthly_summaries_group_by_pickup_time(lake, database, tmp_path):
    resume(
        lake, write_monthly_files(tmp_path, {"2021-01": JANUARY, "2021-02": FEBRUARY})
    )
    monthly_df = summarize_pickup_months(lake.read(CAB), CAB).select(
        "pickup_month", "n_rows"
    )
    assert dict(monthly_df.collect()) == {
        None: 1,
        "2020-12": 1,
        "2021-01": 5,
        "2021-02": 1,
    }
    daily_df = summarize_warehouse_days(
        rebuild_from_lake(lake, database, CAB.lake_prefix, "pickup"), CAB
    )
    assert daily_df.groupBy().sum("n_rows", "total_amount").first() == (8, 81.5)
