"""A small test feed and its monthly files. Trips are synthetic, and some are intentionally invalid."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from tripdock import Feed
from tripdock.sources.monthly import MonthlySource

CAB = Feed(
    name="cab",
    column_types={
        "trip_id": "bigint",
        "pickup": "timestamp_ntz",
        "dropoff": "timestamp_ntz",
        "riders": "bigint",
        "total_amount": "double",
        "flag": "string",
    },
    pickup_column="pickup",
    dropoff_column="dropoff",
)

HEADER = "Trip_ID,pickup,dropoff,riders,total_amount,flag"

# Covers a duplicate, a midnight boundary, blank fields, an out-of-month date and a null pickup.
JANUARY = [
    "1,2021-01-01 00:15:00,2021-01-01 00:25:00,1,12.50,N",
    "2,2021-01-01 23:59:59,2021-01-02 00:10:00,2,4.25,Y",
    "2,2021-01-01 23:59:59,2021-01-02 00:10:00,2,4.25,Y",
    "3,2021-01-02 00:00:00,2021-01-02 00:05:00,,-3.50,",
    "4,2020-12-31 23:50:00,2021-01-01 00:02:00,1,9.00,NA",
    "5,,2021-01-15 08:00:00,3,0.00,N",
]
# Includes a late-arriving January trip. All amounts are integers.
FEBRUARY = [
    "6,2021-02-01 07:00:00,2021-02-01 07:20:00,1,20,N",
    "7,2021-01-02 12:00:00,2021-01-02 12:30:00,4,35,N",
]
# The pickup falls in the daylight saving time gap of the test session's time zone.
MARCH = ["8,2021-03-14 02:30:00,2021-03-14 03:05:00,1,7.25,N"]
DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30)

INVALID_TYPES_LINE = "9,not-a-time,2021-02-03 10:00:00,1.5,3,N"
EXTRA_FIELD_LINE = "10,2021-02-03 10:00:00,2021-02-03 10:10:00,1,3,N,surplus"

INJECTED_ERROR_MESSAGE = "fault made up by the test"


def write_lines(path: Path, lines: list[str], header: str = HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in [header, *lines]).encode())
    return str(path)


def write_monthly_files(
    folder: Path, lines_by_period: dict[str, list[str]], feed: Feed = CAB
) -> MonthlySource:
    """Write or overwrite monthly files in a folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for period, lines in lines_by_period.items():
        write_lines(folder / feed.file_name.of(period), lines)
    return MonthlySource(feed, str(folder))


def collect_trip_ids(df: DataFrame) -> list[int]:
    return sorted(row.trip_id for row in df.collect())


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each data file under a folder to its modification time, to detect rewrites."""
    root = Path(str(folder).removeprefix("file:"))
    return {str(path): path.stat().st_mtime_ns for path in root.rglob("part-*")}


def with_failing_task(df: DataFrame) -> DataFrame:
    """Return the DataFrame with an extra partition whose task raises an error."""
    error_columns = [
        raise_error(INJECTED_ERROR_MESSAGE).cast(field.dataType) for field in df.schema
    ]
    return df.union(df.sparkSession.range(0, 1, 1, 1).select(error_columns))
