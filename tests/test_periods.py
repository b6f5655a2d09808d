from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.trip_files import DST_GAP_TIMESTAMP
from tripdock import FHV, GREEN, YELLOW
from tripdock.feeds import FLAT_LAYOUT
from tripdock.frames import create_local_df
from tripdock.functions.measures import minutes_between
from tripdock.functions.periods import MonthlyName, date_of, month_range, period_of


def test_file_names_table_names_and_lake_keys_are_derived_from_period():
    assert YELLOW.file_name.of("2021-01") == "yellow_tripdata_2021-01.csv"
    assert YELLOW.table_name.of("2021-01") == "yellow_taxi_2021_01"
    assert GREEN.lake_key.of("2021-02") == "green_taxi/green_tripdata_2021-02.parquet"
    assert (
        FHV.lake_key.of("2019-02")
        == "raw/fhv_tripdata_2019_02/fhv_tripdata_2019-02.parquet"
    )
    flat_feed = replace(YELLOW, key_template=FLAT_LAYOUT)
    assert flat_feed.lake_key.of("2021-01") == "raw/yellow_tripdata_2021-01.parquet"


def test_invalid_feed_definition_is_rejected():
    with pytest.raises(ValueError, match="reason"):
        replace(FHV, column_types={**FHV.column_types, "Reason": "string"})
    with pytest.raises(ValueError, match="timestamp_ntz"):
        replace(FHV, pickup_column="note")


def test_period_parsing_requires_exact_template_match(spark):
    template = MonthlyName("m{month}/{year}_{month}.csv")
    expected = {
        "m02/2019_02.csv": "2019-02",
        "m02/2019_03.csv": None,
        "m13/2019_13.csv": None,
        "m02/2019_02xcsv": None,
        "m02/2019_02.csv\n": None,
        "xm02/2019_02.csv": None,
    }
    assert {text: template.period_in(text) for text in expected} == expected
    period_col = template.period_column(col("text"))
    df = create_local_df(spark, zip(expected), "text string").select(
        period_col, template.column_of(period_col)
    )
    assert df.collect() == [
        (period, period and text) for text, period in expected.items()
    ]


def test_month_ranges_are_half_open():
    assert month_range("2020-11", "2021-02") == ["2020-11", "2020-12", "2021-01"]
    assert month_range("2021-01", "2021-01") == []


@pytest.mark.parametrize(
    ("start", "end"), [("2021-1", "2021-03"), ("2021-03", "2021-01")]
)
def test_invalid_month_range_is_rejected(start, end):
    with pytest.raises(ValueError, match=start):
        month_range(start, end)


def test_daylight_saving_does_not_affect_dates_or_durations(spark):
    timestamps = [
        (
            DST_GAP_TIMESTAMP.replace(hour=1),
            DST_GAP_TIMESTAMP.replace(hour=3, second=30),
        )
    ]
    start, end = col("start"), col("end")
    trip_df = create_local_df(
        spark, timestamps, "start timestamp_ntz, end timestamp_ntz"
    )
    row = trip_df.select(
        date_of(start), period_of(start), minutes_between(start, end)
    ).first()
    assert row == (DST_GAP_TIMESTAMP.date(), "2021-03", 120.5)
