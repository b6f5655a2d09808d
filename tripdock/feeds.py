"""Trip feed definitions: schemas and naming templates for monthly files, tables and lake keys."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import StructType

from tripdock.functions.cells import BIGINT, DOUBLE, STRING, TIMESTAMP, build_schema
from tripdock.functions.periods import MonthlyName

# Supported key layouts for monthly objects in the lake.
FEED_FOLDER_LAYOUT = "{feed}_taxi/{feed}_tripdata_{year}-{month}.parquet"
MONTH_FOLDER_LAYOUT = (
    "raw/{feed}_tripdata_{year}_{month}/{feed}_tripdata_{year}-{month}.parquet"
)
FLAT_LAYOUT = "raw/{feed}_tripdata_{year}-{month}.parquet"

# Columns added during loading, which a feed must not define itself.
_RESERVED_COLUMNS = {
    "feed",
    "file_name",
    "lake_key",
    "malformed_text",
    "misfits",
    "period",
    "pickup_date",
    "reason",
    "record_text",
    "source_id",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """A source that delivers one CSV file with a header row per month.

    ``column_types`` lists the file's columns in order. ``multiline`` allows line breaks in quoted
    cells. When it is disabled, every line is a record, so large files don't need to be scanned
    for records that span input splits.
    """

    name: str
    column_types: Mapping[str, str]
    pickup_column: str
    dropoff_column: str
    file_template: str = "{feed}_tripdata_{year}-{month}.csv"
    table_template: str = "{feed}_taxi_{year}_{month}"
    key_template: str = FEED_FOLDER_LAYOUT
    multiline: bool = True

    def __post_init__(self) -> None:
        if conflicting_names := _RESERVED_COLUMNS.intersection(
            name.lower() for name in self.column_types
        ):
            raise ValueError(
                f"The loads use the column names {sorted(conflicting_names)} themselves"
            )
        if any(self.column_types.get(name) != TIMESTAMP for name in self.time_columns):
            raise ValueError(f"{self.time_columns} must be columns of type {TIMESTAMP}")

    def __str__(self) -> str:
        return self.name

    @property
    def columns(self) -> list[str]:
        return list(self.column_types)

    @property
    def time_columns(self) -> list[str]:
        return [self.pickup_column, self.dropoff_column]

    @property
    def schema(self) -> StructType:
        return build_schema(self.column_types)

    @property
    def file_name(self) -> MonthlyName:
        return self._monthly(self.file_template)

    @property
    def table_name(self) -> MonthlyName:
        return self._monthly(self.table_template)

    @property
    def lake_key(self) -> MonthlyName:
        return self._monthly(self.key_template)

    @property
    def lake_prefix(self) -> str:
        """The top-level lake folder containing this feed's objects."""
        return self.lake_key.template.partition("/")[0]

    def _monthly(self, template: str) -> MonthlyName:
        return MonthlyName(template.replace("{feed}", self.name))


YELLOW = Feed(
    name="yellow",
    column_types={
        "vendorid": BIGINT,
        "tpep_pickup_datetime": TIMESTAMP,
        "tpep_dropoff_datetime": TIMESTAMP,
        "passenger_count": BIGINT,
        "trip_distance": DOUBLE,
        "ratecodeid": BIGINT,
        "store_and_fwd_flag": STRING,
        "pulocationid": BIGINT,
        "dolocationid": BIGINT,
        "payment_type": BIGINT,
        "fare_amount": DOUBLE,
        "extra": DOUBLE,
        "mta_tax": DOUBLE,
        "tip_amount": DOUBLE,
        "tolls_amount": DOUBLE,
        "improvement_surcharge": DOUBLE,
        "total_amount": DOUBLE,
        "congestion_surcharge": DOUBLE,
    },
    pickup_column="tpep_pickup_datetime",
    dropoff_column="tpep_dropoff_datetime",
)

GREEN = Feed(
    name="green",
    column_types={
        "vendorid": BIGINT,
        "lpep_pickup_datetime": TIMESTAMP,
        "lpep_dropoff_datetime": TIMESTAMP,
        "store_and_fwd_flag": STRING,
        "ratecodeid": BIGINT,
        "pulocationid": BIGINT,
        "dolocationid": BIGINT,
        "passenger_count": BIGINT,
        "trip_distance": DOUBLE,
        "fare_amount": DOUBLE,
        "extra": DOUBLE,
        "mta_tax": DOUBLE,
        "tip_amount": DOUBLE,
        "tolls_amount": DOUBLE,
        "ehail_fee": DOUBLE,
        "improvement_surcharge": DOUBLE,
        "total_amount": DOUBLE,
        "payment_type": BIGINT,
        "trip_type": BIGINT,
        "congestion_surcharge": DOUBLE,
    },
    pickup_column="lpep_pickup_datetime",
    dropoff_column="lpep_dropoff_datetime",
)

FHV = Feed(
    name="fhv",
    column_types={
        "dispatching_base_num": STRING,
        "pickup_datetime": TIMESTAMP,
        "dropoff_datetime": TIMESTAMP,
        "pulocationid": BIGINT,
        "dolocationid": BIGINT,
        "sr_flag": BIGINT,
        "affiliated_base_number": STRING,
        "note": STRING,
    },
    pickup_column="pickup_datetime",
    dropoff_column="dropoff_datetime",
    key_template=MONTH_FOLDER_LAYOUT,
)

TAXI_FEEDS = (YELLOW, GREEN)
ALL_FEEDS = (YELLOW, GREEN, FHV)
FEEDS_BY_NAME = {feed.name: feed for feed in ALL_FEEDS}
