"""Test catalog and JDBC databases. JDBC uses in-memory Derby in Spark's JVM and needs no server."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from tests.comparison import assert_same_rows
from tests.trip_files import (
    CAB,
    INJECTED_ERROR_MESSAGE,
    JANUARY,
    INVALID_TYPES_LINE,
    with_failing_task,
    get_file_mtimes,
    collect_trip_ids,
    write_lines,
)
from tripdock import CatalogDatabase, JdbcDatabase, storage
from tripdock.errors import InvalidRecordError, RowCountError, SchemaError
from tripdock.frames import create_local_df
from tripdock.plans.to_table import load_csv_to_table

SCHEMA = "trip_id bigint, pickup timestamp_ntz, amount double, flag string"
TRIPS = [
    (1, datetime(2021, 3, 14, 2, 30, 0, 123456), 2.5, ""),
    (2, None, None, None),
    (2, None, None, None),
]


def derby(spark) -> JdbcDatabase:
    return JdbcDatabase(
        spark, f"jdbc:derby:memory:{storage.unique_suffix()};create=true", "APP"
    )


@pytest.fixture(params=["catalog", "jdbc"])
def target(request, spark):
    return (
        derby(spark)
        if request.param == "jdbc"
        else CatalogDatabase.fresh(spark, "test")
    )


@pytest.fixture
def trips(spark):
    return create_local_df(spark, TRIPS, SCHEMA)


def test_append_resolves_columns_by_name_and_keeps_duplicates(target, trips):
    target.replace("trips", trips.select("flag"))
    target.create_empty("trips", trips.schema)
    assert target.read("trips").count() == 0
    target.append("trips", trips)
    target.append("trips", trips.select(trips.columns[::-1]))
    target.append("trips", trips.limit(1).select(col("trip_id").alias("TRIP_ID")))
    assert target.read("trips").dtypes == trips.dtypes
    assert_same_rows(
        target.read("trips").collect(), [*TRIPS, *TRIPS, (1, None, None, None)]
    )


def test_rejected_or_failed_append_leaves_table_unchanged(target, trips):
    target.replace("trips", trips)
    with pytest.raises(SchemaError, match="surplus"):
        target.append("trips", trips.withColumn("surplus", lit(1)))
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        target.append("trips", with_failing_task(trips))
    assert_same_rows(target.read("trips").collect(), TRIPS)


def test_failed_replace_preserves_original_and_leaves_no_staging_table(
    spark, target, trips
):
    target.replace("trips", trips.select("flag"))
    target.replace("trips", trips)
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        target.replace("trips", with_failing_task(trips.select("amount")))
    assert_same_rows(target.read("trips").collect(), TRIPS)
    tables_df = spark.sql(f"SHOW TABLES IN {target.catalog}.{target.namespace}")
    assert tables_df.filter("NOT isTemporary").count() == 1
    target.append("trips", trips)
    target.drop("trips")
    target.drop("trips")
    assert target.table_names() == []


def test_replace_can_read_from_target_table(target, trips):
    target.replace("trips", trips)
    target.replace("trips", target.read("trips").filter("trip_id = 2"))
    assert collect_trip_ids(target.read("trips")) == [2, 2]


def test_written_tables_are_visible_to_query_and_inventory(spark, target, trips):
    target.replace("trips", trips)
    target.create_empty("flags", trips.select("flag").schema)
    trips.createOrReplaceTempView("not_a_table")
    assert target.query("select count(1) as n from trips").collect() == [(3,)]
    assert spark.catalog.currentDatabase() == "default"
    assert_same_rows(target.inventory().collect(), [("flags", 0, 1), ("trips", 3, 4)])


def test_strict_load_replaces_table_only_if_all_records_are_valid(target, tmp_path):
    valid_path = write_lines(tmp_path / "good.csv", JANUARY)
    invalid_path = write_lines(tmp_path / "bad.csv", [*JANUARY, INVALID_TYPES_LINE])
    for _ in range(2):
        assert load_csv_to_table(target, valid_path, "trips", CAB).n_loaded == 6
    with pytest.raises(
        InvalidRecordError, match="misfit in pickup, riders of bad.csv: 9,not-a-time"
    ):
        load_csv_to_table(target, invalid_path, "trips", CAB)
    assert dict(target.read("trips").dtypes) == CAB.column_types
    assert collect_trip_ids(target.read("trips")) == [1, 2, 2, 3, 4, 5]


def test_replace_rolls_back_when_rename_fails(database, trips, monkeypatch):
    database.replace("trips", trips)
    original_rename = database._rename
    outcomes = iter([True, False, True])

    def flaky_rename(table, new_name):
        if not next(outcomes):
            raise OSError(INJECTED_ERROR_MESSAGE)
        original_rename(table, new_name)

    monkeypatch.setattr(database, "_rename", flaky_rename)
    with pytest.raises(OSError, match=INJECTED_ERROR_MESSAGE):
        database.replace("trips", trips.limit(1))
    assert_same_rows(database.read("trips").collect(), TRIPS)


@pytest.mark.parametrize("n_doubled_attempts", [1, 99])
def test_task_retries_do_not_duplicate_rows_in_target_table(
    spark, trips, monkeypatch, n_doubled_attempts
):
    target, attempts = derby(spark), []
    target.create_empty("trips", trips.schema)
    original_send = target._send

    def send_with_retried_task(table, df):
        original_send(table, df)
        attempts.append(table)
        if len(attempts) <= n_doubled_attempts:
            df.limit(1).writeTo(target.qualified(table)).append()

    monkeypatch.setattr(target, "_send", send_with_retried_task)
    if n_doubled_attempts == 1:
        target.append("trips", trips)
        assert_same_rows(target.read("trips").collect(), TRIPS)
    else:
        with pytest.raises(RowCountError):
            target.append("trips", trips)
        assert target.read("trips").count() == 0


def test_jdbc_write_evaluates_input_once_without_caching(spark, monkeypatch):
    target = derby(spark)
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    df = spark.range(100).mapInArrow(count_rows, "id bigint")
    monkeypatch.setattr(
        type(df), "persist", lambda *_: pytest.fail("The rows were cached")
    )
    target.replace("trips", df)
    assert (target.read("trips").count(), n_computed.value) == (100, 100)


def test_jdbc_table_can_be_read_in_parallel(spark):
    target = derby(spark)
    df = spark.range(100).select(nullif("id", lit(50)).alias("trip_id"))
    target.replace("trips", df)
    partitioned_df = target.read_in_ranges("trips", "trip_id")
    assert (
        partitioned_df.select(spark_partition_id()).distinct().count()
        == target.max_connections
    )
    assert_same_rows(partitioned_df.collect(), df.collect())


def test_postgres_url_excludes_credentials(spark):
    # These are dummy credentials; the test never connects to this host.
    credentials = {"user": "u", "password": "p"}
    target = JdbcDatabase.postgres(
        spark, host="db.example", database="taxi", **credentials
    )
    assert target.url == "jdbc:postgresql://db.example:5432/taxi"
    assert target.qualified("Trips").endswith("`public`.`Trips`")


def test_external_table_reflects_source_files_without_modifying_them(
    database, lake, trips
):
    lake.write("cab/january.parquet", trips)
    database.register_external("trips", lake.path("cab"))
    assert database.read("trips").count() == 3
    lake.write("cab/february.parquet", trips)
    database.register_external("trips", lake.path("cab"))
    assert database.query("SELECT * FROM trips").count() == 6

    lake.write("elsewhere/flags.parquet", trips.select("flag"))
    original_mtimes = get_file_mtimes(lake.root)
    database.register_external("trips", lake.path("elsewhere"))
    assert database.read("trips").columns == ["flag"]
    database.drop("trips")
    assert get_file_mtimes(lake.root) == original_mtimes


def test_managed_table_cannot_be_replaced_by_external_or_partitioned_table(
    database, lake, trips
):
    database.replace("trips", trips)
    lake.write("cab/january.parquet", trips.limit(1))
    with pytest.raises(SchemaError):
        database.register_external("trips", lake.path("cab"))
    with pytest.raises(SchemaError):
        database.replace_partitioned("trips", trips.limit(1), ["trip_id"])
    assert_same_rows(database.read("trips").collect(), TRIPS)


def test_partitioned_table_supports_append_and_drop(spark, database, trips):
    database.replace_partitioned("trips", trips, ["trip_id"])
    database.append("trips", trips)
    assert database.inventory().collect() == [("trips", 6, 4)]
    database.drop("trips")
    assert (
        get_file_mtimes(spark.catalog.getDatabase(database.namespace).locationUri) == {}
    )


def test_external_table_merges_file_schemas(database, lake, trips):
    lake.write("cab/january.parquet", trips.select("trip_id"))
    lake.write("cab/march.parquet", trips.select("flag", "trip_id"))
    database.register_external("trips", lake.path("cab"))
    assert database.read("trips").columns == ["trip_id", "flag"]
