import pytest

from tests.trip_files import write_lines
from tripdock import GREEN, YELLOW, storage
from tripdock.cli import main


@pytest.fixture
def source(tmp_path):
    """Create a source directory with one synthetic trip per taxi feed and month."""
    for feed in (YELLOW, GREEN):
        for period in ("2021-01", "2021-02"):
            timestamp = f"{period}-05 10:00:00"
            cells = [
                timestamp if name in feed.time_columns else "1" for name in feed.columns
            ]
            path = tmp_path / "in" / feed.file_name.of(period)
            write_lines(path, [",".join(cells)], ",".join(feed.columns))
    return tmp_path / "in"


def run(command, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([command, *flags])


def test_loads_lists_and_queries_tables(database, source, rejects, capsys):
    url = source / YELLOW.file_name.of("2021-01")
    namespace = database.namespace
    assert run("load-table", url=url, table="trips", namespace=namespace) == 0
    assert run("load-unknown", url=url, table="guessed", namespace=namespace) == 0
    assert (
        run(
            "first-load",
            url=url,
            table="seen",
            rejects=rejects.root,
            namespace=namespace,
        )
        == 0
    )
    assert (
        run("load-monthly-tables", source=source, start="2021-02", namespace=namespace)
        == 0
    )
    assert database.table_names() == ["guessed", "seen", "trips", "yellow_taxi_2021_02"]
    capsys.readouterr()
    run("tables", namespace=namespace)
    run("sql", query="SELECT max(tpep_pickup_datetime) FROM trips", namespace=namespace)
    stdout = capsys.readouterr().out
    assert "yellow_taxi_2021_02" in stdout and "2021-01-05 10:00:00" in stdout


def test_connects_to_database_by_jdbc_url(spark, source, capsys):
    # Use an in-memory Derby database embedded in the Spark JVM.
    derby_url = f"jdbc:derby:memory:{storage.unique_suffix()};create=true"
    jdbc_options = {"jdbc_url": derby_url, "jdbc_schema": "APP"}
    url = source / GREEN.file_name.of("2021-01")
    assert run("load-table", url=url, table="trips", feed="green", **jdbc_options) == 0
    run("tables", **jdbc_options)
    assert "|trips     |1     |20 " in capsys.readouterr().out


def test_builds_lake_and_warehouse(database, lake, source, capsys):
    paths = {"source": source, "lake": lake.root}
    namespace = database.namespace
    assert run("backfill", start="2021-02", end="2021-03", **paths) == 0
    assert run("load-lake", **paths) == 0
    assert run("catch-up", feed="green", **paths) == 0
    assert run("build-warehouse", lake=lake.root, namespace=namespace) == 0
    assert run("load-warehouse", start="2021-02", namespace=namespace, **paths) == 0
    assert [row.n_rows for row in database.inventory().collect()] == [2, 2, 2, 2]
    assert run("lake-status", lake=lake.root, feed="green") == 0
    assert "|2021-01|green|catch-up|1 " in capsys.readouterr().out


def test_updates_warehouse_table_in_place(database, rejects, source):
    options = {
        "source": source,
        "rejects": rejects.root,
        "namespace": database.namespace,
    }
    assert run("update-warehouse", table="trips", **options) == 0
    write_lines(source / YELLOW.file_name.of("2021-01"), [], ",".join(YELLOW.columns))
    assert run("update-warehouse", table="trips", corrected="2021-01", **options) == 0
    assert [row.pickup_date.month for row in database.read("trips").collect()] == [2]


def test_converts_and_publishes_single_file(spark, database, lake, source, tmp_path):
    url = source / YELLOW.file_name.of("2021-01")
    namespace = database.namespace
    assert run("convert", source=url, destination=tmp_path / "out") == 0
    assert (
        run("publish-file", url=url, lake=lake.root, table="t", namespace=namespace)
        == 0
    )
    converted_df = spark.read.parquet(
        str(tmp_path / "out" / "yellow_tripdata_2021-01.parquet")
    )
    assert converted_df.count() == database.read("t").count() == 1


def test_writes_report(spark, sample_dir, tmp_path):
    assert (
        run("report", name="row_count", data_dir=sample_dir, output=tmp_path / "counts")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 2


def test_failed_load_exits_with_status_one(lake, source, caplog):
    assert (
        run("backfill", source=source, lake=lake.root, start="2021-02", end="2021-04")
        == 1
    )
    assert "2021-03.csv is missing" in caplog.text


def test_catch_up_tables_skips_missing_month_and_fails_on_invalid_file(
    database, source
):
    options = {"source": source, "start": "2021-02", "end": "2021-04"}
    assert run("catch-up-tables", namespace=database.namespace, **options) == 0
    write_lines(source / YELLOW.file_name.of("2021-03"), [], "<html>")
    assert run("catch-up-tables", namespace=database.namespace, **options) == 1
    assert database.table_names() == ["yellow_taxi_2021_02"]


def test_loads_custom_feed_by_name_and_time_columns(lake, database, tmp_path):
    write_lines(
        tmp_path / "bike_tripdata_2021-01.csv",
        ["2021-01-05 10:00:00,,3"],
        "out,back,gear",
    )
    location_flags = [
        f"--source={tmp_path}",
        f"--lake={lake.root}",
        f"--namespace={database.namespace}",
    ]
    assert (
        main(
            [
                "load-drifted",
                "--feed-name=bike",
                "--times",
                "out",
                "back",
                *location_flags,
            ]
        )
        == 0
    )
    assert database.read("bike_taxi_tripdata_partitioned_table").first().gear == 3
