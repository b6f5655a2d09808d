"""Test all data folder audits, reports and jobs on realistic, edge-case and empty tables."""

import math
from datetime import datetime

import numpy as np
import pytest

from tests.comparison import assert_same_rows, connect, reference_trim_outliers
from tests.plans import get_query_plan
from tripdock import YELLOW, Lake
from tripdock.audits import downloads, lake, records, refetches, schemas
from tripdock.frames import create_local_df
from tripdock.plans import from_downloads, from_tables
from tripdock.reports import estimates, fares, profiles, samples, trips
from tripdock.sources.data_folder import DOWNLOADS_SCHEMA, LINES_SCHEMA

JOBS_WITH_SQL = [
    downloads.download_validation,
    downloads.header_drift_report,
    downloads.missing_months,
    from_downloads.latest_download_to_lake,
    from_downloads.malformed_line_quarantine,
    from_tables.sql_query,
    from_tables.table_inventory,
    from_tables.unified_trips,
    from_tables.warehouse_date_range_read,
    from_tables.warehouse_month_upsert,
    lake.partition_gap_report,
    lake.period_label,
    lake.repeated_trip_report,
    lake.stray_date_report,
    lake.unexpected_flags,
    profiles.column_profile,
    profiles.row_count,
    records.load_reconciliation,
    records.misfit_cell_report,
    records.parse_timestamps,
    records.reissue_diff,
    refetches.unchanged_downloads,
    samples.csv_head_sample,
    samples.table_preview,
    schemas.infer_file_schemas,
    schemas.infer_table_ddl,
    schemas.merge_feed_schema,
    schemas.sample_schema_check,
    trips.daily_trip_summary,
    trips.fhv_base_coverage,
    trips.monthly_zone_revenue,
    trips.top_routes_by_month,
]


def fetch_rows(data_dir, sql, *parameters):
    with connect(data_dir) as connection:
        return connection.execute(sql, parameters).fetchall()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = estimates.approx_distinct_counts(spark, data_dir).collect()
    assert len({(row.feed, row.column_name) for row in rows}) == len(rows) == 46
    for feed, column, n_values, estimate in rows:
        sql = f"SELECT count(*), count(DISTINCT {column}) FROM {feed}_csv WHERE {column} <> ''"
        [(count, n_distinct)] = fetch_rows(data_dir, sql)
        assert n_values == count and abs(estimate - n_distinct) <= 0.05 * n_distinct


def test_approx_frequent_values_respect_frequency_threshold(spark, data_dir):
    actual = {
        row[:2]: row[2]
        for row in estimates.approx_frequent_values(spark, data_dir).collect()
    }
    [(n_records,)] = fetch_rows(data_dir, "SELECT count(*) FROM yellow_csv")
    unpivot_sql = (
        "yellow_csv UNPIVOT (cell FOR name IN (* EXCLUDE (record_id, file_name)))"
    )
    sql = (
        f"SELECT name, cell, count(*) FROM {unpivot_sql} WHERE cell <> '' GROUP BY ALL"
    )
    exact = {
        (column, value): count for column, value, count in fetch_rows(data_dir, sql)
    }
    assert {key for key, count in exact.items() if count >= 0.015 * n_records} <= set(
        actual
    )
    assert all(
        abs(count - exact[key]) <= 0.0005 * n_records for key, count in actual.items()
    )
    assert all(count >= 0.015 * n_records for count in actual.values())


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    rows = estimates.approx_amount_quantiles(spark, data_dir).collect()
    sorted_values = {
        (feed, key, column): values
        for feed in ("yellow", "green")
        for column in profiles.KEY_MEASURES
        for key, values in fetch_rows(
            data_dir,
            f"SELECT object_key, list({column} ORDER BY {column}) FROM {feed}_lake "
            f"WHERE isfinite({column}) GROUP BY ALL",
        )
    }
    assert len(rows) == 5 * len(sorted_values)
    for *group, pct, n_values, estimate in rows:
        values = sorted_values[tuple(group)]
        rank = pct / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        candidates = values[
            max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
        ]
        assert n_values == len(values) and estimate in candidates


def test_random_sample_returns_unmodified_records_from_every_file(spark, data_dir):
    sample_df = samples.random_inspection_sample(spark, data_dir)
    rows = sample_df.collect()
    sql = "FROM yellow_csv WHERE list_contains(?, record_id)"
    assert_same_rows(rows, fetch_rows(data_dir, sql, [row.record_id for row in rows]))
    sizes = fetch_rows(
        data_dir, "SELECT file_name, least(count(*), 100) FROM yellow_csv GROUP BY ALL"
    )
    assert_same_rows(sample_df.groupBy("file_name").count().collect(), sizes)


def test_plausible_ranges_match_reference_implementation(spark, data_dir):
    def compute_expected(feed, column):
        rows = fetch_rows(
            data_dir, f"SELECT {column} FROM {feed}_lake WHERE isfinite({column})"
        )
        return (
            reference_trim_outliers([v for (v,) in rows])
            if rows
            else (0, 0, 0, None, None, None)
        )

    assert_same_rows(
        profiles.plausible_value_ranges(spark, data_dir).collect(),
        [
            (feed, column, *compute_expected(feed, column))
            for feed in ("yellow", "green")
            for column in profiles.KEY_MEASURES
        ],
    )


def test_holdout_fare_predictions_match_least_squares(spark, data_dir):
    trips_sql = """
        SELECT tpep_pickup_datetime, trip_distance,
               (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS minutes,
               fare_amount
        FROM yellow_lake
        WHERE ratecodeid = 1 AND trip_distance BETWEEN 0.1 AND 100 AND minutes BETWEEN 1 AND 180
          AND fare_amount BETWEEN 1 AND 300 AND (tpep_pickup_datetime < '2020-12-01') = ?
    """
    training, holdout = (
        fetch_rows(data_dir, trips_sql, is_train) for is_train in (True, False)
    )
    matrix = np.array([(1, *trip[1:]) for trip in training]).reshape(-1, 4)
    weights = np.linalg.lstsq(matrix[:, :3], matrix[:, 3])[0]
    expected = [(*trip, float(weights @ (1, *trip[1:3]))) for trip in holdout]
    assert_same_rows(fares.fare_consistency_model(spark, data_dir).collect(), expected)


def test_fit_linear_handles_collinear_features_and_empty_input(spark):
    df = create_local_df(
        spark, [(1.0, 2.0, 5.0), (2.0, 4.0, 7.0)], "a double, b double, y double"
    )

    def fit_and_predict(training_df):
        return df.select(fares.fit_linear(training_df, ["a", "b"], "y")).collect()

    assert_same_rows(fit_and_predict(df), [(5.0,), (7.0,)])
    assert fit_and_predict(df.limit(1)) == [(5.0,), (5.0,)]
    assert fit_and_predict(df.limit(0)) == [(None,), (None,)]


def test_latest_download_overwrites_month_and_preserves_unmapped_values(
    spark, tmp_path
):
    target = Lake(spark, str(tmp_path))
    header = "Fare_Amount,VendorID,airport_fee"
    lines_df = create_local_df(spark, [(1, 2, "7.5,1.0,1.25")], LINES_SCHEMA)
    download_rows = [
        (
            number,
            "",
            "yellow_tripdata_2019-01.csv",
            datetime(2020, 1, number),
            200,
            header,
        )
        for number in (1, 2)
    ]

    def store_and_read(attempts):
        downloads_df = create_local_df(spark, attempts, DOWNLOADS_SCHEMA)
        from_downloads.store_latest_downloads(target, downloads_df, lines_df)
        return spark.read.parquet(target.month_path(YELLOW, "2019-01")).collect()

    (trip,) = store_and_read(download_rows[:1])
    assert (trip.fare_amount, trip.vendorid, trip.tip_amount) == (7.5, None, None)
    assert trip.unplaced_cells == {"vendorid": "1.0", "airport_fee": "1.25"}
    assert store_and_read(download_rows) == []


def test_every_line_is_either_quarantined_or_passed(spark, awkward_dir, tmp_path):
    quarantined_df = from_downloads.malformed_line_quarantine(
        spark, awkward_dir, str(tmp_path)
    )
    valid_df = spark.read.parquet(str(tmp_path / "passed"))
    validation_df = downloads.download_validation(spark, awkward_dir)
    totals_df = validation_df.groupBy().sum("n_records", "n_malformed")
    assert (valid_df.count(), quarantined_df.count()) == totals_df.first()
    assert valid_df.join(quarantined_df, ["download_id", "line_no"]).isEmpty()


@pytest.mark.parametrize(
    "job", [records.misfit_cell_report, records.parse_timestamps, lake.unexpected_flags]
)
def test_row_level_checks_do_not_shuffle(spark, sample_dir, job):
    assert "Exchange" not in get_query_plan(job(spark, sample_dir))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    flags_plan = get_query_plan(lake.unexpected_flags(spark, sample_dir), "formatted")
    assert "Not(EqualTo(store_and_fwd_flag,N))" in flags_plan
    assert "In(file_name" in get_query_plan(
        records.reissue_diff(spark, sample_dir), "formatted"
    )
    assert "tip_amount" not in get_query_plan(
        trips.daily_trip_summary(spark, sample_dir), "formatted"
    )


def test_samples_avoid_full_sort(spark, sample_dir):
    assert "Sort" not in get_query_plan(samples.csv_head_sample(spark, sample_dir))
    assert "TakeOrderedAndProject" in get_query_plan(
        samples.table_preview(spark, sample_dir)
    )
