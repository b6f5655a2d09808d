WITH trips AS (
    SELECT 'yellow' AS feed, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at, *
    FROM yellow_lake
    UNION ALL BY NAME
    SELECT 'green' AS feed, lpep_pickup_datetime AS pickup_at, lpep_dropoff_datetime AS dropoff_at, *
    FROM green_lake
), labelled AS (
    SELECT feed, object_key,
           strftime(pickup_at, '%Y-%m') AS period,
           feed || '_taxi_' || strftime(pickup_at, '%Y_%m') AS table_name,
           feed || '_taxi/' || feed || '_tripdata_' || period || '.parquet' AS lake_key
    FROM trips
)
SELECT feed, period, table_name, lake_key,
       count(*) AS n_rows,
       count(*) FILTER (object_key <> lake_key) AS n_elsewhere
FROM labelled
GROUP BY ALL
