WITH trips AS (
    SELECT 'yellow' AS feed, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at, *
    FROM yellow_lake
    UNION ALL BY NAME
    SELECT 'green' AS feed, lpep_pickup_datetime AS pickup_at, lpep_dropoff_datetime AS dropoff_at, *
    FROM green_lake
), placed AS (
    SELECT feed, pickup_at, object_key[-15:-9] AS period, strftime(pickup_at, '%Y-%m') AS pickup_month
    FROM trips
    WHERE regexp_full_match(object_key, feed || '_taxi/' || feed || '_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
)
SELECT feed, period,
       count(*) FILTER (pickup_month < period) AS n_before,
       count(*) FILTER (pickup_month = period) AS n_within,
       count(*) FILTER (pickup_month > period) AS n_after,
       count(*) FILTER (pickup_at IS NULL) AS n_undated,
       count(DISTINCT CAST(pickup_at AS DATE)) FILTER (pickup_month <> period) AS n_stray_days,
       min(pickup_at) AS first_pickup,
       max(pickup_at) AS last_pickup
FROM placed
GROUP BY feed, period
