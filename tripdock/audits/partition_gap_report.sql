WITH trips AS (
    SELECT 'yellow' AS feed, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at, *
    FROM yellow_lake
    UNION ALL BY NAME
    SELECT 'green' AS feed, lpep_pickup_datetime AS pickup_at, lpep_dropoff_datetime AS dropoff_at, *
    FROM green_lake
), months AS (
    SELECT DISTINCT feed, CAST(object_key[-15:-9] || '-01' AS DATE) AS first_day
    FROM trips
    WHERE regexp_full_match(object_key, feed || '_taxi/' || feed || '_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
), calendar AS (
    SELECT feed, first_day,
           CAST(unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY)) AS DATE) AS pickup_date
    FROM months
), days AS (
    SELECT calendar.*, count(pickup_at) AS n_rows
    FROM calendar LEFT JOIN trips ON trips.feed = calendar.feed AND CAST(pickup_at AS DATE) = pickup_date
    GROUP BY ALL
)
SELECT feed, pickup_date, n_rows,
       median(n_rows) OVER (PARTITION BY feed, first_day) AS month_median,
       CASE WHEN n_rows = 0 THEN 'missing' WHEN n_rows < month_median / 2 THEN 'thin' ELSE 'ok' END AS verdict
FROM days
