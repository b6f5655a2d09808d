WITH trips AS (
    SELECT 'yellow' AS feed, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at, *
    FROM yellow_lake
    UNION ALL BY NAME
    SELECT 'green' AS feed, lpep_pickup_datetime AS pickup_at, lpep_dropoff_datetime AS dropoff_at, *
    FROM green_lake
), days AS (
    SELECT feed,
           CAST(pickup_at AS DATE) AS pickup_date,
           count(*) AS n_trips,
           sum(trip_distance) AS total_distance,
           sum(total_amount) AS total_amount,
           avg((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 60e6) FILTER (dropoff_at >= pickup_at) AS mean_minutes
    FROM trips
    WHERE pickup_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CAST(sum(n_trips) OVER (
           PARTITION BY feed ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING
       ) AS BIGINT) AS n_trips_7d
FROM days
