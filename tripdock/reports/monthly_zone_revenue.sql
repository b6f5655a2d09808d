WITH trips AS (
    SELECT 'yellow' AS feed, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at, *
    FROM yellow_lake
    UNION ALL BY NAME
    SELECT 'green' AS feed, lpep_pickup_datetime AS pickup_at, lpep_dropoff_datetime AS dropoff_at, *
    FROM green_lake
), zones AS (
    SELECT feed,
           strftime(pickup_at, '%Y-%m') AS pickup_month,
           pulocationid,
           count(*) AS n_trips,
           sum(fare_amount) AS fare_amount,
           sum(tip_amount) AS tip_amount,
           sum(total_amount) AS total_amount
    FROM trips
    WHERE pickup_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY feed, pickup_month) AS trip_share
FROM zones
