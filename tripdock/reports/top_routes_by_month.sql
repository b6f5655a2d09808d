WITH trips AS (
    SELECT 'yellow' AS feed, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at, *
    FROM yellow_lake
    UNION ALL BY NAME
    SELECT 'green' AS feed, lpep_pickup_datetime AS pickup_at, lpep_dropoff_datetime AS dropoff_at, *
    FROM green_lake
), routes AS (
    SELECT strftime(pickup_at, '%Y-%m') AS pickup_month,
           pulocationid,
           dolocationid,
           count(*) AS n_trips,
           avg(total_amount) AS mean_total
    FROM trips
    WHERE pickup_at IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT pickup_month,
       row_number() OVER (
           PARTITION BY pickup_month ORDER BY n_trips DESC, pulocationid, dolocationid
       ) AS route_rank,
       pulocationid, dolocationid, n_trips, mean_total
FROM routes
QUALIFY route_rank <= 10
