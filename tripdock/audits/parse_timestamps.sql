WITH records AS (
    SELECT 'yellow' AS feed, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, *
    FROM yellow_csv
    UNION ALL BY NAME
    SELECT 'green' AS feed, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff, *
    FROM green_csv
    UNION ALL BY NAME
    SELECT 'fhv' AS feed, pickup_datetime AS pickup, dropoff_datetime AS dropoff, *
    FROM fhv_csv
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(pickup, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?')
                THEN TRY_CAST(trim(pickup, ' ') AS TIMESTAMP) END AS pickup_at,
           CASE WHEN regexp_full_match(trim(dropoff, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?')
                THEN TRY_CAST(trim(dropoff, ' ') AS TIMESTAMP) END AS dropoff_at
    FROM records
)
SELECT feed, record_id, pickup_at, dropoff_at,
       CAST(pickup_at AS DATE) AS pickup_date,
       CAST(if(pickup_at IS NULL AND trim(pickup, ' ') NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN'), 1, 0)
          + if(dropoff_at IS NULL AND trim(dropoff, ' ') NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN'), 1, 0)
            AS BIGINT) AS n_unreadable
FROM parsed
