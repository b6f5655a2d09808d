WITH records AS (
    SELECT 'yellow' AS feed, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, *
    FROM yellow_csv
    UNION ALL BY NAME
    SELECT 'green' AS feed, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff, *
    FROM green_csv
    UNION ALL BY NAME
    SELECT 'fhv' AS feed, pickup_datetime AS pickup, dropoff_datetime AS dropoff, *
    FROM fhv_csv
)
SELECT feed,
       CASE WHEN regexp_full_match(trim(pickup, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?')
            THEN TRY_CAST(trim(pickup, ' ') AS TIMESTAMP) END AS pickup_at,
       CASE WHEN regexp_full_match(trim(dropoff, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?')
            THEN TRY_CAST(trim(dropoff, ' ') AS TIMESTAMP) END AS dropoff_at,
       CASE WHEN regexp_full_match(trim(pulocationid, ' '), '-?[0-9]{1,18}')
            THEN TRY_CAST(trim(pulocationid, ' ') AS BIGINT) END AS pulocationid,
       CASE WHEN regexp_full_match(trim(dolocationid, ' '), '-?[0-9]{1,18}')
            THEN TRY_CAST(trim(dolocationid, ' ') AS BIGINT) END AS dolocationid,
       CASE WHEN regexp_full_match(trim(total_amount, ' '), '-?[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?')
            THEN TRY_CAST(trim(total_amount, ' ') AS DOUBLE) END AS total_amount,
       nullif(dispatching_base_num, '') AS dispatching_base_num
FROM records
