WITH numbers AS (
    SELECT object_key,
           CAST(COLUMNS(* EXCLUDE (object_key, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))
                AS VARCHAR)
    FROM yellow_lake
), cells AS (
    SELECT *, CASE WHEN isfinite(CAST(digits AS DOUBLE)) THEN CAST(digits AS DOUBLE) END AS number
    FROM numbers UNPIVOT INCLUDE NULLS (digits FOR column_name IN (* EXCLUDE (object_key)))
)
SELECT object_key, column_name,
       count(*) AS n_rows,
       count(*) - count(digits) AS n_null,
       count(DISTINCT if(number = 0, '0', digits)) FILTER (number IS NOT NULL) AS n_distinct,
       count(*) FILTER (number < 0) AS n_negative,
       min(number) AS min_value,
       max(number) AS max_value,
       avg(number) AS mean_value
FROM cells
GROUP BY object_key, column_name
