WITH objects AS (
    SELECT 'yellow' AS feed, object_key, 18 AS n_columns FROM yellow_lake
    UNION ALL
    SELECT 'green', object_key, 20 FROM green_lake
)
SELECT feed || '_taxi_' || replace(object_key[-15:-9], '-', '_') AS table_name,
       count(*) AS n_rows,
       CAST(n_columns AS BIGINT) AS n_columns
FROM objects
WHERE regexp_full_match(object_key, feed || '_taxi/' || feed || '_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
GROUP BY ALL
