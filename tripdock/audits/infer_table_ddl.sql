WITH cells AS (
    SELECT file_name, column_name, trim(cell_text, ' ') AS cell
    FROM yellow_csv UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (* EXCLUDE (record_id, file_name)))
    WHERE regexp_full_match(file_name, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]csv')
), present AS (
    SELECT file_name, column_name, CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN cell END AS cell
    FROM cells
), types AS (
    SELECT file_name, column_name,
           CASE WHEN column_name LIKE '%datetime' THEN 'TIMESTAMP_NTZ'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}')) THEN 'BIGINT'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?')) THEN 'DOUBLE'
                WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'BOOLEAN'
                ELSE 'STRING'
           END AS inferred
    FROM present
    GROUP BY file_name, column_name
), places AS (
    SELECT column_name, ordinal_position FROM information_schema.columns WHERE table_name = 'yellow_csv'
)
SELECT 'yellow_taxi_' || replace(file_name[-11:-5], '-', '_') AS table_name,
       'CREATE TABLE ' || table_name || ' ('
           || string_agg(column_name || ' ' || inferred, ', ' ORDER BY ordinal_position) || ')' AS ddl
FROM types JOIN places USING (column_name)
GROUP BY file_name
