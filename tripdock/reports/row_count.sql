WITH widths AS (
    SELECT replace(table_name, '_lake', '') AS feed, count(*) AS n_columns
    FROM information_schema.columns
    WHERE column_name <> 'object_key'
    GROUP BY table_name
), counts AS (
    SELECT 'yellow' AS feed, count(*) AS n_rows FROM yellow_lake
    UNION ALL
    SELECT 'green', count(*) FROM green_lake
)
SELECT feed, n_rows, n_columns
FROM counts JOIN widths USING (feed)
