WITH texts AS (
    SELECT 'yellow' AS feed, *
    FROM yellow_csv UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (* EXCLUDE (record_id, file_name)))
    UNION ALL
    SELECT 'green' AS feed, *
    FROM green_csv UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (* EXCLUDE (record_id, file_name)))
), cells AS (
    SELECT *, trim(cell_text, ' ') AS cell FROM texts
), kinds AS (
    SELECT *,
           CASE WHEN cell IS NULL OR cell IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL
                WHEN regexp_full_match(cell, '-?[0-9]{1,18}') THEN 'bigint'
                WHEN regexp_full_match(cell, '-?[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?') THEN 'double'
                WHEN lower(cell) IN ('true', 'false') THEN 'boolean'
                WHEN TRY_CAST(cell AS TIMESTAMP) IS NULL THEN 'string'
                WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date'
                WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?')
                THEN 'timestamp_ntz'
                ELSE 'string'
           END AS kind
    FROM cells
), sampled AS (
    SELECT * FROM kinds
    QUALIFY row_number() OVER (PARTITION BY feed, file_name, column_name ORDER BY record_id) <= 100
), guesses AS (
    SELECT feed, file_name, column_name,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                ELSE 'string'
           END AS sample_type
    FROM sampled
    GROUP BY feed, file_name, column_name
), judged AS (
    SELECT *,
           NOT (sample_type IN (kind, 'string') OR (sample_type = 'double' AND kind = 'bigint')) AS conflicts
    FROM kinds JOIN guesses USING (feed, file_name, column_name)
)
SELECT feed, file_name, column_name, sample_type,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string'
       END AS full_type,
       count(*) FILTER (conflicts) AS n_conflicts,
       min(record_id) FILTER (conflicts) AS first_conflict_id
FROM judged
GROUP BY feed, file_name, column_name, sample_type
