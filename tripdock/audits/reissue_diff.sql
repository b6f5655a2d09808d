WITH editions AS (
    SELECT * EXCLUDE (record_id), false AS is_after
    FROM yellow_csv
    WHERE file_name IN (SELECT file_name FROM yellow_reissue_csv)
    UNION ALL
    SELECT * EXCLUDE (record_id), true AS is_after
    FROM yellow_reissue_csv
)
SELECT file_name,
       nullif(COLUMNS(* EXCLUDE (file_name, is_after)), ''),
       count(*) FILTER (NOT is_after) AS n_before,
       count(*) FILTER (is_after) AS n_after
FROM editions
GROUP BY ALL
HAVING n_before <> n_after
