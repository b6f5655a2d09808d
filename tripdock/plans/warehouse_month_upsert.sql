WITH latest AS (
    FROM yellow_reissue_csv
    UNION ALL
    FROM yellow_csv WHERE file_name NOT IN (SELECT file_name FROM yellow_reissue_csv)
), cells AS (
    FROM latest UNPIVOT (cell_text FOR column_name IN (* EXCLUDE (record_id, file_name)))
), expectations AS (
    SELECT *,
           trim(cell_text, ' ') AS cell,
           CASE WHEN column_name LIKE '%datetime' THEN 'timestamp_ntz'
                WHEN regexp_matches(column_name, '(id|_count|_type|sr_flag)$') THEN 'bigint'
                ELSE 'double'
           END AS expected_type
    FROM cells
    WHERE column_name <> 'store_and_fwd_flag'
), misfits AS (
    SELECT *
    FROM expectations
    WHERE cell NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN')
      AND NOT CASE expected_type
          WHEN 'bigint' THEN regexp_full_match(cell, '-?[0-9]{1,18}')
          WHEN 'double' THEN regexp_full_match(cell, '-?[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?')
          ELSE regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?')
               AND TRY_CAST(cell AS TIMESTAMP) IS NOT NULL
      END
)
SELECT CAST(TRY_CAST(trim(tpep_pickup_datetime, ' ') AS TIMESTAMP) AS DATE) AS pickup_date,
       file_name,
       count(*) AS n_rows,
       sum(TRY_CAST(nullif(trim(total_amount, ' '), 'NaN') AS DOUBLE)) AS total_amount
FROM latest ANTI JOIN misfits USING (file_name, record_id)
GROUP BY ALL
