WITH cells AS (
    SELECT 'yellow' AS feed, * FROM yellow_csv UNPIVOT (cell_text FOR column_name IN (* EXCLUDE (record_id, file_name)))
    UNION ALL
    SELECT 'green' AS feed, * FROM green_csv UNPIVOT (cell_text FOR column_name IN (* EXCLUDE (record_id, file_name)))
    UNION ALL
    SELECT 'fhv' AS feed, * FROM fhv_csv UNPIVOT (cell_text FOR column_name IN (* EXCLUDE (record_id, file_name)))
), expectations AS (
    SELECT *,
           trim(cell_text, ' ') AS cell,
           CASE WHEN column_name LIKE '%datetime' THEN 'timestamp_ntz'
                WHEN regexp_matches(column_name, '(id|_count|_type|sr_flag)$') THEN 'bigint'
                ELSE 'double'
           END AS expected_type
    FROM cells
    WHERE column_name NOT IN ('store_and_fwd_flag', 'dispatching_base_num', 'affiliated_base_number', 'note')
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
SELECT feed, record_id, column_name, file_name, expected_type, cell_text
FROM misfits
