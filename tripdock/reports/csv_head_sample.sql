SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY record_id) AS row_no,
       nullif(COLUMNS(* EXCLUDE (record_id, file_name)), '')
FROM yellow_csv
QUALIFY row_no <= 100
