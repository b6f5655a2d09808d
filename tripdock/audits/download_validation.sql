WITH usable AS (
    SELECT *,
           split_part(file_name, '_', 1) AS feed,
           string_split(regexp_replace(lower(header_line), '[^a-z0-9_,]', '', 'g'), ',') AS names
    FROM downloads
    WHERE http_status = 200
      AND contains(header_line, ',')
      AND regexp_full_match(file_name, '(yellow|green|fhv)_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]csv')
), split_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(',' || line_text, '(,("([^"\r\n]|"")*"|[^",\r\n]*))+')
                THEN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
           END AS fields
    FROM download_lines
), counts AS (
    SELECT download_id,
           count(*) FILTER (len(fields) = len(names)) AS n_records,
           count(*) FILTER (line_text <> '' AND len(fields) IS DISTINCT FROM len(names)) AS n_malformed
    FROM usable LEFT JOIN split_lines USING (download_id)
    GROUP BY download_id
)
SELECT download_id,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT regexp_full_match(file_name, '(yellow|green|fhv)_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]csv')
            THEN 'bad_name'
            WHEN header_line IS NULL OR NOT contains(header_line, ',') THEN 'not_csv'
            WHEN n_malformed > 0 THEN 'damaged'
            WHEN n_records = 0 THEN 'empty'
            ELSE 'ok'
       END AS verdict,
       n_records,
       n_malformed
FROM downloads LEFT JOIN counts USING (download_id)
