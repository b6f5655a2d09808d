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
)
SELECT download_id,
       line_no,
       CASE WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            ELSE 'too_many_fields'
       END AS reason,
       line_text
FROM split_lines JOIN usable USING (download_id)
WHERE line_text <> '' AND len(fields) IS DISTINCT FROM len(names)
