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
), winners AS (
    SELECT *, file_name[-11:-5] AS period, count(*) OVER (PARTITION BY file_name) - 1 AS n_superseded
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, download_id DESC) = 1
)
SELECT feed, period, download_id,
       count(*) FILTER (len(fields) = len(names)) AS n_rows,
       count(line_no) - count(*) FILTER (len(fields) = len(names)) AS n_skipped,
       n_superseded
FROM winners LEFT JOIN split_lines USING (download_id)
GROUP BY ALL
