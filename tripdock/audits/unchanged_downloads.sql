WITH usable AS (
    SELECT *,
           split_part(file_name, '_', 1) AS feed,
           string_split(regexp_replace(lower(header_line), '[^a-z0-9_,]', '', 'g'), ',') AS names
    FROM downloads
    WHERE http_status = 200
      AND contains(header_line, ',')
      AND regexp_full_match(file_name, '(yellow|green|fhv)_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]csv')
), bodies AS (
    SELECT download_id, list(line_text ORDER BY line_no) AS lines
    FROM download_lines
    GROUP BY download_id
), fetches AS (
    SELECT *, coalesce(lines, []) AS body
    FROM usable LEFT JOIN bodies USING (download_id)
)
SELECT download_id,
       lag(download_id) OVER earlier AS previous_id,
       len(body) AS n_lines,
       CASE WHEN lag(download_id) OVER earlier IS NULL THEN 'first'
            WHEN header_line <> lag(header_line) OVER earlier THEN 'changed'
            WHEN body = lag(body) OVER earlier THEN 'identical'
            WHEN list_sort(body) = list_sort(lag(body) OVER earlier) THEN 'reordered'
            ELSE 'changed'
       END AS verdict
FROM fetches
WINDOW earlier AS (PARTITION BY file_name ORDER BY fetched_at, download_id)
